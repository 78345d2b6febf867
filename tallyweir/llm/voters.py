"""Lexicon and regex voters (labelling functions) that each provide a weak signal that a text is abusive."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.arrays import RaggedArray, mix64, lookup_indices
from tallyweir.llm.words import tokenize_normalized

# Common abusive words by category, each with a precision prior (the expected toxic fraction of matching documents).
LEXICONS = {
    "stupidity": (
        0.8,
        "idiot idiots idiotic moron morons moronic imbecile cretin stupid dumb dimwit halfwit",
    ),
    "contempt": (
        0.7,
        "loser losers worthless pathetic useless clown clowns jerk coward freak",
    ),
    "disgust": (
        0.7,
        "scum scumbag trash garbage filth vermin parasites subhuman disgusting repulsive",
    ),
    "profanity": (
        0.6,
        "fuck fucking fucker shit bullshit asshole bastard bitch dickhead wanker",
    ),
    "other_languages": (
        0.8,
        "arschloch vollidiot abschaum connard salaud crétin gilipollas idiota imbécil escoria",
    ),
}

# Phrase patterns in RE2 syntax, each with a precision prior.
PATTERNS = {
    "name_calling": (
        0.4,
        r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a (?:complete|total|fucking))\b",
    ),
    "threat": (
        0.8,
        r"(?i)\b(?:(?:will|'ll|gonna|going to) (?:kill|hurt|destroy) you|kill yourself|hope you die)\b",
    ),
    "dismissal": (
        0.5,
        r"(?i)\b(?:shut up|go to hell|nobody (?:likes|wants) you|i hate you)\b",
    ),
    "masked_profanity": (
        0.6,
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|[1!]d[i1!][o0]t|m0r[o0]n)",
    ),
    "shouting": (0.1, r"[A-Z]{4} [A-Z]{4,}!!"),
}

MINED_LEXICONS = 6
_MINED_PRECISION_PRIOR = 0.7
_STEM_BYTES = 5


def extract_terms(texts: pa.Array) -> RaggedArray:
    """Return the distinct term hashes of each text: its words, plus their five-byte prefixes as approximate stems."""
    words = tokenize_normalized(texts)
    stems = mix64(words.heads & (1 << 8 * _STEM_BYTES) - 1)
    interleaved = RaggedArray(
        np.column_stack([words.hashes.values, stems]).ravel(), 2 * words.hashes.offsets
    )
    return interleaved.where(
        np.column_stack([words.lengths > 0, words.lengths > _STEM_BYTES]).ravel()
    ).distinct()


@dataclass(frozen=True)
class VoterEnsemble:
    """An ordered set of voters: lexicon voters, which match any of their terms, followed by the `PATTERNS`."""

    names: list[str]
    trust: np.ndarray
    terms: np.ndarray
    term_votes: np.ndarray

    @classmethod
    def with_mined(cls, mined_terms: np.ndarray) -> VoterEnsemble:
        """Build an ensemble of the built-in voters plus extra lexicons filled round-robin from `mined_terms`."""
        texts = pa.array([words for _, words in LEXICONS.values()])
        mined_lexicons = [
            mined_terms[offset::MINED_LEXICONS] for offset in range(MINED_LEXICONS)
        ]
        lexicons = [*tokenize_normalized(texts).hashes.split(), *mined_lexicons]
        terms = np.unique(np.concatenate(lexicons))
        votes = sum(
            np.isin(terms, lexicon).astype(np.int64) << bit
            for bit, lexicon in enumerate(lexicons)
        )
        voter_specs = (
            LEXICONS
            | {
                f"mined_{index}": (_MINED_PRECISION_PRIOR, None)
                for index in range(MINED_LEXICONS)
            }
            | PATTERNS
        )
        return cls(
            list(voter_specs),
            np.array([prior for prior, _ in voter_specs.values()]),
            terms,
            votes,
        )

    def vote(self, texts: pa.Array, terms: RaggedArray) -> np.ndarray:
        """Return a bitmask for each text, with bit i set if voter i matches."""
        indices = lookup_indices(terms.values, self.terms)
        hits = RaggedArray(indices, terms.offsets).where(indices >= 0)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(votes, hits.owners, self.term_votes[hits.values])
        for name, (_, pattern) in PATTERNS.items():
            is_match = (
                pc.match_substring_regex(texts, pattern)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            votes |= is_match.astype(np.int64) << self.names.index(name)
        return votes

    def as_matrix(self, votes: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from `vote` into a binary matrix with one column per voter."""
        return votes[:, None] >> np.arange(len(self.names)) & 1
