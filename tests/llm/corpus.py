"""Synthetic documents for the corpus tests."""

import random
import re
from string import ascii_lowercase

from pyspark.sql.functions import lit

# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "score",
    "size",
    "row",
    "key",
    "count",
    "label",
    "words",
    "position",
    "group",
    "text_md5",
    "a.b",
)


def generate_vocabulary(size, seed=0, letters=ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(size)]


WORDS = generate_vocabulary(3000)


def generate_text(num_words, seed, vocabulary=WORDS):
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def replace_random_words(text, num_edits, seed):
    """Replace `num_edits` randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_clashing_columns(df, *extra_names):
    return df.withColumns(
        {name: lit("kept") for name in (*CLASHING_NAMES, *extra_names)}
    )


def documents(spark, rows):
    """Create a DataFrame from texts (with ids from 0) or (id, text) pairs, plus the `CLASHING_NAMES` columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def shingle_set(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_operator(df):
    """Return whether the DataFrame's physical plan contains a Python, pandas or Arrow operator."""
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
