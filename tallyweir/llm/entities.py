"""Java regular expressions and name lists for detecting PII in text."""

from __future__ import annotations

from typing import NamedTuple


class EntityPattern(NamedTuple):
    """One format of an entity type: a `lead` prefix to preserve, followed by the `value` to replace."""

    kind: str
    lead: str
    value: str


# Don't match inside a longer word or number. Adjacent characters from scripts written without spaces are allowed.
WORD_START = r"(?<![\p{LC}\p{N}])"
WORD_END = r"(?![\p{LC}\p{N}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"(?::\p{XDigit}{1,4})"
_IBAN_COUNTRY = "(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|PL|PT|SE)"

# If several patterns match at the same position, the first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        r"[\p{LC}\p{N}][\p{LC}\p{N}._%+-]{0,63}+@(?:[\p{LC}\p{N}-]{1,63}\.){1,8}\p{LC}{2,24}",
    ),
    EntityPattern(
        "secret",
        r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?""",
        r"""(?=[^\s"']{0,40}\d|\w{16})[^\s"',;]{5,}\p{Alnum}""",
    ),
    EntityPattern("secret", "A[KS]IA", "[A-Z0-9]{16}"),
    EntityPattern(
        "secret",
        "gh[pousr]_|xox[abp]-|sk_live_|sk-",
        r"(?=[\w-]{0,40}\d)[\w-]{19,}\p{Alnum}",
    ),
    EntityPattern(
        "iban", "", _IBAN_COUNTRY + r"\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,5}(?: ?\d{1,3})?"
    ),
    EntityPattern(
        "ipv6",
        r"[23]\p{XDigit}{3}|(?i:f[cde])\p{XDigit}{2}",
        rf"{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{2,6}}",
    ),
    EntityPattern("ipv6", r"[23]\p{XDigit}{3}", rf"{_HEXTET}{{1,5}}:{_HEXTET}"),
    EntityPattern("mac", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    EntityPattern("card", "", r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}"),
    EntityPattern("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern("ip", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?",
        r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
    ),
    EntityPattern(
        "phone", r"\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)", r"(?:[ .()-]{0,2}\d){7,12}"
    ),
)

# Every match contains one of these markers. Prefiltering on them is much faster than running the patterns.
ENTITY_MARKERS = (*"0123456789@=:", "AKIA", "ASIA")

TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Sr",
    "Sra",
    "Señor",
    "Señora",
)

# Common given names by script and gender. Replacement names are drawn from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Greta Hannah Isabel "
    "Jane Jennifer Jessica Julia Katharina Laura Linda Lucía Margaret Maria Marie Mary Olivia Patricia Sarah Sophie",
    (
        "latin",
        "male",
    ): "Ahmed Andrew Carlos Charles Daniel David Diego François George Hans Jacques James Javier John "
    "Joseph José Juan Klaus Louis Lukas Matthew Michael Miguel Paul Peter Pierre Richard Robert Thomas William",
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης",
}

# Gendered surname suffixes, preserved during replacement.
GENDERED_ENDINGS = (
    "ова",
    "ева",
    "ина",
    "ая",
    "ов",
    "ев",
    "ин",
    "ий",
    "ová",
    "ska",
    "ski",
    "ου",
    "ος",
    "ης",
    "ας",
    "η",
)

# Characters are replaced within their class to preserve script and format and keep names pronounceable.
# The second string in each pair lists extra members that are replaced but never used as replacements.
CHARACTER_CLASSES = (
    ("0123456789", ""),
    ("aeiou", "yàáâãäåæèéêëěìíîïòóôõöøùúûüůý"),
    ("bcdfghjklmnprstvwz", "qxçčćđłñńňřšśßžźż"),
    ("аеиоуя", "ёыэюії"),
    ("бвгдзклмнпрстфхш", "жйцчщ"),
    ("αεηιοω", "υάέήίόύώ"),
    ("βγδζθκλμνπρτφχ", "ξσςψ"),
)


def any_of(alternatives) -> str:
    """Build a non-capturing group that matches any of the given words or patterns."""
    return f"(?:{'|'.join(alternatives)})"


def person_pattern(given_names: list[str]) -> str:
    """Build a regex for a title or known given name, optional middle names or initials, and a capitalised surname.

    A given name that follows a title need not be in `given_names`. With consecutive titles, the match starts at the last.
    """
    given_name = any_of(given_names)
    title = any_of(TITLES)
    name = (
        rf"(?!{title}{WORD_END})" + r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?"
    )
    capitals_lookahead = r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})"
    initial = r"\p{Lu}\."
    first = any_of([rf"{title}\.?(?: {name})?", given_name])
    middle = any_of([given_name, initial])
    return (
        rf"{capitals_lookahead}{WORD_START}{first} (?:{middle} ){{0,2}}{name}{WORD_END}"
    )
