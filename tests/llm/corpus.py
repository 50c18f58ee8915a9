"""Synthetic test documents."""

from random import Random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Null and blank texts, a null id, a duplicate row, an id with two texts, extreme ids, Unicode and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (None, "a text without any id at all"),
    (4, "the very same row comes here twice"),
    (4, "the very same row comes here twice"),
    (5, "one id"),
    (5, "and another text under it"),
    (-(2**63), "Ünïcödé İ 漢字 🙂 and\x00more"),
    (
        2**63 - 1,
        " ".join(f"w{n}" for n in range(20_000)).translate(
            str.maketrans("0123456789", "abcdefghij")
        ),
    ),
]


def make_words(seed: int, count: int) -> list[str]:
    """Generate reproducible random words that are unlikely to overlap across seeds."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def make_text(seed: int, count: int) -> str:
    return " ".join(make_words(seed, count))


def with_clashing_columns(df, *column_names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))
