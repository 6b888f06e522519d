"""Small corpora with every kind of odd row. All texts are made up for the tests."""

import random
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

SYLLABLES = "an ble ción ed er ha in ké ly ou re sch st th ü".split()
CONFLICTING_COLUMN_NAMES = """
    row key place score digest keep_id group_size version fingerprint component size draw offset
    target taken pieces col node shard slot segment spans ids _salt _range""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


@cache
def odd_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return (id, text, source) rows with nulls, empty and long texts, ties and duplicates."""
    duplicate_text = generate_text(1, 120)
    long_text = generate_text(2, 40_000)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c ", "a"),
        (4, "one", "B"),
        (5, "Two  WORDS\n", "é"),
        (6, "nul\0 é É 😀 梦想 no\u00a0break \u2028 \x1c\x85 <s> \\n", ""),
        (7, duplicate_text, "a"),
        (8, duplicate_text, "B"),
        (8, duplicate_text, "B"),
        (9, duplicate_text.upper(), None),
        (10, long_text, "a"),
        (
            11,
            f"{generate_text(3, 30)} {long_text[5_000:9_000]} {generate_text(4, 30)}",
            "B",
        ),
        (12, "ab" * 2_000, "a"),
        (13, "x" * 3_000 + "ab" * 100, "é"),
        (14, generate_text(5, 50), "a"),
        (14, generate_text(5, 60), "a"),
        (None, duplicate_text, "a"),
        (None, generate_text(6, 40), None),
        (None, generate_text(6, 40), None),
        (-(2**63), generate_text(7, 80), "a"),
        (2**63 - 1, generate_text(7, 90), "B"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: create_map(lit(name), "doc_id") for name in CONFLICTING_COLUMN_NAMES}
    )
