"""Small test corpora. All words, insults and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé ño".split()


def generate_text(seed: object, num_words: int, line_words: int = 1_000_000) -> str:
    """Generate synthetic text in which word trigrams rarely repeat."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at the given positions with new words containing ``tag``."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence[str | None], sources: int = 1
) -> DataFrame:
    """Create a documents DataFrame with positions as IDs and sources assigned round-robin."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, f"s{doc_id % sources}") for doc_id, text in enumerate(texts)],
    )


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\n",
    "no break \x1cseparator\x85 ΟΔΟΣ İ K é ́a 😀 \x00 <|endoftext|>",
    "same\nsame\n\nsame \nsame",
]

LONG_TEXT = generate_text("long", 250_000, line_words=5000)

# Covers null and duplicate IDs, duplicate rows, null sources, and texts from null to very long.
EDGE_CASE_ROWS = [
    *((doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, generate_text(1, 80), "a"),
    (None, generate_text(2, 80), None),
    (None, None, None),
    *[(20, generate_text(3, 80), "b")] * 3,
    (20, generate_text(4, 80), "b"),
    (-5, generate_text(3, 80), ""),
    (2**63 - 1, LONG_TEXT, "b"),
]
