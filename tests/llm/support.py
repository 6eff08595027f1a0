"""Test data builders and pure-Python reference helpers for the corpus operators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierscope.sources.literals import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic texts covering null, empty and blank input, unusual whitespace, and characters of every byte width.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "\n\n",
    "x",
    "A\0b \u00a0 c\u2028d\x85e",
    "ÄÖ äö İ ß 漢字 😀😀 e\u0301",
    "end\n",
]

# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = (
    *(
        "doc",
        "digest",
        "size",
        "count",
        "spans",
        "rest",
        "found",
        "item_ids",
        "kept",
        "content",
        "n_words",
        "score",
    ),
    *(
        "rank",
        "draw",
        "slot",
        "tokens",
        "host",
        "path",
        "payload",
        "quality",
        "counts",
        "redacted",
        "a.b c",
    ),
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with one language and source. IDs start at 0 unless ``ids`` is given."""
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CLASHING_NAMES``."""
    return df.select("*", *(lit("other").alias(name) for name in CLASHING_NAMES))


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate lines of random words, nearly all of them distinct."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words]) + "."
        for start in range(0, n_words, line_words)
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    """Return every window of ``width`` consecutive words."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
