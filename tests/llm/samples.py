"""Small test corpora. All text is synthetic, including the noise and the invalid bytes."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tests.comparison import to_multiset

SYLLABLES = "ba do fi gu ha ke lo mi nu pa re si tu vo wa ñe ök".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "One",
    "two Words",
    "  Three  spaced\twords\n",
    "12 + 34 = 46 !!",
    "nul\x00inside and\x1cother\x85controls\xa0too",
    "ÉCOLE École école İstanbul ΟΔΟΣ Straße ﬁn é ́e",
    "汉字没有空格。😀😀 \U0010ffff",
    "x" * 31 + " " + "y" * 32 + " " + "z" * 5000,
    "line\nline\n\n\nline \nline\r\n",
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "result document kept score n_words fingerprint component_id copy chunk spans count a.b shard".split()


def prose(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random words of one to three syllables, with occasional line breaks."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in random_words
    ).strip()


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(ASCII_LOWER) if lower else text or "",
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | bytes | None],
    ids: Iterable | None = None,
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and the conflicting columns. Bytes may be invalid UTF-8."""
    contents = pa.array(
        [text.encode() if isinstance(text, str) else text for text in texts],
        pa.binary(),
    )
    table = pa.table(
        {
            "doc_id": pa.array(
                range(len(contents)) if ids is None else ids, pa.int64()
            ),
            "text": contents,
        }
    )
    conflicting_columns = [
        lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("doc_id", col("text").cast("string"), *conflicting_columns)
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``key`` with nulls first."""
    return df.toArrow().sort_by(key, null_placement="at_start").to_pylist()


def assert_agrees_with_sql(df: DataFrame, sql: str, **tables: DataFrame) -> None:
    """Assert that ``df`` matches the DuckDB query result, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table.toArrow())
        expected = connection.sql(sql).to_arrow_table()
    assert to_multiset(df.select(expected.column_names)) == to_multiset(expected)
