"""Small synthetic corpora and shared helpers for the tests."""

import os
import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING"
# Empty and blank texts, every kind of whitespace, and UTF-8 characters of one to four bytes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two  spaces,\ta tab\r\nand a line.\n\n Then more. ",
    "It's 3.14, isn't it...? e.g.,x",
    "café ÉTÉ straße ΟΔΟΣ é ́x",
    "no break   wide　space   \x85 \x1c end",
    "漢字かな🙂🙂 \U0001f9ea﻿\x00nul",
    "before <|endoftext|>, after <s> <0x41>",
]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with at most three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's columns, plus one that needs quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "a.b c")})


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample words from a skewed distribution in which a few are common and most are rare."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy with random words replaced, inserted or deleted."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2), vocabulary)
    return edited


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in a directory and return its rows."""
    connection = duckdb.connect()
    for name in os.listdir(data_dir):
        connection.execute(
            f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM '{data_dir}/{name}'"
        )
    return connection.sql(sql).fetchall()
