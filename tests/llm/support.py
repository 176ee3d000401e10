"""Synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from marketlake.llm.tables import SCHEMAS
from marketlake.llm.words import WORD_PATTERN
from tests.support import to_records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï ĉödé 新工場 🚀\x0bnul\x00byte",
    "x" * 70_000,
    "\n\n a  b \n",
]


def generate_words(seed: object, n_words: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        [tuple(row) for row in rows], SCHEMAS.get(schema, schema)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence
) -> DataFrame:
    """Create a documents DataFrame. Ids are sequential from 0 unless `columns` provides `doc_id`."""
    texts = list(texts)
    nulls = [None] * len(texts)
    data = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": nulls,
        "source": nulls,
        "n_chars": nulls,
    } | columns
    arrow_table = pa.table({name: list(values) for name, values in data.items()})
    return spark.createDataFrame(arrow_table, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, typed as maps so they cannot be compared or grouped."""
    return df.withColumns(
        dict.fromkeys([*names, "dotted.name"], create_map(lit("extra"), lit(1)))
    )


def run_corpus_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return to_records(pa.table(connection.sql(sql)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
