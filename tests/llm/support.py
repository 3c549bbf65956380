"""Helpers for the corpus tests. All generated text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mintlake.llm.corpus import TABLES
from tests.support import sample_dir

_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po qua ré si to vü wa".split()

# Covers null and empty text, all kinds of whitespace, non-Latin scripts and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "non\N{NO-BREAK SPACE}breaking\N{EM SPACE}spaces\x1cstay \x85 inside",
    "ÀÉÎ İ ß 😀 \x00 漢字",
    "x" * 5_000,
]


def generate_sentence(rng: Random, n_words: int) -> str:
    """Generate a single line of synthetic words ending in a period."""
    tokens = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return f"{' '.join(tokens)}."


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(f"{sample_dir(scale)}/{table}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build a corpus table from tuples of its leading columns, filling the rest with nulls."""
    arrow_types = {
        "bigint": pa.int64(),
        "string": pa.string(),
        "array<double>": pa.list_(pa.float64()),
    }
    schema = pa.schema(
        {column: arrow_types[dtype] for column, dtype in TABLES[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return spark.createDataFrame(make_arrow_table(name, rows)).repartition(3)


def write_corpus(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all corpus tables to ``folder`` as Parquet. Unspecified tables are empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``tests.support.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the shuffle records written by a DataFrame already collected with AQE disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_records = metric.get().value() if metric.isDefined() else 0
        return n_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
