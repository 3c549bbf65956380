"""Corpus table schemas and helpers for adding operator results as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mintlake.files import generate_unique_name
from mintlake.operators.joins import split_by_bloom_filter

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

# Composite key that identifies documents even with duplicate or null ids. Both parts are non-null.
DOCUMENT_KEY = ("id_hash", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES`, selecting and casting its declared columns."""
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return raw_df.select(
        *(F.col(column).cast(dtype) for column, dtype in TABLES[name].items())
    )


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key(docs: DataFrame) -> list[Column]:
    """Return the hash expressions for the :data:`DOCUMENT_KEY` columns."""
    return [
        F.xxhash64(docs[c]).alias(name)
        for c, name in zip(("doc_id", "text"), DOCUMENT_KEY)
    ]


def make_text_udf(
    func: Callable[[Any], Any], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF that decodes each batch one value at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(text.as_py()) for text in texts), return_type, size=len(texts)
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, decoding at most ``chunk_size`` at a time."""
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            yield from batch.slice(offset, chunk_size).to_pylist()


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded by a generator, so a later filter cannot make Spark evaluate it twice.
    """
    unpacked = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(unpacked).columns), unpacked)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which must have at most one row per :data:`DOCUMENT_KEY`.

    Existing columns with the same names are replaced. Findings are expected to be sparse: only
    documents that pass a Bloom filter on the join key are joined, and the rest are rescanned and
    never shuffled. Beyond a few hundred million findings the filter saturates, and this degrades to
    a regular join.
    """
    new_fields = [field for field in findings.schema if field.name not in DOCUMENT_KEY]
    new_cols = [field.name for field in new_fields]
    join_key = f"key_{generate_unique_name()}"
    # Compute the key before the join so that text is only shuffled if the caller reads it.
    keyed_df = docs.select(
        *columns_except(docs, new_cols), F.struct(*document_key(docs)).alias(join_key)
    )
    findings = findings.select(F.struct(*DOCUMENT_KEY).alias(join_key), *new_cols)
    candidate_df, unmatched_df = split_by_bloom_filter(keyed_df, findings, join_key)
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in new_fields
    )
    return (
        candidate_df.join(findings, join_key, "left")
        .drop(join_key)
        .union(unmatched_df.drop(join_key).select("*", *null_cols))
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        df[f"`{c.replace('`', '``')}`"] for c in df.columns if c.lower() not in excluded
    ]
