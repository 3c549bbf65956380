"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. All but the last
return exactly the ``documents`` columns, so extra columns are dropped. Nulls in ``lang``,
``source`` and ``n_chars`` pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.llm.corpus import TABLES, read_table
from mintlake.llm.credentials import scan_secrets
from mintlake.llm.decontamination import flag_contamination
from mintlake.llm.packing import pack_with_ids
from mintlake.llm.quality import clean_documents
from mintlake.llm.simhash import drop_near_duplicates
from mintlake.llm.tokens import tokenize_into_pieces
from mintlake.scratch import materialize

_COLUMNS = list(TABLES["documents"])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty documents, and remove low-quality lines from the rest."""
    return _replace_text(
        clean_documents(docs.select(_COLUMNS)).filter("kept"), "clean_text"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs.select(_COLUMNS), shingle=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    flagged = flag_contamination(
        docs.select(_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select(_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document. No rows are dropped, and null text stays null."""
    return _replace_text(scan_secrets(docs.select(_COLUMNS)), "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ``ids`` into 2,048-token sequences. Null text is treated as empty.

    Returns one row per document piece; use ``assemble_sequences`` to get one row per sequence.
    """
    return pack_with_ids(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    """Replace ``text`` with ``column`` and recompute ``n_chars`` for the rows that changed."""
    is_changed = F.col(column) != F.col("text")
    n_chars = F.when(is_changed, F.length(column)).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": F.col(column), "n_chars": n_chars}).select(
        _COLUMNS
    )
