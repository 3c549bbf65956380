"""Run each operator on its full input table, summarizing large outputs as counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintlake.llm.corpus import read_table
from mintlake.llm.credentials import DETECTORS, scan_secrets
from mintlake.llm.decontamination import flag_contamination
from mintlake.llm.extraction import extract_main_text
from mintlake.llm.infilling import fill_in_middle, restore_text
from mintlake.llm.language import identify_languages, train_language_model
from mintlake.llm.packing import pack_pieces
from mintlake.llm.quality import clean_documents
from mintlake.llm.simhash import group_near_duplicates
from mintlake.llm.substring_dedup import remove_repeated_windows
from mintlake.llm.suffix_dedup import remove_repeated_bytes
from mintlake.llm.tokens import tokenize_into_pieces
from mintlake.llm.warc import payload_digest, read_warc, resolve_revisits, write_warc
from mintlake.scratch import new_output_folder

# Unoptimized DuckDB reference SQL for some of the queries. The tests compare results against it.
WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(hex, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) % 32
        ]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM payloads
"""
REPEATED_WINDOWS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
), windows AS (
    SELECT *,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS run
    FROM words
), repeats AS (
    SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || substr(sha256(concat('7:', doc_id)), 1 + 8 * i, 8))::BIGINT FOR i IN range(4)]
            AS h,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high
    FROM documents
), cut AS (
    SELECT *, coalesce(array_to_string(lines[:low], ''), '') AS head,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:], ''), '') AS tail,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, len(head)) AS prefix_chars,
    if(form = 'plain', NULL, len(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal counts and ``kept`` flag."""
    return clean_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        _array_size(F.col("removed_lines")).alias("n_removed_lines"),
        "lost_chars",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split.

    Documents with a null id are in neither the training split nor the held-out split.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(docs)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with different names and numbers."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, sf_dir, "benchmark")).drop("text")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's record metadata."""
    output_dir = new_output_folder(spark)
    write_warc(read_table(spark, sf_dir, "pages"), output_dir)
    record_metadata = read_warc(spark, output_dir).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    )
    return resolve_revisits(
        record_metadata, ["payload_bytes", "payload_digest"]
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash the strong findings.

    A strong finding spans its full match, so for an assignment it starts at the key name.
    """
    kinds = F.array(*(F.lit(detector.kind) for detector in DETECTORS))

    def to_sortable_struct(span: Column) -> Column:
        start = F.when(span.is_strong, span.match_start).otherwise(span.start)
        return F.struct(
            start.alias("start"),
            F.array_position(kinds, span.kind).alias("rank"),
            F.concat_ws(":", span.kind, start, span.end).alias("shown"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["shown"], ","
        )

    def count_findings(kind: str) -> Column:
        return _array_size(F.filter("spans", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            count_findings(detector.kind)
            for detector in DETECTORS
            if detector.is_strong
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span.is_strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal counts and output digest."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length(F.col("removed")).alias("n_removed"),
        _array_size(F.col("removed")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return removal counts and output digests."""
    return remove_repeated_windows(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_length(F.col("removed")).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line-level fill-in-the-middle splits, with digests of the output and restored text."""
    return fill_in_middle(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _array_size(items: Column) -> Column:
    return F.size(items).cast("bigint")


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda total, s: total + s.end - s.start
    )
