"""Write pages to WARC archives and read archives of any size in parallel.

Tasks open files through PyArrow, so the folder can be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import batched, chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mintlake.files import Folder
from mintlake.llm.arrays import split_batch_by_size
from mintlake.llm.corpus import null_to_empty
from mintlake.llm.warc_records import Archive, Record, encode_record
from mintlake.operators.joins import lookup_join
from mintlake.scratch import materialize
from mintlake.session import shuffle_partitions
from mintlake.settings import AS_OF

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"

# Constants defined by the WARC and HTTP standards.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"

_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest as uppercase Base32."""
    # Ten hex digits map to eight Base32 digits. ``conv`` uses the base32hex alphabet, so translate.
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda g: F.lpad(F.conv(g, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = AS_OF,
) -> int:
    """Write one WARC record per page to a new or empty folder and return the record count.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. The payload is the UTF-8
    encoded HTML, or empty if the HTML is null. A null URL is written as ``about:invalid``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is
    written as a response record and the others as revisit records. Rows tied on that ID, such as
    duplicate rows, are all written as responses. Null IDs sort first.

    Each task writes a hidden temporary file and renames it using its partition ID, so task retries
    do not duplicate records. A ``_SUCCESS`` marker is written on completion.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.names_in("."):
        raise FileExistsError(f"{output_dir.path} is not empty")
    output_dir.make_folder(".")

    payload = null_to_empty("html").cast("binary")
    hashed_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    # Join only against duplicated payloads, which avoids shuffling the pages if duplicates are few.
    originals_df = materialize(
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
        .drop("n_pages")
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    records_df = lookup_join(hashed_df, originals_df, "digest").withColumn(
        "original", F.when(is_revisit, F.col("original"))
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_counts_df = records_df.mapInArrow(
        partial(_write_file, folder=output_dir.path, date=date), "n bigint"
    )
    n_records = record_counts_df.agg(F.sum("n")).first()[0] or 0
    output_dir.create_text("_SUCCESS", "")
    return n_records


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read a folder's ``*.warc.gz`` files in input splits of ``split_bytes``, without an index.

    Each task scans its split for the gzip magic bytes and decodes candidates until it finds a valid
    record. It reads every record that starts in the split, even if it extends past the split's end.

    Returns each gzip member's ``path``, ``offset`` and ``length``, plus ``record_type``,
    ``record_id``, ``refers_to_record``, ``page_id``, ``url``, ``payload`` (null for revisits) and
    all ``headers`` keyed by lowercase name. A corrupt byte range produces a row of type
    ``damaged``. A folder without archives returns no rows.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    records_df = (
        files_df.where("length > 0")
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.explode(split_starts).alias("start"),
        )
        .repartition(shuffle_partitions(spark), "path", "start")
        .mapInArrow(
            partial(_read_ranges, split_bytes=split_bytes),
            from_arrow_schema(_RECORDS_SCHEMA),
        )
    )
    headers = F.col("headers")
    record_type = F.when(F.size(headers) == 0, DAMAGED).otherwise(headers["warc-type"])
    return records_df.select(
        "path",
        "offset",
        "length",
        record_type.alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to_record"),
        headers["page-id"].try_cast("bigint").alias("page_id"),
        F.nullif(headers["warc-target-uri"], F.lit(_PLACEHOLDER_URL)).alias("url"),
        F.when(~record_type.isin(REVISIT, DAMAGED), F.col("payload")).alias("payload"),
        "headers",
    )


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit record's ``columns`` from the response it references.

    The response's page ID is added as ``refers_to``. These columns are null if the response is not
    in ``records_df``. All other records pass through unchanged.
    """
    records_df = materialize(records_df.drop("refers_to"))
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    responses_df = records_df.where(~is_revisit).select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    resolved_df = lookup_join(
        records_df.where(is_revisit).drop(*columns),
        responses_df.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
    )
    return records_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, directory = FileSystem.from_uri(quote(folder, safe="/:@"))
    temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for batch in chain([first_batch], batches):
            n_records += len(batch)
            for sub_batch in split_batch_by_size(batch, "payload", 1 << 20):
                file.writelines(
                    _encode_page(date, **page) for page in sub_batch.to_pylist()
                )
    fs.move(
        temp_path, f"{directory}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    )
    yield pa.record_batch({"n": [n_records]})


def _encode_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _PLACEHOLDER_URL if url is None else url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    if not original:
        return encode_record(headers, _HTTP_HEADER % len(payload) + payload)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(date, digest, **original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers, _HTTP_HEADER % len(payload))


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    """Return a deterministic record ID so that revisits can reference responses from any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, digest, page_id, url))).urn}>"


def _read_ranges(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = FileSystem.from_uri(quote(unquote(split["path"]), safe="/:@"))
        with fs.open_input_file(path) as file:
            records = Archive(file).records(
                split["start"], split["start"] + split_bytes
            )
            for chunk in batched(records, 256):
                rows = [_record_to_row(split["path"], record) for record in chunk]
                yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)


def _record_to_row(path: str, record: Record) -> tuple:
    return (
        path,
        record.offset,
        record.end - record.offset,
        record.headers,
        record.payload(),
    )
