"""Audit formatted conversations by parsing them back and computing counts and checksums."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mintlake.llm.chat_layouts import extract_turns
from mintlake.llm.chats import (
    TURNS_PER_SECTION,
    ChatTemplate,
    format_chats,
    section_index,
    unescape,
)
from mintlake.llm.corpus import iter_rows
from mintlake.scratch import materialize

_ROWS_PER_BATCH = 4096
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def audit_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Convert and format records, then summarize each conversation using only its formatted text.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask.

    Hashing is order-dependent, so the few multi-section conversations are repartitioned and sorted
    after formatting, then hashed incrementally. All others are hashed without an extra shuffle.
    """
    multi_section_ids = materialize(
        records.select(
            F.col("conv_id").alias("long_id"), section_index(turns_per_section)
        )
        .groupBy("long_id")
        .agg((F.min("section") < F.max("section")).alias("is_long"))
        .where("is_long")
    )

    def format_subset(join_type: str) -> DataFrame:
        subset = records.select("conv_id", "turn", "record")
        subset = subset.join(
            multi_section_ids, F.expr("conv_id <=> long_id"), join_type
        )
        return format_chats(extract_turns(subset), template, turns_per_section)

    def summarize(parts: DataFrame) -> DataFrame:
        return parts.mapInArrow(
            partial(_audit_batches, template=template), from_arrow_schema(_AUDIT_SCHEMA)
        )

    repartitioned = format_subset("left_semi").repartition("conv_id")
    sorted_parts = repartitioned.sortWithinPartitions("conv_id", "section", "part")
    return summarize(format_subset("left_anti")).union(summarize(sorted_parts))


def _audit_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
    rows = (
        (conv_id, *_summarize_conversation(parts, template))
        for conv_id, parts in conversations
    )
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch)), _AUDIT_SCHEMA)


def _summarize_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.read(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
