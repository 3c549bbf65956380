"""Format conversations as training text with a loss mask, using a losslessly parseable template."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mintlake.llm.chat_layouts import ASSISTANT, TURNS
from mintlake.llm.corpus import (
    null_to_empty,
    make_text_udf,
    iter_rows,
    with_struct_fields,
)

TURNS_PER_SECTION = 4096

_ESCAPE_SEQUENCE = re.compile(r"\\(?:\\|u([0-9a-f]{4}))")
_CHARS_PER_BATCH = 4 << 20
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    In roles and texts, backslashes are doubled and the first character of a marker is escaped as
    ``\\u`` plus four hex digits. This prevents a parser or tokenizer from mistaking content for
    another turn. The loss mask selects the text of the ``trained`` roles.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>\n"
    trained: Collection[str] = (ASSISTANT,)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^\w\\\U00010000-\U0010ffff][^\\]*", m)
            for m in self._markers
        ):
            raise ValueError("a marker must begin with a sign and hold no backslash")
        for marker in (self.separator, self.closing):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    "the separator and the closing must not end as they begin"
                )

    def write(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as its header, escaped text and closing marker."""
        header = (
            f"{self.opening}{self._in_role.sub(_escape_match, role)}{self.separator}"
        )
        return header, self._in_text.sub(_escape_match, text), self.closing

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield each turn's original ``(role, text)``. Raise ``ValueError`` on malformed input."""
        position = 0
        while position < len(formatted):
            if not formatted.startswith(self.opening, position):
                raise ValueError(f"no turn opens at character {position}")
            role_start = position + len(self.opening)
            role_end = formatted.index(self.separator, role_start)
            start = role_end + len(self.separator)
            end = formatted.index(self.closing, start)
            yield unescape(formatted[role_start:role_end]), unescape(
                formatted[start:end]
            )
            position = end + len(self.closing)

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening.strip(), self.closing.strip(), self.separator

    @cached_property
    def _in_text(self) -> re.Pattern:
        return _compile_escape_pattern(self._markers[:2])

    @cached_property
    def _in_role(self) -> re.Pattern:
        return _compile_escape_pattern(self._markers)


def format_chats(
    converted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_section: int = TURNS_PER_SECTION,
    part_chars: int = 1 << 22,
) -> DataFrame:
    """Render the ``turns`` of each ``conv_id`` as one ``text``, ordered by ``turn``.

    ``loss_spans`` holds the ``start`` and exclusive ``end``, in code points, of each text that
    contributes to the loss.

    Conversations are never truncated, but very long ones span several rows. The input is
    partitioned by conversation and ``section`` (a range of turn numbers), and a new ``part`` starts
    after the turn that reaches ``part_chars``. Concatenating the rows in section and part order
    gives the full text.

    Rows with a null ``turn`` sort last, and ties are broken by role and text. Duplicate rows
    produce duplicate turns. All null ids are grouped into one conversation. Rows without turns are
    skipped, other columns are dropped, and empty input returns no rows.
    """
    return (
        converted_df.where(F.size("turns") > 0)
        .select(
            F.col("conv_id").cast("bigint"),
            section_index(turns_per_section),
            "turn",
            "turns",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", F.asc_nulls_last("turn"), "turns")
        .drop("turn")
        .mapInArrow(
            partial(_format_batches, template=template, part_chars=part_chars),
            from_arrow_schema(_PARTS_SCHEMA),
        )
    )


def section_index(turns_per_section: int = TURNS_PER_SECTION) -> Column:
    """Bucket ``turn`` into a ``section``, assigning nulls to the last possible section."""
    return F.expr(
        f"coalesce(bigint(turn), {2**63 - 1}) DIV {turns_per_section} AS section"
    )


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted ``text`` into a ``turns`` column, which is empty for null text."""
    parse_udf = make_text_udf(
        lambda text: (list(template.read(text)),), pa.struct({"turns": TURNS})
    )
    return with_struct_fields(formatted_df, parse_udf(null_to_empty("text")))


def unescape(escaped: str) -> str:
    """Reverse the template's escaping of a role or text, such as the content of a loss span."""
    return _ESCAPE_SEQUENCE.sub(
        lambda match: chr(int(match[1], 16)) if match[1] else "\\", escaped
    )


def _compile_escape_pattern(markers: Iterable[str]) -> re.Pattern:
    """Compile a regex for backslashes and marker starts, using lookahead to catch overlaps."""
    marker_patterns = (
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )
    return re.compile("|".join([r"\\", *marker_patterns]))


def _escape_match(found: re.Match) -> str:
    return "\\\\" if found[0] == "\\" else f"\\u{ord(found[0]):04x}"


def _format_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, part_chars: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_chars = [], 0
    for key, rows in groupby(
        iter_rows(batches), lambda row: (row["conv_id"], row["section"])
    ):
        turns = (turn for row in rows for turn in row["turns"] if turn)
        for part, (text, spans) in enumerate(
            _render_parts(turns, template, part_chars)
        ):
            buffer.append((*key, part, text, spans))
            n_chars += len(text)
            if n_chars >= _CHARS_PER_BATCH:
                yield pa.record_batch(list(zip(*buffer)), _PARTS_SCHEMA)
                buffer, n_chars = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), _PARTS_SCHEMA)


def _render_parts(
    turns: Iterable[dict], template: ChatTemplate, part_chars: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    fragments, spans, length = [], [], 0
    for turn in turns:
        header, text, closing = template.write(turn["role"] or "", turn["text"] or "")
        start = length + len(header)
        if turn["role"] in template.trained:
            spans.append((start, start + len(text)))
        fragments += [header, text, closing]
        length = start + len(text) + len(closing)
        if length >= part_chars:
            yield "".join(fragments), spans
            fragments, spans, length = [], [], 0
    if fragments:
        yield "".join(fragments), spans
