"""Normalize prompts, instructions and message lists of any layout into canonical turns.

A record's schema fingerprint is a hash of its field paths, such as ``messages[].content``. Records
with the same fingerprint have the same fields, so each task detects the layout once and caches it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from mintlake.llm.corpus import (
    null_to_empty,
    columns_except,
    make_text_udf,
    with_struct_fields,
)

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

_PATH_SEGMENT = re.compile(r"\[\]|[^.\[]+")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_FINGERPRINT_CACHE_SIZE = 10_000
_CONVERTED_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": TURNS}
)


@dataclass(frozen=True)
class TurnSource:
    """An extraction rule that produces one turn for each value at ``path``.

    In a path, a dot selects an object field and ``[]`` selects every element of a list. The turn's
    text is the strings at the relative ``texts`` paths, joined by blank lines; an empty path
    selects the value itself. The role is read from the ``role`` path, falling back to cycling
    through ``speakers``.
    """

    path: str
    speakers: Sequence[str] = ("",)
    texts: Sequence[str] = ("",)
    role: str | None = None

    @property
    def paths(self) -> set[str]:
        """The full paths of all fields this source reads."""
        relative_paths = [*self.texts, *([self.role] if self.role else [])]
        return {f"{self.path}.{path}".strip(".") for path in relative_paths}


@dataclass(frozen=True)
class Layout:
    """A record format: its ordered turn sources and a mapping of its ``roles`` to canonical ones."""

    name: str
    sources: Sequence[TurnSource]
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> set[str]:
        return {path for source in self.sources for path in source.paths}

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn, skipping values that have neither field."""
        for source in self.sources:
            for value, speaker in zip(
                _values_at(record, source.path), cycle(source.speakers)
            ):
                texts = [
                    text for path in source.texts for text in _texts_at(value, path)
                ]
                raw_roles = _texts_at(value, source.role) if source.role else []
                if texts or raw_roles:
                    role = (
                        self.roles.get(raw_roles[0], raw_roles[0])
                        if raw_roles
                        else speaker
                    )
                    yield role, "\n\n".join(filter(None, texts))


_SYSTEM_PROMPT = TurnSource("", [SYSTEM], ["system", "system_prompt"])
_CONTENT_PATHS = ("content", "content[].text")

# Common layouts in public fine-tuning datasets.
LAYOUTS = (
    Layout("turn", [TurnSource("", texts=["text", *_CONTENT_PATHS], role="role")]),
    Layout(
        "messages",
        [_SYSTEM_PROMPT, TurnSource("messages[]", texts=_CONTENT_PATHS, role="role")],
    ),
    Layout(
        "conversations",
        [_SYSTEM_PROMPT, TurnSource("conversations[]", texts=["value"], role="from")],
        {"human": USER, "gpt": ASSISTANT, "bot": ASSISTANT},
    ),
    Layout(
        "contents",
        [_SYSTEM_PROMPT, TurnSource("contents[]", texts=["parts[].text"], role="role")],
        {"model": ASSISTANT},
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_PROMPT,
            TurnSource("history[][]", [USER, ASSISTANT]),
            TurnSource("", [USER], ["instruction", "input", "context"]),
            TurnSource("", [ASSISTANT], ["output", "response"]),
        ],
    ),
    Layout(
        "prompt",
        [
            _SYSTEM_PROMPT,
            TurnSource("", [USER], ["context", "prompt", "question"]),
            TurnSource("", [ASSISTANT], ["completion", "response", "answer"]),
        ],
    ),
    Layout("dialog", [_SYSTEM_PROMPT, TurnSource("dialog[]", [USER, ASSISTANT])]),
)


def to_json_records(
    df: DataFrame, keys: Sequence[str] = ("conv_id", "turn")
) -> DataFrame:
    """Keep the ``keys`` columns and serialize all others into the JSON column ``record``.

    Tables with different schemas can then be unioned and converted together.
    """
    return df.select(
        *keys, F.to_json(F.struct(*columns_except(df, keys))).alias("record")
    )


def extract_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse each JSON ``record`` and add ``fingerprint``, ``layout`` and ``turns`` columns.

    Existing columns with those names are replaced. The fingerprint hashes the paths of all non-null
    values, so it is independent of key order and list length. The layout matching the most paths is
    selected, with ties going to the first. Numbers are read as their literal text.

    Null or invalid JSON records get a null fingerprint. Their rows are kept with null layout and
    turns, as are records that match no layout; :func:`count_layouts` reports both. There is no
    shuffle or truncation, duplicate rows get the same result, and empty input returns no rows.
    """
    layout_cache: dict[str, Layout | None] = {}

    def convert_record(text: str) -> tuple[str | None, str | None, list | None]:
        try:
            record = json.loads(
                text, parse_int=str, parse_float=str, parse_constant=str
            )
        except (ValueError, RecursionError):
            return None, None, None
        paths = field_paths(record)
        fingerprint = xxh3_64_hexdigest(json.dumps(sorted(paths)))
        if fingerprint not in layout_cache:
            if len(layout_cache) == _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            candidates = [layout for layout in layouts if layout.paths & paths]
            layout_cache[fingerprint] = max(
                candidates, key=lambda c: len(c.paths & paths), default=None
            )
        layout = layout_cache[fingerprint]
        return fingerprint, layout and layout.name, layout and list(layout.read(record))

    text = F.make_valid_utf8(null_to_empty("record"))
    return with_struct_fields(
        records, make_text_udf(convert_record, _CONVERTED_TYPE)(text)
    )


def count_layouts(converted_df: DataFrame) -> DataFrame:
    """Count records per fingerprint and layout, with an ``example`` to help define new layouts."""
    return converted_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("n_records"), F.min("record").alias("example")
    )


def field_paths(record: object) -> set[str]:
    """Return the paths of all strings, numbers and booleans in parsed JSON."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += (
                (f"{path}.{key}" if path else key, child)
                for key, child in value.items()
            )
        elif isinstance(value, list):
            stack += ((f"{path}[]", child) for child in value)
        elif value is not None:
            paths.add(path)
    return paths


def _values_at(record: object, path: str) -> list:
    values = [record]
    for segment in _PATH_SEGMENT.findall(path):
        if segment == "[]":
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
        else:
            values = [value.get(segment) for value in values if isinstance(value, dict)]
    return values


def _texts_at(record: object, path: str) -> list[str]:
    """Return the strings at ``path``, replacing lone surrogates with U+FFFD.

    JSON allows lone surrogates, but UTF-8 cannot encode them.
    """
    texts = (value for value in _values_at(record, path) if isinstance(value, str))
    return [
        text if text.isascii() else _LONE_SURROGATE.sub("�", text) for text in texts
    ]
