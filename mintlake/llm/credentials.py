"""Detect and redact secrets, using nearby credential parts to confirm weak matches."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.llm.corpus import null_to_empty, make_text_udf, with_struct_fields

IDENTIFIER = "identifier"
SECRET = "secret"
KEY = "key"
ENDPOINT = "endpoint"
# Maps each role to the roles it can form a usable credential with. Keys are detected by format
# alone, and names in source code look similar and often appear near URLs, so an endpoint is not
# enough to confirm a key.
COMPLEMENTARY_ROLES = {
    IDENTIFIER: {SECRET, KEY},
    SECRET: {IDENTIFIER, ENDPOINT},
    KEY: {IDENTIFIER},
    ENDPOINT: {SECRET},
}


class Detector(NamedTuple):
    """A regex whose first group captures a credential part of at least ``min_length`` characters.

    Strong matches are always reported; weak matches require a complementary part nearby.
    """

    kind: str
    role: str
    is_strong: bool
    min_length: int
    pattern: str


_ASSIGNMENT = r"""["']? *+[:=] *+["']?"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*(?<![.-])(?::[0-9]{1,5})?"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        8,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
    ),
    Detector("access", IDENTIFIER, True, 16, r"(AKIA[A-Z0-9]+)"),
    Detector("hex", SECRET, True, 32, r"([0-9a-f][0-9a-f]{31,})"),
    Detector(
        "account",
        IDENTIFIER,
        False,
        2,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|key|app)_?id){_ASSIGNMENT}"
        r"([\w.@+-]*\w)",
    ),
    Detector("url_user", IDENTIFIER, False, 1, r"://([^\s/:@]++):[^\s/@]++@"),
    Detector(
        "password",
        SECRET,
        False,
        4,
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret(?:_access)?(?:_key)?){_ASSIGNMENT}"
        r"""([^\s"',;]+)""",
    ),
    Detector("url_password", SECRET, False, 1, r"://[^\s/:@]*+:([^\s/@]++)@"),
    Detector(
        "random",
        KEY,
        False,
        20,
        r"(?<![\w+/.-])(?=[\w+/-]{20})(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])(?=[\w+/-]*?[0-9])"
        r"([\w+/-]++={0,2})",
    ),
    Detector("url_host", ENDPOINT, False, 1, rf"://(?:[^\s/@]++@)?({_HOST})"),
    Detector(
        "host",
        ENDPOINT,
        False,
        2,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?!\w++://)({_HOST})",
    ),
)

# Parts are only linked within a scope, which ends at a blank line or a [section] header.
_SCOPE_BOUNDARY = re.compile(r"\n[ \t\r]*+(?=\n|\[[^\]\n]*+\][ \t\r]*+\n)")

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "role": pa.string(),
        "is_strong": pa.bool_(),
        "match_start": pa.int64(),
        "is_linked": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_TYPE), "redacted_text": pa.string()}
)


class _CredentialPart(NamedTuple):
    start: int
    end: int
    kind: str
    role: str
    is_strong: bool
    match_start: int
    is_linked: bool = False


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 300,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Detect and redact the credentials in each ``text``.

    Each detector yields its leftmost non-overlapping matches. Within each scope, parts are
    interval-joined to those with complementary roles at most ``reach`` characters away. Strong
    parts are always reported; weak ones only if they are linked and no strong part has the same
    span.

    Adds these columns, replacing existing columns with the same names:

    - ``spans``: ``start`` and exclusive ``end`` in code points, ``kind``, ``role``, ``is_strong``
      and ``is_linked``, sorted by start and then by detector order. ``match_start`` is the offset
      of the full match, including any prefix such as ``token=``;
    - ``redacted_text``: the text with each contiguous run of reported secrets and identifiers
      replaced by ``mask``. Endpoints are not redacted.

    Null text has no spans and stays null. Scopes never cross documents, so the join runs in the
    task that reads the text, without a shuffle, and duplicate rows get the same result. Empty input
    returns no rows.
    """
    scan_udf = make_text_udf(
        partial(_scan_text, detectors=detectors, reach=reach, mask=mask),
        _SCAN_RESULT_TYPE,
    )
    scanned_df = with_struct_fields(docs, scan_udf(null_to_empty("text")))
    return scanned_df.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def _scan_text(
    text: str, detectors: Sequence[Detector], reach: int, mask: str
) -> tuple[list[_CredentialPart], str | None]:
    """Return the reported parts and the redacted text.

    The text is ``None`` if nothing is reported, to avoid sending unchanged text back to the JVM.
    """
    parts = sorted(_find_parts(text, detectors), key=lambda part: part.start)
    if not parts:
        return [], None
    boundaries = [match.start() for match in _SCOPE_BOUNDARY.finditer(text)]
    strong_spans = {(part.start, part.end) for part in parts if part.is_strong}
    reported = [
        part
        for _, scope_parts in groupby(
            parts, lambda part: bisect_right(boundaries, part.start)
        )
        for part in _link_parts(list(scope_parts), reach)
        if part.is_strong
        or (part.is_linked and (part.start, part.end) not in strong_spans)
    ]
    return reported, _redact(text, reported, mask) if reported else None


def _find_parts(text: str, detectors: Sequence[Detector]) -> Iterator[_CredentialPart]:
    for detector in detectors:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            if len(match[1]) >= detector.min_length:
                yield _CredentialPart(
                    *match.span(1),
                    detector.kind,
                    detector.role,
                    detector.is_strong,
                    match.start(),
                )


def _link_parts(parts: list[_CredentialPart], reach: int) -> Iterator[_CredentialPart]:
    """Set ``is_linked`` on parts that have a complementary part within ``reach`` characters.

    This semi-join never materializes pairs: among the complements that start at or before
    ``part.end + reach``, only the maximum end offset needs to be checked.
    """
    intervals_by_role = {}
    for role, complementary_roles in COMPLEMENTARY_ROLES.items():
        complements = [part for part in parts if part.role in complementary_roles]
        max_ends = list(accumulate((other.end for other in complements), max))
        intervals_by_role[role] = [other.start for other in complements], max_ends
    for part in parts:
        starts, max_ends = intervals_by_role[part.role]
        n_candidates = bisect_right(starts, part.end + reach)
        yield part._replace(
            is_linked=n_candidates > 0
            and max_ends[n_candidates - 1] >= part.start - reach
        )


def _redact(text: str, parts: list[_CredentialPart], mask: str) -> str:
    fragments, cursor = [], 0
    for part in parts:
        if part.role == ENDPOINT:
            continue
        if part.start > cursor or not fragments:
            fragments += [text[cursor : part.start], mask]
        cursor = max(cursor, part.end)
    return "".join(fragments) + text[cursor:]
