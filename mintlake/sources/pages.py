"""Determine which landed pages of a paginated request to accept.

A request consists of all pages for one run, feed and collection, ordered by offset. It ends with
the first short page, or just before the first page that failed or exceeds the maximum offset. Later
pages are rejected, because accepting them would leave a gap in the records.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintlake.operators.joins import lookup_join, union_all
from mintlake.scratch import materialize
from mintlake.sources.responses import ANY_ARRAY, decode

# Default page sizes, and the maximum pagination offset for the activity feed.
COLLECTIONS_PAGE_SIZE = 200
ACTIVITY_PAGE_SIZE = 500
MAX_ACTIVITY_OFFSET = 10_000

PAGED_FEEDS = ("collections", "activity")
REQUEST_KEY = ("nft_symbol", "run_id", "feed")

_PAGE_POSITION_SQL = "struct(coalesce(page_offset, 0) AS page_offset, seq)"
_DEFAULT_PAGE_LIMIT_SQL = (
    f"IF(feed = 'activity', {ACTIVITY_PAGE_SIZE}, {COLLECTIONS_PAGE_SIZE})"
)


@dataclass(frozen=True)
class Paging:
    """The maximum activity offset, and the pagination state carried between loads.

    ``earlier_stops`` holds the stop pages (pages that end a request) from previous loads, and the
    ``remember`` callback receives those from the current load. This ensures that late-arriving
    pages past the end of a request are still rejected.
    """

    max_offset: int = MAX_ACTIVITY_OFFSET
    earlier_stops: DataFrame | None = None
    remember: Callable[[DataFrame], None] | None = None


def summarize_pages(
    responses: DataFrame, max_offset: int = MAX_ACTIVITY_OFFSET
) -> DataFrame:
    """Return one row per page with its record count (``records``) and accepted flag (``taken``).

    ``stop_reason`` is why the request ended: ``cap``, ``failed``, ``short``, or null if still open.
    """
    pages = materialize(
        _with_page_stats(responses, ANY_ARRAY, max_offset).drop("document")
    )
    return lookup_join(
        pages, _first_stop_per_request(pages), REQUEST_KEY, nulls_match=True
    ).select(
        *REQUEST_KEY,
        "seq",
        "records",
        _is_page_accepted("place").alias("taken"),
        "stop.stop_reason",
    )


def next_pages(
    responses: DataFrame, max_offset: int = MAX_ACTIVITY_OFFSET
) -> DataFrame:
    """Return the next ``page_offset`` and ``page_limit`` to fetch for each open request."""
    return (
        _with_page_stats(responses, ANY_ARRAY, max_offset)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr("count(stop_reason) AS stops"),
            F.expr("max(struct(place, page_limit)) AS last"),
        )
        .filter("stops = 0")
        .selectExpr(
            *REQUEST_KEY,
            "bigint(last.place.page_offset) + last.page_limit AS page_offset",
            "last.page_limit",
        )
        .filter(f"feed != 'activity' OR page_offset <= {max_offset}")
    )


def decode_pages(
    responses: DataFrame, schema: str, paging: Paging = Paging()
) -> DataFrame:
    """Decode a feed's pages, flagging valid pages past the end of a request as ``page_not_taken``.

    Each body is parsed once, and the end of each request is derived from per-page statistics. Only
    the rare requests with pages past their end are joined back, so the records are not shuffled
    unless there are very many such requests.
    """
    known_pages = pages = materialize(
        _with_page_stats(responses, schema, paging.max_offset)
    )
    if paging.earlier_stops is not None:
        min_run_id = pages.select(F.min("run_id")).scalar()
        earlier_stops = paging.earlier_stops.filter(F.col("run_id") >= min_run_id)
        known_pages = union_all(
            [pages, earlier_stops.withColumn("place", F.expr(_PAGE_POSITION_SQL))]
        )
    if paging.remember:
        paging.remember(pages.filter("stop_reason IS NOT NULL"))
    overrun_requests = materialize(
        _first_stop_per_request(known_pages).filter(
            ~_is_page_accepted("last_sound_place")
        )
    )
    reject_reason = F.when(~_is_page_accepted("place"), "page_not_taken")
    return lookup_join(
        pages, overrun_requests, REQUEST_KEY, nulls_match=True
    ).withColumn("failure", F.coalesce("failure", reject_reason))


def _with_page_stats(responses: DataFrame, schema: str, max_offset: int) -> DataFrame:
    """Decode each page and add its position (``place``), record count and ``stop_reason``."""
    stop_reason = f"""CASE
        WHEN feed = 'activity' AND place.page_offset > {max_offset} THEN 'cap'
        WHEN failure IS NOT NULL THEN 'failed'
        WHEN records < page_limit THEN 'short'
    END"""
    page_stats = {
        "place": F.expr(_PAGE_POSITION_SQL),
        "records": F.array_size("document"),
        "page_limit": F.expr(f"coalesce(page_limit, {_DEFAULT_PAGE_LIMIT_SQL})"),
    }
    pages = decode(responses.filter(F.col("feed").isin(*PAGED_FEEDS)), schema)
    return pages.withColumns(page_stats).withColumn("stop_reason", F.expr(stop_reason))


def _first_stop_per_request(pages: DataFrame) -> DataFrame:
    """Find each request's first ``stop``, using an aggregation to scale to any number of pages."""
    return pages.groupBy(*REQUEST_KEY).agg(
        F.expr(
            "min(struct(place, stop_reason)) FILTER (WHERE stop_reason IS NOT NULL) AS stop"
        ),
        F.expr("max(place) FILTER (WHERE records IS NOT NULL) AS last_sound_place"),
    )


def _is_page_accepted(position_col: str) -> Column:
    return F.expr(
        f"stop IS NULL OR {position_col} < stop.place"
        f" OR ({position_col} = stop.place AND stop.stop_reason = 'short')"
    )
