"""Validate landed HTTP responses and parse their bodies."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.sources.documents import with_document

# Sort keys for the order in which responses and their records are applied.
RESPONSE_ORDER = ("run_id", "seq")
RECORD_ORDER = (*RESPONSE_ORDER, "position")

# Schemas that validate a body's syntax and top-level type without extracting any fields.
ANY_OBJECT = "struct<>"
ANY_ARRAY = "array<struct<>>"

_TOO_MANY_REQUESTS = 429


def decode(
    responses: DataFrame, schema: str, raw_fields: Collection[str] = ()
) -> DataFrame:
    """Replace ``body`` with the parsed ``document`` and a ``failure`` reason (null when valid).

    The reason is one of ``no_answer``, ``rate_limited``, ``http_error`` or ``bad_body``. The body
    of a non-2xx response is never parsed, even if it is valid JSON.
    """
    status = F.col("status")
    succeeded = status.between(200, 299)
    failure = (
        F.when(status.isNull(), "no_answer")
        .when(status == _TOO_MANY_REQUESTS, "rate_limited")
        .when(~succeeded, "http_error")
        .when(F.col("document").isNull(), "bad_body")
    )
    decoded = with_document(
        responses, F.when(succeeded, F.col("body")), schema, raw_fields
    )
    return decoded.withColumn("failure", failure).drop("body")


def explode_records(decoded: DataFrame) -> DataFrame:
    """Explode ``document`` into one row per array element, as ``record`` and ``position``.

    A failed response is kept as a single row with a null position. Only these have ``failure`` set.
    """
    return (
        decoded.selectExpr(
            "run_id",
            "seq",
            "feed",
            "nft_symbol AS requested_symbol",
            "fetched_at",
            "failure",
            "posexplode_outer(IF(failure IS NULL, document, NULL)) AS (position, record)",
        )
    ).filter("position IS NOT NULL OR failure IS NOT NULL")
