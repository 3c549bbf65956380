"""Set similarity join using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintlake.operators.joins import salted_inner_join, lookup_join
from mintlake.operators.running import (
    find_hot_keys,
    sum_before,
    sum_per_key,
    with_running_aggregates,
)
from mintlake.scratch import materialize

_MEMBERS_PER_BLOCK = 1_000


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return the set pairs ``a`` < ``b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``members`` has the columns ``set`` and ``member`` and may contain duplicate rows.

    Each set's members are sorted by ascending frequency. Two sets can only reach the threshold if
    their prefixes share a member, so only prefixes are joined. This has no false negatives, and
    members found in nearly every set sort last and generate no candidates. Each candidate pair is
    then verified exactly, by looking up the smaller set's members in the larger set.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    members = materialize(
        members.selectExpr("set", "xxhash64(member) AS member").distinct()
    )
    ranked = _rank_members_by_rarity(members, min_size)
    candidates = materialize(_candidates(ranked, threshold))
    return (
        salted_inner_join(
            candidates, ranked.selectExpr("set AS a", "member"), "a", _MEMBERS_PER_BLOCK
        )
        .join(ranked.selectExpr("set AS b", "member"), ["b", "member"], "left_semi")
        .groupBy(candidates.columns)
        .agg(F.expr("count(*) / (size_a + size_b - count(*)) AS similarity"))
        .filter(F.col("similarity") >= threshold)
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "similarity")
    )


def _rank_members_by_rarity(members: DataFrame, min_size: int) -> DataFrame:
    """Return shared members with their set's ``size`` and inclusive suffix length (``left``)."""
    frequencies = members.groupBy("member").agg(F.count("*").alias("sets"))
    ranked = with_running_aggregates(
        lookup_join(members, frequencies, "member"),
        ["set"],
        ["sets", "member"],
        {"before": sum_before(F.lit(1)), "size": sum_per_key(F.lit(1))},
        find_hot_keys(members, ["set"]),
    )
    shared = ranked.filter(f"sets > 1 AND size >= {min_size}")
    return materialize(
        shared.selectExpr("member", "set", "size", "size - coalesce(before, 0) AS left")
    )


def _candidates(ranked: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that pass the prefix and positional filters, smaller set first."""
    # Two sets reach the threshold if their overlap is at least this fraction of their summed sizes.
    min_overlap_ratio = threshold / (1 + threshold) - 1e-12
    index_prefixes = ranked.filter(
        F.col("left") >= 2 * min_overlap_ratio * F.col("size")
    )
    probe_prefixes = ranked.filter(
        F.col("left") >= (1 + threshold) * min_overlap_ratio * F.col("size")
    )
    return (
        salted_inner_join(
            index_prefixes.toDF("member", "a", "size_a", "left_a"),
            probe_prefixes.toDF("member", "b", "size_b", "left_b"),
            "member",
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            F.least("left_a", "left_b")
            >= min_overlap_ratio * (F.col("size_a") + F.col("size_b"))
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
