"""Tests comparing the generic operators with brute-force results on skewed data."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from mintlake.operators.components import connected_components
from mintlake.operators.joins import (
    BLOOM_BYTES,
    anti_join,
    flag_matching_keys,
    salted_inner_join,
    salted_left_join,
    lookup_join,
    bloom_prefilter,
    plan_salt_grids,
    split_by_bloom_filter,
)
from mintlake.operators.matching import greedy_match
from mintlake.operators.numbering import assign_ids, number_rows
from mintlake.operators.ranges import flag_covered, merge_ranges
from mintlake.operators.ranks import exact_median
from mintlake.operators.running import (
    find_hot_keys,
    max_before,
    sum_before,
    sum_per_key,
    with_running_aggregates,
)
from tests.support import largest_task_share, physical_plan, as_sorted_tuples, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed():
    """Return (key, turn, value) rows where two hot keys, one null, each hold about a third."""
    rng = Random(1)
    return [
        (
            rng.choice(["hot", None, f"key{rng.randrange(40)}"]),
            seq,
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for seq in rng.sample(range(3_000), 3_000)
    ]


@pytest.mark.parametrize("hot_keys", [None, []], ids=["sliced", "plain"])
def test_running_aggregates(spark, skewed, hot_keys):
    df = spark.createDataFrame(skewed, "key string, turn long, value long")
    value = F.col("value")
    aggregates = {
        "sum": sum_before(value),
        "max": max_before(value),
        "all": sum_per_key(value),
    }

    result_df = with_running_aggregates(df, ["key"], ["turn"], aggregates, hot_keys)

    values_by_key = defaultdict(list)
    running_rows = []
    for key, seq, value in sorted(skewed, key=lambda row: row[1]):
        preceding = values_by_key[key]
        running_rows.append(
            (
                key,
                seq,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
            )
        )
        preceding += [] if value is None else [value]
    expected = [
        (*row, sum(values_by_key[key]) if values_by_key[key] else None)
        for key, *row in running_rows
    ]
    assert values(result_df, "turn", "sum", "max", "all") == expected
    assert (largest_task_share(result_df) < 0.2) == (hot_keys is None)


@pytest.mark.parametrize("kind", ["decimal(28,9)", "decimal(12,9)", "decimal(38,9)"])
def test_splitting_hot_keys_preserves_decimal_sum_type_and_precision(
    spark, skewed, kind
):
    amounts = [(key, seq, Decimal(value or 0).scaleb(-9)) for key, seq, value in skewed]
    df = spark.createDataFrame(amounts, f"key string, turn long, value {kind}")
    aggregates = {"sum": sum_before(F.col("value")), "all": sum_per_key(F.col("value"))}

    split_df, unsplit_df = (
        with_running_aggregates(df, ["key"], ["turn"], aggregates, hot_keys)
        for hot_keys in (None, [])
    )

    assert split_df.dtypes == unsplit_df.dtypes
    assert as_sorted_tuples(split_df) == as_sorted_tuples(unsplit_df)


def test_find_hot_keys_returns_only_keys_above_per_task_share(spark, skewed):
    df = spark.createDataFrame(skewed, "key string, turn long, value long")

    assert len(find_hot_keys(df, ["key"])) == 2
    assert find_hot_keys(df, ["turn"]) == find_hot_keys(df.limit(0), ["key"]) == []


def test_exact_median_per_key(spark, skewed):
    df = spark.createDataFrame(skewed, "key string, turn long, value long")
    groups = defaultdict(list)
    for key, _, value in skewed:
        groups[key] += [] if value is None else [value]

    medians = dict(
        values(exact_median(df, ["key"], "value", "median"), "key", "median")
    )

    assert medians == {key: median(group) for key, group in groups.items() if group}


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    df = spark.createDataFrame(skewed, "key string, turn long, value long")

    numbered_df = number_rows(df, [F.desc("turn")], "number")

    assert len(numbered_df.inputFiles()) > 1
    assert values(numbered_df, "number", "turn") == [
        (n, 3_000 - n) for n in range(1, 3_001)
    ]
    assert number_rows(df.filter("turn < 0"), ["turn"], "number").count() == 0


def test_assign_ids_starts_after_max_existing_id(spark):
    new_df = spark.createDataFrame([("b",), ("a",)], "name string")

    result_df = assign_ids(
        new_df, "id", ["name"], [spark.range(5), spark.range(0), spark.range(41)]
    )

    assert values(result_df, "name", "id") == [("a", 41), ("b", 42)]


@pytest.mark.parametrize(
    "join",
    [
        lambda df: lookup_join(df, df.groupBy("key").count(), "key"),
        lambda df: flag_matching_keys(df, df.filter("id % 2 = 0"), "key", "found"),
        lambda df: anti_join(df, df.filter("id % 2 = 0"), "key"),
    ],
)
def test_lookup_joins_allow_aqe_skew_handling(spark, tmp_path, join):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "uuid()"
    )
    skewed_df.write.parquet(str(tmp_path / "rows"))

    joined_df = join(spark.read.parquet(str(tmp_path / "rows")))
    joined_df.toArrow()

    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1 << 21, 200), (64, 400), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_kept):
    candidate_ids = values(
        bloom_prefilter(spark.range(20_000), spark.range(200), "id", words), "id"
    )

    assert candidate_ids[:200] == list(range(200)) and len(candidate_ids) <= most_kept


@pytest.mark.parametrize(("n_bytes", "share"), [(128 << 20, 0.001), (400_000, 0.025)])
def test_bloom_filter_scales_with_key_count_up_to_size_limit(spark, n_bytes, share):
    spark.conf.set(BLOOM_BYTES, str(n_bytes))

    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(600_000), spark.range(300_000), "id"
    )

    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 3e5)", "count_if(id >= 3e5)"
    ).first()
    assert true_positives == 300_000 and share / 20 < false_positives / 300_000 < share
    assert unmatched_df.count() == 300_000 - false_positives


def test_saturated_bloom_filter_is_not_broadcast(spark):
    spark.conf.set(BLOOM_BYTES, "80")

    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(1_000), spark.range(500), "id"
    )

    assert (candidates_df.count(), unmatched_df.count()) == (1_000, 0)
    assert "Broadcast" not in physical_plan(candidates_df)


def test_empty_bloom_filter_matches_no_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(10), spark.range(0), "id"
    )

    assert (candidates_df.count(), unmatched_df.count()) == (0, 10)


def test_salted_inner_join_distributes_hot_key_across_tasks(spark):
    left = [("hot", n) for n in range(60)] + [
        ("x", 0),
        ("x", 0),
        (None, 1),
        ("alone", 2),
    ]
    right = [("hot", n) for n in range(50)] + [("x", 7), (None, 1)]

    joined_df = salted_inner_join(
        spark.createDataFrame(left, "key string, a long"),
        spark.createDataFrame(right, "key string, b long"),
        "key",
        rows_per_block=1,
    )

    expected = [
        (key, a, b)
        for (key, a), (right_key, b) in product(left, right)
        if key and key == right_key
    ]
    assert values(joined_df, "key", "a", "b") == sorted(expected)
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("rows_per_block", [1, 7])
def test_salted_left_join_distributes_hot_key_and_keeps_unmatched_rows(
    spark, rows_per_block
):
    row_counts = {
        "hot": (60, 50),
        "tall": (30, 1),
        "wide": (1, 30),
        "alone": (20, 0),
        None: (9, 9),
    }
    left, right = (
        [(k, n) for k in row_counts for n in range(row_counts[k][side])]
        for side in (0, 1)
    )
    left, right = left + left[:3], [*right, *right[:3], ("unasked", 0)]

    input_dfs = [
        spark.createDataFrame(rows, f"key string, {value_col} long")
        for rows, value_col in ((left, "a"), (right, "b"))
    ]

    joined_df = salted_left_join(
        *input_dfs, "key", plan_salt_grids(*input_dfs, "key", rows_per_block)
    )

    matches = {
        key: [b for right_key, b in right if key and right_key == key] or [None]
        for key in row_counts
    }
    expected = Counter((key, a, b) for key, a in left for b in matches[key])
    assert Counter(values(joined_df, "key", "a", "b")) == expected
    assert largest_task_share(joined_df) < 0.3


def test_merged_ranges_cover_exactly_the_input_values(spark):
    probe_values = [
        n + offset
        for n in (-(2**63), -300, 2**20 - 300, 2**63 - 600)
        for offset in range(600)
    ]
    covered = set(Random(3).sample(probe_values, 2_300))
    unit_ranges_df = spark.createDataFrame(
        [("k", n, n) for n in [*covered] * 2], "key string, first long, last long"
    )
    partial_dfs = (
        merge_ranges(unit_ranges_df.filter(f"first % 5 {condition}"), ["key"])
        for condition in ("< 3", "> 1")
    )

    ranges_df = merge_ranges(next(partial_dfs).union(next(partial_dfs)), ["key"])

    probe_df = spark.createDataFrame(
        product(["k", "other"], probe_values), "key string, n long"
    )
    flagged = values(
        flag_covered(probe_df, ranges_df, "key", "n", "is_in"), "key", "n", "is_in"
    )
    assert flagged == [
        (key, n, key == "k" and n in covered)
        for key, n in product(["k", "other"], probe_values)
    ]
    assert ranges_df.count() == sum(
        n - 1 not in covered or n % 2**20 == 0 for n in covered
    )


def test_greedy_match_accepts_candidates_in_order(spark):
    rng = Random(2)
    conflicting_pairs = [
        (rng.randrange(25), rng.choice([None, *range(20)])) for _ in range(150)
    ]
    # Each candidate in this chain can only be resolved after the previous one.
    chain = [(100 + (seq + 1) // 2, 100 + seq // 2) for seq in range(9)]
    candidates = [(seq, *keys) for seq, keys in enumerate(conflicting_pairs + chain)]
    matched_left = set()
    matched_right = set()
    expected = []
    for seq, left, right in candidates:
        if left not in matched_left and (right is None or right not in matched_right):
            matched_left.add(left)
            matched_right.add(right)
            expected.append(seq)

    df = spark.createDataFrame(candidates, "turn long, a long, b long")

    assert values(greedy_match(df, "a", "b", ["turn"]), "turn") == expected


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = [(n, n + 1) for n in range(999)]
    star = [(5_000, n) for n in range(2_000, 2_300)]
    degenerate = [(7_001, 7_000), (7_000, 7_001), (8_000, 8_000), (9_000, None)]

    components_df = connected_components(
        spark.createDataFrame(chain + star + degenerate, "a long, b long")
    )

    assert values(components_df, "node", "component", "size") == [
        *((n, 0, 1_000) for n in range(1_000)),
        *((n, 2_000, 301) for n in [*range(2_000, 2_300), 5_000]),
        *((n, 7_000, 2) for n in (7_000, 7_001)),
    ]


def test_connected_components_converges_in_two_iterations_on_star_graphs(
    spark, tmp_path
):
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    edges_df = spark.range(6_000).selectExpr("id AS a", "id % 3 AS b")

    components_df = (
        connected_components(edges_df).select("component", "size").distinct()
    )

    assert values(components_df, "component", "size") == [
        (0, 2_000),
        (1, 2_000),
        (2, 2_000),
    ]
    # Checkpoints: input edges, labels and remaining edges per iteration, and final labels.
    assert len(list(tmp_path.glob("step-*"))) == 6
