"""Tests that the models beat simple baselines on held-out data without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from mintlake.definitions import build_query
from mintlake.models.floor_price import floor_price_model
from mintlake.models.forecast import sales_forecast
from mintlake.models.issues import issue_model
from mintlake.models.recommendations import (
    InvertedFileIndex,
    fit_recommender,
    recommend_collections,
)
from mintlake.models.segments import collection_segments
from mintlake.settings import TRAINING_CUTOFF
from tests.support import (
    as_dicts,
    assert_same_rows,
    read_export,
    run_sql,
    make_sale,
    sample_dir,
    values,
)

CUTOFF = TRAINING_CUTOFF.timestamp()
FEATURE_COLUMNS = ["floor_price", "total_volume", "discord_members", "twitter_follows"]


def test_floor_price_model_beats_mean_baseline(spark):
    predictions = floor_price_model(spark, sample_dir("sf0.1")).toPandas()
    test = predictions[predictions.is_test]
    train = predictions[~predictions.is_test]

    def rmse(predicted):
        return np.sqrt(np.mean((test.log_floor - predicted) ** 2))

    assert np.isfinite(predictions.predicted_log_floor).all()
    assert rmse(test.predicted_log_floor) < 0.85 * rmse(train.log_floor.mean())


def test_issue_model_exceeds_auc_threshold(spark):
    predictions = issue_model(spark, sample_dir("sf0.1")).toPandas()
    test = predictions[predictions.split == "test"]
    labels = test.has_issue.to_numpy(bool)
    scores = test.issue_score.to_numpy()

    assert predictions.issue_score.between(0, 1).all()
    assert np.mean(scores[labels][:, None] > scores[~labels]) > 0.78


def test_held_out_labels_do_not_leak_into_predictions(spark, export):
    tables = read_export(sample_dir("sf0.01"))
    held_out = [row for row in tables["nfts"] if row["nft_id"] % 5 == 0]
    symbols = {row["nft_symbol"] for row in held_out}
    modified_market = [
        (
            {**row, "floor_price": 7}
            if row["nft_symbol"] in symbols and row["floor_price"]
            else row
        )
        for row in tables["nft_market"]
    ]
    relabelled_nfts = [
        {**row, "has_issue": {True: False, False: True}.get(row["has_issue"])}
        for row in held_out
    ] + [row for row in tables["nfts"] if row not in held_out]

    for model, overrides, prediction_col in (
        (floor_price_model, {"nft_market": modified_market}, "predicted_log_floor"),
        (issue_model, {"nfts": relabelled_nfts}, "issue_score"),
    ):
        before_df = model(spark, sample_dir("sf0.01")).select("nft_id", prediction_col)
        after_df = model(spark, export(**tables | overrides)).select(
            "nft_id", prediction_col
        )
        assert_same_rows(after_df, before_df)


def test_segments_are_compact_and_stable(spark):
    data_dir = sample_dir("sf0.1")
    profile = (
        run_sql(build_query("collection_profile"), data_dir)
        .to_pandas()
        .sort_values("nft_id")
    )
    profile = profile[(profile[FEATURE_COLUMNS] > 0).all(axis=1)]
    log_features = np.log(profile[FEATURE_COLUMNS].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    segments = collection_segments(spark, data_dir).toPandas().sort_values("nft_id")

    labels = segments.segment.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(segments.nft_id) == list(profile.nft_id)
    assert np.allclose(segments.distance, distances[np.arange(len(points)), labels])
    assert np.mean(distances.argmin(axis=1) == labels) > 0.97
    assert (segments.distance**2).sum() < 0.3 * (points**2).sum()
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_issue_scores_are_unchanged_after_session_observes_metrics(spark, export):
    nfts = [
        {"nft_id": n, "has_issue": n % 2 == 0, "is_doxxed": n % 2 == 1}
        for n in range(20)
    ]
    data_dir = export(nfts=nfts)
    expected = as_dicts(issue_model(spark, data_dir))

    spark.range(1).observe(Observation(), F.count("*")).collect()

    assert_same_rows(issue_model(spark, data_dir), expected)
    assert all((row["issue_score"] > 0.5) == row["has_issue"] for row in expected)


def test_forecast_matches_or_beats_previous_week_baseline(spark):
    predictions = sales_forecast(spark, sample_dir("sf0.1")).toPandas()

    def mae(predicted):
        return (predictions.actual_sales - predicted).abs().mean()

    assert (predictions.predicted_sales >= 0).all()
    assert mae(predictions.predicted_sales) <= mae(predictions.previous_sales)


def test_forecast_counts_sales_in_weeks_before_and_after_cutoff(spark, data_dir):
    week_seconds = 7 * 86_400
    expected = run_sql(
        f"""
        SELECT nft_symbol,
            count(*) FILTER (blocktime - {CUTOFF} BETWEEN {-week_seconds} AND -1) AS previous_sales,
            count(*) FILTER (blocktime - {CUTOFF} BETWEEN 0 AND {week_seconds - 1}) AS actual_sales
        FROM ({build_query("sales")}) GROUP BY nft_symbol HAVING min(blocktime) < {CUTOFF}
        """,
        data_dir,
    )
    assert_same_rows(sales_forecast(spark, data_dir).drop("predicted_sales"), expected)


def test_forecast_trains_on_weeks_long_before_cutoff(spark, export):
    def predict_sales(history_weeks):
        sale_weeks = [("old", week) for week in history_weeks] + [("new", 1)] * 10
        sales = [
            make_sale(
                activity_id,
                nft_symbol=symbol,
                blocktime=int(CUTOFF) - week * 7 * 86_400,
            )
            for activity_id, (symbol, week) in enumerate(sale_weeks)
        ]
        forecast_df = sales_forecast(spark, export(nft_activity=sales))
        return dict(values(forecast_df, "nft_symbol", "predicted_sales"))["new"]

    steady_weeks = range(10, 60)
    sporadic_weeks = [9, *range(10, 260, 5)]
    assert predict_sales(sporadic_weeks) < 1 and predict_sales(steady_weeks) > 8


def test_sales_after_cutoff_do_not_leak_into_predictions(spark, export):
    activity = read_export(sample_dir("sf0.01"))["nft_activity"]
    pre_cutoff_dir = export(
        nft_activity=[row for row in activity if (row["blocktime"] or 0) < CUTOFF]
    )

    for model in (sales_forecast, recommend_collections):
        expected_df = model(spark, sample_dir("sf0.01")).drop("actual_sales")
        assert_same_rows(model(spark, pre_cutoff_dir).drop("actual_sales"), expected_df)


def split_purchases_at_cutoff(data_dir):
    """Return the collections each wallet bought before the cutoff, and at or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for row in as_dicts(run_sql(build_query("sales"), data_dir)):
        if row["blocktime"] is not None:
            (before if row["blocktime"] < CUTOFF else after)[row["buyer"]].add(
                row["nft_symbol"]
            )
    return before, after


def recommendations_by_buyer(df):
    rankings = defaultdict(list)
    for buyer, rank, symbol, score in values(
        df, "buyer", "place", "nft_symbol", "score"
    ):
        assert rank == len(rankings[buyer]) + 1
        assert all(score <= previous_score for _, previous_score in rankings[buyer])
        rankings[buyer].append((symbol, score))
    return {
        buyer: {symbol for symbol, _ in entries} for buyer, entries in rankings.items()
    }


def test_every_wallet_gets_top_k_unpurchased_collections(spark, data_dir):
    past_purchases, _ = split_purchases_at_cutoff(data_dir)
    symbols = set().union(*past_purchases.values())

    recommendations = recommendations_by_buyer(recommend_collections(spark, data_dir))

    for buyer, purchased in past_purchases.items():
        assert recommendations.get(buyer, set()) <= symbols - purchased
        assert len(recommendations.get(buyer, ())) == min(10, len(symbols - purchased))


def test_exact_search_matches_brute_force_scoring(spark):
    exact_df = recommend_collections(
        spark, sample_dir("sf0.01"), probes=1, search="exact"
    )
    brute_force_df = recommend_collections(spark, sample_dir("sf0.01"), probes=10**6)

    assert_same_rows(exact_df, brute_force_df)


def test_index_scores_few_candidates_per_wallet_in_a_large_catalogue(spark):
    def build_factors_expr(alias):
        return (
            f"transform(sequence(1, 32), n -> float(pmod(hash(id, n), 100))) AS {alias}"
        )

    index = InvertedFileIndex(
        spark.range(10_000).selectExpr(
            "id AS item", build_factors_expr("suits"), "0d AS bonus"
        )
    )
    wallets_df = spark.range(20).selectExpr(
        "id AS user", build_factors_expr("likes"), "3 AS owned"
    )

    assert (
        20 * 400
        < index.scores(wallets_df, index.most_promising(10, 10)).count()
        <= 20 * 510
    )


def test_approximate_recommendations_have_high_recall_and_beat_popularity_baseline(
    spark,
):
    past_purchases, future_purchases = split_purchases_at_cutoff(sample_dir("sf0.1"))
    buyer_counts = Counter(
        symbol for purchased in past_purchases.values() for symbol in purchased
    )
    popular_symbols = sorted(
        buyer_counts, key=lambda symbol: (-buyer_counts[symbol], symbol)
    )
    popularity_baseline = {
        buyer: set(
            [s for s in popular_symbols[: len(purchased) + 10] if s not in purchased][
                :10
            ]
        )
        for buyer, purchased in past_purchases.items()
    }

    def count_hits(recommendations):
        return sum(
            bool(symbols & future_purchases[buyer])
            for buyer, symbols in recommendations.items()
        )

    recommender = fit_recommender(spark, sample_dir("sf0.1"))
    approximate = recommendations_by_buyer(recommender.suggest())
    exact = recommendations_by_buyer(recommender.suggest(exact=True))
    assert count_hits(approximate) > count_hits(popularity_baseline)
    assert sum(
        len(approximate[buyer] & exact[buyer]) for buyer in exact
    ) > 0.9 * 10 * len(exact)


@pytest.mark.parametrize(
    ("model", "needs"),
    [
        (floor_price_model, ["floor_price"]),
        (issue_model, []),
        (collection_segments, FEATURE_COLUMNS),
    ],
)
def test_edge_case_and_degenerate_inputs_give_finite_results(
    spark, odd_dir, export, model, needs
):
    def export_constant_features(*nft_ids):
        return export(
            nfts=[
                {"nft_id": n, "nft_symbol": "a", "has_issue": n == 1} for n in nft_ids
            ],
            nft_market=[
                {"nft_symbol": "a", "floor_price": 10**9, "total_volume": 3, "seq": 1}
            ],
            discord_nfts=[{"discord_id": 1, "nft_symbol": "a"}],
            discord_stats=[{"discord_id": 1, "approximate_member_count": 3, "seq": 1}],
            twitter_nfts=[{"twitter_id": 1, "nft_symbol": "a"}],
            twitter_stats=[{"twitter_id": 1, "followers_count": 3, "seq": 1}],
        )

    for data_dir in (
        odd_dir,
        export_constant_features(1, 2, 3),
        export_constant_features(5),
    ):
        result = model(spark, data_dir).toPandas()
        profile = run_sql(build_query("collection_profile"), data_dir).to_pandas()
        assert sorted(result.nft_id) == sorted(
            profile.nft_id[(profile[needs] > 0).all(axis=1)]
        )
        assert np.isfinite(result.iloc[:, -1]).all()
    assert model(spark, export()).count() == 0
