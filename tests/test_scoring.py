"""Tests that the recommender's search prunes candidates that cannot rank in a wallet's top k."""

from random import Random

import pytest

from mintlake.models.recommendations import InvertedFileIndex, Recommender
from tests.support import values


@pytest.mark.parametrize("wallets_per_slice", [7, 1_000])
def test_each_inverted_list_yields_only_top_k_unowned_collections_per_wallet(
    spark, wallets_per_slice
):
    rng, top_k = Random(1), 3
    item_factors = {
        item: [float(rng.randint(0, 1)) for _ in range(32)] for item in range(400)
    }
    user_factors = {
        user: [float(rng.randint(0, user % 3)) for _ in range(32)] for user in range(20)
    }
    owned_items = {
        user: set(rng.sample(range(400), min(user * 22, 399))) for user in user_factors
    }
    collections_df = spark.createDataFrame(
        [(item, f"c{item}", factors, 0.25) for item, factors in item_factors.items()],
        "item bigint, nft_symbol string, suits array<float>, bonus double",
    )
    wallets_df = spark.createDataFrame(
        [
            (user, f"w{user}", factors, len(owned_items[user]))
            for user, factors in user_factors.items()
        ],
        "user bigint, buyer string, likes array<float>, owned bigint",
    )
    purchases_df = spark.createDataFrame(
        [(user, item) for user in owned_items for item in owned_items[user]],
        "user bigint, item bigint",
    )

    def get_expected_top_k(user):
        candidates = (item for item in item_factors if item not in owned_items[user])
        item_scores = [
            (i, sum(a * b for a, b in zip(user_factors[user], item_factors[i])) + 0.25)
            for i in candidates
        ]
        return sorted(item_scores, key=lambda pair: (-pair[1], pair[0]))[:top_k]

    index = InvertedFileIndex(collections_df)
    n_lists = -(-len(item_factors) // index.list_size)
    probed_lists = index.most_promising(n_lists, top_k)
    scores_df = index.scores(
        wallets_df, probed_lists, purchases_df, top_k, wallets_per_slice
    )
    recommendations_df = Recommender(
        wallets_df, collections_df, purchases_df, index
    ).suggest(top_k, 1, exact=True)

    score_rows = values(scores_df, "user", "item", "score")
    assert (
        len(set(score_rows)) == len(score_rows) <= len(user_factors) * n_lists * top_k
    )
    assert not any(item in owned_items[user] for user, item, _ in score_rows)
    assert {
        (user, *pair) for user in user_factors for pair in get_expected_top_k(user)
    } <= set(score_rows)
    assert values(
        recommendations_df, "buyer", "place", "nft_symbol", "score"
    ) == sorted(
        (f"w{user}", rank, f"c{item}", score)
        for user in user_factors
        for rank, (item, score) in enumerate(get_expected_top_k(user), 1)
    )
