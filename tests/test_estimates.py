"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest

from mintlake.definitions import build_query
from mintlake.plans import estimates
from tests.support import (
    as_dicts,
    run_sql,
    make_sale,
    sample_dir,
    epoch_seconds_at,
    values,
    write_export,
)


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    """Write sales with too many buyers for exact sketches, plus one buyer in every collection."""
    rng = Random(3)
    buyers_by_symbol = {
        "a": range(12_000),
        "b": range(7_000, 19_000),
        "c": range(17_000, 29_000),
    }
    buyers_by_symbol |= {f"small{n}": rng.sample(range(150), 5) for n in range(300)}
    purchases = [
        (symbol, f"w{n}") for symbol, buyers in buyers_by_symbol.items() for n in buyers
    ]
    purchases += [(symbol, "bot") for symbol in buyers_by_symbol] * 3
    rows = [
        make_sale(
            activity_id,
            nft_symbol=symbol,
            buyer=buyer,
            blocktime=epoch_seconds_at(hours=-rng.randrange(240)),
            price=f"{rng.lognormvariate(0, 2):.6f}",
        )
        for activity_id, (symbol, buyer) in enumerate(purchases)
    ]
    return write_export(tmp_path_factory.mktemp("crowded"), nft_activity=rows)


@pytest.fixture(params=["sample", "odd_dir", "crowded_dir"])
def data_dir(request):
    is_sample = request.param == "sample"
    return sample_dir("sf0.1") if is_sample else request.getfixturevalue(request.param)


@pytest.fixture
def sales(data_dir):
    return as_dicts(run_sql(build_query("sales"), data_dir))


def test_weekly_buyers(spark, data_dir, sales):
    daily_buyers = defaultdict(list)
    for row in sales:
        if row["day"]:
            daily_buyers[row["nft_symbol"], row["day"]].append(row["buyer"])

    result = as_dicts(estimates.approx_weekly_buyers(spark, data_dir))

    assert values(result, "nft_symbol", "day") == sorted(daily_buyers)
    for row in result:
        window_keys = [
            (row["nft_symbol"], row["day"] - timedelta(offset)) for offset in range(7)
        ]
        buyers = [buyer for key in window_keys for buyer in daily_buyers.get(key, ())]
        assert row["sale_count_7d"] == len(buyers)
        assert row["buyers_7d"] == pytest.approx(len(set(buyers)), rel=0.05)


def test_price_quantiles(spark, data_dir, sales):
    prices_by_symbol = defaultdict(list)
    for row in sales:
        for symbol in (row["nft_symbol"], None) if row["price"] is not None else ():
            prices_by_symbol[symbol].append(row["price"])

    result = as_dicts(estimates.approx_price_quantiles(spark, data_dir))

    assert len(result) == len(prices_by_symbol)
    for row in result:
        prices = sorted(prices_by_symbol[row["nft_symbol"]])
        rank_tolerance = 0.005 * len(prices) + 1
        assert row["sale_count"] == len(prices)
        assert row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in estimates.PRICE_QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(prices)
                <= max_rank + rank_tolerance
            )


def test_quantiles_return_actual_prices_beyond_double_precision(spark, export):
    high_price = "123456789012.123456789"
    data_dir = export(
        nft_activity=[
            make_sale(1, price=high_price),
            make_sale(2, nft_symbol="b", price="0.1"),
        ]
    )

    result_df = estimates.approx_price_quantiles(spark, data_dir)

    actual = {
        symbol: str(price) for symbol, price in values(result_df, "nft_symbol", "p99")
    }
    assert actual == {"a": high_price, None: high_price, "b": "0.100000000"}


def test_quantiles_rank_prices_that_are_equal_as_doubles(spark, export):
    rows = [make_sale(n, price=f"123456789012.{n:09d}") for n in range(1, 101)]

    result_df = estimates.approx_price_quantiles(spark, export(nft_activity=rows))

    for prices in values(result_df, *estimates.PRICE_QUANTILES):
        assert [int(str(price)[-9:]) for price in prices] == [10, 50, 90, 99]


def test_top_buyers(spark, data_dir, sales):
    buy_counts = Counter(row["buyer"] for row in sales)

    result = as_dicts(estimates.approx_top_buyers(spark, data_dir))

    heavy_hitters = {
        buyer for buyer, count in buy_counts.items() if count * 1_000 >= len(sales)
    }
    assert heavy_hitters and heavy_hitters <= set(values(result, "buyer"))
    for row in result:
        assert row["total_sales"] == len(sales)
        assert 0 <= row["buys"] - buy_counts[row["buyer"]] <= 0.00035 * len(sales)


def test_similar_collections(spark, data_dir, sales):
    buyers_by_symbol = defaultdict(set)
    for row in sales:
        buyers_by_symbol[row["nft_symbol"]].add(row["buyer"])

    def jaccard(a, b):
        shared_count = len(buyers_by_symbol[a] & buyers_by_symbol[b])
        return shared_count / (
            len(buyers_by_symbol[a]) + len(buyers_by_symbol[b]) - shared_count
        )

    eligible_symbols = sorted(
        symbol for symbol, buyers in buyers_by_symbol.items() if len(buyers) >= 5
    )
    expected = {
        pair: score
        for pair in combinations(eligible_symbols, 2)
        if (score := jaccard(*pair)) >= 0.25
    }

    result = as_dicts(estimates.approx_similar_collections(spark, data_dir))

    actual = {(row["symbol_a"], row["symbol_b"]): row["similarity"] for row in result}
    assert expected and len(actual) == len(result)
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_weekly_buyers,
        estimates.approx_price_quantiles,
        estimates.approx_top_buyers,
        estimates.approx_similar_collections,
    ],
    ids=lambda job: job.__name__,
)
def test_returns_no_rows_without_valid_sales(spark, export, job):
    assert job(spark, export(nft_activity=[make_sale(1, buyer=None)])).collect() == []
