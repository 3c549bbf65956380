"""Collection recommendations for each wallet, using collaborative filtering on purchases."""

from __future__ import annotations

import math
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintlake.functions.times import ceil_epoch_seconds
from mintlake.models import scoring
from mintlake.operators.joins import lookup_join, union_all
from mintlake.operators.numbering import number_rows
from mintlake.plans.trading import read_sales
from mintlake.schemas import Table
from mintlake.scratch import materialize
from mintlake.session import run_in_parallel, shuffle_partitions
from mintlake.settings import TRAINING_CUTOFF
from mintlake.sources.layout import empty_table

SUGGESTIONS = Table(
    "suggestions",
    {"buyer": "string", "place": "int", "nft_symbol": "string", "score": "double"},
)

# Most wallets buy only a few collections, so the factors are strongly regularised.
_ALS_PARAMS = {"rank": 32, "alpha": 40.0, "regParam": 5.0, "maxIter": 6, "seed": 1}
# How much a collection's share of all purchases adds to its score.
_POPULARITY_WEIGHT = 10
_PURCHASES_PER_BLOCK = 1_000_000
_PURCHASES_PER_BLOCK_PAIR = 1_000
# Every task receives the upper bounds of all lists, so cap the number of lists.
_MAX_INVERTED_LISTS = 4_096
# A list probed by more wallets than this is salted into several slices.
_WALLETS_PER_SLICE = 20_000


def recommend_collections(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    places: int = 10,
    probes: int = 10,
    search: str = "indexed",
) -> DataFrame:
    """Recommend the top ``places`` collections that each wallet had not bought before ``cutoff``.

    Implicit ALS learns non-negative latent factors from distinct (wallet, collection) purchases.
    Scoring all pairs would be quadratic, so collections are stored in an inverted file (IVF) index
    whose lists group them by dominant factor and magnitude. Each wallet scores only the ``probes``
    lists with the highest upper bounds, or more if it already owns many collections. This
    approximate search has high recall. An ``exact`` search also scores every list that could still
    contain a better candidate, which is equivalent to scoring all pairs.
    """
    if search not in ("indexed", "exact"):
        raise ValueError("the search must be 'indexed' or 'exact'")
    if not (recommender := fit_recommender(spark, data_dir, cutoff)):
        return empty_table(spark, SUGGESTIONS)
    return recommender.suggest(places, probes, exact=search == "exact")


def fit_recommender(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> Recommender | None:
    """Fit the model and build a reusable index. Return ``None`` if there are no purchases."""
    sales = read_sales(spark, data_dir, "blocktime")
    interactions = materialize(
        sales.filter(F.col("blocktime") < ceil_epoch_seconds(cutoff))
        .select("buyer", "nft_symbol")
        .distinct()
    )
    if not (num_purchases := interactions.count()):
        return None
    owned_counts = interactions.groupBy("buyer").agg(F.count("*").alias("owned"))
    popularity = interactions.groupBy("nft_symbol").agg(F.count("*").alias("buyers"))
    wallets, collections = run_in_parallel(
        spark,
        lambda: number_rows(owned_counts, ["buyer"], "user"),
        lambda: number_rows(popularity, [F.desc("buyers"), "nft_symbol"], "item"),
    )
    purchases = lookup_join(
        lookup_join(interactions, wallets, "buyer"), collections, "nft_symbol"
    )
    purchases = materialize(purchases.select("user", "item"))
    wallets, collections = _with_latent_factors(purchases, wallets, collections)

    popularity_bonus = _POPULARITY_WEIGHT * F.col("buyers") / num_purchases
    collections = collections.withColumn("bonus", popularity_bonus)
    return Recommender(wallets, collections, purchases, InvertedFileIndex(collections))


class Recommender(NamedTuple):
    """A fitted model: wallet and collection factors, training purchases and the search index."""

    wallets: DataFrame
    collections: DataFrame
    purchases: DataFrame
    lists: InvertedFileIndex

    def suggest(
        self, places: int = 10, probes: int = 10, exact: bool = False
    ) -> DataFrame:
        """Return each wallet's top unpurchased collections; see :func:`recommend_collections`."""
        wallets, collections, purchases, index = self
        score_fn = partial(index.scores, purchases=purchases, places=places)
        top_k = _top_k_per_wallet(
            score_fn(wallets, index.most_promising(probes, places)), places
        )
        if exact:
            thresholds = top_k.filter(F.col("place") == places).selectExpr(
                "user", "score AS to_beat"
            )
            candidates = score_fn(
                wallets.join(materialize(thresholds), "user", "left"), scoring.unbeaten
            )
            top_k = _top_k_per_wallet(candidates, places)
        suggestions = lookup_join(materialize(top_k), collections, "item").join(
            wallets, "user"
        )
        return suggestions.select(SUGGESTIONS.columns)


class InvertedFileIndex:
    """An IVF index of n collections in lists of about sqrt(n) / 2, each with a score upper bound.

    Factors are non-negative, so the element-wise maximum of a list's factors scores at least as
    high as any of its members.
    """

    def __init__(self, collections: DataFrame):
        num_items = collections.count()
        self.list_size = (
            max(math.isqrt(num_items) // 2, num_items // _MAX_INVERTED_LISTS) + 1
        )
        dominant_factor = F.array_position("suits", F.array_max("suits"))
        squared_norm = F.aggregate(
            "suits", F.col("bonus") ** 2, lambda acc, x: acc + x * x
        )
        numbered = number_rows(
            collections, [dominant_factor, squared_norm.desc(), "item"], "line"
        )
        max_factors = (F.max(F.col("suits")[i]) for i in range(_ALS_PARAMS["rank"]))
        self._lists = materialize(
            numbered.groupBy(F.expr(f"(line - 1) DIV {self.list_size} AS list")).agg(
                F.array(*max_factors).alias("suits"),
                F.max("bonus").alias("bonus"),
                F.collect_list(F.struct("item", "suits", "bonus")).alias("members"),
            )
        )

    def most_promising(self, probes: int, places: int) -> scoring.CandidateSelector:
        """Return a selector that probes enough lists to find ``places`` unpurchased items."""
        return partial(
            scoring.most_promising,
            probes=probes,
            places=places,
            list_size=self.list_size,
        )

    def scores(
        self,
        wallets: DataFrame,
        chosen: scoring.CandidateSelector,
        purchases: DataFrame | None = None,
        places: int | None = None,
        wallets_per_slice: int = _WALLETS_PER_SLICE,
    ) -> DataFrame:
        """Score each ``user`` against every ``item`` in the lists selected by ``chosen``.

        Items in the user's ``purchases`` are excluded, and only the top ``places`` per list are
        kept. Both filters run in the scoring task, so shuffle size does not grow with list size: a
        wallet's factors are sent to each list once, and one row is returned.
        """
        summaries = (
            self._lists.select("list", "suits", "bonus").toArrow().sort_by("list")
        )
        wallet_probes = materialize(
            # Repartition explicitly: wallet rows are small, but each is scored against every list.
            wallets.withColumn("user", F.col("user").cast("bigint"))
            .repartition(shuffle_partitions(wallets.sparkSession), "user")
            .mapInArrow(
                partial(scoring.choose_lists, summaries=summaries, chosen=chosen),
                "user bigint, likes array<float>, lists array<bigint>",
            )
        )
        queries = wallet_probes.selectExpr(
            "user", "likes", "explode(lists) AS list", "bigint(NULL) AS item"
        )
        if purchases is not None:
            item_to_list = self._lists.selectExpr(
                "list", "explode(members.item) AS item"
            )
            queries = union_all(
                [
                    queries,
                    materialize(lookup_join(purchases, item_to_list, "item", "inner")),
                ]
            )

        num_slices = F.ceil(F.count("*") / wallets_per_slice).alias("slices")
        slice_counts = F.broadcast(materialize(queries.groupBy("list").agg(num_slices)))
        queries = queries.join(slice_counts, "list").selectExpr(
            "list", "pmod(xxhash64(user), slices) AS slice", "user", "likes", "item"
        )
        members = (
            self._lists.join(slice_counts, "list")
            .selectExpr("list", "explode(sequence(0L, slices - 1)) AS slice", "members")
            .selectExpr("list", "slice", "inline(members)")
        )
        k = self.list_size if places is None else max(places, 0)
        top_k = (
            queries.groupBy("list", "slice")
            .cogroup(members.groupBy("list", "slice"))
            .applyInArrow(
                lambda left, right: scoring.top_k_in_list(left, right, k),
                "user bigint, item array<bigint>, score array<double>",
            )
        )
        return top_k.repartition("user").selectExpr(
            "user", "inline(arrays_zip(item, score))"
        )


def _with_latent_factors(
    purchases: DataFrame, wallets: DataFrame, collections: DataFrame
) -> list[DataFrame]:
    """Fit ALS and add its factors to the wallets (``likes``) and collections (``suits``)."""
    spark = purchases.sparkSession
    num_rows = purchases.count()
    # Each block is solved by one task, and every user block is paired with every item block.
    num_blocks = max(
        math.isqrt(num_rows // _PURCHASES_PER_BLOCK_PAIR),
        num_rows // _PURCHASES_PER_BLOCK,
    )
    num_blocks += 1
    # A fixed row order makes the floating-point sums, and therefore the model, deterministic.
    ratings = purchases.repartition(num_blocks, "user", "item").sortWithinPartitions(
        "user", "item"
    )
    als = ALS(implicitPrefs=True, nonnegative=True, **_ALS_PARAMS)
    model = als.setNumBlocks(num_blocks).fit(ratings.withColumn("rating", F.lit(1)))
    return run_in_parallel(
        spark,
        lambda: materialize(
            wallets.join(model.userFactors.toDF("user", "likes"), "user")
        ),
        lambda: materialize(
            collections.join(model.itemFactors.toDF("item", "suits"), "item")
        ),
    )


def _top_k_per_wallet(scores: DataFrame, places: int) -> DataFrame:
    """Return each wallet's top collections, ranked in ``place`` with ties broken by popularity."""
    rank = F.row_number().over(
        Window.partitionBy("user").orderBy(F.desc("score"), "item")
    )
    return scores.withColumn("place", rank).filter(F.col("place") <= places)
