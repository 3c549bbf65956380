"""Joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintlake.session import shuffle_partitions

# Maximum size of a Bloom filter, which is broadcast to every executor.
BLOOM_BYTES = "spark.mintlake.bloomBytes"
_DEFAULT_BLOOM_BYTES = 128 << 20
_MIN_BLOOM_WORDS = 1 << 16
_WORDS_PER_PAGE = 64
# Above this many keys per word, the false positive rate exceeds 50%.
_KEYS_PER_SATURATED_WORD = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle, which is not true of a table just grouped by the join key. Null-safe equality forces
    that shuffle, and adds no cost if the lookup table is small enough to be broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        lookup_df = lookup_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    aliases = {key: f"_looked_up_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def flag_matching_keys(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``lookup_df``. Null keys never match."""
    keys = lookup_df.select(on).distinct().withColumn(flag_column, F.lit(True))
    return lookup_join(df, keys, on).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def semi_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(on).distinct(), on, "left_semi")


def anti_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key is null or not in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(on).distinct(), on, "left_anti")


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, num_words: int | None = None
) -> DataFrame:
    """Drop most rows whose key is not in ``lookup_df``, with no shuffle and no false negatives."""
    return split_by_bloom_filter(df, lookup_df, key, num_words)[0]


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, num_words: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, without shuffling it.

    Uses a blocked Bloom filter in which each key of ``lookup_df`` sets four bits of one word.
    ``lookup_df`` is counted first, so it should be cheap to read. Unless ``num_words`` is given,
    the filter has one word per key, capped by :data:`BLOOM_BYTES`; by default, 100 million keys
    give a false positive rate of about 2%. If the filter would be saturated, it is skipped and all
    rows are returned as possible matches.
    """
    num_keys = lookup_df.count()
    max_bytes = int(df.sparkSession.conf.get(BLOOM_BYTES, str(_DEFAULT_BLOOM_BYTES)))
    num_words = num_words or max(
        min(max(num_keys, _MIN_BLOOM_WORDS), max_bytes // 8), 1
    )
    if num_keys > _KEYS_PER_SATURATED_WORD * num_words:
        return df, df.limit(0)

    word = f"pmod(xxhash64({key}) >> 24, {num_words})"
    page = F.expr(f"{word} DIV {_WORDS_PER_PAGE}")
    slot = F.expr(f"int({word} % {_WORDS_PER_PAGE})")
    bit_positions = (
        f"int(xxhash64({key}) >> {shift} & 63)" for shift in (0, 6, 12, 18)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    # Each broadcast row has several words of overhead, so pack the words into pages.
    page_words = f"transform(sequence(0, {_WORDS_PER_PAGE - 1}), slot -> coalesce(filled[slot], 0L))"
    bloom = F.broadcast(
        lookup_df.groupBy(page.alias("_page"), slot.alias("slot"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .groupBy("_page")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("filled")
        )
        .selectExpr("_page", f"{page_words} AS _words")
    )
    might_contain = (page == F.col("_page")) & (
        bitmask.bitwiseAND(F.get("_words", slot)) == bitmask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def salted_inner_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_block: int = 100
) -> DataFrame:
    """Perform a many-to-many inner join, salted to distribute the output evenly despite skew.

    Spark sizes tasks by their input, but a key's output is the product of its two sides. Each key's
    right rows are therefore hashed into blocks, and its left rows are replicated to every block.
    """
    block_counts = right.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_block).alias("_blocks")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup_join(df, block_counts, key, "inner")
            .withColumn("_block", salt)
            .drop("_blocks")
        )
        return salted.repartition(shuffle_partitions(df.sparkSession), key, "_block")

    salted_right = add_salt(right, F.pmod(F.xxhash64(*right.columns), "_blocks"))
    replicated_left = add_salt(left, F.expr("explode(sequence(0, _blocks - 1))"))
    return replicated_left.join(salted_right.hint("merge"), [key, "_block"]).drop(
        "_block"
    )


def plan_salt_grids(
    left: DataFrame, right: DataFrame, key: str, rows_per_block: int = 100
) -> DataFrame:
    """Return each side's block count for keys that are on both sides and span multiple blocks."""
    return (
        left.selectExpr(key, "1 AS _side")
        .union(right.selectExpr(key, "0"))
        .groupBy(key)
        .agg(
            F.expr(f"ceil(sum(_side) / {rows_per_block}) AS _height"),
            F.expr(f"ceil(sum(1 - _side) / {rows_per_block}) AS _width"),
        )
        .filter("_height * _width > 1")
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, grids: DataFrame
) -> DataFrame:
    """Perform a many-to-many left join, salting both sides to spread hot keys across tasks.

    For a key in ``grids``, both sides are hashed into blocks, and each pair of blocks is joined in
    one grid cell. Such a key always has right rows, so a left row with no match in a given cell is
    not emitted as unmatched. All other keys use a single cell. Duplicate rows hash to the same
    block; see :func:`with_duplicate_index`.

    :func:`plan_salt_grids` may be given cheaper DataFrames than the join inputs. Their counts can
    be approximate, but the second must not contain any key that is missing from ``right``.
    """

    def add_salt(
        df: DataFrame, hash_dim: str, replica_dim: str, flag_expr: str
    ) -> DataFrame:
        return lookup_join(df, grids, key).selectExpr(
            *df.columns,
            f"coalesce(pmod(xxhash64({', '.join(df.columns)}), {hash_dim}), 0) AS {hash_dim}_at",
            f"explode(sequence(0, coalesce({replica_dim}, 1) - 1)) AS {replica_dim}_at",
            flag_expr,
        )

    join_keys = [key, "_height_at", "_width_at"]
    return (
        add_salt(left, "_height", "_width", "_width IS NULL AS _is_alone")
        .repartition(shuffle_partitions(left.sparkSession), *join_keys)
        .join(
            add_salt(right, "_width", "_height", "true AS _has_met"), join_keys, "left"
        )
        .filter("_has_met OR _is_alone")
        .drop(*join_keys[1:], "_has_met", "_is_alone")
    )


def with_duplicate_index(df: DataFrame, output_column: str) -> DataFrame:
    """Add an index that distinguishes duplicate rows and is deterministic across task retries."""
    counts = df.groupBy(df.columns).agg(F.count("*").alias(output_column))
    return counts.withColumn(
        output_column, F.expr(f"explode(sequence(1, {output_column}))")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
