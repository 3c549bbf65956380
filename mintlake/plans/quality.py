"""Data quality checks for stored tables. Parquet enforces no constraints, but loads assume them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mintlake import schemas
from mintlake.networks import DISCORD, TWITTER
from mintlake.operators.constraints import (
    ForeignKey,
    NotNull,
    Unique,
    rule_name,
    with_broken_rules,
)
from mintlake.operators.joins import union_all
from mintlake.plans.sale_tables import read_current
from mintlake.schemas import NFTS, Table
from mintlake.session import run_in_parallel
from mintlake.sources.tables import open_tables, open_warehouse
from mintlake.sources.writes import replace

RULES = {
    NFTS: (
        Unique("nft_symbol"),
        ForeignKey("mint_marketplace_id", schemas.MARKETPLACES, "marketplace_id"),
    ),
    schemas.NFT_MARKET: (ForeignKey("nft_symbol", NFTS),),
    schemas.NFT_ACTIVITY: (
        NotNull("signature"),
        NotNull("nft_symbol"),
        Unique("signature", within=("type",)),
        ForeignKey("nft_symbol", NFTS),
    ),
    DISCORD.accounts: (Unique("nft_symbol"),),
    DISCORD.stats: (NotNull("discord_id"), ForeignKey("discord_id", DISCORD.accounts)),
    DISCORD.links: (
        NotNull("discord_id"),
        ForeignKey("discord_id", DISCORD.accounts),
        ForeignKey("nft_symbol", NFTS),
    ),
    TWITTER.accounts: (Unique("nft_symbol"), Unique("remote_id")),
    TWITTER.stats: (NotNull("twitter_id"), ForeignKey("twitter_id", TWITTER.accounts)),
    TWITTER.links: (
        NotNull("twitter_id"),
        NotNull("nft_symbol"),
        ForeignKey("twitter_id", TWITTER.accounts),
        ForeignKey("nft_symbol", NFTS),
    ),
}


def get_audit_table(table: Table) -> Table:
    """Return the audit table, partitioned into ``verdict=valid`` and ``verdict=quarantined``."""
    types = {**table.types, "broken_rules": "array<string>", "verdict": "string"}
    return Table(f"{table.name}_audited", types, divided_by="verdict")


def check_constraints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each table's valid and quarantined partitions and return violation counts per rule."""
    tables = open_tables(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir, out_dir)

    def audit(table: Table) -> DataFrame:
        rules = RULES[table]
        audited = with_broken_rules(
            read_current(tables, table), rules, tables.read
        ).selectExpr(
            "*", "IF(size(broken_rules) = 0, 'valid', 'quarantined') AS verdict"
        )
        replace(warehouse, get_audit_table(table), audited)
        stack_args = ", ".join(
            f"'{table.name}', '{rule.column}', '{rule.kind}', "
            f"count_if(array_contains(broken_rules, '{rule_name(rule)}'))"
            for rule in rules
        )
        quarantined = warehouse.read(get_audit_table(table)).filter(
            "verdict = 'quarantined'"
        )
        return quarantined.selectExpr(
            f"stack({len(rules)}, {stack_args}) AS (table_name, column_name, rule, violations)"
        )

    violations = run_in_parallel(spark, *(partial(audit, table) for table in RULES))
    warehouse.publish()
    return union_all(violations)
