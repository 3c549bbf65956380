"""Spark SQL views over the tables, reports and worklists.

Spark stores only the SQL text of a report view and resolves it on every use. The views cost nothing
until queried, and always reflect the current table views and ``report_time``.
"""

from __future__ import annotations

from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from mintlake.functions.times import as_utc
from mintlake.networks import NETWORKS
from mintlake.plans.sale_tables import read_current
from mintlake.plans.worklists import eligible_discord
from mintlake.schemas import DISCORD_STATS, NFTS, STORED_TABLES
from mintlake.session import shuffle_partitions
from mintlake.settings import AS_OF
from mintlake.sources.tables import open_tables

# Maps each view name to its SQL template in ``spark_sql`` and that template's parameters.
_VIEWS = {
    "collection_overview": ("collection_overview", {}),
    "sales_leaderboard": ("sales_leaderboard", {}),
    "discord_refresh_due": ("discord_refresh_due", {}),
    "twitter_refresh_due": ("twitter_refresh_due", {}),
    "discords_pending_update": ("discords_pending_update", {"as_of": "report_time"}),
    "shared_discord": (
        "shared",
        {"network": "discord", "firsts": "discord_eligible", "how": "LEFT"},
    ),
    "shared_twitter": (
        "shared",
        {"network": "twitter", "firsts": "nfts", "how": "INNER"},
    ),
    "backfill_discord_links": (
        "backfill",
        {"network": "discord", "may_lack_symbols": "true"},
    ),
    "backfill_twitter_links": (
        "backfill",
        {"network": "twitter", "may_lack_symbols": "false"},
    ),
}

_PENDING_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION discords_pending_update(as_of TIMESTAMP)
RETURNS TABLE (nft_id BIGINT, discord STRING)
COMMENT 'Collections with a working invite and no Discord snapshot in the hour before as_of'
RETURN
"""


def discords_pending_update(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find collections with no Discord snapshot in the last hour, using a SQL table function.

    Afterwards ``SELECT * FROM discords_pending_update(TIMESTAMP '...')`` works in the session.
    """
    tables = open_tables(spark, data_dir)
    eligible_discord(tables.read(NFTS)).createOrReplaceTempView("discord_eligible")
    tables.read_with_day(DISCORD_STATS).createOrReplaceTempView("discord_stats_by_day")
    _register_pending_function(spark)
    return spark.sql(
        f"SELECT * FROM discords_pending_update({_timestamp_literal(as_of)})"
    )


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register temporary views of the published tables. Call again to pick up later loads."""
    tables = open_tables(spark, data_dir)
    views = {table.name: read_current(tables, table) for table in STORED_TABLES}
    views |= {
        f"{network.stats.name}_by_day": tables.read_with_day(network.stats)
        for network in NETWORKS
    }
    views["discord_eligible"] = eligible_discord(views[NFTS.name])
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_sql(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> list[str]:
    """Create a temporary view for each table, report and worklist, and return the view names.

    No rows are read. Use ``SET VARIABLE report_time = ...`` to change the as-of time afterwards.
    """
    register_tables(spark, data_dir)
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE report_time TIMESTAMP DEFAULT {_timestamp_literal(as_of)}"
    )
    _register_pending_function(spark)
    for name, (template_name, params) in _VIEWS.items():
        query = _render_sql(
            template_name, tasks=str(shuffle_partitions(spark)), **params
        )
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS\n{query}")
    return [*(table.name for table in STORED_TABLES), *_VIEWS]


def sql_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Register all SQL views and return the name and row count of each."""
    count_queries = (
        f"SELECT '{name}' AS name, count(*) AS row_count FROM {name}"
        for name in register_sql(spark, data_dir, as_of)
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def run_sql(
    spark: SparkSession, data_dir: str, query: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run an ad hoc SQL query against the tables, reports and worklists."""
    register_sql(spark, data_dir, as_of)
    return spark.sql(query)


def _register_pending_function(spark: SparkSession) -> None:
    spark.sql(_PENDING_FUNCTION + _render_sql("discords_pending_update", as_of="as_of"))


def _render_sql(name: str, **params: str) -> str:
    template = (files("mintlake.plans") / "spark_sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return template.format(**params)


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP '{as_utc(timestamp).isoformat()}'"
