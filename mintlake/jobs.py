"""Registry of runnable jobs, grouped as they appear in the CLI help."""

from __future__ import annotations

from mintlake.models import (
    floor_price,
    forecast,
    issues,
    price_index,
    recommendations,
    segments,
)
from mintlake.plans import (
    audience,
    change_log,
    compaction,
    curation,
    daily_loads,
    duplicates,
    estimates,
    events,
    graphs,
    histories,
    links,
    loads,
    market,
    previews,
    quality,
    reports,
    retries,
    sale_upkeep,
    trading,
    transfer,
    views,
    worklists,
)
from mintlake.streaming import (
    end_to_end,
    floor_drops,
    ingest,
    overview,
    sales_periods,
    sprees,
)
from mintlake.streaming import loads as streamed_loads
from mintlake.streaming import market as streamed_market

JOBS = {
    "loads": (
        ingest.ingest_landing_files,
        loads.populate_all,
        daily_loads.populate_incremental,
        daily_loads.populate_with_restart,
        loads.overview_after_populate,
        loads.load_drops,
        loads.load_launchpad,
        loads.load_collections,
        loads.load_catalogue,
        loads.load_discord,
        loads.load_twitter,
        loads.load_market,
        loads.load_activity,
        change_log.load_change_log,
        change_log.apply_change_log,
        retries.replay_rejects,
        retries.retry_rejects,
        curation.load_curated_catalogue,
        transfer.database_transfer,
    ),
    "looking at responses before a load": (
        previews.feed_health,
        previews.assemble_pages,
        previews.catalogue_records,
        previews.activity_events,
        previews.market_observations,
        previews.discord_invites,
        previews.twitter_profiles,
        previews.catalogue_rejects,
        previews.activity_rejects,
        previews.twitter_rejects,
        previews.register_discord_accounts,
        previews.register_twitter_accounts,
        previews.flag_invalid_discord,
        previews.ignored_catalogue_changes,
        previews.ignored_account_changes,
    ),
    "what to fetch next": (
        worklists.discord_refresh_due,
        worklists.twitter_refresh_due,
        views.discords_pending_update,
        worklists.discord_fetch_list,
        worklists.twitter_fetch_list,
        worklists.marketplace_fetch_list,
        worklists.catalogue_fetch_list,
        worklists.next_page_fetch_list,
    ),
    "links and upkeep": (
        links.shared_discord,
        links.shared_twitter,
        links.backfill_discord_links,
        links.backfill_twitter_links,
        links.unlinked_collections,
        links.seed_discord_links,
        links.seed_twitter_links,
        links.apply_shared_links,
        links.repair_links,
        duplicates.merge_duplicate_accounts,
        events.reconcile_activity,
        quality.check_constraints,
        histories.write_daily_histories,
        compaction.compact_histories,
        sale_upkeep.compact_sales,
        compaction.compact_warehouse,
        compaction.unlisted_folders,
    ),
    "main reports and SQL": (
        reports.collection_overview,
        reports.sales_leaderboard,
        reports.sales_leaderboard_recent,
        views.sql_reports,
        views.run_sql,
    ),
    "market": (
        market.latest_market,
        market.earliest_market,
        market.daily_floor_bars,
        market.sales_against_floor,
        market.reported_average_check,
        market.mint_returns,
        market.collection_categories,
        market.category_market,
    ),
    "audience": (
        audience.collection_profile,
        audience.overview_daily,
        audience.audience_growth,
        audience.last_refresh,
        audience.refresh_gaps,
        audience.audience_market_correlation,
        graphs.umbrella_groups,
    ),
    "trading": (
        trading.daily_sales,
        trading.source_share,
        trading.top_sales,
        events.open_listings,
        trading.token_resales,
        trading.holder_concentration,
        trading.wallet_ledger,
        trading.round_trip_sales,
        trading.wash_trade_share,
        trading.referral_volume,
        trading.load_lag,
        graphs.trading_rings,
        graphs.wallet_rank,
        estimates.approx_weekly_buyers,
        estimates.approx_price_quantiles,
        estimates.approx_top_buyers,
        estimates.approx_similar_collections,
    ),
    "models": (
        floor_price.floor_price_model,
        issues.issue_model,
        segments.collection_segments,
        forecast.sales_forecast,
        price_index.repeat_sales_index,
        recommendations.recommend_collections,
    ),
    "streams that follow a landing folder": (
        ingest.start_ingesting,
        end_to_end.start_end_to_end,
        streamed_loads.start_loading,
        streamed_market.start_market,
        overview.start_overview,
        sales_periods.start_sales_periods,
        floor_drops.start_floor_drops,
        sprees.start_buying_sprees,
    ),
    "stored rows replayed through a stream": (
        end_to_end.stream_end_to_end,
        streamed_loads.stream_catalogue,
        streamed_loads.stream_discord,
        streamed_loads.stream_twitter,
        streamed_market.stream_market,
        streamed_loads.stream_activity,
        overview.stream_overview,
        sales_periods.stream_sales_72h,
        floor_drops.stream_floor_drops,
        sprees.stream_buying_sprees,
    ),
}
