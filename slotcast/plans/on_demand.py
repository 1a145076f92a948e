"""Jobs on the ad request log: user samples, the targeting index and inventory per placement."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.clock import date_partition_filter
from slotcast.models import backtests, series
from slotcast.operators import campaigns, catalog, placements, samples, targeting
from slotcast.operators.grouping import global_aggregate
from slotcast.plans.run import Days, RunContext
from slotcast.session import run_in_parallel
from slotcast.settings import DEFAULT_SETTINGS, Settings
from slotcast.sources.scratch import materialize
from slotcast.sources.warehouse import distinct_days

YOUNG_ADULT_MIDROLL = {"adPlacement": ("MIDROLL",), "ageBucket": ("18-24", "25-34")}


def list_request_days(run: RunContext) -> list[date]:
    return distinct_days(run.read("ad_requests"))


def _load_content(run: RunContext) -> DataFrame:
    return catalog.build_on_demand_catalog(run.read("cms_records"))


def _build_compact_sample(run: RunContext, days: Days = None) -> DataFrame:
    enriched = samples.build_enriched_sample(
        run.read("ad_requests", days), materialize(_load_content(run)), run.lookups
    )
    return samples.compact_sample(enriched, run.lookups["price_tag"])


def _load_compact_sample(run: RunContext) -> DataFrame:
    """Load the compact sample for analysis, using the stored table if output is persisted."""
    if run.keeps_output:
        return run.daily("compact_sample").fill(
            list_request_days(run), partial(_build_compact_sample, run)
        )
    return _build_compact_sample(run)


def _inventory(run: RunContext) -> DataFrame:
    """Return the daily inventory series for forecasting, using the stored counts if output is persisted."""
    if run.keeps_output:
        return store_inventory(run, list_request_days(run))
    inventory = placements.build_daily_series(
        placements.aggregate_raw_counts(run.read("ad_requests")),
        run.lookups["placement"],
    )
    return materialize(inventory.drop("requests"))


def _to_time_series(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        "ad_placement", F.col("cd").alias("ds"), F.col("inventory").alias("y")
    )


def store_content(run: RunContext) -> DataFrame:
    """Overwrite the content catalog and snapshot it under the run date, so that a resumed run uses the same version."""
    return run.snapshot(
        "content_catalog_used",
        lambda: run.warehouse.replace("content_catalog", _load_content(run)),
    )


def store_backup(run: RunContext, days: Collection[date]) -> DataFrame:
    return run.daily("request_backup").fill(
        days,
        lambda missing_days: samples.sample_users(
            run.read("ad_requests", missing_days), samples.BACKUP_MODULUS
        ),
    )


def store_enriched(
    run: RunContext, days: Collection[date], requests: DataFrame, content: DataFrame
) -> DataFrame:
    sample = run.daily("enriched_requests").fill(
        days,
        lambda missing_days: samples.build_enriched_sample(
            requests.filter(date_partition_filter(missing_days)), content, run.lookups
        ),
    )
    run.daily("enriched_request_summary").fill(
        days,
        lambda missing_days: samples.summarize_sample(
            sample.filter(date_partition_filter(missing_days))
        ),
    )
    return sample


def store_index(
    run: RunContext, days: Collection[date], compact_sample: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Backfill the missing date partitions of the inverted index and the forward table."""

    @cache
    def assign_row_ids(*missing_days: date) -> DataFrame:
        return materialize(
            targeting.with_row_ids(
                compact_sample.filter(date_partition_filter(missing_days))
            )
        )

    index = run.daily("targeting_index").fill(
        days,
        lambda missing_days: targeting.build_inverted_index(
            assign_row_ids(*missing_days)
        ),
    )
    forward = run.daily("targeting_rows").fill(
        days,
        lambda missing_days: targeting.forward_table(assign_row_ids(*missing_days)),
    )
    return index, forward


def store_inventory(run: RunContext, days: Collection[date]) -> DataFrame:
    counts = run.daily("placement_counts").fill(
        days,
        lambda missing_days: placements.aggregate_raw_counts(
            run.read("ad_requests", missing_days)
        ),
    )
    inventory = placements.build_daily_series(counts, run.lookups["placement"])
    return run.snapshot("placement_inventory", inventory, partition_by=["ad_placement"])


def store_forecast(run: RunContext, inventory: DataFrame) -> DataFrame:
    history = _to_time_series(inventory)
    start = global_aggregate(history, F.date_add(F.max("ds"), 1))

    def build_forecast() -> DataFrame:
        return series.forecast(
            history, run.day_effects, "ad_placement", series.INVENTORY_MODEL, start
        ).drop("yearly")

    forecast = run.snapshot(
        "placement_forecast",
        build_forecast,
        partition_by=["ad_placement"],
        publish=True,
    )
    run.snapshot(
        "placement_forecast_json", placements.build_forecast_json(forecast), "text"
    )
    return forecast


def store_backtest(run: RunContext, inventory: DataFrame) -> DataFrame:
    def run_backtest() -> DataFrame:
        return backtests.backtest_rolling_origin(
            _to_time_series(inventory),
            run.day_effects,
            "ad_placement",
            series.INVENTORY_MODEL,
            backtests.PLACEMENT_SCHEMES,
        )

    folds = run.snapshot("placement_backtest", run_backtest)
    errors = backtests.summarize_backtest_errors(folds, "ad_placement")
    run.snapshot(
        "placement_forecast_errors", errors, partition_by=["ad_placement"], publish=True
    )
    return folds


def content_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the unified catalog of episodes, movies and clips."""
    return store_content(RunContext(spark, data_dir, settings))


def request_backup_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Back up all requests of a deterministic 25% user sample to keep history beyond the full log's retention."""
    run = RunContext(spark, data_dir, settings)
    return store_backup(run, list_request_days(run)).select(
        "cd",
        "hr",
        "adv_id",
        "user_hash",
        "request_id",
        "break_id",
        "ad_placement",
        "content_id",
    )


def enriched_request_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the on-demand requests of a 1% user sample, cleaned and enriched with content metadata."""
    run = RunContext(spark, data_dir, settings)
    return store_enriched(
        run,
        list_request_days(run),
        run.read("ad_requests"),
        materialize(_load_content(run)),
    )


def compact_vod_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the weighted 1-in-300 sample of video breaks for ``redo_days``, or for all days in the log if unset."""
    run = RunContext(spark, data_dir, settings)
    table = run.daily("compact_sample")
    days = distinct_days(run.read("ad_requests", settings.redo_days or None))
    for downstream_table in ("targeting_index", "targeting_rows"):
        run.daily(downstream_table).reopen(days)
    table.replace(_build_compact_sample(run), days)
    return table.read(days)


def targeting_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Index each day of the compact sample, and report the volumes per tag from the stored index."""
    run = RunContext(spark, data_dir, settings)
    return targeting.aggregate_tag_volumes(
        *store_index(run, list_request_days(run), _load_compact_sample(run))
    )


def targeted_inventory(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    criteria: Mapping[str, Collection[str]] = YOUNG_ADULT_MIDROLL,
) -> DataFrame:
    """Query the index to estimate the daily users, breaks and slots matching a campaign's targeting criteria."""
    run = RunContext(spark, data_dir, settings)
    return targeting.search(
        *store_index(run, list_request_days(run), _load_compact_sample(run)), criteria
    )


def campaign_supply_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast the eligible video breaks for each running or planned ad set, and their coverage of its target.

    Ad sets with malformed targeting are quarantined along with the invalid entries.
    """
    run = RunContext(spark, data_dir, settings)
    (index, forward), forecast, _ = run_in_parallel(
        spark,
        [
            lambda: store_index(run, list_request_days(run), _load_compact_sample(run)),
            lambda: store_forecast(run, _inventory(run)),
            lambda: run.snapshot(
                "rejected_ad_sets", campaigns.rejected(run.read("ad_sets"))
            ),
        ],
    )
    return run.snapshot(
        "campaign_supply_forecast",
        campaigns.supply(run.read("ad_sets"), index, forward, forecast),
    )


def targeting_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the on-demand inventory of every combination of placement, gender, age and interest."""
    compact_sample = _load_compact_sample(RunContext(spark, data_dir, settings))
    return targeting.estimate_availability(
        compact_sample, ["ad_placement", "gender", "age_bucket", "ibt"]
    ).withColumnRenamed("ibt", "interest")


def sample_accuracy_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the sampling error of each scaled-up user sample against the full log."""
    run = RunContext(spark, data_dir, settings)
    return samples.compute_sampling_errors(
        run.read("ad_requests"), run.lookups["placement"]
    )


def placement_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally aggregate the full request log and update the daily inventory series per placement."""
    run = RunContext(spark, data_dir, settings)
    return store_inventory(run, list_request_days(run))


def placement_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each placement's daily inventory for a year, and publish it as a table and as JSON."""
    run = RunContext(spark, data_dir, settings)
    return store_forecast(run, _inventory(run))


def placement_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a rolling-origin backtest of the placement model and publish its forecast errors."""
    run = RunContext(spark, data_dir, settings)
    return store_backtest(run, _inventory(run))
