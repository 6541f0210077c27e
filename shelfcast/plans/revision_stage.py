"""Apply sales revisions to the stored tables incrementally.

Every step depends only on the revisions and the current table state, never on what an earlier step
changed. The job is therefore idempotent and safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from shelfcast.functions.matching import null_safe_anti_join
from shelfcast.models.forecasting import sarima_forecast
from shelfcast.operators.features import (
    build_monthly_features,
    get_initial_oil_prices,
    series_key,
)
from shelfcast.operators.monthly import aggregate_monthly_sales
from shelfcast.operators.revisions import (
    merge_revisions,
    get_revised_months,
    get_latest_revisions,
    add_revised_flag,
    add_revision_metadata,
)
from shelfcast.plans.cleaning_stage import (
    CLEAN_SALES,
    CLEAN_STORES,
    read_store_histories,
)
from shelfcast.plans.feature_stage import (
    YEAR_PARTITIONING,
    FEATURES_TABLE,
    MONTHLY_SALES_TABLE,
    read_features,
    read_rollups,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SERIES_KEYS, SERIES_MONTH_KEYS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import partition_by_hash

SERIES_FORECASTS_TABLE = "sarima_forecasts"

_STORE_PARTITIONING = partition_by_hash("store_nbr", 16)


def upsert_sales(workspace: Workspace, revisions: DataFrame) -> DataFrame:
    """Merge raw revisions into the stored clean sales, and return that table."""
    _upsert_partitions(workspace, materialize(get_latest_revisions(revisions)))
    return add_revision_metadata(workspace.tables.read(CLEAN_SALES)).drop("received_at")


def refresh_features(workspace: Workspace, revisions: DataFrame) -> DataFrame:
    """Merge raw revisions, update the monthly tables, and return the features with ``revised``."""
    tables = workspace.tables
    latest_revisions = materialize(get_latest_revisions(revisions))
    merged_sales = tables.read(
        CLEAN_SALES, _upsert_partitions(workspace, latest_revisions)
    )
    # Spark would push a semi join below the aggregation, where it may shuffle every daily row.
    totals = aggregate_monthly_sales(merged_sales).join(
        get_revised_months(latest_revisions), list(SERIES_MONTH_KEYS)
    )
    tables.upsert(MONTHLY_SALES_TABLE, totals, SERIES_MONTH_KEYS, YEAR_PARTITIONING)

    # Revisions add months but never remove one. A series' features can thus change only if it was
    # revised itself, or if its initial oil price is filled from a revised series.
    rollups = read_rollups(workspace)
    revised_series = latest_revisions.select(series_key().alias("cause"))
    affected_series = materialize(
        get_initial_oil_prices(rollups)
        .withColumn("cause", explode(array("series", "lent_by")))
        .join(revised_series.distinct(), "cause", "semi")
        .select("series", "opening_price")
        .distinct()
    )
    rebuilt = build_monthly_features(
        rollups, tables.read(CLEAN_STORES), affected_series
    )
    changed = null_safe_anti_join(rebuilt, read_features(workspace), rebuilt.columns)
    tables.upsert(FEATURES_TABLE, changed, SERIES_MONTH_KEYS, YEAR_PARTITIONING)
    return add_revised_flag(read_features(workspace), latest_revisions)


def save_baseline_forecasts(workspace: Workspace) -> None:
    """Forecast every series from the stored clean sales, as a baseline for later revisions."""
    forecasts = sarima_forecast(
        aggregate_monthly_sales(workspace.tables.read(CLEAN_SALES))
    )
    baseline_cols = {"revised": lit(False), "previous_forecast": col("forecast")}
    workspace.tables.replace(
        SERIES_FORECASTS_TABLE,
        forecasts.withColumns(baseline_cols),
        _STORE_PARTITIONING,
    )


def refresh_forecasts(workspace: Workspace, revisions: DataFrame) -> DataFrame:
    """Merge raw revisions, refit the affected series, and return the stored forecasts.

    ``previous_forecast`` keeps the month's value from ``save_baseline_forecasts``, which runs first
    if the table does not exist yet. Only the store buckets of the revised series are read.
    """
    tables = workspace.tables
    latest_revisions = materialize(get_latest_revisions(revisions))
    if not tables.exists(SERIES_FORECASTS_TABLE):
        save_baseline_forecasts(workspace)
    histories = read_store_histories(
        workspace, _upsert_partitions(workspace, latest_revisions)
    )
    monthly = materialize(aggregate_monthly_sales(histories))
    revised_series = latest_revisions.select(*SERIES_KEYS).distinct()
    refitted = sarima_forecast(monthly.join(revised_series, list(SERIES_KEYS), "semi"))
    existing = tables.read(
        SERIES_FORECASTS_TABLE,
        tables.partitions_of(SERIES_FORECASTS_TABLE, latest_revisions),
    )
    previous = existing.select(*SERIES_MONTH_KEYS, "previous_forecast")
    updates = refitted.withColumn("revised", lit(True)).join(
        previous, list(SERIES_MONTH_KEYS), "left"
    )
    # Upserting on the series key alone also removes months that are no longer in the future.
    tables.upsert(SERIES_FORECASTS_TABLE, updates, SERIES_KEYS, _STORE_PARTITIONING)
    return tables.read(SERIES_FORECASTS_TABLE)


def _upsert_partitions(workspace: Workspace, latest_revisions: DataFrame) -> set[str]:
    """Rewrite the clean sales partitions that have a revision, and return their names."""
    tables = workspace.tables
    affected_partitions = tables.partitions_of(CLEAN_SALES, latest_revisions)
    if affected_partitions:
        unchanged, merged = merge_revisions(
            tables.read(CLEAN_SALES, affected_partitions), latest_revisions
        )
        tables.replace_partitions(CLEAN_SALES, merged, unchanged)
    return affected_partitions
