"""Queries for the feature table and the model datasets derived from it."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import features, scaling, splits
from shelfcast.operators.monthly import Rollups
from shelfcast.operators.ordering import take_first_rows
from shelfcast.operators.profiling import table_profile
from shelfcast.plans import feature_stage
from shelfcast.plans.workspace import Workspace
from shelfcast.queries.inputs import clean_tables
from shelfcast.queries.rollups import materialize_rollups
from shelfcast.schemas import LABEL, MODEL_INPUTS, SERIES_MONTH_KEYS
from shelfcast.sources.exports import export_sorted_csv, read_sorted_csv
from shelfcast.sources.scratch import materialize

# The columns shown in the preview, in order.
_PREVIEW_COLUMNS = (
    "month",
    "sales",
    "sales_lag_1",
    "sales_lag_3",
    "sales_lag_6",
    "sales_lag_12",
    "sales_roll_3",
    "sales_roll_6",
    "month_of_year",
    "year",
    "holiday_count",
    "oil_price",
)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``monthly_features`` rows as a lazy DataFrame over the materialized rollups."""
    cleaned = clean_tables(spark, data_dir)
    return features.build_monthly_features(materialize_rollups(cleaned), cleaned.stores)


def create_feature_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace containing the monthly rollups and the feature table."""
    workspace = Workspace.temporary(spark)
    feature_stage.build_tables(workspace, clean_tables(spark, data_dir))
    return workspace


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature stage and return its 20 columns, one row per store, family and month."""
    return feature_stage.run(Workspace.temporary(spark), clean_tables(spark, data_dir))


def export_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table as sorted CSV and read it back."""
    exports = Workspace.temporary(spark).exports
    export_sorted_csv(
        exports, "features_csv", feature_table(spark, data_dir), SERIES_MONTH_KEYS
    )
    return read_sorted_csv(exports, "features_csv")


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete feature rows with their label and ten model inputs."""
    return features.select_model_rows(feature_table(spark, data_dir))


def rollups_and_model_rows(
    spark: SparkSession, data_dir: str
) -> tuple[Rollups, DataFrame]:
    """Materialize the monthly rollups and ``model_rows`` from a single scan of the daily tables."""
    cleaned = clean_tables(spark, data_dir)
    rollups = materialize_rollups(cleaned)
    df = features.select_model_rows(
        features.build_monthly_features(rollups, cleaned.stores)
    )
    return rollups, materialize(df)


def split_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``model_rows`` with ``position`` and ``split`` columns added."""
    return splits.positional_split(model_rows(spark, data_dir))


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split model rows 80/20 into train and validation sets, ordered by store, family and month."""
    return split_model_rows(spark, data_dir).select(
        *SERIES_MONTH_KEYS, LABEL, "position", "split"
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model rows with each feature min-max scaled to [0, 1]."""
    return scaling.minmax_scale(materialize(model_rows(spark, data_dir)), MODEL_INPUTS)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten complete feature rows."""
    preview_df = take_first_rows(
        model_rows(spark, data_dir), SERIES_MONTH_KEYS, 10, "position"
    )
    return features.add_calendar_features(preview_df).select(
        "position", *_PREVIEW_COLUMNS
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table's row count and per-column null counts."""
    return table_profile(feature_table(spark, data_dir)).drop("text_length")
