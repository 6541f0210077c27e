"""Build the monthly tables and the feature table from the clean tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.operators.features import select_model_rows, build_monthly_features
from shelfcast.operators.monthly import Rollups, build_rollups
from shelfcast.operators.splits import positional_split
from shelfcast.plans.cleaning_stage import read_clean
from shelfcast.plans.workspace import Workspace
from shelfcast.session import run_concurrently
from shelfcast.sources.exports import export_parquet_or_csv
from shelfcast.sources.inputs import Sources
from shelfcast.sources.store import partition_by_year

log = logging.getLogger(__name__)

FEATURES_TABLE = "monthly_sales_features"
MONTHLY_SALES_TABLE = "monthly_sales"
MONTHLY_TABLES = tuple(f"monthly_{name}" for name in Rollups._fields)

# For the two tables that revisions update. Most revisions are recent, so old years stay untouched.
YEAR_PARTITIONING = partition_by_year("month")


def read_rollups(workspace: Workspace) -> Rollups:
    return Rollups(*map(workspace.tables.read, MONTHLY_TABLES))


def read_features(workspace: Workspace) -> DataFrame:
    return workspace.tables.read(FEATURES_TABLE)


def read_split(workspace: Workspace) -> DataFrame:
    """Read the complete rows of the feature table and assign the train/validation split."""
    return positional_split(select_model_rows(read_features(workspace))).drop(
        "position"
    )


def build_tables(workspace: Workspace, clean_tables: Sources) -> None:
    """Overwrite the four monthly tables and the feature table."""
    writes = (
        partial(
            workspace.tables.replace,
            name,
            df,
            YEAR_PARTITIONING if name == MONTHLY_SALES_TABLE else None,
        )
        for name, df in zip(MONTHLY_TABLES, build_rollups(clean_tables), strict=True)
    )
    run_concurrently(workspace.spark, writes)
    features = build_monthly_features(read_rollups(workspace), clean_tables.stores)
    workspace.tables.replace(FEATURES_TABLE, features, YEAR_PARTITIONING)


def run(workspace: Workspace, clean_tables: Sources | None = None) -> DataFrame:
    """Build, export and return the feature table, by default from the stored clean tables."""
    build_tables(workspace, clean_tables or read_clean(workspace))
    features = read_features(workspace)
    exported = export_parquet_or_csv(workspace.exports, FEATURES_TABLE, features)
    log.info("features exported to %s", exported)
    return features
