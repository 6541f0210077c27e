"""The output directory shared by all jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.scratch import create_scratch_dir
from shelfcast.sources.store import TableStore
from shelfcast.sources.trial_log import TrialLog

log = logging.getLogger(__name__)


class Workspace:
    """Raw, clean and monthly tables, models, exports and reports under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.raw = TableStore(spark, f"{self.root}/raw")
        self.tables = TableStore(spark, f"{self.root}/tables")
        self.models = TableStore(spark, f"{self.root}/models")
        self.exports = TableStore(spark, f"{self.root}/exports")
        self.reports = TableStore(spark, f"{self.root}/reports")
        self.trials = TrialLog(self.models)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the shared checkpoint directory, kept until the app exits."""
        return cls(spark, create_scratch_dir(spark, "workspace"))

    def branch(self, name: str) -> "Workspace":
        """Return a nested workspace for an experiment that must not overwrite the main models."""
        return Workspace(self.spark, f"{self.root}/experiments/{name}")

    def report(self, name: str, summary: DataFrame) -> DataFrame:
        """Write a small summary as a single CSV file and read it back."""
        sorted_summary = summary.repartition(1).sortWithinPartitions(*summary.columns)
        self.reports.replace(name, sorted_summary, file_format="csv")
        log.info("report %s: %s", name, *self.reports.locations(name))
        return self.reports.read(name)

    def stream_state(self, job: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/streams/{job}"
