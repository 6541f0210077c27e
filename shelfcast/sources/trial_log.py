"""Persistent log of hyperparameter tuning trials, with one row per study and trial."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from shelfcast.functions.parsing import finite_or_null
from shelfcast.sources.store import TableStore

TRIALS_TABLE = "trials"
TRIAL_KEY = ["study", "trial"]

_PARAM_TYPE = pa.struct({"name": pa.string(), "value": pa.float64()})
_SCHEMA = pa.schema(
    {
        "study": pa.string(),
        "trial": pa.int32(),
        "params": pa.list_(_PARAM_TYPE),
        "rmse": pa.float64(),
    }
)


class TrialLog:
    """An append-only table of trials, created on first write."""

    def __init__(self, store: TableStore, name: str = TRIALS_TABLE):
        self._store, self._name = store, name

    def read(self, study: str | None = None) -> DataFrame:
        """Return the logged trials, optionally filtered to one study."""
        if not self._store.exists(self._name):
            return self._store.spark.createDataFrame(_SCHEMA.empty_table())
        trials_df = self._store.read(self._name)
        return trials_df if study is None else trials_df.filter(col("study") == study)

    def record(
        self, study: str, trial: int, params: Mapping[str, float | None], rmse: float
    ) -> None:
        """Append a completed trial. The caller must ensure that its trial number is unused."""
        param_entries = [
            {"name": name, "value": value} for name, value in params.items()
        ]
        row = {"study": study, "trial": trial, "params": param_entries, "rmse": rmse}
        trial_df = self._store.spark.createDataFrame(
            pa.Table.from_pylist([row], _SCHEMA)
        )
        self._store.append(self._name, trial_df)

    def merge(self, trials_df: DataFrame) -> None:
        """Deduplicate the trials and append those not yet logged, preserving extra columns."""
        new_trials_df = trials_df.join(
            self.read().select(*TRIAL_KEY), TRIAL_KEY, "left_anti"
        )
        self._store.append(self._name, new_trials_df.dropDuplicates(TRIAL_KEY))

    def progress(self, snapshot_df: DataFrame) -> DataFrame:
        """Return each study's trial counts relative to an earlier snapshot, and its next trial number."""
        existing_keys_df = snapshot_df.select(*TRIAL_KEY, lit(True).alias("kept"))
        return (
            self.read()
            .join(existing_keys_df, TRIAL_KEY, "left")
            .groupBy("study")
            .agg(
                count("kept").alias("kept_trials"),
                count_if(isnull("kept")).alias("added_trials"),
                count_if(finite_or_null(col("rmse")).isNull()).alias("failed_trials"),
                (F.max("trial").cast("bigint") + 1).alias("next_trial"),
            )
        )
