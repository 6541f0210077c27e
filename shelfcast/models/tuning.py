"""Resumable random search (Bergstra and Bengio, 2012) over tree ensemble hyperparameters."""

import logging
import math
import random
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_entries

from shelfcast.models.trees.settings import (
    BoostingSettings,
    ForestSettings,
    EnsembleSettings,
)
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.operators.training_logs import get_best_trials, add_best_flag
from shelfcast.session import run_concurrently
from shelfcast.sources.trial_log import TrialLog

log = logging.getLogger(__name__)


class SearchRange(NamedTuple):
    """An inclusive range for one hyperparameter. Integer bounds yield integer values."""

    low: float
    high: float
    logarithmic: bool = False

    @property
    def whole(self) -> bool:
        return isinstance(self.low, int)

    def draw(self, rng: random.Random) -> float:
        if self.whole:
            return rng.randint(self.low, self.high)
        if self.logarithmic:
            return math.exp(rng.uniform(math.log(self.low), math.log(self.high)))
        return rng.uniform(self.low, self.high)


class BestTrial(NamedTuple):
    trial: int
    settings: EnsembleSettings
    rmse: float


@dataclass(frozen=True)
class Study:
    """A named hyperparameter search, defined by its base settings and search space.

    ``lacking`` lists parameters that other learners support but this one does not. Reports include
    them as null columns, so that the schema matches external logs.
    """

    name: str
    base: EnsembleSettings
    space: Mapping[str, SearchRange]
    lacking: tuple[str, ...] = ()

    def propose(self, trial: int) -> dict[str, float]:
        """Sample parameters seeded by the trial number, so trials can run in any order."""
        rng = random.Random(f"{self.base.seed}/{self.name}/{trial}")
        return {
            name: search_range.draw(rng) for name, search_range in self.space.items()
        }

    def settings(self, params: Mapping[str, float]) -> EnsembleSettings:
        """Override the base settings with ``params``, cast back from the trial log's doubles."""
        param_types = {
            name: int if search_range.whole else float
            for name, search_range in self.space.items()
        }
        return replace(
            self.base,
            **{
                name: param_type(params[name])
                for name, param_type in param_types.items()
            },
        )

    def best(self, trial_log: TrialLog, until: float = math.inf) -> BestTrial:
        """Return the logged trial with the lowest RMSE among those numbered below ``until``."""
        best_row = get_best_trials(
            trial_log.read(self.name).filter(col("trial") < until)
        ).first()
        if best_row is None:
            raise LookupError(f"study {self.name} has no scored trial")
        params = dict(best_row.params)
        log.info(
            "%s: best trial %d, rmse %g, %s",
            self.name,
            best_row.trial,
            best_row.rmse,
            params,
        )
        return BestTrial(best_row.trial, self.settings(params), best_row.rmse)

    def parameter_columns(self) -> list[Column]:
        """Expand a logged trial's ``params`` into one typed column per parameter."""
        params = map_from_entries("params")
        tuned_cols = [
            params[name].cast("int" if search_range.whole else "double").alias(name)
            for name, search_range in self.space.items()
        ]
        return tuned_cols + [
            lit(None).cast("double").alias(name) for name in self.lacking
        ]

    def results(self, trial_log: TrialLog) -> DataFrame:
        """Return the logged trials with their parameters and an ``is_best`` flag."""
        flagged_df = add_best_flag(trial_log.read(self.name))
        return flagged_df.select(
            "study", "trial", *self.parameter_columns(), "rmse", "is_best"
        )


# Search spaces for the random forest and gradient boosting studies.
FOREST_STUDY = Study(
    "rf_study",
    ForestSettings(),
    {
        "n_estimators": SearchRange(100, 500),
        "max_depth": SearchRange(5, 20),
        "min_samples_split": SearchRange(2, 10),
        "min_samples_leaf": SearchRange(1, 5),
    },
)
BOOSTING_STUDY = Study(
    "xgb_study",
    BoostingSettings(rounds=200),
    {
        "max_depth": SearchRange(3, 10),
        "eta": SearchRange(0.01, 0.3, logarithmic=True),
        "subsample": SearchRange(0.6, 1.0),
        "colsample": SearchRange(0.6, 1.0),
    },
    lacking=("leaf_penalty",),
)


def run_trials(
    studies: Collection[Study],
    trainer: TreeTrainer,
    validation_df: DataFrame,
    trial_log: TrialLog,
    until: int,
    num_threads: int = 8,
) -> None:
    """Run each study until it has ``until`` trials, logging each trial as it completes.

    Each trial is a separate distributed fit, and up to ``num_threads`` run concurrently. Logged
    trials are skipped, so repeating the call resumes an interrupted search.
    """

    def run_trial(study: Study, trial: int) -> None:
        params = study.propose(trial)
        trial_log.record(
            study.name,
            trial,
            params,
            trainer.rmse(study.settings(params), validation_df),
        )

    def get_max_depth(study: Study, trial: int) -> int:
        return study.settings(study.propose(trial)).max_depth

    is_requested = col("study").isin([study.name for study in studies]) & (
        col("trial") < until
    )
    completed = set(
        map(
            tuple,
            trial_log.read().filter(is_requested).select("study", "trial").collect(),
        )
    )
    pending = [
        (study, trial)
        for trial in range(until)
        for study in studies
        if (study.name, trial) not in completed
    ]
    # The deepest trees take longest, so schedule them first to avoid stragglers.
    pending.sort(key=lambda args: get_max_depth(*args), reverse=True)
    run_concurrently(
        trainer.spark, [partial(run_trial, *args) for args in pending], num_threads
    )
