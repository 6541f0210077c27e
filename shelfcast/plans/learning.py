"""Steps shared by the training, tuning and evaluation jobs.

``df`` holds materialized model rows with a ``split`` column and at least one training row. Every
model is saved, and reloaded before it is returned, so reports describe the saved models.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from shelfcast.functions.statistics import rmse
from shelfcast.models.lstm import LstmSettings, compute_loss_curve, train_lstm
from shelfcast.models.saved import Model, load_model
from shelfcast.models.trees.settings import (
    BoostingSettings,
    ForestSettings,
    EnsembleSettings,
)
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.models.tuning import BOOSTING_STUDY, FOREST_STUDY, Study, run_trials
from shelfcast.operators.evaluation import ensemble_mean
from shelfcast.operators.scaling import compute_value_ranges
from shelfcast.operators.splits import get_train_validation
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import LABEL, MODEL_INPUTS, SERIES_MONTH_KEYS
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize

FOREST = "RandomForest"
BOOSTED = "BoostedTrees"
LSTM = "LSTM"
LSTM_HISTORY = "lstm_history"
LSTM_LOSS_CURVE = "lstm_loss_curve"

# Maps each model's leaderboard name to its prediction column.
PREDICTION_COLUMNS = {
    FOREST: "forest",
    BOOSTED: "boosted",
    LSTM: "lstm",
    "Ensemble": "ensemble",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for all ML models and hyperparameter searches."""

    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    lstm: LstmSettings = LstmSettings()
    forest_study: Study = FOREST_STUDY
    boosting_study: Study = BOOSTING_STUDY
    trials_per_session: int = 20

    def untuned_trees(self) -> dict[str, EnsembleSettings]:
        """Return the settings of both tree models, keyed by saved model name."""
        return {FOREST: self.forest, BOOSTED: self.boosting}

    def studies(self, suffix: str = "") -> dict[str, Study]:
        """Return both studies, keyed by the name under which their best model is saved."""
        return {
            FOREST + suffix: self.forest_study,
            BOOSTED + suffix: self.boosting_study,
        }


def has_training_rows(df: DataFrame) -> bool:
    return not get_train_validation(df)[0].isEmpty()


def build_tree_trainer(df: DataFrame) -> TreeTrainer:
    """Create a ``TreeTrainer`` for the training set."""
    return TreeTrainer(get_train_validation(df)[0])


def save_and_reload(workspace: Workspace, name: str, model: Model) -> Model:
    """Save a model and load it back."""
    model.save(workspace.models, name)
    return load_model(workspace.models, name)


def fit_trees(
    workspace: Workspace,
    trainer: TreeTrainer,
    settings_by_name: Mapping[str, EnsembleSettings],
) -> list[Model]:
    """Fit and save one tree ensemble per entry in ``settings_by_name``."""

    def fit(name: str) -> Model:
        return save_and_reload(workspace, name, trainer.fit(settings_by_name[name]))

    return run_concurrently(
        workspace.spark, [partial(fit, name) for name in settings_by_name]
    )


def fit_lstm(
    workspace: Workspace,
    df: DataFrame,
    settings: LstmSettings,
    scale_on_all: bool = True,
) -> Model:
    """Train and save the LSTM, and write the loss of each epoch.

    With ``scale_on_all`` the scaling ranges include the validation set, which is otherwise
    excluded from training.
    """
    train, _ = get_train_validation(df)
    ranges = compute_value_ranges(df if scale_on_all else train, MODEL_INPUTS)
    epoch_models = train_lstm(train, settings, ranges)
    loss_curve = workspace.report(LSTM_LOSS_CURVE, compute_loss_curve(epoch_models, df))
    epochs = sort_array(collect_list(struct("epoch", "loss", "val_loss")))
    history = loss_curve.agg(
        epochs["loss"].alias("loss"), epochs["val_loss"].alias("val_loss")
    )
    workspace.models.replace(LSTM_HISTORY, history, file_format="json")
    return save_and_reload(workspace, LSTM, epoch_models[-1])


def fit_all(
    workspace: Workspace,
    df: DataFrame,
    config: TrainingConfig,
    scale_on_all: bool = True,
) -> list[Model]:
    """Fit and save the random forest, boosted trees and LSTM with their untuned settings."""
    tree_models, lstm_model = run_concurrently(
        workspace.spark,
        [
            lambda: fit_trees(
                workspace, build_tree_trainer(df), config.untuned_trees()
            ),
            lambda: fit_lstm(workspace, df, config.lstm, scale_on_all),
        ],
    )
    return [*tree_models, lstm_model]


def tune(
    workspace: Workspace,
    df: DataFrame,
    trainer: TreeTrainer,
    studies: Mapping[str, Study],
    total_trials: int,
) -> None:
    """Run each study up to ``total_trials`` trials and save its best model under the given name.

    A random forest is refitted on the training set. Boosted trees are refitted on all rows, so
    their later validation error is optimistic; ``time_comparison`` avoids this data leakage.
    """
    run_trials(
        studies.values(),
        trainer,
        get_train_validation(df)[1],
        workspace.trials,
        total_trials,
    )

    def refit(name: str) -> None:
        settings = studies[name].best(workspace.trials, total_trials).settings
        refit_trainer = (
            trainer if isinstance(settings, ForestSettings) else TreeTrainer(df)
        )
        refit_trainer.fit(settings).save(workspace.models, name)

    run_concurrently(workspace.spark, [partial(refit, name) for name in studies])


def predict_validation(model: Model, df: DataFrame) -> DataFrame:
    """Return each validation row's ``prediction``, with the overall ``rmse`` on every row."""
    predicted = model.transform(get_train_validation(df)[1]).select(
        *SERIES_MONTH_KEYS, LABEL, "prediction"
    )
    scored = materialize(predicted)
    return scored.withColumn(
        "rmse", scored.agg(rmse(col(LABEL), col("prediction"))).scalar()
    )


def score_all(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add the random forest, boosted trees and LSTM predictions, and their ensemble mean."""
    *model_cols, ensemble_col = PREDICTION_COLUMNS.values()
    for column, model in zip(model_cols, models, strict=True):
        df = model.transform(df, column)
    return df.withColumn(ensemble_col, ensemble_mean(model_cols))
