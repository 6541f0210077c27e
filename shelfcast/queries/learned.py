"""Random forest, boosted trees and LSTM queries: predictions, explanations and forecasts.

The three queries named after a model always retrain it. Scoring and explanation queries reuse
models saved by the same application for the same input files and config, and fit any missing ones.
If the training set is empty, no model is fitted and each query returns an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.saved import Model, load_model
from shelfcast.models.trees.ensembles import CompactEnsemble
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.operators import evaluation, next_month
from shelfcast.operators.ordering import take_last_rows
from shelfcast.operators.splits import get_train_validation
from shelfcast.plans import ablation, evaluation_stage, learning, time_comparison
from shelfcast.plans.learning import (
    BOOSTED,
    FOREST,
    LSTM,
    TrainingConfig,
    has_training_rows,
    fit_trees,
    build_tree_trainer,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.queries.features import (
    create_feature_workspace,
    model_rows,
    rollups_and_model_rows,
    split_model_rows,
)
from shelfcast.queries.finished_runs import FinishedRuns
from shelfcast.queries.inputs import clean_sales
from shelfcast.schemas import HISTORY_COLUMNS, LABEL, MODEL_INPUTS, SERIES_MONTH_KEYS
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize

_KEY_SCHEMA = "store_nbr bigint, family string, month date"
_PREDICTION_SCHEMA = f"{_KEY_SCHEMA}, sales double, prediction double, rmse double"
_SCORES_SCHEMA = f"{_KEY_SCHEMA}, sales double, forest double, boosted double, lstm double, ensemble double"
_LOSS_CURVE_SCHEMA = (
    "epoch int, train_rows bigint, validation_rows bigint, loss double, val_loss double"
)
_ATTRIBUTION_SCHEMA = (
    f"{_KEY_SCHEMA}, feature string, feature_value double, attribution double, base_value double, "
    "prediction double"
)
_FORECAST_SCHEMA = (
    f"{_KEY_SCHEMA}, horizon int, oil_price double, holiday_count bigint, month_of_year int, "
    f"{' double, '.join(HISTORY_COLUMNS)} double, forecast double"
)


def materialize_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model rows with their ``split``, materialized because training makes many passes."""
    return split_model_rows(spark, data_dir).drop("position")


def fit_boosted(
    workspace: Workspace, df: DataFrame, config: TrainingConfig
) -> CompactEnsemble:
    """Fit, save and reload the untuned boosted trees."""
    (model,) = fit_trees(workspace, build_tree_trainer(df), {BOOSTED: config.boosting})
    return model


class _UntunedModels:
    """A data directory's materialized ``rows`` and the three models fitted on their train split."""

    def __init__(self, spark: SparkSession, data_dir: str, config: TrainingConfig):
        self._spark = spark
        self._runs = FinishedRuns(spark, data_dir)
        self._settings = {**config.untuned_trees(), LSTM: config.lstm}
        self.rows = materialize_split(spark, data_dir)
        _, self.validation = get_train_validation(self.rows)

    def fit_and_predict(self, name: str) -> DataFrame:
        if not has_training_rows(self.rows):
            return self._spark.createDataFrame([], _PREDICTION_SCHEMA)
        return learning.predict_validation(self._fit(name), self.rows)

    def score(self, df: DataFrame) -> DataFrame:
        if not has_training_rows(self.rows):
            return self._spark.createDataFrame([], _SCORES_SCHEMA)
        models = run_concurrently(
            self._spark, [partial(self._saved, name) for name in self._settings]
        )
        columns = (*SERIES_MONTH_KEYS, LABEL, *learning.PREDICTION_COLUMNS.values())
        return learning.score_all(df, models).select(*columns)

    def explain(self, df: DataFrame) -> DataFrame:
        if not has_training_rows(self.rows):
            return self._spark.createDataFrame([], _ATTRIBUTION_SCHEMA)
        return self._saved(BOOSTED).explain(
            df.select(*SERIES_MONTH_KEYS, *MODEL_INPUTS)
        )

    def _saved(self, name: str) -> Model:
        previous_run = self._runs.latest(self._settings[name])
        return (
            load_model(previous_run.models, name) if previous_run else self._fit(name)
        )

    def _fit(self, name: str) -> Model:
        workspace = Workspace.temporary(self._spark)
        settings = self._settings[name]
        if name == LSTM:
            model = learning.fit_lstm(workspace, self.rows, settings)
        else:
            (model,) = fit_trees(
                workspace, build_tree_trainer(self.rows), {name: settings}
            )
        self._runs.record(settings, workspace)
        return model


def random_forest(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit and save a 200-tree random forest, and predict on the validation set."""
    return _UntunedModels(spark, data_dir, config).fit_and_predict(FOREST)


def boosted_trees(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit and save a 300-round boosted tree model, and predict on the validation set."""
    return _UntunedModels(spark, data_dir, config).fit_and_predict(BOOSTED)


def lstm_regressor(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train and save a one-step LSTM, and predict on the validation set."""
    return _UntunedModels(spark, data_dir, config).fit_and_predict(LSTM)


def lstm_loss_curve(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train the LSTM and return its training and validation loss per epoch."""
    df = materialize_split(spark, data_dir)
    workspace = Workspace.temporary(spark)
    if not has_training_rows(df):
        return spark.createDataFrame([], _LOSS_CURVE_SCHEMA)
    learning.fit_lstm(workspace, df, config.lstm)
    return workspace.reports.read(learning.LSTM_LOSS_CURVE)


def batch_score(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Score the validation set with the three saved and reloaded models and their ensemble mean."""
    models = _UntunedModels(spark, data_dir, config)
    return models.score(models.validation)


def validation_tail(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the last 50 rows of ``batch_score``, scoring only those rows."""
    models = _UntunedModels(spark, data_dir, config)
    tail_df = take_last_rows(
        models.validation, SERIES_MONTH_KEYS, evaluation_stage.TAIL_POINTS, "point"
    )
    return evaluation_stage.validation_tail(models.score(tail_df))


def tree_attributions(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Compute per-feature Shapley values of the boosted trees' prediction for every model row."""
    models = _UntunedModels(spark, data_dir, config)
    return models.explain(models.rows)


def top_features(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Rank features by mean absolute Shapley value on the validation set."""
    models = _UntunedModels(spark, data_dir, config)
    return evaluation.top_features(models.explain(models.validation))


def model_comparison_by_time(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Rank the models, their ensemble mean and a seasonal naive baseline on the last six months."""
    df = materialize(model_rows(spark, data_dir))
    return time_comparison.compare_models(Workspace.temporary(spark), df, config)


def source_ablation(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Measure each added source's gain over sales-only boosted trees on the last six months."""
    return ablation.run(
        create_feature_workspace(spark, data_dir), config, clean_sales(spark, data_dir)
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Forecast six months per series with boosted trees, feeding predictions back in as lags."""
    rollups, train_df = rollups_and_model_rows(spark, data_dir)
    if train_df.isEmpty():
        return spark.createDataFrame([], _FORECAST_SCHEMA)
    predict = TreeTrainer(train_df).fit(config.boosting).transform
    return next_month.recursive_forecast(
        rollups.sales, rollups.oil, rollups.holidays, predict
    )
