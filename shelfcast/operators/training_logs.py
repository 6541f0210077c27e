"""Reports on stored hyperparameter tuning trials and neural network training logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    floor,
    from_json,
    get,
    inline,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
)

from shelfcast.functions.parsing import finite_or_null

_LOSS_FIELDS = "loss: array<double>, val_loss: array<double>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BARE_NON_FINITE = r"(?<=[\[,:\s])(?:NaN|-?Infinity)(?=[\],}\s])"


def build_tuning_history(trials: DataFrame, block_size: int = 65_536) -> DataFrame:
    """Add ``best_rmse``, the study's running minimum RMSE, and whether the trial ``improved`` it.

    Failed trials get a null ``rmse``. The running minimum is computed within blocks of trial
    numbers and then across the block minima, so a very large study still spreads over many tasks.
    """
    bucketed_trials = trials.withColumns(
        {
            "rmse": finite_or_null(col("rmse")),
            "_block": floor(col("trial") / block_size),
        }
    )

    def preceding_min_rmse(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.min("rmse").over(window.rowsBetween(Window.unboundedPreceding, -1))

    prior_block_minima = (
        bucketed_trials.groupBy("study", "_block")
        .agg(F.min("rmse").alias("rmse"))
        .select(
            "study", "_block", preceding_min_rmse("_block", "study").alias("_carried")
        )
    )
    previous_best = least("_carried", preceding_min_rmse("trial", "study", "_block"))
    return bucketed_trials.join(prior_block_minima, ["study", "_block"]).select(
        *trials.columns,
        least("rmse", previous_best).alias("best_rmse"),
        coalesce(col("rmse") < previous_best, col("rmse").isNotNull()).alias(
            "improved"
        ),
    )


def get_best_trials(trials: DataFrame) -> DataFrame:
    """Return each study's trial with the lowest finite RMSE, breaking ties by earliest trial."""
    scored = trials.filter(finite_or_null(col("rmse")).isNotNull())
    best = min_by(struct("trial", "params", "rmse"), struct("rmse", "trial"))
    per_study = scored.groupBy("study").agg(
        best.alias("best"), count("*").alias("scored_trials")
    )
    return per_study.select("study", "best.*", "scored_trials")


def get_best_params(trials: DataFrame) -> DataFrame:
    """Explode the result of ``get_best_trials`` into one row per hyperparameter."""
    entries = get_best_trials(trials).select(
        "*", posexplode_outer("params").alias("index", "entry")
    )
    param_no = (col("index") + 1).alias("param_no")
    return entries.select(
        "study", param_no, "entry.*", "trial", "rmse", "scored_trials"
    )


def add_best_flag(trials: DataFrame) -> DataFrame:
    """Add ``is_best``, true for the best trial of each study that has a scored trial."""
    best_trials = get_best_trials(trials).select(
        "study", "trial", lit(True).alias("is_best")
    )
    return trials.join(best_trials, ["study", "trial"], "left").fillna(
        {"is_best": False}
    )


def parse_loss_history(logs: DataFrame) -> DataFrame:
    """Parse the JSON ``history`` column into one row per run and epoch, skipping malformed JSON."""
    # Spark's JSON reader stops after the first value. Wrapping the text and appending a sentinel
    # field detects trailing garbage; the corrupt-record column detects fields of the wrong type.
    sanitized = regexp_replace("history", _BARE_NON_FINITE, "null")
    wrapped = concat(lit('{"runs": ['), sanitized, lit('], "complete": true}'))
    schema = f"runs array<struct<{_LOSS_FIELDS}>>, complete boolean, unreadable string"
    options = {**_STRICT_JSON, "columnNameOfCorruptRecord": "unreadable"}
    parsed = logs.select("run_id", inline(array(from_json(wrapped, schema, options))))
    is_valid = col("complete") & isnull("unreadable") & (array_size("runs") == 1)
    loss_cols = ("loss", "val_loss")
    loss_arrays = parsed.filter(is_valid).select(
        "run_id",
        *(coalesce(get("runs", 0)[name], array()).alias(name) for name in loss_cols),
    )
    epochs = loss_arrays.select(
        "run_id", posexplode(arrays_zip(*loss_cols)).alias("index", "entry")
    )
    return epochs.select(
        "run_id",
        (col("index") + 1).alias("epoch"),
        *(finite_or_null(col("entry")[name]).alias(name) for name in loss_cols),
    )
