"""Command-line interface for running a single job against a workspace directory."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfcast.operators.features import select_model_rows
from shelfcast.plans import (
    ablation,
    baseline_stage,
    cleaning_stage,
    end_to_end,
    evaluation_stage,
    feature_stage,
    forecast_stage,
    revision_stage,
    time_comparison,
    training_stage,
    tuning_stage,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.session import get_spark
from shelfcast.sources.inputs import read_input, stream_input
from shelfcast.streaming import ingestion, rollups

Job = Callable[[Workspace, argparse.Namespace], DataFrame | None]

# Maps each streaming job name to its start function and input tables.
_STREAM_REGISTRY = {
    "uploads": (ingestion.start_uploads, ["sales_files"]),
    "cleaning": (ingestion.start_cleaning, ["daily_sales"]),
    "monthly-sales": (rollups.start_monthly_sales, ["daily_sales"]),
    "series-lags": (rollups.start_series_lags, ["daily_sales"]),
    "naive-error": (rollups.start_naive_error, ["daily_sales"]),
    "units-per-receipt": (
        rollups.start_sales_per_transaction,
        ["daily_sales", "daily_transactions"],
    ),
}
_BUCKETED_STREAMS = ("series-lags", "naive-error")


def _run_load(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    loaded = cleaning_stage.load_raw(workspace, args.input)
    return cleaning_stage.raw_profile(workspace, loaded)


def _make_revisions_job(job: Callable[[Workspace, DataFrame], DataFrame]) -> Job:
    return lambda ws, args: job(ws, read_input(ws.spark, args.input, "sales_revisions"))


def _make_model_rows_job(job: Callable[[Workspace, DataFrame], DataFrame]) -> Job:
    return lambda workspace, _: job(
        workspace, select_model_rows(feature_stage.read_features(workspace))
    )


def _run_stream(workspace: Workspace, args: argparse.Namespace) -> None:
    start_query, tables = _STREAM_REGISTRY[args.name]
    inputs = (
        stream_input(workspace.spark, args.input, t, args.files_per_batch)
        for t in tables
    )
    bucket_kwargs = {"buckets": args.buckets} if args.name in _BUCKETED_STREAMS else {}
    start_query(
        *inputs, workspace, interval=args.interval, **bucket_kwargs
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Job, help_text: str, reads: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        subparser.add_argument("--output", required=True, help="the workspace folder")
        if reads:
            subparser.add_argument(
                "--input", required=True, help=f"the folder of {reads}"
            )
        return subparser

    add_command(
        "all",
        lambda ws, args: end_to_end.run(ws, args.input),
        "run every stage, resuming after a stop",
        reads="CSV sources",
    )
    add_command(
        "load", _run_load, "load the CSV sources into raw tables", reads="CSV sources"
    )
    add_command(
        "clean",
        lambda ws, args: cleaning_stage.run(ws, args.input),
        "load and clean the CSV sources",
        reads="CSV sources",
    )
    add_command(
        "features",
        lambda ws, _: feature_stage.run(ws),
        "build the monthly feature table",
    )
    add_command(
        "baselines",
        lambda ws, _: baseline_stage.run(ws),
        "forecast with statistical models",
    )
    add_command(
        "backtest",
        lambda ws, _: baseline_stage.run_backtests(ws),
        "backtest those models",
    )
    add_command(
        "train", lambda ws, _: training_stage.run(ws), "fit and tune the learned models"
    )
    add_command(
        "tune",
        lambda ws, args: tuning_stage.run(ws, session=args.session),
        "add a session of trials to both searches",
    ).add_argument("--session", type=int, default=2, help="the session to finish")
    add_command(
        "evaluate",
        lambda ws, args: evaluation_stage.run(ws, args.variant),
        "score the saved models and publish the leaderboard",
    ).add_argument(
        "--variant",
        choices=[training_stage.TUNED, tuning_stage.RETUNED],
        default=training_stage.TUNED,
        help="the tree models of the train job or of the tune job",
    )
    add_command(
        "forecast", lambda ws, _: forecast_stage.run(ws), "publish the next six months"
    )
    add_command(
        "reconcile",
        lambda ws, _: forecast_stage.publish_reconciled(ws),
        "publish forecasts that add up from series to chain",
    )
    add_command(
        "intervals",
        lambda ws, _: forecast_stage.publish_intervals(ws),
        "publish seasonal ARIMA forecasts with prediction intervals",
    )
    add_command(
        "rank",
        lambda ws, _: evaluation_stage.rank_saved_errors(ws),
        "rank all saved errors",
    )
    add_command(
        "compare",
        _make_model_rows_job(time_comparison.compare_models),
        "compare the learned models on the last six months",
    )
    add_command(
        "nested-tune",
        _make_model_rows_job(time_comparison.nested_tuning),
        "tune on earlier months and measure on the last six",
    )
    add_command(
        "ablate",
        lambda ws, _: ablation.run(ws),
        "measure what each source adds to a forecast",
    )
    add_command(
        "revise",
        _make_revisions_job(revision_stage.refresh_features),
        "merge sales revisions and refresh features",
        reads="Parquet inputs",
    )
    add_command(
        "revise-forecasts",
        _make_revisions_job(revision_stage.refresh_forecasts),
        "merge sales revisions and refit the revised series",
        reads="Parquet inputs",
    )
    stream_parser = add_command(
        "stream", _run_stream, "keep a table current", reads="Parquet inputs"
    )
    stream_parser.add_argument("name", choices=_STREAM_REGISTRY)
    stream_parser.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop when caught up'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most input files in one batch"
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        default=rollups.SERIES_BUCKETS,
        help=f"buckets of series for {' and '.join(_BUCKETED_STREAMS)}, fixed at the first start",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    result = args.job(Workspace(get_spark(), args.output), args)
    if result is not None:
        result.show(25, truncate=60)
