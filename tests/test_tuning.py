"""Tests for hyperparameter search, the trial log, and training log reports."""

import json

import pytest

from shelfcast.functions.statistics import rmse
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.models.tuning import BOOSTING_STUDY, FOREST_STUDY, run_trials
from shelfcast.operators import training_logs
from shelfcast.operators.splits import get_train_validation
from shelfcast.sources.inputs import read_input
from tests.support import assert_same_rows, collect_column, make_df, collect_tuples


@pytest.mark.parametrize("study", [FOREST_STUDY, BOOSTING_STUDY])
def test_proposals_are_unique_deterministic_and_within_bounds(study):
    proposals = [study.propose(trial) for trial in range(40)]
    assert len({tuple(params.values()) for params in proposals}) == 40
    assert proposals[7] == study.propose(7)
    for name, bounds in study.space.items():
        assert all(bounds.low <= params[name] <= bounds.high for params in proposals)


def test_interrupted_search_resumes_without_missing_or_duplicate_trials(
    split_rows, workspace, quick_recipe, monkeypatch
):
    study = quick_recipe.boosting_study
    trial_log = workspace.trials
    train_df, validation_df = get_train_validation(split_rows)
    original_record = trial_log.record

    def record_or_raise(name, trial, *result):
        if trial == 1:
            raise RuntimeError("stopped")
        original_record(name, trial, *result)

    trainer = TreeTrainer(train_df)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(trial_log, "record", record_or_raise)
        run_trials([study], trainer, validation_df, trial_log, until=3)
    before = collect_tuples(trial_log.read(), "trial", "rmse")
    run_trials([study], trainer, validation_df, trial_log, until=4)
    after = collect_tuples(trial_log.read(), "trial", "rmse")
    assert (
        before
        and set(before) < set(after)
        and [trial for trial, _ in after] == [0, 1, 2, 3]
    )
    best = study.best(trial_log)
    assert (best.trial, best.rmse) == min(after, key=lambda row: row[1])
    assert study.best(trial_log, until=1).trial == 0
    assert best.settings == study.settings(study.propose(best.trial))
    assert collect_column(
        study.results(trial_log).filter("is_best"), "trial", "trial"
    ) == [best.trial]


def test_trial_log_merge_is_idempotent(spark, workspace, odd_dir):
    source_df = read_input(spark, odd_dir, "tuning_trials")
    trial_log = workspace.trials
    trial_log.merge(source_df.filter("trial < 20"))
    initial_df = trial_log.read()
    for _ in range(2):
        trial_log.merge(source_df.union(source_df))
    select_exprs = ["trial_id", "study", "trial", "string(params)", "string(rmse)"]
    assert_same_rows(
        trial_log.read().selectExpr(*select_exprs), source_df.selectExpr(*select_exprs)
    )
    progress = {row.study: row for row in trial_log.progress(initial_df).collect()}
    assert tuple(progress["failed"]) == ("failed", 1, 0, 1, 4)
    assert (progress["a"].kept_trials, progress["a"].added_trials) == (20, 10)


@pytest.mark.parametrize("block_size", [1, 2, 100])
def test_running_best_rmse_is_independent_of_block_size(spark, block_size):
    rmse_values = [None, 5, 7, 3, 3, float("nan"), None, 4]
    rows = [("s", trial, value) for trial, value in enumerate(rmse_values)]
    trials_df = make_df(spark, "study string, trial int, rmse double", rows)
    history_df = training_logs.build_tuning_history(trials_df, block_size)
    assert collect_column(history_df, "best_rmse", "trial") == [
        None,
        5,
        5,
        3,
        3,
        3,
        3,
        3,
    ]
    assert collect_column(history_df.filter("improved"), "trial", "trial") == [1, 3]


def test_parse_loss_history_skips_malformed_records(spark):
    null_losses = (None, None)
    valid_cases = {
        '{"loss": [4, 2], "val_loss": []}': [(4, None), (2, None)],
        '{"val_loss":[NaN,1e3,-Infinity],"loss":null}': [
            null_losses,
            (None, 1e3),
            null_losses,
        ],
        '\n{"x": {"loss": "NaN"}, "y": NaN, "loss": [\n Infinity, null]} ': [
            null_losses,
            null_losses,
        ],
        '{"Loss": [1, 2], "loss": [1e999]}': [null_losses],
    }
    # Synthetic loss histories, deliberately malformed for this test.
    malformed = [
        None,
        "",
        "null",
        "[1]",
        "{}",
        '{"loss": [1, 2',
        '{"loss": [1]',
        "{'loss': [1]}",
    ]
    malformed += [
        '{"loss": [1]} x',
        '{"loss": [1]}}',
        '{"loss": [1]}]}',
        '{"loss": [1]}, {}',
    ]
    malformed += [
        '[{"loss": [1]}]',
        '{"loss": [1], "val_loss": 2}',
        '{"loss": [1, "2"]}',
    ]
    malformed += ['{"loss": [1, "NaN"]}', '{"loss": [1, true]}']
    malformed += ['{"loss": [[1]]}', '{"loss": [1,]}']
    logs_df = make_df(spark, "loss_logs", enumerate([*valid_cases, *malformed]))
    expected = [
        (run, epoch, *losses)
        for run, epoch_losses in enumerate(valid_cases.values())
        for epoch, losses in enumerate(epoch_losses, 1)
    ]
    assert collect_tuples(training_logs.parse_loss_history(logs_df)) == expected
