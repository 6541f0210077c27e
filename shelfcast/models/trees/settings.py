"""Hyperparameters for the random forest and gradient-boosted tree ensembles."""

from dataclasses import dataclass

# This depth caps a tree at about two million nodes (32 MB), regardless of training set size.
MAX_FOREST_DEPTH = 20


@dataclass(frozen=True)
class ForestSettings:
    """Settings for squared-error trees on bootstrap samples, using all features at each split."""

    n_estimators: int = 200
    max_depth: int = MAX_FOREST_DEPTH
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    seed: int = 42

    def __post_init__(self):
        if not 1 <= self.max_depth <= MAX_FOREST_DEPTH:
            raise ValueError(f"max_depth must lie between 1 and {MAX_FOREST_DEPTH}")


@dataclass(frozen=True)
class BoostingSettings:
    """Settings for squared-error gradient boosting, initialized from the first tree's fit.

    ``eta`` is the learning rate, ``subsample`` the fraction of rows sampled per tree, and
    ``colsample`` the fraction of features sampled per split.
    """

    rounds: int = 300
    eta: float = 0.05
    max_depth: int = 6
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42


EnsembleSettings = ForestSettings | BoostingSettings
