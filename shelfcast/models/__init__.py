"""Forecasting models: per-series statistical models and global regressors trained on all series."""
