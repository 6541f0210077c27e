"""Seasonal ARIMA for histories with missing months.

A series cannot be differenced across a gap. However, every value is a linear trend plus a seasonal
component plus a known sum of the stationary differences. The likelihood is computed on the
*contrasts* of the observed values: linear combinations that are invariant to trend and seasonality
(Kohn and Ansley, 1986). Without gaps, the contrasts span the same space as the differences, so the
model is equivalent to ``sarima``.
"""

from collections.abc import Sequence

import numpy as np

from shelfcast.models.sarima import SEASON, autocovariances, fit_forecast, least_squares

# Contrasts below this fraction of the largest value are treated as rounding error in an exact fit.
_EXACT_FIT_TOLERANCE = 1e-10


def forecast_with_gaps(histories: Sequence[np.ndarray], horizon: int) -> np.ndarray:
    """Return one row of forecasts per history. NaN in a history marks a missing month."""
    forecasts = np.empty((len(histories), horizon))
    is_complete = np.array([not np.isnan(history).any() for history in histories])
    if is_complete.any():
        forecasts[is_complete], _ = fit_forecast(
            [histories[i] for i in np.flatnonzero(is_complete)], horizon
        )
    gapped = {
        i: GappedSeries(histories[i], horizon) for i in np.flatnonzero(~is_complete)
    }
    for i, series in gapped.items():
        forecasts[i] = series.pattern
    noisy_indices = [
        i
        for i, series in gapped.items()
        if np.abs(series.contrasts).max() > _EXACT_FIT_TOLERANCE
    ]

    def compute_residuals(
        series_ids: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        residuals = np.zeros(
            (max(len(gapped[i].contrasts) for i in noisy_indices), len(series_ids))
        )
        for series_id in np.unique(series_ids):
            series = gapped[noisy_indices[series_id]]
            mask = series_ids == series_id
            residuals[: len(series.contrasts), mask] = series.errors(
                coefficients[:, mask]
            )
        return residuals

    if noisy_indices:
        for i, coefficients in zip(
            noisy_indices, least_squares(compute_residuals, len(noisy_indices)).T
        ):
            forecasts[i] = gapped[i].forecast(coefficients)
    return forecasts


class GappedSeries:
    """A history represented by its contrasts and extrapolated trend and seasonality (``pattern``).

    A calendar month that is never observed gets the mean seasonal level of the others.
    """

    def __init__(self, history: np.ndarray, horizon: int):
        self._span = len(history) + horizon
        observed = np.flatnonzero(~np.isnan(history))
        future = np.arange(len(history), self._span)
        observed_seasons = np.unique(observed % SEASON)

        def build_design_matrix(months: np.ndarray) -> np.ndarray:
            one_hot = (months % SEASON)[:, None] == observed_seasons
            seasonal = np.where(
                one_hot.any(axis=1, keepdims=True), one_hot, 1 / len(observed_seasons)
            )
            return np.column_stack([months / self._span, seasonal])

        def build_integration_matrix(months: np.ndarray) -> np.ndarray:
            return np.maximum(
                (months[:, None] - np.arange(self._span)) // SEASON + 1, 0
            )

        design = build_design_matrix(observed)
        contrast_matrix = np.linalg.svd(design)[0][:, design.shape[1] :].T
        extrapolation = build_design_matrix(future) @ np.linalg.pinv(design)
        self._scale = np.abs(history[observed]).max() or 1.0
        self.pattern = extrapolation @ history[observed]
        # Orthonormalize the contrast weights for numerical stability across long gaps.
        weights, r_factor = np.linalg.qr(
            (contrast_matrix @ build_integration_matrix(observed)).T
        )
        self.contrasts = np.linalg.solve(
            r_factor.T, contrast_matrix @ (history[observed] / self._scale)
        )
        error_weights = build_integration_matrix(
            future
        ) - extrapolation @ build_integration_matrix(observed)
        self._weights = np.vstack([weights.T, error_weights])
        self._spectrum = np.fft.rfft(weights.T, 2 * self._span)

    def errors(self, coefficients: np.ndarray) -> np.ndarray:
        """Return residuals per coefficient column; least squares on them maximizes likelihood."""
        cholesky = np.linalg.cholesky(
            self._covariances(coefficients)[..., : len(self.contrasts)]
        )
        geometric_mean = np.exp(
            np.log(np.diagonal(cholesky, axis1=1, axis2=2)).mean(axis=1)
        )
        return np.linalg.solve(cholesky, self.contrasts).T * geometric_mean

    def forecast(self, coefficients: np.ndarray) -> np.ndarray:
        """Return ``pattern`` plus its expected forecast error, conditional on the contrasts."""
        (covariances,) = self._covariances(coefficients[:, None])
        contrast_cov, cross_cov = np.split(covariances, [len(self.contrasts)], axis=1)
        return self.pattern + self._scale * (
            np.linalg.solve(contrast_cov, self.contrasts) @ cross_cov
        )

    def _covariances(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute the contrasts' covariances with themselves and the forecast errors, using FFT."""
        ar, _, seasonal_ar, _ = coefficients
        acov = list(autocovariances(coefficients))
        while len(acov) <= self._span:
            acov.append(
                ar * acov[-1] + seasonal_ar * (acov[-SEASON] - ar * acov[-SEASON - 1])
            )
        power = np.fft.rfft(np.array(acov + acov[-2:0:-1]).T).real
        return (
            np.fft.irfft(self._spectrum * power[:, None])[..., : self._span]
            @ self._weights.T
        )
