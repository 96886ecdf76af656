"""Per-brand numerical solvers that run inside Spark tasks on groups of bounded size.

This module is shipped to executors with the task, so it must not import anything else from this package.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The baseline has converged when every brand-month's expected sales are within this relative error of the actuals.
BASELINE_TOLERANCE = 1e-3
MAX_NEWTON_STEPS = 1_000
_PATTERNS_PER_CHUNK = 2_048
# Month factors are only identified up to scale; a small ridge penalty on the step makes the solution unique.
_RIDGE_PENALTY = 1e-12

# Search grids for the fraction of adstock that carries over to the next month, and for the adstock,
# in multiples of a channel's mean, at which half of the maximum effect is reached.
_RETENTIONS = (0.0, 0.25, 0.5, 0.75)
_HALF_SATURATIONS = (0.5, 1.0, 2.0, 4.0)
# Prior standard deviation of a brand's pooled effect on log demand around zero,
# and of each channel's effect around the pooled effect.
_EFFECT_SPREAD = 0.3
# Proposed channel budgets stay within these multipliers to avoid extrapolating beyond the data.
_BUDGET_STEPS = np.linspace(0.5, 1.5, 21)
# Each fold holds out every fifth month. A more complex model must reduce the held-out squared error by this fraction.
_NUM_FOLDS = 5
_MIN_GAIN = 0.05


def fit_month_factors(patterns: pa.Table) -> pa.Table:
    """Fit a brand's month ``factors`` from all of its patterns in a single task."""
    brand = patterns.slice(0, 1).to_pylist()[0]
    for _ in range(MAX_NEWTON_STEPS):
        brand["factors"], converged = _newton_step(
            brand, _compute_overlap_matrix(brand, patterns)
        )
        if converged:
            return pa.table(
                {name: [brand[name]] for name in ("short_brand", "factors")}
            )
    raise ArithmeticError(f"The baseline of {brand['short_brand']} does not converge")


def partial_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per overlap matrix ``cell``: the map phase of a Newton step for brands that span tasks."""
    for batch in batches:
        for brand_name in batch["short_brand"].unique():
            patterns = pa.table(
                batch.filter(pc.equal(batch["short_brand"], brand_name))
            )
            overlaps = _compute_overlap_matrix(
                patterns.slice(0, 1).to_pylist()[0], patterns
            ).ravel()
            cells = np.flatnonzero(overlaps)
            yield pa.record_batch(
                {
                    "short_brand": pa.repeat(brand_name, len(cells)),
                    "cell": cells,
                    "part": overlaps[cells],
                }
            )


def step_month_factors(summed: pa.Table) -> pa.Table:
    """Complete a distributed Newton step, computing a brand's next ``factors`` from its single row of aggregated ``cells``."""
    (brand,) = summed.to_pylist()
    overlaps = np.zeros((len(brand["months"]),) * 2)
    for cell in brand["cells"]:
        overlaps.flat[cell["cell"]] = cell["total"]
    factors, converged = _newton_step(brand, overlaps)
    return pa.table(
        {
            "short_brand": [brand["short_brand"]],
            "factors": [factors],
            "settled": [converged],
        }
    )


def _compute_overlap_matrix(brand: Mapping, patterns: pa.Table) -> np.ndarray:
    """Return a month-by-month matrix that sums each pattern's sales times the factor-implied shares of both months."""
    factors = np.array(brand["factors"])
    overlaps = np.zeros((len(factors), len(factors)))
    for chunk in patterns.to_batches(_PATTERNS_PER_CHUNK):
        month_indices = np.searchsorted(brand["months"], chunk["periods"].flatten())
        shares = np.zeros((len(chunk), len(factors)))
        shares[
            np.repeat(np.arange(len(chunk)), chunk["periods"].value_lengths()),
            month_indices,
        ] = factors[month_indices]
        shares /= shares.sum(axis=1, keepdims=True)
        overlaps += shares.T * chunk["sales"].to_numpy() @ shares
    return overlaps


def _newton_step(brand: Mapping, overlaps: np.ndarray) -> tuple[list[float], bool]:
    """Return ``(factors, converged)``, leaving the factors unchanged if they already fit every month's sales.

    This is Newton's method on the log factors. The step is damped according to its largest difference
    between two months of the same product, which guarantees improvement (Bach, "Self-concordant
    analysis for logistic regression", 2010).
    """
    expected = overlaps.sum(axis=1)
    actual = np.array(brand["month_sales"])
    if np.abs(expected / actual - 1).max() <= BASELINE_TOLERANCE:
        return brand["factors"], True
    off_diagonal = overlaps - np.diag(overlaps.diagonal())
    scale = 1 / np.sqrt(expected)
    hessian = (np.diag(off_diagonal.sum(axis=1)) - off_diagonal) * np.outer(
        scale, scale
    ) + _RIDGE_PENALTY * np.eye(len(scale))
    step = scale * np.linalg.solve(hessian, scale * (actual - expected))
    max_step_diff = max(
        np.abs(step[:, None] - step)[off_diagonal > 0].max(initial=0), _RIDGE_PENALTY
    )
    return (
        brand["factors"]
        * np.exp((step - step.mean()) * np.log1p(max_step_diff) / max_step_diff)
    ).tolist(), False


class _MixFit(NamedTuple):
    """A fitted mix model: its (retention, half saturation) shape, channel effects and residual sum of squares."""

    shape: tuple[float, float]
    effects: np.ndarray
    error: float


def fit_marketing_mix(sales: pa.Table, spend: pa.Table) -> pa.Table:
    """Fit a brand's marketing mix model and return each channel's incremental sales and proposed budget change.

    Log demand is modelled as a trend, annual seasonality and a saturating lift from each channel's adstock.
    Every channel's total spend must be positive. Effects are kept only if they beat a no-spend model in
    cross-validation. The budget is reallocated, at the same total, only if they also beat a single pooled effect.
    """
    sales = sales.sort_by("period")
    months = sales["period"].to_numpy()
    channels, channel_indices = np.unique(
        spend["channel"].to_numpy(), return_inverse=True
    )
    amounts = spend["spend"].to_numpy()
    budget = np.bincount(channel_indices, amounts).clip(0.01)
    lag = months[:, None] - spend["period"].to_numpy()[None, :]
    spend_by_channel = np.eye(len(channels))[channel_indices] * amounts[:, None]
    adstock = {
        retention: np.where(lag >= 0, retention ** np.maximum(lag, 0), 0)
        @ spend_by_channel
        for retention in _RETENTIONS
    }

    def compute_exposure(
        retention: float, half_saturation: float, scale: float = 1.0
    ) -> np.ndarray:
        """Return a month-by-channel exposure matrix, weighted by budget so that equal effects imply equal returns."""
        normalized_adstock = (
            scale * adstock[retention].clip(0) * (1 - retention) * len(months) / budget
        )
        return (
            normalized_adstock
            / (normalized_adstock + half_saturation)
            * budget
            / budget.sum()
        )

    angle = months % 12 * np.pi / 6
    basis = np.column_stack(
        [np.ones(len(months)), months - months.mean(), np.sin(angle), np.cos(angle)]
    )
    demand = _detrend_and_clip_outliers(
        np.log(sales["demand"].to_numpy()), _build_detrending_matrix(basis)
    )
    exposures = {
        shape: compute_exposure(*shape)
        for shape in itertools.product(_RETENTIONS, _HALF_SATURATIONS)
    }
    pooled_exposures = {
        shape: exposure.sum(axis=1, keepdims=True)
        for shape, exposure in exposures.items()
    }
    per_channel_errors, pooled_errors, no_spend_errors = (
        _cross_validate(candidates, basis, demand)
        for candidates in (
            exposures,
            pooled_exposures,
            {(): np.zeros((len(months), 1))},
        )
    )
    channels_differ = _is_significantly_better(
        per_channel_errors, pooled_errors
    ) and _is_significantly_better(per_channel_errors, no_spend_errors)
    has_spend_effect = channels_differ or _is_significantly_better(
        pooled_errors, no_spend_errors
    )
    shape, effects, error = _fit_best_mix(
        exposures if channels_differ else pooled_exposures, basis, demand
    )
    effects = effects * has_spend_effect

    lift = exposures[shape] * effects
    total_lift = lift.sum(axis=1)
    sales_per_lift = (
        sales["sales"].to_numpy()
        * -np.expm1(-total_lift)
        / np.maximum(total_lift, 1e-12)
    )
    response_curves = np.array(
        [
            sales_per_lift @ (compute_exposure(*shape, scale) * effects)
            for scale in _BUDGET_STEPS
        ]
    )
    scales = (
        _optimize_budget_scales(response_curves, budget)
        if channels_differ
        else np.ones(len(channels))
    )
    brand_summary = {
        "short_brand": spend["short_brand"][0].as_py(),
        "status": (
            "reallocated"
            if channels_differ
            else "channels_alike" if has_spend_effect else "no_evidence"
        ),
        "retention": shape[0],
        "half_saturation": shape[1],
        "explained": 1 - error / (demand @ demand) if demand.any() else 0.0,
        "held_out_error": np.sqrt(
            (per_channel_errors if channels_differ else pooled_errors).mean()
        ),
        "held_out_error_without_spend": np.sqrt(no_spend_errors.mean()),
    }
    return pa.table(
        {
            **{name: [value] * len(channels) for name, value in brand_summary.items()},
            "channel": channels.tolist(),
            "extra_sales": sales_per_lift @ lift,
            "spend_change": (scales - 1) * budget,
            "proposed_extra_sales": [
                np.interp(scale, _BUDGET_STEPS, curve)
                for scale, curve in zip(scales, response_curves.T)
            ],
        }
    )


def _build_detrending_matrix(basis: np.ndarray) -> np.ndarray:
    return np.eye(len(basis)) - basis @ np.linalg.pinv(basis)


def _fit_best_mix(
    exposures: Mapping[tuple, np.ndarray], basis: np.ndarray, demand: np.ndarray
) -> _MixFit:
    detrending_matrix = _build_detrending_matrix(basis)
    fits = (
        _MixFit(
            shape,
            *_fit_channel_effects(
                detrending_matrix @ exposure, detrending_matrix @ demand
            ),
        )
        for shape, exposure in exposures.items()
    )
    return min(fits, key=lambda fit: fit.error)


def _cross_validate(
    exposures: Mapping[tuple, np.ndarray], basis: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return each month's out-of-fold squared error, selecting the shape separately for each fold."""
    errors = np.empty(len(demand))
    for fold in range(_NUM_FOLDS):
        is_training = np.arange(len(demand)) % _NUM_FOLDS != fold
        fit = _fit_best_mix(
            {shape: exposure[is_training] for shape, exposure in exposures.items()},
            basis[is_training],
            demand[is_training],
        )
        residual = demand - exposures[fit.shape] @ fit.effects
        errors[~is_training] = np.square(
            residual
            - basis @ np.linalg.pinv(basis[is_training]) @ residual[is_training]
        )[~is_training]
    return errors


def _is_significantly_better(errors: np.ndarray, baseline_errors: np.ndarray) -> bool:
    """Return whether the mean error reduction exceeds both the minimum relative gain and its standard error."""
    gains = baseline_errors - errors
    return bool(
        gains.mean()
        > max(_MIN_GAIN * baseline_errors.mean(), gains.std() / np.sqrt(len(gains)))
    )


def _detrend_and_clip_outliers(
    series: np.ndarray, detrending_matrix: np.ndarray
) -> np.ndarray:
    """Remove trend and seasonality from a series after clipping outliers, such as a misplaced decimal point."""
    for _ in range(3):
        residual = detrending_matrix @ series
        limit = 5 * np.median(np.abs(residual))
        series = series - residual + np.clip(residual, -limit, limit)
    return np.round(detrending_matrix @ series, 12)


def _fit_channel_effects(
    exposure: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return non-negative channel effects, shrunk towards the pooled effect, and the residual sum of squares."""
    pooled_exposure = exposure.sum(axis=1)
    pooled_effect = max(pooled_exposure @ demand, 0.0) / (
        pooled_exposure @ pooled_exposure + demand.var() / _EFFECT_SPREAD**2 + 1e-9
    )
    penalty = (
        demand - pooled_effect * pooled_exposure
    ).var() / _EFFECT_SPREAD**2 + 1e-9
    gram = exposure.T @ exposure + penalty * np.eye(exposure.shape[1])
    moment = exposure.T @ demand + penalty * pooled_effect
    active = np.ones(len(moment), dtype=bool)
    while True:
        effects = np.zeros(len(moment))
        effects[active] = np.linalg.solve(gram[np.ix_(active, active)], moment[active])
        if (effects >= 0).all():
            return effects, float(np.square(demand - exposure @ effects).sum())
        active[effects.argmin()] = False


def _optimize_budget_scales(
    response_curves: np.ndarray, budget: np.ndarray
) -> np.ndarray:
    """Reduce every channel to its minimum budget, then greedily allocate the freed budget by marginal return."""
    step_size = _BUDGET_STEPS[1] - _BUDGET_STEPS[0]
    channel_indices = np.argsort(
        -np.diff(response_curves, axis=0) / budget, axis=None, kind="stable"
    ) % len(budget)
    step_costs = step_size * budget[channel_indices]
    freed_budget = (1 - _BUDGET_STEPS[0]) * budget.sum()
    allocations = np.clip(
        freed_budget - (np.cumsum(step_costs) - step_costs), 0, step_costs
    )
    return _BUDGET_STEPS[0] + np.bincount(channel_indices, allocations) / budget
