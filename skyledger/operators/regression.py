"""Regression from sufficient statistics.

Spark aggregates the rows into sums whose number depends on the model, not on the data volume.
Only these sums are passed to NumPy.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.schemas import BOOLEAN, DOUBLE, INT, LONG, record

# Eigenvalues of the scaled normal equations below this are treated as rounding error.
RANK_TOLERANCE = 1e-12
NEWTON_STEPS = 100


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column; the empty model predicts zero."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)
    rmse: float | None = None

    def predict(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    target_col: str,
    *agg_exprs: Column,
) -> DataFrame:
    """Regress `target_col` on an intercept and `feature_cols` per group, in one aggregation.

    Returns `points`, `coefficients` (intercept first), `rmse`, `unique` and any additional
    `agg_exprs`. If the solution is not unique, one of the least-squares solutions is returned.
    """
    terms = [
        F.lit(1.0),
        *(F.col(name).cast("double") for name in (*feature_cols, target_col)),
    ]
    products = F.array(
        *(F.sum(a * b) for a, b in combinations_with_replacement(terms, 2))
    )
    solve_udf = F.pandas_udf(
        _solve_normal_equations,
        record(coefficients=ArrayType(DOUBLE), rmse=DOUBLE, unique=BOOLEAN),
    )
    stats_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("points"),
        products.alias("_products"),
        F.var_pop(target_col).alias("_variance"),
        *agg_exprs,
    )
    fitted_df = stats_df.where(F.col("points") > 0).withColumn(
        "_fit", solve_udf("_products", "_variance")
    )
    return fitted_df.select("*", "_fit.*").drop("_products", "_variance", "_fit")


def _solve_normal_equations(products: pd.Series, variance: pd.Series) -> pd.DataFrame:
    upper_triangle = np.stack(products.to_list())
    num_terms = int(np.sqrt(2 * upper_triangle.shape[1]))
    row, column = np.triu_indices(num_terms)
    moments = np.zeros((len(upper_triangle), num_terms, num_terms))
    moments[:, row, column] = moments[:, column, row] = (
        upper_triangle / upper_triangle[:, :1]
    )

    gram = moments[:, :-1, :-1]
    target_mean = moments[:, 0, -1]
    covariance = moments[:, :-1, -1] - gram[:, 0] * target_mean[:, None]
    scale = np.sqrt(np.einsum("gii->gi", gram))
    scale[scale == 0] = 1
    scaled_gram = gram / scale[:, :, None] / scale[:, None, :]
    inverse = np.linalg.pinv(
        scaled_gram, rcond=RANK_TOLERANCE / num_terms, hermitian=True
    )
    coefficients = np.einsum("gij,gj->gi", inverse, covariance / scale) / scale
    residual_variance = variance.to_numpy() - np.einsum(
        "gi,gi->g", coefficients, covariance
    )
    coefficients[:, 0] += target_mean
    return pd.DataFrame(
        {
            "coefficients": list(coefficients),
            "rmse": np.sqrt(np.maximum(residual_variance, 0)),
            "unique": np.linalg.eigvalsh(scaled_gram)[:, 0] > RANK_TOLERANCE,
        }
    )


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel:
    """Fit one least-squares model to all rows, or return the empty model if there are none."""
    fit = fit_least_squares(df, [], feature_cols, target_col).first()
    if fit is None:
        return LinearModel()
    intercept, *weights = fit.coefficients
    return LinearModel(intercept, dict(zip(feature_cols, weights)), fit.rmse)


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit the log-odds of a boolean `label_col` on low-cardinality features.

    The counts per feature combination are sufficient statistics, so one aggregation replaces a
    full scan per iteration. A unit L2 penalty keeps the weights finite under perfect separation.
    """
    counts = (
        df.groupBy(*feature_cols).agg(F.count_if(label_col), F.count("*")).collect()
    )
    count_table = np.array(sorted(counts), dtype=float).reshape(
        -1, len(feature_cols) + 2
    )
    design = np.column_stack([np.ones(len(count_table)), count_table[:, :-2]])
    positives = count_table[:, -2]
    totals = count_table[:, -1]

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probability = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * totals * probability * (1 - probability)
        ) @ design + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (positives - totals * probability) - weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return LinearModel(float(weights[0]), dict(zip(feature_cols, weights[1:].tolist())))


def fit_two_way_effects(
    df: DataFrame,
    group_cols: Sequence[str],
    unit_col: str,
    period_col: str,
    value_col: str,
) -> DataFrame:
    """Fit `value_col` per group with fixed effects for `unit_col` and the integer `period_col`.

    Demeaning within each unit eliminates the unit effects, leaving a linear system in the period
    effects. Tasks build partial systems and Spark sums them, so a group may have any number of
    units as long as it has few periods. The system is solved directly, not iteratively.

    The period effect is returned as `signal` and has zero mean in each connected component of
    periods that share units. `linked` is the component's size, `first_linked` is its first
    period, and `units` is the number of units observed in the period.
    """
    group_cols = list(group_cols)
    key_fields = {name: df.schema[name].dataType for name in group_cols}
    sum_fields = {"overlap": DOUBLE, "units": LONG, "residual": DOUBLE}
    entry_fields = {"earlier": INT, "later": INT, **sum_fields}
    result_fields = {
        "period": INT,
        "units": LONG,
        "linked": INT,
        "first_linked": INT,
        "signal": DOUBLE,
    }

    def build_partial_systems(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            periods, values = batch["periods"].to_numpy(), batch["values"].to_numpy()
            groups = batch.groupby(group_cols, dropna=False).indices.values()
            partials = [
                _build_period_system(periods[unit_idx], values[unit_idx])
                for unit_idx in groups
            ]
            key_idx = np.repeat(
                [unit_idx[0] for unit_idx in groups],
                [len(p["later"]) for p in partials],
            )
            entries = {
                name: np.concatenate([p[name] for p in partials])
                for name in partials[0]
            }
            yield batch[group_cols].iloc[key_idx].assign(**entries)

    def solve_group(system: pa.Table) -> pa.Table:
        effects = _solve_period_system(
            {name: system[name].to_numpy() for name in entry_fields}
        )
        key_rows = system.take(np.zeros(len(effects["signal"]), dtype=int))
        return pa.table({name: key_rows[name] for name in group_cols} | effects)

    return (
        df.groupBy(*group_cols, unit_col)
        .agg(F.collect_list(F.struct(period_col, value_col)).alias("own"))
        .select(
            *group_cols,
            F.col("own")[period_col].alias("periods"),
            F.col("own")[value_col].alias("values"),
        )
        .sortWithinPartitions(*group_cols)
        .mapInPandas(build_partial_systems, record(**key_fields, **entry_fields))
        .groupBy(*group_cols, "earlier", "later")
        .agg(*(F.sum(name).alias(name) for name in sum_fields))
        .groupBy(*group_cols)
        .applyInArrow(solve_group, record(**key_fields, **result_fields))
        .withColumnRenamed("period", period_col)
    )


def _build_period_system(
    periods: np.ndarray, values: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the partial system for a batch of units as its non-zero upper-triangular entries."""
    lengths = np.array([len(unit_periods) for unit_periods in periods])
    unit_idx = np.repeat(np.arange(len(lengths)), lengths)
    unique_periods, period_idx = np.unique(np.concatenate(periods), return_inverse=True)
    flat_values = np.concatenate(values)
    incidence = np.zeros((len(lengths), len(unique_periods)))
    incidence[unit_idx, period_idx] = 1
    overlap = np.triu((incidence.T / lengths) @ incidence)
    residual = np.bincount(
        period_idx,
        flat_values - (np.bincount(unit_idx, flat_values) / lengths)[unit_idx],
    )
    row, column = np.nonzero(overlap)
    return {
        "earlier": unique_periods[row],
        "later": unique_periods[column],
        "overlap": overlap[row, column],
        "units": np.bincount(period_idx)[row] * (row == column),
        "residual": residual[row] * (row == column),
    }


def _solve_period_system(system: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    unique_periods, row = np.unique(system["earlier"], return_inverse=True)
    column = np.searchsorted(unique_periods, system["later"])
    overlap = np.zeros((len(unique_periods), len(unique_periods)))
    overlap[row, column] = overlap[column, row] = system["overlap"]
    unit_counts = np.bincount(row, system["units"])
    residual = np.bincount(row, system["residual"])
    reachable = np.sign(overlap)
    while ((next_reachable := np.sign(reachable @ reachable)) != reachable).any():
        reachable = next_reachable
    # Adding `reachable` makes the system nonsingular and each component's effects sum to zero.
    effects = np.linalg.solve(np.diag(unit_counts) - overlap + reachable, residual)
    return {
        "period": unique_periods,
        "units": unit_counts.astype(np.int64),
        "linked": reachable.sum(axis=1).astype(np.int32),
        "first_linked": unique_periods[reachable.argmax(axis=1)],
        "signal": effects,
    }
