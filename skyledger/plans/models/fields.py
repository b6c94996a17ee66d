"""Monthly anomaly fields on a five-degree grid, used to fit global models.

Gridding reduces each month to a vector of at most 2,592 values, regardless of the station count.
Months are partitioned across the executors, which sum the pairwise products of cells observed in
the same month. A model is fitted to these sums and applied month by month.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import grid_cell
from skyledger.functions.numbers import quotient
from skyledger.operators.regression import fit_two_way_effects
from skyledger.operators.spatial import POSITION_COLUMNS
from skyledger.plans import series
from skyledger.plans.spatial.grids import CELL_DEGREES
from skyledger.schemas import DOUBLE, INT, LONG, record
from skyledger.scratch import materialize
from skyledger.sources.inputs import read_tables

CELL_PRODUCTS_SCHEMA = record(first=INT, second=INT, product=DOUBLE, months=LONG)
# A month with leverage within this tolerance of 1 fully determines its own fitted value.
MIN_DEGREES_OF_FREEDOM = 1e-9


def fit_joint_anomalies(monthly_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return the `anomaly` of every observed `cell` and `month_start`, without a base period.

    Station offsets are fitted jointly with the cell's series, so every station with coordinates
    contributes, however short or old its history. The cell's series is then deseasonalized.
    The anomaly is null where it would be zero by construction, e.g. for a cell's only March.
    """
    station_cells_df = series.get_station_positions(stations_df).withColumn(
        "cell", grid_cell(*POSITION_COLUMNS, CELL_DEGREES)
    )
    gridded_df = monthly_df.join(station_cells_df, "id").withColumn(
        "month", series.month_number("month_start")
    )
    signals_df = fit_two_way_effects(gridded_df, ["cell"], "id", "month", "mean_tavg")
    anomalies_df = signals_df.groupBy("cell").applyInPandas(
        _deseasonalize_cell, record(cell=INT, month=INT, anomaly=DOUBLE)
    )
    month_start = F.make_date(
        quotient(F.col("month"), 12), F.col("month") % 12 + 1, F.lit(1)
    )
    return anomalies_df.select("cell", month_start.alias("month_start"), "anomaly")


def build_monthly_fields(anomalies_df: DataFrame) -> DataFrame:
    """Materialize one row per `month_start` with possibly empty `cells` and `anomalies` arrays."""
    non_null_entry = F.when(F.isnotnull("anomaly"), F.struct("cell", "anomaly"))
    entries = F.sort_array(F.collect_list(non_null_entry))
    # Rows are small but each needs dense linear algebra, so set the partition count explicitly
    # rather than letting data size determine it.
    num_partitions = anomalies_df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        anomalies_df.repartition(num_partitions, "month_start")
        .groupBy("month_start")
        .agg(entries["cell"].alias("cells"), entries["anomaly"].alias("anomalies"))
    )


def read_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read the input tables in `folder` and return their fields (see `build_monthly_fields`)."""
    observations_df, stations_df = read_tables(
        spark, folder, "observations", "stations"
    )
    monthly_df = series.compute_monthly_means(observations_df, plausible_only=True)
    return build_monthly_fields(fit_joint_anomalies(monthly_df, stations_df))


def compute_cell_products(fields_df: DataFrame) -> DataFrame:
    """Return the summed anomaly `product` and count of shared `months` per co-observed cell pair."""
    return (
        fields_df.mapInPandas(_compute_batch_products, CELL_PRODUCTS_SCHEMA)
        .groupBy("first", "second")
        .agg(F.sum("product").alias("product"), F.sum("months").alias("months"))
    )


def get_cell_centres(degrees: int) -> np.ndarray:
    """Return the centre latitude and longitude of every grid cell, ordered by cell ID."""
    row, column = np.divmod(
        np.arange((180 // degrees) * (360 // degrees)), 360 // degrees
    )
    return np.column_stack([(row + 0.5) * degrees - 90, (column + 0.5) * degrees - 180])


def _deseasonalize_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Fit fixed effects per calendar month and per set of linked months; return the residuals."""
    regression_pdf = pd.get_dummies(cell["month"] % 12, dtype=float).assign(
        signal=cell["signal"]
    )
    centred_pdf = regression_pdf - regression_pdf.groupby(
        cell["first_linked"]
    ).transform("mean")
    signal = centred_pdf.pop("signal").to_numpy()
    design = centred_pdf.to_numpy()
    design_pinv = np.linalg.pinv(design, rcond=MIN_DEGREES_OF_FREEDOM)
    leverage = 1 / cell["linked"] + np.einsum("ij,ji->i", design, design_pinv)
    anomaly = np.where(
        leverage < 1 - MIN_DEGREES_OF_FREEDOM,
        signal - design @ (design_pinv @ signal),
        np.nan,
    )
    return cell[["cell", "month"]].assign(anomaly=anomaly)


def _compute_batch_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        cell_ids, col_idx = np.unique(
            np.concatenate(batch["cells"].to_list()), return_inverse=True
        )
        row_idx = np.repeat(np.arange(len(batch)), batch["cells"].map(len))
        values, observed_mask = np.zeros((2, len(batch), len(cell_ids)))
        values[row_idx, col_idx] = np.concatenate(batch["anomalies"].to_list())
        observed_mask[row_idx, col_idx] = 1
        overlap_counts = np.triu(observed_mask.T @ observed_mask).astype(np.int64)
        first_idx, second_idx = np.nonzero(overlap_counts)
        yield pd.DataFrame(
            {
                "first": cell_ids[first_idx],
                "second": cell_ids[second_idx],
                "product": (values.T @ values)[first_idx, second_idx],
                "months": overlap_counts[first_idx, second_idx],
            }
        )
