"""Normalize each alpha count by its cell's running maximum at load time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseer.functions.numbers import rate
from gridseer.operators.cells import DataProfile
from gridseer.operators.joins import join_lookup
from gridseer.schema import CELL_KEY


def with_running_alpha_rate(df: DataFrame, profile: DataProfile) -> DataFrame:
    """Add ``max_so_far``, ``alpha_rate``, ``is_record`` and ``max_before`` (the maximum of rows loaded earlier).

    Rows with equal ``loaded_at`` are treated as simultaneous. Cell keys and counts must not be null.
    """
    if profile.crowded_buckets:
        maxima = _running_max_by_window(df.filter(~profile.is_crowded())).unionByName(
            _running_max_by_hour(df.filter(profile.is_crowded()))
        )
    else:
        maxima = _running_max_by_window(df)
    return maxima.withColumns(
        {
            "alpha_rate": rate("falpha_co", "max_so_far"),
            "is_record": F.expr("coalesce(falpha_co > max_before, false)"),
        }
    )


def _running_max_by_window(df: DataFrame) -> DataFrame:
    """Compute running maxima per cell. Rows with the same timestamp share the first such row's ``max_before``."""
    cell_window = Window.partitionBy(*reversed(CELL_KEY)).orderBy("loaded_at")
    preceding_max = F.max("falpha_co").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_timestamp_window = cell_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    maxima = df.withColumns(
        {
            "max_so_far": F.max("falpha_co").over(cell_window),
            "max_before": preceding_max,
        }
    )
    return maxima.withColumn(
        "max_before", F.first("max_before").over(same_timestamp_window)
    )


def _running_max_by_hour(df: DataFrame) -> DataFrame:
    """Compute running maxima for skewed cells in two stages: across hours, then across each hour's distinct timestamps."""
    timestamp_maxima = (
        df.groupBy(*CELL_KEY, "loaded_at")
        .agg(F.max("falpha_co").alias("peak"))
        .withColumn(
            "hour", F.expr("unix_date(date(loaded_at)) * 24L + hour(loaded_at)")
        )
    )
    prior_hours_window = (
        Window.partitionBy(*CELL_KEY)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_hour_maxima = (
        timestamp_maxima.groupBy(*CELL_KEY, "hour")
        .agg(F.max("peak").alias("peak"))
        .select(
            *CELL_KEY,
            "hour",
            F.max("peak").over(prior_hours_window).alias("before_hour")
        )
    )
    within_hour_window = (
        Window.partitionBy(*CELL_KEY, "hour")
        .orderBy("loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    maxima = (
        timestamp_maxima.join(prior_hour_maxima, [*CELL_KEY, "hour"])
        .withColumn(
            "max_before",
            F.greatest("before_hour", F.max("peak").over(within_hour_window)),
        )
        .select(
            *CELL_KEY,
            "loaded_at",
            F.greatest("max_before", "peak").alias("max_so_far"),
            "max_before"
        )
    )
    return join_lookup(df, maxima, [*CELL_KEY, "loaded_at"])
