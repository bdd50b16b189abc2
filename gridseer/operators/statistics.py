"""Per-cell label statistics: overall, and by slot, weekday, humidity and temperature."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.functions.batches import Aggregate, Grouping
from gridseer.functions.conditions import all_not_null
from gridseer.functions.numbers import rate
from gridseer.operators.cells import CellRows, aggregate_columns, profile_data
from gridseer.schema import CELL_KEY
from gridseer.session import repartition_by_row_count
from gridseer.targets import ALPHA, BETA

BY_CELL = CELL_KEY
BY_SLOT = (*CELL_KEY, "stdr_tm")
BY_WEEKDAY = (*CELL_KEY, "day_nm")
BY_HUMIDITY = (*CELL_KEY, "hd_val")
BY_TEMPERATURE = (*CELL_KEY, "atp_val")

_BETA_MEAN = Aggregate("mean", BETA.label)
_ALPHA_MEAN = Aggregate("mean", ALPHA.label)
_ALPHA_MAX = Aggregate("max", ALPHA.label)

STATISTICS: Mapping[tuple[str, ...], Mapping[str, Aggregate]] = {
    BY_SLOT: {"ext_tm_scr": _BETA_MEAN, "tm_alpha": _ALPHA_MEAN},
    BY_WEEKDAY: {"ext_day_scr": _BETA_MEAN, "day_alpha": _ALPHA_MEAN},
    BY_HUMIDITY: {"ext_hd_scr": _BETA_MEAN},
    BY_TEMPERATURE: {"ext_apt_scr": _BETA_MEAN},
    BY_CELL: {
        "ext_mtr_scr": _BETA_MEAN,
        "mtr_alpha_max": _ALPHA_MAX,
        "mtr_alpha_mean": _ALPHA_MEAN,
    },
}

KEYS_OF_STATISTIC = {
    name: keys for keys, statistics in STATISTICS.items() for name in statistics
}


def statistics_table(panel: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Compute the statistics grouped by ``keys``, excluding rows with a null key."""
    aggregates = aggregate_columns(Grouping(keys, STATISTICS[keys]))
    return (
        panel.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), *aggregates)
    )


def weather_table(panel: DataFrame) -> DataFrame:
    """Compute each cell's mean beta per distinct humidity and per distinct temperature.

    Readings rarely repeat in non-skewed cells, so their rows are repartitioned first and aggregated in tasks of
    bounded size. Only skewed cells use partial aggregation before the shuffle.
    """
    df = panel.filter("mtr_no IS NOT NULL")
    profile = profile_data(panel, for_training=False)
    if not profile.crowded_buckets:
        return _weather_means(repartition_by_row_count(df, df.count(), *CELL_KEY))
    non_skewed_df = repartition_by_row_count(
        df.filter(~profile.is_crowded()), df.count(), *CELL_KEY
    )
    return _weather_means(non_skewed_df).union(
        _weather_means(df.filter(profile.is_crowded()))
    )


def _weather_means(panel: DataFrame) -> DataFrame:
    readings = panel.selectExpr(
        *CELL_KEY,
        BETA.label,
        "stack(2, 'humidity', hd_val, 'temperature', atp_val) AS (weather, reading)"
    )
    return (
        readings.filter("mtr_no IS NOT NULL AND reading IS NOT NULL")
        .groupBy(*CELL_KEY, "weather", "reading")
        .agg(F.count("*").alias("n_rows"), F.avg(BETA.label).alias("beta_mean"))
    )


def attach_cell_statistics(
    cells: CellRows, names: Collection[str], filter_column: str | None = None
) -> CellRows:
    """Add the named statistics to every row. A statistic is null if any of its grouping keys is null.

    If ``filter_column`` is given, only rows where that boolean column is true contribute to the aggregates.
    """
    groupings = [
        Grouping(
            keys,
            {
                name: statistics[name]._replace(where=filter_column)
                for name in statistics
                if name in names
            },
        )
        for keys, statistics in STATISTICS.items()
    ]
    return cells.attach([grouping for grouping in groupings if grouping.aggregates])


def enrich_observations(panel: DataFrame) -> DataFrame:
    """Add the cell statistics and ``alpha_rate`` (alpha relative to the cell's maximum) to every observation."""
    cells = attach_cell_statistics(
        CellRows.split(panel, profile_data(panel, for_training=False)),
        KEYS_OF_STATISTIC,
    )
    enriched = cells.select([*panel.columns, *KEYS_OF_STATISTIC])
    return enriched.withColumn("alpha_rate", rate(ALPHA.label, "mtr_alpha_max"))
