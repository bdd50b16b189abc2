"""Load the panel: the observations used by a single run."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseer import schema
from gridseer.functions.dates import LOOKBACK_MONTHS, Period, is_date
from gridseer.functions.numbers import finite_or_null
from gridseer.functions.regions import in_regions
from gridseer.operators.joins import with_region_text
from gridseer.sources.tables import Source, read_table


def load_panel(
    spark: SparkSession,
    source: Source,
    run_date: str,
    regions: Iterable[int],
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Load observations for the given regions within the lookback window before the run date.

    Raises ``ValueError`` for an invalid run date and ``SchemaError`` for a missing column or type mismatch.
    """
    period = Period.before(run_date, lookback_months)
    return select_panel(
        read_table(spark, source, schema.OBSERVATIONS_SCHEMA), period, regions
    )


def select_panel(
    observations_df: DataFrame, period: Period, regions: Iterable[int]
) -> DataFrame:
    """Filter by period and region and clean the measurements. Duplicates and null keys are retained."""
    return clean_numbers(
        observations_df.filter(in_regions(regions) & period.contains())
    )


def select_outcomes(
    observations_df: DataFrame, run_date: str, regions: Iterable[int]
) -> DataFrame:
    """Return the regions' out-of-time rows (valid dates on or after the run date), cleaned like the panel."""
    return clean_numbers(
        observations_df.filter(
            in_regions(regions) & (F.col("stdr_de") >= run_date) & is_date("stdr_de")
        )
    )


def clean_numbers(observations_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite measurements with nulls."""
    return observations_df.withColumns(
        {name: finite_or_null(name) for name in schema.MEASUREMENTS}
    )


def exclusion_reason(period: Period, regions: Iterable[int]) -> Column:
    """Return a column with the reason ``select_panel`` excludes a row, or null if the row is retained."""
    return (
        F.when(~in_regions(regions), "unlisted_region")
        .when(period.contains(), None)
        .when(~is_date("stdr_de"), "bad_date")
        .otherwise("outside_period")
    )


def with_region_names(df: DataFrame, regions: Mapping[int, str]) -> DataFrame:
    """Add the region name column ``thing_nm`` immediately after ``thing_cd``."""
    columns = list(df.columns)
    columns.insert(columns.index("thing_cd") + 1, "thing_nm")
    return with_region_text(df, "thing_nm", regions).select(*columns)
