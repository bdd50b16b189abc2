"""Queries for each stage of the feature pipeline, from observations to the training table."""

from pyspark.sql import DataFrame, SparkSession

from gridseer.operators import coverage, split, statistics
from gridseer.operators.sampling import sample_cell_hours
from gridseer.operators.tiers import DISTRICT_TIER
from gridseer.plans.features import build_training_table
from gridseer.queries.dataset import RUN_DATE, Dataset
from gridseer.schema import ROW_KEYS
from gridseer.sources.panel import with_region_names
from gridseer.targets import ALPHA, BETA


def load_region_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Load the listed regions' observations for the year before the run date, with numeric values cleaned."""
    dataset = Dataset(spark, folder)
    return with_region_names(dataset.panel(), dataset.regions)


def sample_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 20% sample of the panel's cell hours, keeping all rows for each one."""
    return sample_cell_hours(Dataset(spark, folder).panel(), probability=0.2)


def cell_slot_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean beta and alpha per cell and time slot."""
    return statistics.statistics_table(
        Dataset(spark, folder).panel(), statistics.BY_SLOT
    )


def cell_weekday_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean beta and alpha per cell and weekday, without normalizing the source's weekday names."""
    return statistics.statistics_table(
        Dataset(spark, folder).panel(), statistics.BY_WEEKDAY
    )


def cell_weather_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cell's mean beta per distinct humidity value and per distinct temperature value."""
    return statistics.weather_table(Dataset(spark, folder).panel())


def cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean beta, maximum alpha and mean alpha per cell."""
    return statistics.statistics_table(
        Dataset(spark, folder).panel(), statistics.BY_CELL
    )


def basic_features(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each observation with its cell's statistics and the ratio of its alpha to the cell's maximum."""
    return statistics.enrich_observations(Dataset(spark, folder).panel())


def region_split_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed region's date range, midpoint split date and row counts on each side of the split."""
    dataset = Dataset(spark, folder)
    return split.describe_splits(dataset.panel(), dataset.regions)


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each observation with its region's split date and its split side, ``history`` or ``later``."""
    return split.with_split_side(
        Dataset(spark, folder).panel().select(*ROW_KEYS, BETA.label, ALPHA.label)
    )


def tier_means(spark: SparkSession, folder: str) -> DataFrame:
    """Build the five fallback lookup tables: historical means of all nine features, grouped by each tier's keys."""
    return Dataset(spark, folder).features().lookups()


def district_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join post-split observations to district-level beta features only, and flag whether each row matched."""
    joined_df = Dataset(spark, folder).features().look_up(DISTRICT_TIER, BETA)
    return joined_df.selectExpr(
        *ROW_KEYS, BETA.label, f"{BETA.tier} IS NOT NULL AS is_matched", *BETA.features
    )


def beta_fallback_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return post-split observations with the five beta features from the first matching tier."""
    return Dataset(spark, folder).features().target_table(BETA)


def alpha_fallback_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return post-split observations with the four alpha features from the first matching tier."""
    return Dataset(spark, folder).features().target_table(ALPHA)


def unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post-split observations that the fallback lookup drops for a target, with the reason."""
    return coverage.unmatched_rows(
        Dataset(spark, folder)
        .features()
        .matches([BETA.probe_only(), ALPHA.probe_only()])
    )


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table: both labels and their nine history features, sorted by region, date, slot and cell."""
    dataset = Dataset(spark, folder)
    return build_training_table(spark, dataset.observations, RUN_DATE, dataset.regions)


def training_row_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each row in its region's sorted training table."""
    positions = Dataset(spark, folder).features().training_positions()
    return positions.selectExpr(
        "thing_cd", "position AS row_no", "stdr_de", "stdr_tm", "mtr_no"
    )


def leak_free_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build a training table with no leakage from post-split labels, nulls preserved and no join fan-out."""
    return Dataset(spark, folder).features().leak_free_table()
