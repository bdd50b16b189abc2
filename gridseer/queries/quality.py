"""Queries that validate and profile the data before a run."""

from pyspark.sql import DataFrame, SparkSession

from gridseer.operators import coverage, quality, sketches
from gridseer.plans.exports import validate_source
from gridseer.queries.dataset import Dataset


def observation_quality_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count data quality violations per region and rule, and quarantine the invalid rows."""
    dataset = Dataset(spark, folder, output)
    return validate_source(
        spark,
        dataset.observations,
        dataset.path("grid_cells"),
        dataset.regions,
        dataset.output,
    )


def repeated_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys, which would cause join fan-out in the training table."""
    return quality.find_duplicate_keys(Dataset(spark, folder).panel())


def tier_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the post-split rows that match each tier, are dropped, or have nulls filled with -1."""
    return coverage.tier_coverage(Dataset(spark, folder).features().matches())


def cell_history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many weekly time slots each registered cell's history covers."""
    dataset = Dataset(spark, folder)
    return coverage.cell_history_coverage(
        dataset.panel(), dataset.table("grid_cells"), dataset.regions
    )


def approx_lookup_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the key cardinality of each statistics and fallback lookup table."""
    return sketches.estimate_lookup_sizes(Dataset(spark, folder).panel())


def approx_feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 254 cut points that divide each feature into approximately equal-frequency bins."""
    return sketches.feature_bins(Dataset(spark, folder).features().model_rows())
