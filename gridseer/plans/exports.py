"""Export quarantined rows for review and cross-validation folds for external training tools."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseer.operators import quality
from gridseer.operators.copies import explode_copies
from gridseer.operators.folds import FOLD_NUMBERS, explode_folds
from gridseer.operators.pairing import MODEL_COLUMNS
from gridseer.schema import CELLS_SCHEMA, DELIVERIES_SCHEMA, SEGMENT_KEY
from gridseer.sources.tables import Source, read_table
from gridseer.storage import files
from gridseer.targets import TARGETS

FOLD_PARTITION_COLUMNS = (*SEGMENT_KEY, "fold_number", "data_set")


def validate_source(
    spark: SparkSession,
    source: Source,
    cells: Source,
    regions: Iterable[int],
    root: str,
) -> DataFrame:
    """Write the offending observations to ``Quarantine/observations``, and their counts to ``Reports/check``."""
    observations = read_table(spark, source, DELIVERIES_SCHEMA)
    invalid_df = quality.find_invalid_rows(
        observations, read_table(spark, cells, CELLS_SCHEMA), regions
    )
    quarantine_df = files.write_parquet(
        invalid_df, files.safe_join_path(root, "Quarantine/observations")
    )
    return files.write_parquet(
        quality.count_violations(observations, quarantine_df),
        files.safe_join_path(root, "Reports/check"),
    )


def export_folds(folds_df: DataFrame, root: str) -> DataFrame:
    """Write the folds to ``Folds``, partitioned by region, target, fold and train/test set, and return partition statistics."""
    # Write tasks sort their rows by the partition columns. Use separate tasks per target and fold to avoid spilling.
    parts = (
        explode_folds(
            explode_copies(folds_df.filter(f"target_nm = '{t.name}'")), [fold]
        )
        for t in TARGETS
        for fold in FOLD_NUMBERS
    )
    export_df = reduce(DataFrame.union, parts).select(
        *MODEL_COLUMNS, "fold_number", "data_set"
    )
    written_df = files.write_parquet(
        export_df,
        files.safe_join_path(root, "Folds"),
        FOLD_PARTITION_COLUMNS,
        compression="zstd",
    )
    return written_df.groupBy(*FOLD_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("mtr_no").alias("n_cells"),
        F.min("label").alias("label_min"),
        F.max("label").alias("label_max"),
        F.avg("label").alias("label_mean"),
    )
