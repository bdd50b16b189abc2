"""Size thresholds for choosing physical plans. They affect results only through floating-point rounding of sums.

Each is read from the Spark session, so it can be set with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate row count above which a cell is skewed and split across tasks. A fully observed year has 8,784 rows.
SKEWED_CELL_ROWS = Setting("spark.gridseer.crowdedCellRows", 20_000)

# Lookup tables known to have at most this many rows are broadcast; all others are shuffled.
BROADCAST_ROWS = Setting("spark.gridseer.broadcastRows", 500_000)

# Approximate rows per block when splitting the fan-out of a single row or key.
BLOCK_ROWS = Setting("spark.gridseer.blockRows", 100_000)

# Maximum number of independent work items (segments, folds, logs, run dates) submitted concurrently.
CONCURRENT_JOBS = Setting("spark.gridseer.concurrentJobs", 8)

# Maximum number of tree models one job applies, or folds it trains trees for. The rest run in later batches.
MODELS_PER_JOB = Setting("spark.gridseer.modelsPerJob", 100)

# Spark settings tuned for these jobs. The CLI applies them at session startup; the library never sets them.
RECOMMENDED_SPARK_CONF = {
    # Skip the Arrow batch size check after each row. Rows are narrow, and batches are also capped by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # A run reuses the same few hundred generated classes for every region and fold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
