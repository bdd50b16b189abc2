"""Backfill point-in-time training tables for past run dates, excluding late-arriving rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridseer.functions.dates import LOOKBACK_MONTHS, parse_date
from gridseer.operators.joins import with_region_text
from gridseer.operators.pairing import TRAINING_TABLE_SCHEMA
from gridseer.operators.tiers import DISTRICT_TIER
from gridseer.plans.features import FeaturePlan
from gridseer.schema import DELIVERIES_SCHEMA
from gridseer.session import map_concurrently
from gridseer.sources.panel import load_panel
from gridseer.sources.tables import Source, read_table
from gridseer.storage import files, scratch

_STORED_SCHEMA = StructType(
    [*TRAINING_TABLE_SCHEMA, StructField("split_date", StringType())]
)


class TrainingTables:
    """Training tables stored under ``<root>/TrainingTables``, partitioned by run date and region."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        regions: Iterable[int],
        root: str,
        lookback_months: int = LOOKBACK_MONTHS,
    ) -> None:
        self.spark = spark
        self.observations = read_table(spark, source, DELIVERIES_SCHEMA)
        self.regions = sorted(regions)
        self.root = root
        self.lookback_months = lookback_months

    def backfill(self, run_dates: Sequence[str]) -> list[str]:
        """Build missing or incomplete partitions concurrently and return their run dates."""
        missing = [
            day
            for day in dict.fromkeys(run_dates)
            if not files.is_complete(self.spark, self._folder(day))
        ]
        list(map_concurrently(self.spark, self.rebuild, missing))
        return missing

    def rebuild(self, run_date: str) -> None:
        """Overwrite one run date's partition, using only the rows loaded before that date."""
        snapshot = self.observations.filter(
            f"loaded_at < TIMESTAMP_NTZ '{parse_date(run_date)}'"
        )
        with scratch.scope(self.spark):
            plan = FeaturePlan.of(
                load_panel(
                    self.spark, snapshot, run_date, self.regions, self.lookback_months
                )
            )
            table = with_region_text(
                plan.training_table(), "split_date", plan.census.split_dates
            )
            files.write_parquet(
                table, self._folder(run_date), ["thing_cd"], compression="zstd"
            )

    def read(self, run_dates: Sequence[str]) -> DataFrame:
        """Read the stored rows for the given run dates, including ``run_date`` and the region's ``split_date``."""
        tables = [
            files.read_parquet(
                self.spark, self._folder(day), _STORED_SCHEMA
            ).withColumn("run_date", F.lit(day))
            for day in dict.fromkeys(run_dates)
        ]
        return reduce(DataFrame.union, tables)

    def summary(self, run_dates: Sequence[str]) -> DataFrame:
        """Return row counts and feature means for each run date and region that has stored rows."""
        return (
            self.read(run_dates)
            .groupBy("run_date", "thing_cd", "split_date")
            .agg(
                F.count("*").alias("n_rows"),
                F.count("alpha_tier").alias("n_alpha_rows"),
                F.count_if(F.col("beta_tier") == DISTRICT_TIER.number).alias(
                    "n_district_rows"
                ),
                F.avg("ext_tm_scr").alias("mean_ext_tm_scr"),
                F.avg("tm_alpha").alias("mean_tm_alpha"),
            )
        )

    def _folder(self, run_date: str) -> str:
        parse_date(run_date)
        return files.safe_join_path(self.root, f"TrainingTables/run_date={run_date}")
