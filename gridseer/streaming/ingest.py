"""Append incoming observations to the stored panel and quarantine rejected rows."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridseer.functions.dates import Period
from gridseer.schema import DELIVERIES_SCHEMA
from gridseer.sources.panel import exclusion_reason, select_panel
from gridseer.storage import files
from gridseer.streaming.runner import append_to_table

# A row is late if it is loaded at least this many calendar days after its observation date.
LATE_DAYS = 2


@dataclass(frozen=True)
class PanelIngest:
    """Writes ``Panel``, partitioned by region, and ``Quarantine/panel`` under ``root``, with no lateness cutoff."""

    spark: SparkSession
    root: str

    def start(
        self,
        observations: DataFrame,
        period: Period,
        regions: Collection[int],
        interval: str | None = None,
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start the panel and quarantine queries."""
        rejected_df = observations.withColumn(
            "reason", exclusion_reason(period, regions)
        ).filter("reason IS NOT NULL")
        return (
            append_to_table(
                select_panel(observations, period, regions),
                self.root,
                "Panel",
                interval,
                ["thing_cd"],
            ),
            append_to_table(rejected_df, self.root, "Quarantine/panel", interval),
        )

    def read(self) -> DataFrame:
        """Return the stored panel."""
        return files.read_parquet(
            self.spark, files.safe_join_path(self.root, "Panel"), DELIVERIES_SCHEMA
        )

    def daily_volume(self) -> DataFrame:
        """Return the stored panel's row, cell and late-row counts and latest load time per region and date."""
        cutoff_date_expr = f"date_sub(date(loaded_at), {LATE_DAYS})"
        cutoff_yyyymmdd_expr = f"year({cutoff_date_expr}) * 10000L + month({cutoff_date_expr}) * 100 + day({cutoff_date_expr})"
        return (
            self.read()
            .groupBy("thing_cd", "stdr_de")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("mtr_no").alias("n_cells"),
                F.expr(f"count_if(int(stdr_de) <= {cutoff_yyyymmdd_expr}) AS n_late"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
