"""Streaming aggregates persisted to queryable tables: cell statistics and model family accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridseer.operators import metrics
from gridseer.schema import CELL_KEY
from gridseer.session import repartition_for_fanout
from gridseer.storage import files
from gridseer.storage.keyed_table import KeyedTable
from gridseer.streaming.runner import for_each_batch
from gridseer.targets import ALPHA, BETA


class RunningAggregate:
    """Maintains an aggregate in Spark's state store and upserts each micro-batch's updated groups into a table.

    There is no watermark because late rows must always count. State grows with the number of groups, not rows.
    """

    def __init__(
        self, aggregated_df: DataFrame, key: tuple[str, ...], root: str, name: str
    ) -> None:
        self.groups = aggregated_df
        self.root = root
        self.name = name
        # A group's row count increases monotonically, so the highest count identifies the latest version.
        self.table = KeyedTable(
            aggregated_df.sparkSession,
            files.safe_join_path(root, name),
            aggregated_df.schema,
            key,
            ("n_rows",),
            partition="thing_cd",
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.merge(batch_df, are_distinct=True)
            self.table.compact_if_due()

        return for_each_batch(
            self.groups,
            self.root,
            self.name,
            upsert_batch,
            interval,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Return the aggregate as of the latest completed micro-batch."""
        return self.table.read()


def cell_statistics(panel: DataFrame, root: str) -> RunningAggregate:
    """Aggregate each cell's labels from a streaming panel at three grains: overall, by slot and by weekday."""
    key = (*CELL_KEY, "grain", "bucket")
    grains_expr = "stack(3, 'cell', 'all', 'slot', string(stdr_tm), 'weekday', day_nm) AS (grain, bucket)"
    # Each file has many cells with few rows each, so partial aggregation before the shuffle would only waste memory.
    labels_df = panel.selectExpr(
        *CELL_KEY, grains_expr, BETA.label, ALPHA.label
    ).filter("mtr_no IS NOT NULL AND bucket IS NOT NULL")
    aggregated_df = (
        repartition_for_fanout(labels_df, *key)
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(BETA.label).alias("beta_mean"),
            F.avg(ALPHA.label).alias("alpha_mean"),
            F.max(ALPHA.label).alias("alpha_max"),
        )
    )
    return RunningAggregate(aggregated_df, key, root, "RunningStatistics")


def family_accuracy(predictions: DataFrame, root: str) -> RunningAggregate:
    """Aggregate each model family's held-out error and R-squared from a stream of predictions."""
    return RunningAggregate(
        metrics.family_accuracy(predictions),
        metrics.FAMILY_KEY,
        root,
        "RunningAccuracy",
    )
