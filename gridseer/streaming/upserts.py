"""Upsert a stream of new rows and corrections into the stored observations, and maintain a change log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridseer.plans.upserts import PRECEDENCE_COLUMNS, ObservationStore, accepted_rows
from gridseer.schema import DELIVERIES_SCHEMA, OBSERVATION_KEY
from gridseer.storage import files
from gridseer.streaming.runner import for_each_batch

_CHANGES_SCHEMA = (
    StructType([DELIVERIES_SCHEMA[name] for name in OBSERVATION_KEY])
    .add("month", "integer")
    .add("n_updates", "long")
    .add("before", StructType([DELIVERIES_SCHEMA[name] for name in PRECEDENCE_COLUMNS]))
    .add("batch", "long")
)


@dataclass(frozen=True)
class UpsertStream:
    """Upserts each micro-batch into the store. ``Changes`` records each updated key's before-image per batch."""

    store: ObservationStore

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        return for_each_batch(
            updates, self.store.root, "Observations", self._apply, interval
        )

    def outcomes(self) -> DataFrame:
        """Return each updated key's update count, final values and net outcome: inserted, kept or replaced."""
        table = self.store.table
        changes_df = files.read_parquet_if_exists(
            table.spark,
            files.safe_join_path(self.store.root, "Changes"),
            _CHANGES_SCHEMA,
        )
        summary_df = changes_df.groupBy(*OBSERVATION_KEY).agg(
            F.sum("n_updates").alias("n_updates"),
            F.min_by("before", "batch").alias("before"),
        )
        outcome = F.when(F.isnull("before"), "inserted").when(
            F.col("before") == F.struct(*PRECEDENCE_COLUMNS), "kept"
        )
        return summary_df.join(
            table.rows_for(changes_df), list(OBSERVATION_KEY)
        ).select(
            *OBSERVATION_KEY,
            "n_updates",
            outcome.otherwise("replaced").alias("outcome"),
            "dcr_estn_scr",
            "falpha_co",
            "loaded_at",
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch may already be merged, so its original change log must not be overwritten.
        changes_path = files.safe_join_path(
            self.store.root, f"Changes/batch={batch_id}"
        )
        if not files.is_complete(batch_df.sparkSession, changes_path):
            files.write_parquet(self._changes(batch_df), changes_path)
        self.store.merge(batch_df, f"batch-{batch_id}")
        self.store.table.compact_if_due()

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        accepted_df = accepted_rows(batch_df)
        update_counts = accepted_df.groupBy(*OBSERVATION_KEY, "month").agg(
            F.count("*").alias("n_updates")
        )
        before_df = self.store.table.rows_for(accepted_df).select(
            *OBSERVATION_KEY, F.struct(*PRECEDENCE_COLUMNS).alias("before")
        )
        return update_counts.join(before_df, list(OBSERVATION_KEY), "left")
