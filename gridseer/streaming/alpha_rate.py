"""Compute each incoming alpha count's rate relative to its cell's running maximum, and flag record highs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridseer.operators.cells import profile_data
from gridseer.operators.running_maximum import with_running_alpha_rate
from gridseer.schema import CELL_KEY, ROW_KEYS
from gridseer.session import create_local_dataframe
from gridseer.storage import files
from gridseer.streaming.runner import for_each_batch

_ALPHA_RATES_SCHEMA = """
    thing_cd bigint, stdr_de string, stdr_tm int, mtr_no bigint, loaded_at timestamp_ntz, falpha_co bigint,
    max_so_far bigint, alpha_rate double, is_record boolean
"""
_ALPHA_MAXIMA_SCHEMA = (
    "thing_cd bigint, mtr_no bigint, loaded_at timestamp_ntz, falpha_co bigint"
)


@dataclass(frozen=True)
class AlphaRateStream:
    """Appends rows with their alpha rates to ``AlphaRates`` in an output folder.

    The state in ``AlphaMaxima`` holds only the points at which each cell's maximum increased. It is a table because
    Spark's per-key state would route all of a cell's rows through one task. Batches should arrive in ``loaded_at``
    order: each rate is based on the rows received so far and is never recomputed.
    """

    spark: SparkSession
    root: str

    def start(self, panel: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a streaming panel, which must include ``loaded_at``."""
        counts_df = panel.dropna(subset=["mtr_no", "falpha_co"]).select(
            *ROW_KEYS, "loaded_at", "falpha_co"
        )
        return for_each_batch(counts_df, self.root, "AlphaRates", self._rate, interval)

    def read(self) -> DataFrame:
        """Return all alpha rates written so far."""
        return files.read_parquet_if_exists(
            self.spark,
            files.safe_join_path(self.root, "AlphaRates"),
            _ALPHA_RATES_SCHEMA,
        )

    def _rate(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_maxima = self._rises_before(batch_id)
        # Include previous maxima as rows with a null date.
        combined_df = batch_df.unionByName(previous_maxima, allowMissingColumns=True)
        profile = profile_data(combined_df, for_training=False)
        rates_df = (
            with_running_alpha_rate(combined_df, profile)
            .filter("stdr_de IS NOT NULL")
            .drop("admd_cd", "day_nm")
        )
        stored_df = files.write_parquet(
            rates_df, files.safe_join_path(self.root, f"AlphaRates/batch={batch_id}")
        )
        record_highs = stored_df.filter("is_record OR max_before IS NULL")
        new_maxima = record_highs.selectExpr(
            *CELL_KEY, "loaded_at", "max_so_far AS falpha_co"
        ).distinct()
        files.write_parquet(
            previous_maxima.unionByName(new_maxima), self._state(batch_id)
        )

    def _rises_before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return create_local_dataframe(self.spark, [], _ALPHA_MAXIMA_SCHEMA)
        return files.read_parquet(
            self.spark, self._state(batch_id - 1), _ALPHA_MAXIMA_SCHEMA
        )

    def _state(self, batch_id: int) -> str:
        """Return the batch's state path. Two folders alternate so a replayed batch can still read its input state."""
        return files.safe_join_path(
            self.root, f"AlphaMaxima/{'odd' if batch_id % 2 else 'even'}"
        )
