"""Deduplicate and score streaming forecast requests using stored lookups and saved models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridseer.models.prediction import FoldModels, forecast
from gridseer.plans.features import features_from_lookups
from gridseer.storage import files
from gridseer.streaming.runner import for_each_batch

_RESPONSES_SCHEMA = """
    request_id bigint, thing_cd bigint, requested_at timestamp_ntz, beta_tier int, alpha_tier int,
    beta_forecast double, alpha_forecast double
"""


@dataclass(frozen=True)
class RequestScoring:
    """Appends forecast responses to ``Answers`` in an output folder.

    Duplicate requests can arrive at any time, so all processed request IDs are retained in Spark's state. Use
    the RocksDB state store for a long-running query.
    """

    spark: SparkSession
    root: str

    def start(
        self,
        requests: DataFrame,
        lookups: DataFrame,
        models: FoldModels,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start scoring with the results of ``stored_lookups`` and ``ModelStore.load_kept``. Neither is refreshed."""
        response_columns = StructType.fromDDL(_RESPONSES_SCHEMA).names

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            responses_df = forecast(
                features_from_lookups(lookups, batch_df), models
            ).select(*response_columns)
            files.write_parquet(
                responses_df,
                files.safe_join_path(self.root, f"Answers/batch={batch_id}"),
            )

        return for_each_batch(
            requests.dropDuplicates(["request_id"]),
            self.root,
            "Answers",
            score_batch,
            interval,
        )

    def read(self) -> DataFrame:
        """Return all responses written so far."""
        return files.read_parquet_if_exists(
            self.spark, files.safe_join_path(self.root, "Answers"), _RESPONSES_SCHEMA
        )
