"""Upsert deliveries of new rows and corrections into a table with one current row per cell hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gridseer.functions.dates import date_key_sql, is_date
from gridseer.schema import DELIVERIES_SCHEMA, OBSERVATION_KEY
from gridseer.sources.panel import clean_numbers
from gridseer.sources.tables import validate_schema
from gridseer.storage import files
from gridseer.storage.keyed_table import KeyedTable

# Keep the latest row per key. The value columns only break ties, making the result independent of arrival order.
PRECEDENCE_COLUMNS = (
    "loaded_at",
    "dcr_estn_scr",
    "falpha_co",
    "hd_val",
    "atp_val",
    "admd_cd",
    "day_nm",
)

_STORED_SCHEMA = StructType([*DELIVERIES_SCHEMA, StructField("month", IntegerType())])


def rejection_reason() -> Column:
    """Return the reason a row's key is invalid, or null if it is valid."""
    return (
        F.when(~is_date("stdr_de"), "bad_date")
        .when(F.col("stdr_tm").isNull(), "no_slot")
        .when(F.col("mtr_no").isNull(), "no_cell")
    )


def accepted_rows(delivery_df: DataFrame) -> DataFrame:
    """Filter to rows with a valid key, clean their numeric values and add the ``month`` partition column."""
    valid_df = clean_numbers(delivery_df.filter(rejection_reason().isNull()))
    return valid_df.selectExpr("*", f"int({date_key_sql('stdr_de')} DIV 100) AS month")


class ObservationStore:
    """Table of current observations, stored under ``Observations`` in the output folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.table = KeyedTable(
            spark,
            files.safe_join_path(root, "Observations"),
            _STORED_SCHEMA,
            OBSERVATION_KEY,
            PRECEDENCE_COLUMNS,
            partition="month",
        )

    def merge(self, delivery_df: DataFrame, delivery_name: str) -> None:
        """Upsert a delivery and quarantine its rejected rows under ``delivery_name``. This is idempotent."""
        delivery_df = validate_schema(delivery_df, DELIVERIES_SCHEMA)
        rejected_df = delivery_df.withColumn("reason", rejection_reason()).filter(
            "reason IS NOT NULL"
        )
        files.write_parquet(
            rejected_df,
            files.safe_join_path(
                self.root, f"Quarantine/deliveries/delivery={delivery_name}"
            ),
        )
        self.table.merge(accepted_rows(delivery_df))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.table.read().select(*DELIVERIES_SCHEMA.names)
