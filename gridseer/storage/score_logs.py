"""CSV score logs: one per target and run date, with a train row and a test row for every fit.

A log is a folder of CSV part files, each with a header. Rows are globally sorted when the parts are read in
filename order. A log is split into multiple parts only if it exceeds ``BLOCK_ROWS`` rows.
"""

import math
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseer.functions.numbers import finite_or_null, round_half_even
from gridseer.functions.paths import log_path
from gridseer.operators.positions import with_presorted_positions
from gridseer.schema import TEST_SET, TRAIN_SET
from gridseer.session import map_concurrently
from gridseer.settings import BLOCK_ROWS
from gridseer.storage import files, scratch

LOG_COLUMNS = (
    "learning_date",
    "thing_nm",
    "model",
    "data_set",
    "fold_number",
    "r2_score",
)
_SORT_COLUMNS = LOG_COLUMNS[1:]
_FILE_SCHEMA = "learning_date string, thing_nm string, model string, data_set string, foldNumber int, r2_score double"

# Use standard CSV quoting and preserve text exactly, including whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_log_rows(fit_scores: DataFrame) -> DataFrame:
    """Unpivot each fit into one row per ``data_set``, with ``r2_score`` to three decimals, or null if non-finite."""
    unpivot_expr = f"stack(2, '{TRAIN_SET}', train_score, '{TEST_SET}', test_score) AS (data_set, r2_score)"
    unpivoted_df = fit_scores.selectExpr("*", unpivot_expr).drop(
        "train_score", "test_score"
    )
    return unpivoted_df.withColumn(
        "r2_score", round_half_even(finite_or_null("r2_score"), 3)
    )


def log_folder(root: str, target_name: str, run_date: str) -> str:
    """Return a log's folder, percent-encoding the target name and run date to prevent path traversal."""
    return files.safe_join_path(
        root, log_path(quote(target_name, safe=""), quote(run_date, safe=""))
    )


def write_log(
    df: DataFrame, max_rows: int, root: str, target_name: str, run_date: str
) -> str:
    """Write or overwrite a log and return its folder. ``max_rows`` is an upper bound used to choose the part count."""
    folder = log_folder(root, target_name, run_date)
    log_df = df.selectExpr(*LOG_COLUMNS)
    n_partitions = math.ceil(max_rows / BLOCK_ROWS.get(df.sparkSession))
    if n_partitions > 1:
        # The row ID lets heavily duplicated rows be split across partitions.
        indexed_df = scratch.stage(
            log_df.withColumn("row_id", F.monotonically_increasing_id())
        )
        log_df = indexed_df.repartitionByRange(
            n_partitions, *_SORT_COLUMNS, "row_id"
        ).drop("row_id")
    else:
        log_df = log_df.coalesce(1)
    sorted_df = log_df.sortWithinPartitions(*_SORT_COLUMNS).withColumnRenamed(
        "fold_number", "foldNumber"
    )
    sorted_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)
    return folder


def export_logs(fit_scores: DataFrame, root: str) -> list[str]:
    """Write one log per target and run date in ``fit_scores``, and return their folders.

    The input is read once and staged, partitioned by log, so each write job scans only its own rows.
    """
    spark = fit_scores.sparkSession
    with scratch.scope(spark):
        keyed_df = fit_scores.withColumn(
            "log", F.xxhash64("target_nm", "learning_date")
        ).hint("rebalance", "log")
        staged_df = scratch.stage(keyed_df, ["log"])
        log_df = build_log_rows(staged_df)

        def export_log(log_summary: tuple[int, str, str, int]) -> str:
            log_key, target_name, run_date, n_fits = log_summary
            log_filter = (
                (F.col("log") == log_key)
                & (F.col("target_nm") == target_name)
                & (F.col("learning_date") == run_date)
            )
            return write_log(
                log_df.filter(log_filter), 2 * n_fits, root, target_name, run_date
            )

        return sorted(
            map_concurrently(
                spark,
                export_log,
                staged_df.groupBy("log", "target_nm", "learning_date")
                .count()
                .collect(),
            )
        )


def read_logs(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read score logs, adding each log's ``target_nm`` and a 1-based ``line_no`` within the log."""
    reader = spark.read.schema(_FILE_SCHEMA).options(**_CSV_OPTIONS, multiLine=True)
    log_df = reader.csv(
        [f"{files.escape_glob(folder)}/part-*" for folder in folders]
    ).selectExpr(
        *(f"coalesce({column}, '') AS {column}" for column in LOG_COLUMNS[:4]),
        "foldNumber AS fold_number",
        "r2_score",
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS log",
        "_metadata.file_name AS block",
    )
    # The folder name is percent-encoded twice: once for path safety, and once as part of the file URL.
    decoded_name = F.expr("IF(contains(log, '%'), url_decode(url_decode(log)), log)")
    target_name_expr = (
        "left(log, length(log) - length('_log_' || learning_date)) AS target_nm"
    )
    indexed_df = with_presorted_positions(log_df, ["log"]).withColumn(
        "log", decoded_name
    )
    return indexed_df.selectExpr(
        target_name_expr, "position + 1 AS line_no", *LOG_COLUMNS
    )
