"""Read archived CSV score logs from other sites, in which any line may be malformed.

Spark's CSV reader repairs or merges malformed lines and provides no line numbers. This module validates each
line independently against one regex, so a malformed line can be quarantined without affecting the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.schema import TEST_SET, TRAIN_SET
from gridseer.session import ensure_min_parallelism
from gridseer.storage import files
from gridseer.targets import TARGET_BY_NAME

_LOG_NAME_PATTERN = rf"/({'|'.join(TARGET_BY_NAME)})_log_([0-9]{{8}})\.csv\z"

# A text field either has no quotes or is fully quoted. Possessive quantifiers avoid backtracking on long fields.
_TEXT_FIELD_PATTERN = r'[^",]++|"(?:[^"]++|"")++"'


def _optionally_quoted_pattern(pattern: str) -> str:
    return f'"(?:{pattern})"|{pattern}'


_FIELD_PATTERNS = (
    _TEXT_FIELD_PATTERN,
    _TEXT_FIELD_PATTERN,
    _optionally_quoted_pattern(f"{TRAIN_SET}|{TEST_SET}"),
    _optionally_quoted_pattern(r"[0-9](?:\.0)?"),
    _optionally_quoted_pattern(r"(?:-?[0-9]++(?:\.[0-9]++)?)?"),
)
_VALID_LINE_PATTERN = (
    rf'\A(?:{_TEXT_FIELD_PATTERN}|""|),'
    + ",".join(f"({pattern})" for pattern in _FIELD_PATTERNS)
    + r"\z"
)


def parse_valid_lines(log_files_df: DataFrame) -> DataFrame:
    """Parse valid log lines into typed columns, taking the target and run date from the file name."""
    # Lines never contain a newline, so it is a safe delimiter for the captured fields. Malformed lines stay
    # unsplit. The explode stops the optimizer from duplicating the regex in the filter.
    delimited_line = F.regexp_replace(
        "line",
        _VALID_LINE_PATTERN,
        "\n".join(f"${group + 1}" for group in range(len(_FIELD_PATTERNS))),
    )
    fields = F.explode(F.array(F.split(delimited_line, "\n")))
    valid_df = (
        _explode_lines(log_files_df)
        .withColumn("fields", fields)
        .filter(F.size("fields") == len(_FIELD_PATTERNS))
    )
    return valid_df.selectExpr(
        "file_path",
        "line_no",
        "target_nm",
        "learning_date",
        f"{_unquote_field_sql(0)} AS thing_nm",
        f"{_unquote_field_sql(1)} AS model",
        f"{_unquote_field_sql(2)} AS data_set",
        f"int(left({_unquote_field_sql(3)}, 1)) AS fold_number",
        f"try_cast({_unquote_field_sql(4)} AS double) AS r2_score",
    )


def find_malformed_lines(log_files_df: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, ignoring headers and empty lines."""
    return (
        _explode_lines(log_files_df)
        .filter(~F.col("line").rlike(_VALID_LINE_PATTERN))
        .select("file_path", "line_no", "line")
    )


def read_archive(log_files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the bad lines to ``Quarantine/log_lines`` in the output folder and return the good ones."""
    files.write_parquet(
        find_malformed_lines(log_files_df),
        files.safe_join_path(output_dir, "Quarantine/log_lines"),
    )
    return parse_valid_lines(log_files_df)


def _explode_lines(log_files_df: DataFrame) -> DataFrame:
    logs_df = (
        ensure_min_parallelism(log_files_df)
        .filter(F.col("file_path").rlike(_LOG_NAME_PATTERN))
        .withColumns(
            {
                "target_nm": F.regexp_extract("file_path", _LOG_NAME_PATTERN, 1),
                "learning_date": F.regexp_extract("file_path", _LOG_NAME_PATTERN, 2),
            }
        )
    )
    keys = ("file_path", "target_nm", "learning_date")
    lines_df = logs_df.select(
        *keys, F.posexplode(F.split("file_text", r"\r?\n|\r\z")).alias("place", "line")
    )
    return lines_df.filter("place > 0 AND line != ''").selectExpr(
        *keys, "place + 1 AS line_no", "line"
    )


def _unquote_field_sql(index: int) -> str:
    field = f"get(fields, {index})"
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
