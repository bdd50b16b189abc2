"""Paths of a run's models and logs, relative to its output directory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MODEL_PATH = "Models/%s/%s_model_%s_%s_%sfold"
_LOG_PATH = "Logs/%s_log_%s"


def model_path(region_name: str, target_name: str, run_date: str, fold: int) -> str:
    """Return a fold model's path. The region keeps its case in the directory and is lowercased in the model name."""
    return _MODEL_PATH % (region_name, target_name, region_name.lower(), run_date, fold)


def log_path(target_name: str, run_date: str) -> str:
    """Return the path of a target's score log, which covers all regions."""
    return _LOG_PATH % (target_name, run_date)


def model_path_column() -> Column:
    """Build ``model_path`` as a column from ``thing_nm``, ``target_nm``, ``learning_date`` and ``fold_number``."""
    # The collation makes lowercasing follow Unicode rules regardless of the system locale.
    lowercase_region = F.collate(
        F.lower(F.collate("thing_nm", "UNICODE")), "UTF8_BINARY"
    )
    return F.format_string(
        _MODEL_PATH,
        "thing_nm",
        "target_nm",
        lowercase_region,
        "learning_date",
        "fold_number",
    )


def log_path_column() -> Column:
    """Build ``log_path`` as a column from ``target_nm`` and ``learning_date``."""
    return F.format_string(_LOG_PATH, "target_nm", "learning_date")
