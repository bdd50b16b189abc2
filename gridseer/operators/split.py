"""Split each region's date range at its midpoint: earlier rows provide features, later rows provide labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.functions.dates import date_from_key_sql, date_key_sql
from gridseer.operators.joins import with_region_text
from gridseer.session import create_local_dataframe


def split_date(first_day: str, last_day: str) -> str:
    """Build SQL for the first date after the history period, as a string: the midpoint of two date keys, rounded down."""
    start_date = date_from_key_sql(first_day)
    end_date = date_from_key_sql(last_day)
    return f"replace(string(date_add({start_date}, int(datediff({end_date}, {start_date}) DIV 2))), '-')"


def find_split_dates(panel: DataFrame) -> dict[int, str]:
    """Return the split date of each region present in the panel."""
    days = panel.selectExpr("thing_cd", f"{date_key_sql('stdr_de')} AS day")
    return dict(
        days.groupBy("thing_cd")
        .agg(F.expr(split_date("min(day)", "max(day)")))
        .collect()
    )


def with_split(panel: DataFrame, split_dates: Mapping[int, str]) -> DataFrame:
    """Add the region's ``split_date`` and an ``is_history`` flag for rows dated before it."""
    return with_region_text(panel, "split_date", split_dates).selectExpr(
        "*", "stdr_de < split_date AS is_history"
    )


def with_split_side(panel: DataFrame) -> DataFrame:
    """Add the region's ``split_date`` and a ``side`` column set to ``history`` or ``later``."""
    split_df = with_split(panel, find_split_dates(panel))
    return split_df.selectExpr(
        *panel.columns, "split_date", "IF(is_history, 'history', 'later') AS side"
    )


def describe_splits(panel: DataFrame, regions: Mapping[int, str]) -> DataFrame:
    """Return one row per given region with its date range, split date and row counts on each side of the split."""
    daily_counts = (
        panel.groupBy("thing_cd", "stdr_de")
        .agg(F.count("*").alias("n_rows"))
        .selectExpr("*", f"{date_key_sql('stdr_de')} AS day")
        .selectExpr(
            "*",
            "min(day) OVER (PARTITION BY thing_cd) AS first_day",
            "max(day) OVER (PARTITION BY thing_cd) AS last_day",
        )
        .selectExpr(
            "*",
            f"{split_date('first_day', 'last_day')} AS split_date",
            f"datediff({date_from_key_sql('last_day')}, {date_from_key_sql('first_day')}) AS span_days",
        )
    )
    date_ranges = daily_counts.groupBy("thing_cd", "split_date", "span_days").agg(
        F.min("stdr_de").alias("start_date"),
        F.max("stdr_de").alias("end_date"),
        F.expr("sum(IF(stdr_de < split_date, n_rows, 0)) AS n_history"),
        F.expr("sum(IF(stdr_de < split_date, 0, n_rows)) AS n_later"),
    )
    regions_df = create_local_dataframe(
        panel.sparkSession, regions.items(), "thing_cd bigint, thing_nm string"
    )
    return regions_df.join(date_ranges, "thing_cd", "left").selectExpr(
        *regions_df.columns,
        "start_date",
        "end_date",
        "span_days",
        "split_date",
        "coalesce(n_history, 0) AS n_history",
        "coalesce(n_later, 0) AS n_later",
    )
