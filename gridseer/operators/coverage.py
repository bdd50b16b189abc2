"""Report how well history covers the post-split rows: coverage by tier, coverage by cell and unmatched rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseer.functions.conditions import all_not_null
from gridseer.functions.dates import date_key_sql
from gridseer.functions.regions import in_regions
from gridseer.operators.split import find_split_dates, with_split
from gridseer.operators.tiers import TIERS
from gridseer.schema import CELL_KEY, ROW_KEYS, SLOTS_PER_DAY, WEEKDAYS
from gridseer.targets import TARGETS

# A cell's 168 weekly slots are stored in a three-word bitmap, so a distinct count takes a single aggregation.
_WEEK_WORDS = range(3)


def unmatched_rows(matches: DataFrame) -> DataFrame:
    """Return one row per post-split row and target that matched no tier, with its label and the reason."""
    stack_args = ", ".join(
        f"'{target.name}', {target.tier}, double({target.label})" for target in TARGETS
    )
    return (
        matches.selectExpr(
            *ROW_KEYS,
            "has_history",
            f"stack({len(TARGETS)}, {stack_args}) AS (target_nm, tier, label)",
        )
        .filter("tier IS NULL")
        .selectExpr(
            "target_nm",
            *ROW_KEYS,
            "label",
            "IF(has_history, 'no_usable_mean', 'no_history') AS reason",
        )
    )


def tier_coverage(matches: DataFrame) -> DataFrame:
    """Count the post-split rows matched by each tier (0 for unmatched), and how many are filled with -1."""
    stack_args = ", ".join(
        f"'{target.name}', coalesce({target.tier}, 0), {target.label} IS NULL, NOT ({all_not_null(target.features)})"
        for target in TARGETS
    )
    unpivoted = matches.selectExpr(
        "thing_cd",
        f"stack({len(TARGETS)}, {stack_args}) AS (target_nm, found, lacks_label, lacks_feature)",
    )
    tier_counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .selectExpr("*", f"explode(sequence(0, {len(TIERS)})) AS tier")
        .selectExpr("*", "IF(found = tier, count, 0) AS served")
        .groupBy("thing_cd", "target_nm", "tier")
        .agg(
            F.expr("sum(served) AS n_rows"),
            F.expr("sum(IF(tier > 0 AND lacks_label, served, 0)) AS n_filled_labels"),
            F.expr(
                "sum(IF(tier > 0 AND lacks_feature, served, 0)) AS n_filled_features"
            ),
        )
    )
    row_share = F.col("n_rows") / F.sum("n_rows").over(
        Window.partitionBy("thing_cd", "target_nm")
    )
    return tier_counts.select(
        "thing_cd",
        "target_nm",
        "tier",
        "n_rows",
        row_share.alias("row_share"),
        "n_filled_labels",
        "n_filled_features",
    )


def cell_history_coverage(
    panel: DataFrame, cells: DataFrame, regions: Iterable[int]
) -> DataFrame:
    """Count history rows, post-split rows and weekly slots with history for each registered cell in the regions."""
    weekday_cases = " ".join(
        f"WHEN '{name}' THEN {index}" for index, name in enumerate(WEEKDAYS)
    )
    is_history_slot = f"is_history AND stdr_tm BETWEEN 0 AND {SLOTS_PER_DAY - 1}"
    week_slot = f"IF({is_history_slot}, CASE day_nm {weekday_cases} END * {SLOTS_PER_DAY} + stdr_tm, NULL) AS week_slot"
    bitmap_aggs = [
        f"bit_or(IF(week_slot DIV 64 = {n}, shiftleft(1L, week_slot % 64), 0)) AS word_{n}"
        for n in _WEEK_WORDS
    ]
    cell_stats = (
        with_split(panel, find_split_dates(panel))
        .selectExpr(
            *CELL_KEY, "is_history", f"{date_key_sql('stdr_de')} AS day", week_slot
        )
        .groupBy(*CELL_KEY)
        .agg(
            F.expr("count_if(is_history) AS n_history"),
            F.expr("count_if(NOT is_history) AS n_later"),
            F.expr("max(day) AS last_day"),
            *map(F.expr, bitmap_aggs),
        )
    )
    return (
        cells.filter(in_regions(regions))
        .join(cell_stats, list(CELL_KEY), "left")
        .selectExpr(
            "mtr_no",
            "thing_cd",
            "coalesce(n_history, 0) AS n_history",
            "coalesce(n_later, 0) AS n_later",
            f"coalesce({' + '.join(f'bit_count(word_{n})' for n in _WEEK_WORDS)}, 0L) AS n_week_slots",
            "lpad(string(last_day), 8, '0') AS last_date",
        )
    )
