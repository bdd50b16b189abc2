"""Data quality checks to validate the observations before a run."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseer.functions.dates import weekday_name
from gridseer.functions.numbers import is_finite
from gridseer.functions.regions import in_regions
from gridseer.schema import (
    OBSERVATION_KEY,
    OBSERVATIONS_SCHEMA,
    PLACEHOLDER,
    SLOTS_PER_DAY,
)


def quality_rules(regions: Iterable[int]) -> dict[str, Column]:
    """Return the conditions a valid row satisfies, keyed by violation name. A null result counts as a violation."""
    beta = F.col("dcr_estn_scr")
    alpha = F.col("falpha_co")
    weekday = F.col("true_weekday")
    return {
        "unlisted_region": in_regions(regions),
        "bad_date": weekday.isNotNull(),
        "bad_slot": F.col("stdr_tm").between(0, SLOTS_PER_DAY - 1),
        "wrong_weekday": weekday.isNull() | (F.col("day_nm") == weekday),
        "unknown_cell": F.col("is_registered"),
        "no_district": F.col("admd_cd").isNotNull(),
        "no_weather": is_finite("hd_val") & is_finite("atp_val"),
        "no_beta": is_finite("dcr_estn_scr"),
        "no_alpha": alpha.isNotNull(),
        "placeholder_label": ~beta.eqNullSafe(PLACEHOLDER)
        & ~alpha.eqNullSafe(PLACEHOLDER),
    }


def find_invalid_rows(
    observations: DataFrame, cells: DataFrame, regions: Iterable[int]
) -> DataFrame:
    """Return each invalid observation once, with all the rules it violates listed in ``broken_rules``."""
    violations = [
        F.when(condition, None).otherwise(name)
        for name, condition in quality_rules(regions).items()
    ]
    checked = (
        observations.withColumn("true_weekday", weekday_name("stdr_de"))
        .join(cells.selectExpr("mtr_no", "true AS is_registered"), "mtr_no", "left")
        .select(
            *observations.columns, F.concat_ws(",", *violations).alias("broken_rules")
        )
    )
    return checked.filter("broken_rules != ''").withColumn(
        "broken_rules", F.split("broken_rules", ",")
    )


def count_violations(observations: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Count the violations per region and rule, alongside the region's total row count."""
    rule_names = F.lit(list(quality_rules(())))
    totals = observations.groupBy("thing_cd").agg(F.count("*").alias("n_rows"))
    violations = invalid_rows.select(
        "thing_cd", F.explode("broken_rules").alias("rule_nm")
    ).groupBy("thing_cd", "rule_nm")
    return (
        totals.withColumn("rule_nm", F.explode(rule_names))
        .join(violations.count(), ["thing_cd", "rule_nm"], "left")
        .selectExpr("thing_cd", "rule_nm", "n_rows", "coalesce(count, 0) AS n_bad")
    )


def find_duplicate_keys(panel: DataFrame) -> DataFrame:
    """Return the keys with multiple rows. ``n_versions`` counts the distinct rows; 1 means exact duplicates."""
    versions = (
        panel.dropna(subset=["stdr_tm", "mtr_no"])
        .groupBy(*OBSERVATIONS_SCHEMA.names)
        .count()
    )
    key_stats = versions.groupBy(*OBSERVATION_KEY).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("dcr_estn_scr").alias("beta_min"),
        F.max("dcr_estn_scr").alias("beta_max"),
    )
    return key_stats.filter("n_rows > 1")
