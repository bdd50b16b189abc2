"""Estimate cardinalities and quantiles for sizing a run, using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseer.functions.conditions import all_not_null
from gridseer.operators.copies import split_weights_into_powers_of_two
from gridseer.schema import SEGMENT_KEY
from gridseer.targets import INPUT_COLUMNS, TARGETS

LOOKUPS = {
    "cell": ("mtr_no",),
    "cell_slot": ("mtr_no", "stdr_tm"),
    "cell_weekday": ("mtr_no", "day_nm"),
    "cell_slot_weekday": ("mtr_no", "stdr_tm", "day_nm"),
    "cell_humidity": ("mtr_no", "hd_val"),
    "cell_temperature": ("mtr_no", "atp_val"),
    "district": ("admd_cd",),
}

# 2 ** 14 registers give a standard error of 0.8%; small counts are nearly exact.
_HLL_PRECISION_BITS = 14

# Number of quantiles that summarize a feature's distribution. The summary and its underlying sketch each add
# a rank error of at most 0.5 / _SUMMARY_SIZE, so cut points are within 0.001 of their target quantile.
_SUMMARY_SIZE = 1000


def estimate_lookup_sizes(panel: DataFrame) -> DataFrame:
    """Count the rows with no null keys and estimate the number of distinct keys, per region and lookup."""
    hashes = [
        f"IF({all_not_null(keys)}, xxhash64({', '.join(keys)}), NULL) AS {name}"
        for name, keys in LOOKUPS.items()
    ]
    sizes = [
        f"struct('{name}' AS lookup_nm, count({name}) AS n_rows, "
        f"hll_sketch_estimate(hll_sketch_agg({name}, {_HLL_PRECISION_BITS})) AS approx_keys)"
        for name in LOOKUPS
    ]
    by_region = panel.selectExpr("thing_cd", *hashes).groupBy("thing_cd")
    return by_region.agg(F.expr(f"array({', '.join(sizes)}) AS sizes")).selectExpr(
        "thing_cd", "inline(sizes)"
    )


def feature_bins(model_rows: DataFrame, n_bins: int = 255) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries for each segment and feature.

    Builds one quantile sketch per row weight, then merges the summaries by weight.
    """
    quantiles = ",".join(str((i + 0.5) / _SUMMARY_SIZE) for i in range(_SUMMARY_SIZE))
    percentile_args = (
        f"CAST(split('{quantiles}', ',') AS array<double>), {2 * _SUMMARY_SIZE}"
    )
    summaries = ", ".join(
        f"percentile_approx({name}, {percentile_args})" for name in INPUT_COLUMNS
    )
    feature_name_cases = " ".join(
        f"WHEN '{t.name}' THEN array({', '.join(map(repr, t.inputs))})" for t in TARGETS
    )
    quantile_values = (
        split_weights_into_powers_of_two(
            model_rows.select(*SEGMENT_KEY, *INPUT_COLUMNS, "copies")
        )
        .groupBy(*SEGMENT_KEY, "copies")
        .agg(
            F.expr("sum(copies) AS weight"), F.expr(f"array({summaries}) AS summaries")
        )
        .selectExpr(*SEGMENT_KEY, "weight", "posexplode(summaries) AS (place, summary)")
        .selectExpr(*SEGMENT_KEY, "weight", "place", "explode(summary) AS cut_value")
    )
    feature_window = Window.partitionBy(*SEGMENT_KEY, "place").orderBy("cut_value")
    ranked = quantile_values.withColumns(
        {
            "through": F.sum("weight").over(
                feature_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("weight").over(
                feature_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return (
        ranked.selectExpr(
            "*",
            f"int((through - weight) / total * {n_bins}) + 1 AS first_cut",
            f"least(int(through / total * {n_bins}), {n_bins - 1}) AS last_cut",
        )
        .filter("first_cut <= last_cut")
        .selectExpr(
            *SEGMENT_KEY,
            f"CASE target_nm {feature_name_cases} END[place] AS feature",
            "explode(sequence(first_cut, last_cut)) AS cut_no",
            f"total DIV {_SUMMARY_SIZE} AS n_rows",
            "cut_value",
        )
    )
