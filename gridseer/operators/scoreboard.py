"""Compare model families by their reported scores across regions and runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseer.functions.numbers import finite_or_null
from gridseer.functions.paths import log_path_column, model_path_column
from gridseer.schema import TEST_SET

SELECTION_KEY = ("thing_nm", "learning_date", "target_nm")

# Tie-break order. Unlisted families come last, sorted by name.
DEFAULT_FAMILY_ORDER = ("linear", "forest", "gbt_depth", "gbt_leaf")

# Scores within this tolerance differ only by rounding error and count as tied.
TIE_TOLERANCE = 1e-9


def family_scores(fit_scores: DataFrame) -> DataFrame:
    """Aggregate each family's finite test scores across folds. ``mean_gap`` (train minus test) measures overfitting."""
    return (
        _fold_totals(fit_scores)
        .groupBy(*SELECTION_KEY, "model")
        .agg(
            F.expr("sum(n_scores) AS n_scores"),
            F.expr("count_if(n_scores > 0) AS n_folds"),
            F.expr("sum(score_sum) AS total_score"),
            F.expr("try_divide(sum(score_sum), sum(n_scores)) AS mean_score"),
            F.expr("try_divide(sum(gap_sum), sum(n_gaps)) AS mean_gap"),
        )
    )


def best_family(
    fit_scores: DataFrame, family_order: Sequence[str] = DEFAULT_FAMILY_ORDER
) -> DataFrame:
    """Return the family with the highest mean test score per selection key. Families without a score rank last."""
    families = fit_scores.groupBy(*SELECTION_KEY, "model").agg(
        F.avg(finite_or_null("test_score")).alias("mean_score")
    )
    with_counts = families.withColumn(
        "n_families", F.count("*").over(Window.partitionBy(*SELECTION_KEY))
    )
    return _select_best_families(with_counts, family_order)


def best_model_manifest(
    fit_scores: DataFrame, family_order: Sequence[str] = DEFAULT_FAMILY_ORDER
) -> DataFrame:
    """List each selected family's fold model and log paths, flagging the latest run per region and target."""
    family_window = Window.partitionBy(*SELECTION_KEY, "model")
    latest_date = F.max("learning_date").over(
        Window.partitionBy("thing_nm", "target_nm")
    )
    folds = (
        _fold_totals(fit_scores)
        .withColumn("is_newest", F.col("learning_date") == latest_date)
        .withColumn(
            "mean_score",
            F.try_divide(
                F.sum("score_sum").over(family_window),
                F.sum("n_scores").over(family_window),
            ),
        )
    )
    paths = (
        model_path_column().alias("model_path"),
        log_path_column().alias("log_path"),
    )
    return _select_best_families(folds, family_order).select(
        *SELECTION_KEY, "fold_number", "model", *paths, "is_newest"
    )


def score_trend(log_rows: DataFrame) -> DataFrame:
    """Return each family's mean logged test score per run, with its previous score and best earlier score."""
    series_key = ("thing_nm", "target_nm", "model")
    series_window = Window.partitionBy(*series_key).orderBy("learning_date")
    runs = (
        log_rows.filter((F.col("data_set") == TEST_SET) & F.col("r2_score").isNotNull())
        .groupBy(*series_key, "learning_date")
        .agg(F.count("*").alias("n_scores"), F.avg("r2_score").alias("mean_score"))
    )
    return runs.withColumns(
        {
            "previous_date": F.lag("learning_date").over(series_window),
            "previous_score": F.lag("mean_score").over(series_window),
            "best_earlier_score": F.max("mean_score").over(
                series_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )


def _fold_totals(fit_scores: DataFrame) -> DataFrame:
    """Aggregate duplicate and retried fits so that downstream windows process one row per fold."""
    score = finite_or_null("test_score")
    gap = finite_or_null("train_score") - score
    return fit_scores.groupBy(*SELECTION_KEY, "model", "fold_number").agg(
        F.count(score).alias("n_scores"),
        F.sum(score).alias("score_sum"),
        F.count(gap).alias("n_gaps"),
        F.sum(gap).alias("gap_sum"),
    )


def _select_best_families(scores: DataFrame, family_order: Sequence[str]) -> DataFrame:
    selection_window = Window.partitionBy(*SELECTION_KEY)
    is_top = (
        F.max("mean_score").over(selection_window) - F.col("mean_score")
        <= TIE_TOLERANCE
    )
    rank = F.rank().over(
        selection_window.orderBy(
            F.desc_nulls_last("is_top"), _family_sort_order(family_order), "model"
        )
    )
    return (
        scores.withColumn("is_top", is_top)
        .withColumn("rank", rank)
        .filter("rank = 1")
        .select(*scores.columns)
    )


def _family_sort_order(family_order: Sequence[str]) -> Column:
    position = F.array_position(F.lit(list(family_order)), F.col("model"))
    return F.when(position > 0, position).asc_nulls_last()
