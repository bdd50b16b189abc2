"""Join the beta and alpha sides of the matched rows.

The training table pairs every beta row with every alpha row that has the same null-filled key, so a key that
occurs m times in the source yields m * m rows. Almost all keys are unique and already have both sides, so only
duplicate keys are joined. Models never need the pairs themselves, only each row's count in the join result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from gridseer.functions.conditions import HAS_PLACEHOLDER_KEY, all_not_null
from gridseer.functions.hashing import key_hash
from gridseer.operators.fallback import fill_matched_nulls
from gridseer.operators.joins import join_lookup
from gridseer.schema import OBSERVATION_KEY, OBSERVATIONS_SCHEMA, PLACEHOLDER, ROW_KEYS
from gridseer.session import n_partitions, repartition_for_fanout
from gridseer.settings import BLOCK_ROWS
from gridseer.storage.scratch import stage
from gridseer.targets import ALPHA, BETA, INPUT_COLUMNS, TARGETS, Target

TRAINING_COLUMNS = (
    *ROW_KEYS,
    BETA.label,
    *BETA.features,
    ALPHA.label,
    *ALPHA.features,
    BETA.tier,
    ALPHA.tier,
)
_COLUMN_TYPES = {field.name: field.dataType for field in OBSERVATIONS_SCHEMA} | {
    target.tier: IntegerType() for target in TARGETS
}
TRAINING_TABLE_SCHEMA = StructType(
    [
        StructField(name, _COLUMN_TYPES.get(name, DoubleType()))
        for name in TRAINING_COLUMNS
    ]
)

MODEL_ROW_KEYS = ("thing_cd", "target_nm", "stdr_de", "stdr_tm", "mtr_no")
MODEL_COLUMNS = (*MODEL_ROW_KEYS, "label", "tier", *INPUT_COLUMNS)

# A few blocks per task balance the load of a hot key. More would only replicate its alpha rows further.
_BLOCKS_PER_TASK = 8


def fill_placeholders(
    matched_df: DataFrame, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Fill null keys with -1, along with the null labels and features of matched targets.

    ``key_hash`` is computed from the original keys, so it distinguishes a filled null from a real -1.
    """
    filled_keys = {
        name: F.expr(f"coalesce({name}, {PLACEHOLDER})")
        for name in ("mtr_no", "stdr_tm", "admd_cd")
    }
    filled_keys["day_nm"] = F.expr(f"coalesce(day_nm, '{PLACEHOLDER}')")
    columns_by_target = {target: (target.label, *target.features) for target in targets}
    return fill_matched_nulls(
        matched_df.withColumns({"key_hash": key_hash(ROW_KEYS), **filled_keys}),
        columns_by_target,
    )


def select_target_rows(
    filled_df: DataFrame, target: Target, *extra_exprs: str
) -> DataFrame:
    """Select the rows that matched for a target, with its label, features and tier."""
    return filled_df.filter(f"{target.tier} IS NOT NULL").selectExpr(
        *ROW_KEYS, target.label, *target.features, target.tier, *extra_exprs
    )


def count_target_matches(filled_df: DataFrame, has_placeholder_keys: bool) -> DataFrame:
    """Add ``n_beta`` and ``n_alpha``, the number of rows with the same filled key that matched for each target.

    Rows with equal keys before the fill have the same matches, so ``n_same_key`` is reused. Counts are
    recomputed only where a filled null could collide with a source key of -1.
    """
    count_exprs = [
        f"IF({target.tier} IS NULL, 0, n_same_key) AS n_{target.name}"
        for target in TARGETS
    ]
    if not has_placeholder_keys:
        return filled_df.selectExpr("*", *count_exprs)
    placeholder_rows = filled_df.filter(HAS_PLACEHOLDER_KEY)
    counts = placeholder_rows.groupBy(*ROW_KEYS).agg(
        *(F.count(target.tier).alias(f"n_{target.name}") for target in TARGETS)
    )
    regular_rows = filled_df.filter(f"NOT ({HAS_PLACEHOLDER_KEY})").selectExpr(
        "*", *count_exprs
    )
    return regular_rows.unionByName(join_lookup(placeholder_rows, counts, ROW_KEYS))


def join_targets(counted_df: DataFrame) -> DataFrame:
    """Build the training table, sorted by region, date, slot and cell.

    Equivalent to a left join of beta to alpha: an unmatched beta row is kept once with null alpha columns,
    and an unmatched alpha row is dropped.
    """
    can_skip_join = f"n_alpha = 0 OR (n_beta = 1 AND n_alpha = 1 AND {all_not_null([BETA.tier, ALPHA.tier])})"
    flagged = counted_df.filter("n_beta > 0").selectExpr(
        *TRAINING_COLUMNS, "n_beta", "n_alpha", f"{can_skip_join} AS is_whole"
    )
    is_unique = F.expr("is_whole AND n_beta = 1")
    duplicates = stage(
        flagged.filter(~is_unique).selectExpr(
            "*", "monotonically_increasing_id() AS row_id"
        )
    )
    all_rows = (
        flagged.filter(is_unique).selectExpr("*", "0L AS row_id").union(duplicates)
    )
    passthrough = all_rows.filter(f"is_whole AND {BETA.tier} IS NOT NULL")
    joined = _salted_join_targets(duplicates.filter("NOT is_whole"))
    columns = (*TRAINING_COLUMNS, "row_id")
    # Sorting by row ID as well lets range partitioning split a hot key across tasks.
    sorted_df = (
        passthrough.selectExpr(*columns)
        .union(joined.selectExpr(*columns))
        .orderBy(*OBSERVATION_KEY, "row_id")
    )
    return sorted_df.drop("row_id")


def _salted_join_targets(duplicates: DataFrame) -> DataFrame:
    """Salt each key's beta rows into blocks based on the join size, and join its alpha rows to every block."""
    spark = duplicates.sparkSession
    required_blocks = f"ceil(double(n_beta) * n_alpha / {BLOCK_ROWS.get(spark)})"
    n_blocks = (
        f"least({required_blocks}, n_beta, {_BLOCKS_PER_TASK * n_partitions(spark)})"
    )
    beta = select_target_rows(
        duplicates, BETA, "row_id", f"pmod(xxhash64(row_id), {n_blocks}) AS block"
    )
    alpha = select_target_rows(
        duplicates, ALPHA, f"explode(sequence(0L, {n_blocks} - 1)) AS block"
    )
    join_keys = [*ROW_KEYS, "block"]
    return repartition_for_fanout(beta, *join_keys).join(
        repartition_for_fanout(alpha, *join_keys).hint("merge"), join_keys
    )


def weighted_model_rows(
    counted_df: DataFrame, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Return one training row per matched row and target, weighted by ``copies``, its count in the join result.

    ``is_repeated`` is false for rows with a unique key.
    """
    copies_sql = (
        f"IF(target_nm = '{BETA.name}', greatest(n_alpha, 1), n_beta) AS copies"
    )
    return (
        unpivot_targets(counted_df, targets, "key_hash", "n_beta", "n_alpha")
        .selectExpr(
            *MODEL_COLUMNS,
            "key_hash",
            copies_sql,
            "greatest(n_beta, n_alpha) > 1 AS is_repeated",
        )
        .filter("copies > 0")
    )


def unpivot_targets(
    df: DataFrame, targets: Sequence[Target], *extra_columns: str
) -> DataFrame:
    """Unpivot each row into one row per target, with ``label``, ``tier`` and the inputs ``f1``, ``f2``, and so on.

    A row with a null label or input is dropped for that target only.
    """
    stack_args = []
    for target in targets:
        is_complete = all_not_null((target.label, *target.inputs))
        null_padding = ["double(NULL)"] * (len(INPUT_COLUMNS) - len(target.inputs))
        stack_args += [
            is_complete,
            f"'{target.name}'",
            f"double({target.label})",
            target.tier,
        ]
        stack_args += [*target.inputs, *null_padding]
    aliases = ", ".join(("is_complete", "target_nm", "label", "tier", *INPUT_COLUMNS))
    return (
        df.selectExpr(
            *OBSERVATION_KEY,
            *extra_columns,
            f"stack({len(targets)}, {', '.join(stack_args)}) AS ({aliases})",
        )
        .filter("is_complete")
        .selectExpr(*MODEL_COLUMNS, *extra_columns)
    )
