"""Assign model rows to cross-validation test folds.

Both splitters add an integer bitmask, ``test_folds``, whose bit *i* is set if the row is in fold *i*'s test set.
Each row is therefore stored and aggregated once rather than once per fold. Assignment hashes the row's values,
not its position, so it is deterministic across row orders, partitionings and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseer.functions.hashing import SEED, md5_is_below, md5_prefix_as_int
from gridseer.operators.copies import explode_copies_with_ids
from gridseer.operators.joins import join_local_values
from gridseer.schema import (
    OBSERVATION_KEY,
    SEGMENT_KEY,
    SEGMENT_DDL,
    TEST_SET,
    TRAIN_SET,
)
from gridseer.settings import BLOCK_ROWS
from gridseer.targets import TARGETS

N_FOLDS = 5
FOLD_NUMBERS = tuple(range(N_FOLDS))

_IS_SHUFFLED = " OR ".join(
    f"target_nm = '{target.name}'"
    for target in TARGETS
    if target.resampling == "shuffle"
)

# Number of bits of a hash cutoff resolved by each pass of the radix selection.
_BITS_PER_PASS = 10


def keyed_folds(
    rows: DataFrame, seed: int = SEED, folds: Sequence[int] = FOLD_NUMBERS
) -> DataFrame:
    """Assign folds by hashing the observation key, without a shuffle.

    Assignments are stable when other rows are added or removed, and duplicates stay on the same side of a split.
    The trade-off is that each test set holds only approximately a fifth of the rows.
    """
    key_sql = f"concat_ws('|', {seed}, {', '.join(OBSERVATION_KEY)})"
    test_conditions = {
        fold: md5_is_below(f"concat(fold_key, '|{fold}')", 1 / N_FOLDS)
        for fold in folds
    }
    shuffle_split_mask = " | ".join(
        f"IF({condition}, {1 << fold}, 0)"
        for fold, condition in test_conditions.items()
    )
    kfold_mask = f"shiftleft(1, int({md5_prefix_as_int('fold_key')} % {N_FOLDS}))"
    return rows.selectExpr("*", f"{key_sql} AS fold_key").selectExpr(
        *rows.columns,
        f"IF({_IS_SHUFFLED}, {shuffle_split_mask}, {kfold_mask}) AS test_folds",
    )


def exact_folds(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign folds of exact sizes within each region and target. Each copy of a row is assigned separately.

    For n rows, each shuffle split has ceil(n / 5) test rows. K-fold gives each fold floor(n / 5) rows and spreads
    the remainder over the first folds. Copies of a row with the same folds are aggregated back into a count.
    """
    unique_rows, copies = _assign_test_folds(rows, seed)
    copy_counts = copies.groupBy(*copies.columns).agg(F.count("*").alias("copies"))
    return unique_rows.selectExpr("*", "1L AS copies").unionByName(copy_counts)


def assign_exact_folds_per_copy(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign the same folds as ``exact_folds``, with one row per copy. Hot keys are spread across partitions."""
    return DataFrame.union(*_assign_test_folds(rows, seed))


def is_test_row_sql(fold: int | str) -> str:
    """Return a SQL condition matching the test rows of a fold, given as a number or a column name."""
    return f"bit_get(test_folds, {fold}) = 1"


def explode_folds(rows: DataFrame, folds: Sequence[int] = FOLD_NUMBERS) -> DataFrame:
    """Explode each row into one row per fold, adding ``fold_number`` and ``data_set`` (train or test)."""
    return rows.selectExpr(
        "*", f"explode(array({', '.join(map(str, folds))})) AS fold_number"
    ).selectExpr(
        "*",
        f"IF({is_test_row_sql('fold_number')}, '{TEST_SET}', '{TRAIN_SET}') AS data_set",
    )


def _assign_test_folds(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with unique keys and the exploded copies of the rest, both with ``test_folds``.

    Rows are ranked by 64-bit hash without a sort: radix selection finds the hashes at the fold boundaries.
    """
    unique_rows, copies = map(_with_fold_hashes, explode_copies_with_ids(rows, seed))
    cutoffs = _find_hash_cutoffs(
        unique_rows.union(copies).selectExpr(
            *SEGMENT_KEY, "posexplode(draws) AS (fold_number, draw)"
        )
    )
    return _with_test_folds(unique_rows, cutoffs), _with_test_folds(copies, cutoffs)


def _with_fold_hashes(identified: DataFrame) -> DataFrame:
    hashes_sql = ", ".join(
        f"xxhash64(identity, IF({_IS_SHUFFLED}, {fold}, 0))" for fold in FOLD_NUMBERS
    )
    return identified.selectExpr("*", f"array({hashes_sql}) AS draws")


def _with_test_folds(
    hashed_df: DataFrame, cutoffs: list[tuple[int, str, list[int]]]
) -> DataFrame:
    within_cutoff = [f"draws[{fold}] <= cutoffs[{fold}]" for fold in FOLD_NUMBERS]
    shuffle_split_mask = " | ".join(
        f"IF({within_cutoff[fold]}, {1 << fold}, 0)" for fold in FOLD_NUMBERS
    )
    kfold_cases = " ".join(
        f"WHEN {within_cutoff[fold]} THEN {1 << fold}" for fold in FOLD_NUMBERS
    )
    joined = join_local_values(
        hashed_df, cutoffs, f"{SEGMENT_DDL}, cutoffs array<bigint>", SEGMENT_KEY
    )
    columns = hashed_df.drop("identity", "draws").columns
    return joined.selectExpr(
        *columns,
        f"CASE WHEN {_IS_SHUFFLED} THEN {shuffle_split_mask} {kfold_cases} END AS test_folds",
    )


def _find_hash_cutoffs(hashes: DataFrame) -> list[tuple[int, str, list[int]]]:
    """Find the inclusive upper hash bound of each fold's test set, per region and target, by radix selection.

    Each pass buckets the hashes by their leading bits and keeps the bucket that contains the desired rank.
    Once every bucket is small, its hashes are counted individually. Four passes handle a hundred trillion rows.
    """
    group_keys = (*SEGMENT_KEY, "fold_number")
    n = f"sum(size) OVER (PARTITION BY {', '.join(group_keys)})"
    shuffle_split_rank = f"({n} + {N_FOLDS - 1}) DIV {N_FOLDS}"
    kfold_rank = f"(fold_number + 1) * ({n} DIV {N_FOLDS}) + least(fold_number + 1, {n} % {N_FOLDS})"
    bucket_schema = (
        f"{SEGMENT_DDL}, fold_number int, known bigint, rank bigint, size bigint"
    )

    def count_by_prefix(df: DataFrame, shift: int, *keys: str) -> DataFrame:
        prefix = F.shiftright("draw", shift).alias("prefix")
        return df.groupBy(*group_keys, *keys, prefix).agg(F.count("*").alias("size"))

    shift = 64 - _BITS_PER_PASS
    buckets = count_by_prefix(hashes, shift).selectExpr(
        "*", f"IF({_IS_SHUFFLED}, {shuffle_split_rank}, {kfold_rank}) AS rank"
    )
    while True:
        n_preceding = F.sum("size").over(
            Window.partitionBy(*group_keys).orderBy("prefix")
        ) - F.col("size")
        ranked = buckets.select(
            *group_keys, "prefix", (F.col("rank") - n_preceding).alias("rank"), "size"
        )
        cutoff_buckets = ranked.filter("rank BETWEEN 1 AND size").collect()
        if shift == 0 or not cutoff_buckets:
            break
        prefixes = ", ".join(str(row.prefix) for row in cutoff_buckets)
        candidates = hashes.selectExpr(
            "*", f"shiftright(draw, {shift}) AS known"
        ).filter(f"known IN ({prefixes})")
        buckets_are_small = max(row.size for row in cutoff_buckets) <= BLOCK_ROWS.get(
            hashes.sparkSession
        )
        shift = 0 if buckets_are_small else max(shift - _BITS_PER_PASS, 0)
        buckets = count_by_prefix(
            join_local_values(
                candidates, cutoff_buckets, bucket_schema, [*group_keys, "known"]
            ),
            shift,
            "rank",
        )

    cutoffs: dict[tuple[int, str], list[int]] = {}
    for row in sorted(cutoff_buckets):
        cutoffs.setdefault((row.thing_cd, row.target_nm), []).append(row.prefix)
    return [(*segment, values) for segment, values in cutoffs.items()]
