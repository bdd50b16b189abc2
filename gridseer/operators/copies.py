"""Operations on weighted rows, where a ``copies`` count represents that many identical rows.

Duplicates are kept as counts for as long as possible and exploded only when a result needs individual rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.session import repartition_for_fanout
from gridseer.settings import BLOCK_ROWS
from gridseer.storage.scratch import stage
from gridseer.targets import INPUT_COLUMNS


def explode_copies(weighted_df: DataFrame, scatter: bool = False) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy_no``.

    Rows are exploded in blocks to bound the array size. Copies stay in their source partition unless ``scatter``
    is set, which repartitions the blocks. Set it when a single row can represent an entire hot key.
    """
    block_size = BLOCK_ROWS.get(weighted_df.sparkSession)
    block_start_sql = _explode_sql(f"sequence(0L, copies - 1, {block_size}L)")
    copy_no_sql = _explode_sql(
        f"sequence(first_copy, least(first_copy + {block_size}, copies) - 1)"
    )
    blocks = weighted_df.selectExpr("*", f"{block_start_sql} AS first_copy")
    exploded = (repartition_for_fanout(blocks) if scatter else blocks).selectExpr(
        "*", f"{copy_no_sql} AS copy_no"
    )
    return exploded.drop("first_copy", "copies")


def explode_copies_with_ids(
    model_rows: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the model rows with unique keys, and the exploded, repartitioned copies of those with duplicate keys.

    Each row gets an ``identity``, a seeded 64-bit hash of its values that also distinguishes identical rows.
    """
    staged = stage(model_rows)
    columns = staged.drop("copies", "is_repeated").columns
    # The keys determine the inputs. Don't group by the inputs, as a sum may round differently on task retry.
    input_aggs = [F.min(name).alias(name) for name in columns if name in INPUT_COLUMNS]
    duplicate_groups = staged.filter("is_repeated").groupBy(
        *(name for name in columns if name not in INPUT_COLUMNS)
    )
    copies = explode_copies(
        stage(duplicate_groups.agg(F.sum("copies").alias("copies"), *input_aggs)),
        scatter=True,
    )
    unique_rows = staged.filter("NOT is_repeated").selectExpr("*", "0L AS copy_no")
    identity_sql = f"xxhash64({seed}L, key_hash, label, copy_no) AS identity"
    return unique_rows.selectExpr(*columns, identity_sql), copies.selectExpr(
        *columns, identity_sql
    )


def split_weights_into_powers_of_two(weighted_df: DataFrame) -> DataFrame:
    """Split rows so that every ``copies`` weight is a power of two: a weight of 5 becomes rows of 1 and 4.

    Spark's covariances and quantile sketches do not support weights. They can be computed per distinct
    ``copies`` value and then merged, and this keeps the number of distinct values small.
    """
    other_columns = [name for name in weighted_df.columns if name != "copies"]
    return (
        weighted_df.selectExpr(
            "*", f"{_explode_sql('sequence(0, length(bin(copies)) - 1)')} AS power"
        )
        .filter("bit_get(copies, power) = 1")
        .selectExpr(*other_columns, "shiftleft(1L, power) AS copies")
    )


def _explode_sql(array_sql: str) -> str:
    """Return SQL to explode an array, using a constant ``array(0)`` as a fast path for the usual ``copies = 1``."""
    return f"explode(IF(copies = 1, array(0), {array_sql}))"
