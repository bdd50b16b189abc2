"""Join helpers for lookup tables of any size and potentially skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseer.session import create_local_dataframe
from gridseer.settings import BROADCAST_ROWS

# Spark scans a map literal linearly for every row.
_MAX_LITERAL_REGIONS = 32

# Each key sets one bit per word of its Bloom filter row. This many keys per row gives about 1% false positives.
_FILTER_WORDS = 4
_KEYS_PER_FILTER_ROW = 24


def can_broadcast(spark: SparkSession, max_rows: int | None) -> bool:
    """Return whether a table with at most ``max_rows`` rows is small enough to broadcast."""
    return max_rows is not None and max_rows <= BROADCAST_ROWS.get(spark)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Join a lookup table, broadcasting it only if ``at_most``, an upper bound on its row count, is small enough.

    Otherwise adaptive query execution picks the strategy from runtime sizes and splits skewed partitions.
    Skew handling requires both sides to come directly from a shuffle, which an aggregate on the join keys
    does not. Rebalancing the lookup, the smaller side, adds that shuffle.
    """
    use_broadcast = can_broadcast(rows.sparkSession, at_most)
    return rows.join(
        F.broadcast(lookup) if use_broadcast else lookup.hint("rebalance"),
        list(keys),
        how,
    )


def prefilter_by_join_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_keys: int
) -> DataFrame:
    """Keep the rows whose join keys are in ``keys_df``, plus some false positives, to reduce a join's shuffle.

    The keys are broadcast as a Bloom filter of bounded size. Their types must match on both sides.
    """
    n_filter_rows = min(
        n_keys // _KEYS_PER_FILTER_ROW + 1, BROADCAST_ROWS.get(rows.sparkSession)
    )
    if n_filter_rows < 1 or rows.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        return rows
    hash_sql = f"xxhash64({', '.join(keys)})"
    filter_row = F.expr(
        f"shiftrightunsigned({hash_sql}, {6 * _FILTER_WORDS}) % {n_filter_rows}"
    )
    masks = {
        f"filter_{word}": f"shiftleft(1L, int({hash_sql} >> {6 * word} & 63))"
        for word in range(_FILTER_WORDS)
    }
    word_aggs = (F.expr(f"bit_or({mask}) AS {name}") for name, mask in masks.items())
    bloom_filter = keys_df.groupBy(filter_row.alias("filter_row")).agg(*word_aggs)
    might_contain = F.expr(
        " AND ".join(f"({name} & {mask}) != 0" for name, mask in masks.items())
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (filter_row == F.col("filter_row")) & might_contain,
        "left_semi",
    )


def join_local_values(
    rows: DataFrame,
    values: Sequence[Sequence],
    ddl: str,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join tuples held on the driver, such as model weights."""
    return join_lookup(
        rows,
        create_local_dataframe(rows.sparkSession, values, ddl),
        keys,
        how,
        at_most=len(values),
    )


def with_region_text(
    rows: DataFrame, name: str, text_by_region: Mapping[int, str]
) -> DataFrame:
    """Add a string column looked up by region, or null if missing. Small mappings use a literal to avoid a join."""
    if len(text_by_region) > _MAX_LITERAL_REGIONS:
        joined = join_local_values(
            rows,
            list(text_by_region.items()),
            f"thing_cd bigint, {name} string",
            ["thing_cd"],
            "left",
        )
        return joined.select(*rows.columns, name)
    region_map = F.create_map(
        *(F.lit(part) for entry in sorted(text_by_region.items()) for part in entry)
    )
    return rows.withColumn(
        name,
        F.try_element_at(region_map.cast("map<bigint, string>"), F.col("thing_cd")),
    )
