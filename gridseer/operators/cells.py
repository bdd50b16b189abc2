"""Add per-cell aggregates to rows with a single shuffle, handling skewed cells separately.

Nearly every feature is an aggregate within one cell. Once the rows are partitioned and sorted by cell, any
number of such aggregates can be computed in one streaming pass. That pass holds a whole cell in memory, so
the data is first profiled to detect skewed cells. Their rows stay distributed and get the same aggregates
from a group-by and join, which aggregates partially before the shuffle.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseer.functions.batches import Grouping, align_batches_by_key, with_aggregates
from gridseer.functions.conditions import HAS_PLACEHOLDER_KEY
from gridseer.functions.dates import date_key_sql
from gridseer.functions.hashing import SEED
from gridseer.operators.joins import join_lookup
from gridseer.operators.split import split_date
from gridseer.session import repartition_for_fanout
from gridseer.settings import SKEWED_CELL_ROWS
from gridseer.storage import scratch

# Cell statistics repeat on every row of the cell, which zstd compresses far better than the default codec.
stage = partial(scratch.stage, compression="zstd")

# Rows with a null cell number share no statistics, so they are salted; only duplicate keys stay colocated.
_CELL_HASH_SQL = (
    "xxhash64(thing_cd, coalesce(mtr_no, xxhash64(stdr_de, stdr_tm, admd_cd)))"
)

# Skewed cells are tracked by hash bucket to bound the size of the list. A non-skewed cell in the same
# bucket just takes the slower join path.
_N_BUCKETS = 65_536

# Expected number of sampled rows for a cell at the skew threshold. Sizes are estimated because an exact count
# would shuffle a record per cell and input file. A misclassified cell gets the same results on either path.
_SAMPLED_ROWS_AT_THRESHOLD = 100

# Duplicate keys fan out later, so a cell is also skewed if its top key's count times this exceeds the threshold.
_SAMPLED_KEYS_AT_THRESHOLD = 20


@dataclass(frozen=True)
class DataProfile:
    """Statistics used to plan the job, collected in one pass over a few columns."""

    split_dates: Mapping[int, str]
    n_districts: int
    crowded_buckets: frozenset[int]
    has_placeholder_keys: bool
    """Whether any source key is already -1 and could collide with a null key filled with -1."""

    def is_crowded(self) -> Column:
        """Return a condition matching rows of skewed cells. Requires at least one skewed bucket."""
        return F.expr(
            f"pmod({_CELL_HASH_SQL}, {_N_BUCKETS}) IN ({', '.join(map(str, sorted(self.crowded_buckets)))})"
        )


def profile_data(df: DataFrame, for_training: bool = True) -> DataProfile:
    """Count the districts and detect skewed cells.

    Split dates and duplicate keys are considered only ``for_training``, as only then is the panel split and paired.
    """
    skew_threshold = SKEWED_CELL_ROWS.get(df.sparkSession)
    fraction = _SAMPLED_ROWS_AT_THRESHOLD / max(
        skew_threshold, _SAMPLED_ROWS_AT_THRESHOLD
    )
    key_weight = _SAMPLED_KEYS_AT_THRESHOLD if for_training else 1
    sampled = df.selectExpr("*", f"rand({SEED}) < {fraction}D AS is_seen").selectExpr(
        "thing_cd",
        "admd_cd",
        f"IF(is_seen, {_CELL_HASH_SQL}, NULL) AS cell",
        "IF(is_seen, xxhash64(stdr_de, stdr_tm), NULL) AS hour",
        f"{date_key_sql('stdr_de' if for_training else 'NULL')} AS day",
        f"{HAS_PLACEHOLDER_KEY} AS placeholder",
    )
    by_key = ["thing_cd", "cell", "hour"]
    by_district = ["thing_cd", "admd_cd"]
    group_stats = sampled.groupingSets([by_key, by_district], *by_key, "admd_cd").agg(
        F.expr("grouping(cell) AS n_districts"),
        F.expr("count(*) AS sightings"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
        F.expr("bool_or(placeholder) AS placeholder"),
    )
    cell_stats = group_stats.groupBy("thing_cd", "cell").agg(
        F.expr("sum(n_districts) AS n_districts"),
        F.expr(
            f"greatest(sum(sightings), max(sightings) * {key_weight}) > {skew_threshold * fraction}D AS is_crowded"
        ),
        F.expr("min(first_day) AS first_day"),
        F.expr("max(last_day) AS last_day"),
        F.expr("bool_or(placeholder) AS placeholder"),
    )
    region_stats = (
        cell_stats.groupBy(["thing_cd"] if for_training else [])
        .agg(
            F.expr("coalesce(sum(n_districts), 0) AS n_districts"),
            F.expr(
                f"collect_set(IF(is_crowded, pmod(cell, {_N_BUCKETS}), NULL)) AS buckets"
            ),
            F.expr(f"{split_date('min(first_day)', 'max(last_day)')} AS split_date"),
            F.expr("bool_or(placeholder) AS placeholder"),
        )
        .collect()
    )
    return DataProfile(
        split_dates={
            region.thing_cd: region.split_date
            for region in region_stats
            if for_training
        },
        n_districts=sum(region.n_districts for region in region_stats),
        crowded_buckets=frozenset(
            bucket for region in region_stats for bucket in region.buckets
        ),
        has_placeholder_keys=any(region.placeholder for region in region_stats),
    )


def aggregate_columns(grouping: Grouping) -> list[Column]:
    """Return the grouping's aggregates as Spark expressions."""
    return [
        F.expr(
            f"{function}({f'IF({where}, {column}, NULL)' if where else column}) AS {name}"
        )
        for name, (function, column, where) in grouping.aggregates.items()
    ]


@dataclass(frozen=True)
class CellRows:
    """A table split into non-skewed cells (``ordinary``) and skewed cells (``crowded``), if any."""

    ordinary: DataFrame
    crowded: DataFrame | None
    groupings: tuple[Grouping, ...] = ()
    """Aggregates already joined to the skewed rows; ``select`` computes them for the other rows in one pass."""

    @classmethod
    def split(cls, df: DataFrame, profile: DataProfile) -> "CellRows":
        """Split the rows into non-skewed and skewed cells according to the profile."""
        if not profile.crowded_buckets:
            return cls(df, None)
        return cls(
            df.filter(~profile.is_crowded()),
            stage(repartition_for_fanout(df.filter(profile.is_crowded()))),
        )

    def attach(self, groupings: Sequence[Grouping]) -> "CellRows":
        """Add aggregates to every row. The grouping keys must include ``thing_cd`` and ``mtr_no``."""
        skewed = (
            None
            if self.crowded is None
            else stage(_attach_aggregates_by_join(self.crowded, groupings))
        )
        return replace(self, crowded=skewed, groupings=(*self.groupings, *groupings))

    def select(self, columns: Sequence[str], **flags: bool) -> DataFrame:
        """Return the union of both parts, filtered to rows whose boolean columns match ``flags``."""
        output_columns = list(columns)

        def filter_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for name, value in flags.items():
                batch = batch.filter(pc.equal(batch[name], value))
            yield batch.select(output_columns)

        non_skewed = self._by_batch(filter_batch, output_columns)
        if self.crowded is None:
            return non_skewed
        condition = " AND ".join(f"{name} = {value}" for name, value in flags.items())
        return non_skewed.union(
            self.crowded.filter(condition or "true").selectExpr(*columns)
        )

    def select_and_total(
        self,
        columns: Sequence[str],
        select_exprs: Sequence[str],
        flag: str,
        keys: Sequence[str],
        values: Sequence[str],
    ) -> tuple[DataFrame, DataFrame]:
        """Project the unflagged rows and partially aggregate the flagged rows in one staged pass.

        The first result evaluates ``select_exprs``, SQL over ``columns``, on the unflagged rows. The second has
        ``keys`` and partial ``totals`` of the flagged rows: the row count, then the sum and count of each value.
        The ``keys`` must appear in both ``columns`` and ``select_exprs``.
        """
        columns, keys = list(columns), list(keys)
        agg_specs = [
            (name, function) for name in values for function in ("sum", "count")
        ]

        def split_and_aggregate(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            unflagged = pa.table(batch.select(columns).filter(pc.invert(batch[flag])))
            flagged = pa.table(batch.select([*keys, *values]).filter(batch[flag]))
            groups = flagged.group_by(keys, use_threads=False).aggregate(
                [([], "count_all"), *agg_specs]
            )
            totals = pa.array(
                [list(row.values()) for row in groups.drop(keys).to_pylist()],
                pa.list_(pa.float64()),
            )
            parts = [unflagged, groups.select(keys).append_column("totals", totals)]
            return iter(pa.concat_tables(parts, promote_options="default").to_batches())

        staged = stage(
            self._by_batch(
                split_and_aggregate, columns, "totals array<double>"
            ).selectExpr(*select_exprs, "totals")
        )
        unflagged = staged.filter("totals IS NULL").drop("totals")
        totals = staged.filter("totals IS NOT NULL").select(*keys, "totals")
        if self.crowded is None:
            return unflagged, totals
        agg_sql = ", ".join(
            f"double({function}({name}))" for name, function in agg_specs
        )
        skewed_totals = (
            self.crowded.filter(flag)
            .groupBy(keys)
            .agg(F.expr(f"array(count(*), {agg_sql})"))
        )
        return unflagged.union(
            self.crowded.filter(f"NOT {flag}").selectExpr(*select_exprs)
        ), totals.union(skewed_totals)

    def ordinary_means(
        self, key_sets: Mapping[int, Sequence[str]], values: Sequence[str], flag: str
    ) -> DataFrame:
        """Average the flagged rows of non-skewed cells by each key set. Every key set must include the cell key.

        Each output row has its keys, ``key_set``, ``n_rows`` and the means. Groups with a null key are dropped.
        """
        key_sets, values = {
            key_set_id: list(keys) for key_set_id, keys in key_sets.items()
        }, list(values)
        all_keys = list(
            dict.fromkeys(key for keys in key_sets.values() for key in keys)
        )
        agg_specs = [([], "count_all"), *((name, "mean") for name in values)]

        def compute_means(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            flagged = pa.table(batch.select([*all_keys, *values]).filter(batch[flag]))
            for key_set_id, keys in key_sets.items():
                groups = flagged.group_by(keys, use_threads=False).aggregate(agg_specs)
                groups = groups.filter(
                    reduce(pc.and_, (groups[key].is_valid() for key in keys))
                )
                columns = {
                    key: pa.nulls(len(groups), flagged[key].type) for key in all_keys
                }
                columns |= {key: groups[key] for key in keys}
                columns["key_set"] = pa.repeat(
                    pa.scalar(key_set_id, pa.int32()), len(groups)
                )
                columns |= {
                    "n_rows": groups["count_all"],
                    **{name: groups[f"{name}_mean"] for name in values},
                }
                yield from pa.table(columns).to_batches()

        return self._by_batch(
            compute_means,
            all_keys,
            "key_set int",
            "n_rows bigint",
            *(f"{name} double" for name in values),
        )

    def _by_batch(
        self,
        batch_fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
        columns: Sequence[str],
        *extra_fields: str,
    ) -> DataFrame:
        """Apply ``batch_fn`` to Arrow batches of complete non-skewed cells, after adding their aggregates."""
        groupings = self.groupings
        dtypes = dict(self.ordinary.dtypes)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in align_batches_by_key(batches, "cell"):
                yield from batch_fn(with_aggregates(batch, groupings))

        for grouping in groupings:
            for name, (function, column, _) in grouping.aggregates.items():
                dtypes[name] = {
                    "mean": "double",
                    "count": "bigint",
                    "max": dtypes[column],
                }[function]
        # The hash does not compress, so recompute it after the shuffle instead of shuffling it as a column.
        shuffled = self.ordinary.repartition(F.expr(_CELL_HASH_SQL))
        sorted_df = shuffled.selectExpr(
            "*", f"{_CELL_HASH_SQL} AS cell"
        ).sortWithinPartitions("cell")
        return sorted_df.mapInArrow(
            process_partition,
            ", ".join([*(f"{name} {dtypes[name]}" for name in columns), *extra_fields]),
        )


def _attach_aggregates_by_join(
    df: DataFrame, groupings: Sequence[Grouping]
) -> DataFrame:
    n_rows, joined = df.count(), df
    for grouping in groupings:
        keys = list(grouping.keys)
        aggregates = aggregate_columns(grouping)
        if grouping.nulls_match:
            # Nulls compare equal inside a struct, which makes the join null-safe.
            group_key = F.struct(*keys).alias("group_key")
            lookup = df.groupBy(group_key).agg(*aggregates)
            joined = join_lookup(
                joined.select("*", group_key), lookup, ["group_key"], at_most=n_rows
            ).drop("group_key")
        else:
            joined = join_lookup(
                joined, df.groupBy(*keys).agg(*aggregates), keys, at_most=n_rows
            )
    return joined
