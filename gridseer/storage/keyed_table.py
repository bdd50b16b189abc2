"""A Parquet table with one row per primary key, where the cost of an upsert depends only on the batch size.

Each merge writes a new *layer* without modifying existing data. Readers deduplicate across layers (merge-on-read).
Compaction is a separate step that combines several layers into one. A layer's folder is named after the first and last
merge it contains, and is visible only once complete, so an interrupted write leaves the table unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridseer.operators.joins import can_broadcast, join_lookup, prefilter_by_join_keys
from gridseer.session import create_local_dataframe
from gridseer.storage import files

# Above this many layers, reads are slow enough to justify compaction.
MAX_LAYERS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the highest-precedence row per key, making merges idempotent and order-independent.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: tuple[str, ...]
    """Primary key columns, which must not be null."""
    precedence: tuple[str, ...]
    """Columns that rank rows with the same key, nulls lowest. The remaining columns break ties in schema order."""
    partition: str
    """A low-cardinality integer column derived from the key, used to partition the base (oldest) layer."""
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first merge."""
        return self._settled(self._layers())

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching ``keys``, which must also include the partition column."""
        n_keys, min_partition, max_partition = keys.agg(
            F.count("*"), F.min(self.partition), F.max(self.partition)
        ).first()
        pruned_df = self._stacked(self._layers()).filter(
            F.col(self.partition).between(F.lit(min_partition), F.lit(max_partition))
        )
        if not can_broadcast(self.spark, n_keys):
            pruned_df = prefilter_by_join_keys(pruned_df, keys, self.key, n_keys)
        return self._greatest(
            join_lookup(
                pruned_df,
                keys.select(*self.key).distinct(),
                self.key,
                "left_semi",
                n_keys,
            )
        )

    def merge(self, df: DataFrame, are_distinct: bool = False) -> None:
        """Upsert rows. Set ``are_distinct`` to skip deduplication when their keys are already unique."""
        version = 1 + max(
            (_parse_layer_range(layer)[1] for layer in self._layers()), default=-1
        )
        self._write(df if are_distinct else self._greatest(df), version, version)

    def compact(self) -> str:
        """Compact all layers into one and return its folder, which is readable as a plain Parquet table."""
        if not self._layers():
            self.merge(self._stacked([]))
        self._replace(self._layers())
        return self._path(self._layers()[0])

    def compact_if_due(self) -> None:
        """Compact above ``MAX_LAYERS`` layers. The base is rewritten only if the deltas have at least as many rows."""
        layers = self._layers()
        if len(layers) > MAX_LAYERS:
            should_rewrite_base = (
                self._stacked(layers[1:]).count() >= self._stacked(layers[:1]).count()
            )
            self._replace(layers if should_rewrite_base else layers[1:])

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer use. Compaction deletes only those written by this instance."""
        obsolete_layers = set(
            files.list_complete_folders(self.spark, self.folder)
        ) - set(self._layers())
        return [self._path(layer) for layer in sorted(obsolete_layers)]

    def _layers(self) -> list[str]:
        """List the complete layers not superseded by a compacted layer, oldest first."""
        complete_layers = files.list_complete_folders(self.spark, self.folder)
        active_layers = []
        for layer in sorted(
            complete_layers,
            key=lambda name: (
                _parse_layer_range(name)[0],
                -_parse_layer_range(name)[1],
            ),
        ):
            if (
                not active_layers
                or _parse_layer_range(layer)[1]
                > _parse_layer_range(active_layers[-1])[1]
            ):
                active_layers.append(layer)
        return active_layers

    def _replace(self, layers: Sequence[str]) -> None:
        if len(layers) > 1:
            self._write(
                self._settled(layers),
                _parse_layer_range(layers[0])[0],
                _parse_layer_range(layers[-1])[1],
            )
            for layer in self._written.intersection(layers):
                file_system, hadoop_path = files.resolve_hadoop_path(
                    self.spark, self._path(layer)
                )
                file_system.delete(hadoop_path, True)
                self._written.remove(layer)

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        layer = f"{first:08d}-{last:08d}"
        files.write_parquet(df, self._path(layer), [] if first else [self.partition])
        self._written.add(layer)

    def _settled(self, layers: Sequence[str]) -> DataFrame:
        """Deduplicate across layers. If the delta keys can be broadcast, unmatched base rows avoid the shuffle."""
        if len(layers) <= 1:
            return self._stacked(layers)
        base_df = self._stacked(layers[:1])
        delta_df = self._stacked(layers[1:])
        if not can_broadcast(self.spark, delta_df.count()):
            return self._greatest(base_df.union(delta_df))
        delta_keys = F.broadcast(delta_df.select(*self.key))
        matched_df, unmatched_df = (
            base_df.join(delta_keys, list(self.key), how)
            for how in ("left_semi", "left_anti")
        )
        return self._greatest(matched_df.unionByName(delta_df)).unionByName(
            unmatched_df
        )

    def _stacked(self, layers: Sequence[str]) -> DataFrame:
        layer_dfs = [
            files.read_parquet(self.spark, self._path(layer), self.schema)
            for layer in layers
        ]
        return (
            reduce(DataFrame.union, layer_dfs)
            if layer_dfs
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def _greatest(self, df: DataFrame) -> DataFrame:
        tiebreak_columns = [
            name
            for name in self.schema.names
            if name not in (*self.key, *self.precedence)
        ]
        # Spark uses a sort-based aggregate here, which is fastest when the first column already distinguishes the keys.
        grouped = df.groupBy(F.xxhash64(*self.key), *self.key)
        deduplicated_df = grouped.agg(
            F.max(F.struct(*self.precedence, *tiebreak_columns)).alias("greatest")
        )
        return deduplicated_df.select(*self.key, "greatest.*").select(
            *self.schema.names
        )

    def _path(self, name: str) -> str:
        return files.safe_join_path(self.folder, name)


def _parse_layer_range(layer: str) -> tuple[int, int]:
    first, last = layer.split("-")
    return int(first), int(last)
