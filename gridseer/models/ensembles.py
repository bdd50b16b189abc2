"""Save trained trees in MLlib's ensemble format, so that MLlib can load, apply and inspect them."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import SparkSession

from gridseer.models.binning import Grid
from gridseer.models.histograms import NO_SPLIT, Tree, node_means
from gridseer.session import create_local_dataframe
from gridseer.storage import files

# Split finding does not compute the label variance, so node impurity is written as NaN. The gain is still available.
_NODE_DATA_SQL = """
    struct(
        int(id) AS id, prediction, double('NaN') AS impurity, array(n, n * prediction, double('NaN')) AS impurityStats,
        bigint(n) AS rawCount, gain, int(child) AS leftChild, int(IF(child < 0, -1, child + 1)) AS rightChild,
        struct(
            int(input) AS featureIndex, IF(child < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData
"""


@dataclass(frozen=True)
class Ensemble:
    """Weighted trees, truncated at ``depth``, that form an MLlib model of class ``kind``."""

    spark: SparkSession
    kind: type
    grid: Grid
    trees: Sequence[Tree]
    weights: Sequence[float]
    depth: int
    value_range: tuple[float, float] = (-np.inf, np.inf)

    def save(self, path: str) -> None:
        """Save the ensemble in the format that ``kind.load`` expects."""
        nodes = pa.concat_tables(
            self._nodes(tree_id, tree) for tree_id, tree in enumerate(self.trees)
        ).combine_chunks()
        nodes = (
            self.spark.createDataFrame(nodes)
            .coalesce(1)
            .selectExpr("int(tree) AS treeID", _NODE_DATA_SQL)
        )
        files.write_parquet(nodes, f"{path}/data")
        weights = [
            (tree_id, self._metadata(DecisionTreeRegressionModel), float(w))
            for tree_id, w in enumerate(self.weights)
        ]
        weights = create_local_dataframe(
            self.spark, weights, "treeID int, metadata string, weights double"
        )
        files.write_parquet(weights.coalesce(1), f"{path}/treesMetadata")
        metadata = create_local_dataframe(
            self.spark,
            [(self._metadata(self.kind, numTrees=len(self.trees)),)],
            "value string",
        )
        metadata.coalesce(1).write.mode("overwrite").text(f"{path}/metadata")

    def _metadata(self, model_class: type, **extra_metadata: int) -> str:
        tree_count_params = {
            name: len(self.trees)
            for name in ("maxIter", "numTrees")
            if hasattr(model_class, name)
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{model_class.__name__}",
                "timestamp": 0,
                "sparkVersion": pyspark.__version__,
                "uid": f"{model_class.__name__}_{uuid.uuid4().hex[:12]}",
                "paramMap": {
                    "impurity": "variance",
                    "maxDepth": self.depth,
                    **tree_count_params,
                },
                "defaultParamMap": {},
                "numFeatures": len(self.grid.cuts),
                **extra_metadata,
            }
        )

    def _nodes(self, tree_id: int, tree: Tree) -> pa.Table:
        """Convert a level-order tree (node k has children 2k + 1 and 2k + 2) to a table of its existing nodes, renumbered."""
        levels = tree.levels[: self.depth]
        totals = np.concatenate(tree.totals[: len(levels) + 1])
        inputs, cuts = (
            np.frombuffer(b"".join(level[i] for level in levels), np.uint8)
            for i in range(2)
        )
        splits = np.flatnonzero(cuts != NO_SPLIT)
        left_ids = 2 * splits + 1
        right_ids = 2 * splits + 2
        node_ids = np.sort(np.concatenate([[0], left_ids, right_ids]))
        counts = totals.real
        means = node_means(totals)
        columns = {
            name: np.full(len(totals), -1.0)
            for name in ("child", "input", "threshold", "gain")
        }
        columns["child"][splits], columns["input"][splits] = (
            node_ids.searchsorted(left_ids),
            inputs[splits],
        )
        columns["threshold"][splits] = [
            self.grid.cuts[inputs[node]][cuts[node]] for node in splits
        ]
        columns["gain"][splits] = (
            (means[left_ids] - means[right_ids]) ** 2
            * counts[left_ids]
            * counts[right_ids]
            / counts[splits] ** 2
        )
        columns |= {
            "n": counts,
            "prediction": np.where(counts > 0, means.clip(*self.value_range), 0),
        }
        columns = {name: values[node_ids] for name, values in columns.items()}
        return pa.table(
            {
                "tree": np.full(len(node_ids), tree_id),
                "id": np.arange(len(node_ids)),
                **columns,
            }
        )
