"""What each feature adds to a forest's probability of one risk class.

On a row's way through a tree, every split moves it to a node with another
share of the class among its training rows.  The change is credited to the
feature split on.  Averaged over the trees, the credits and the share at the
roots add up to the forest's probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from lendwise.operators.forest import FittedRiskModel


@dataclass
class Tree:
    """Nodes by number from the root, 0.  ``feature`` is -1 at a leaf.

    ``goes_left[node, code]`` tells where a category's code leads; it is used
    where ``limit`` is NaN.  Other values go left up to ``limit``.
    """

    share: np.ndarray
    feature: np.ndarray
    left: np.ndarray
    right: np.ndarray
    limit: np.ndarray
    goes_left: np.ndarray

    def credits(self, rows: np.ndarray) -> np.ndarray:
        """The change of share that each row owes to each feature."""
        out, node, on_way = np.zeros(rows.shape), np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(on_way := on_way[self.feature[node[on_way]] >= 0]):
            at = node[on_way]
            value = rows[on_way, self.feature[at]]
            by_code = np.isnan(self.limit[at])
            code = np.where(by_code, value, 0).astype(np.int64)
            node[on_way] = np.where(
                np.where(by_code, self.goes_left[at, code], value <= self.limit[at]), self.left[at], self.right[at]
            )
            out[on_way, self.feature[at]] += self.share[node[on_way]] - self.share[at]
        return out


def class_trees(spark: SparkSession, fitted: FittedRiskModel, label: str) -> list[Tree]:
    """The saved forest's trees with the share of ``label`` at each node.

    A tree has at most 2^(depth + 1) nodes, whatever the number of rows.
    """
    if fitted.path is None:
        raise ValueError("save the model and load it again to explain its predictions")
    place = fitted.labels.index(label)
    nodes = spark.read.parquet(f"{fitted.path}/stages/*RandomForestClassifier*/data").select("treeID", "nodeData.*").collect()
    trees = []
    for number in range(fitted.num_trees):
        own = sorted((n for n in nodes if n["treeID"] == number), key=lambda n: n["id"])
        column = lambda value, kind=None: np.array([value(n) for n in own], kind)
        is_category = lambda n: n["split"]["numCategories"] > 0
        codes = [set(n["split"]["leftCategoriesOrThreshold"]) if is_category(n) else () for n in own]
        most = max((n["split"]["numCategories"] for n in own if is_category(n)), default=1)
        inner = lambda n: n["leftChild"] >= 0
        trees.append(
            Tree(
                share=column(lambda n: n["impurityStats"][place] / sum(n["impurityStats"])),
                feature=column(lambda n: n["split"]["featureIndex"] if inner(n) else -1),
                left=column(lambda n: n["leftChild"]),
                right=column(lambda n: n["rightChild"]),
                limit=column(lambda n: n["split"]["leftCategoriesOrThreshold"][0] if inner(n) and not is_category(n) else np.nan, float),
                goes_left=np.array([[code in left for code in range(most)] for left in codes]),
            )
        )
    return trees


def _explain(trees: list[Tree], names: list[str], most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        baseline = float(np.mean([tree.share[0] for tree in trees]))
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            total = np.mean([tree.credits(rows) for tree in trees], axis=0)
            largest = np.argsort(-total, axis=1, kind="stable")[:, :most]
            reasons = [[names[i] for i in row if added[i] > 0] for row, added in zip(largest, total)]
            added = {"baseline": pa.array(np.full(len(rows), baseline)), "contributions": pa.array(list(total)), "reasons": pa.array(reasons, pa.list_(pa.string()))}
            kept = {name: batch.column(name) for name in batch.schema.names if name != "features"}
            yield pa.RecordBatch.from_pydict(kept | added)

    return run


def explained(fitted: FittedRiskModel, scored: DataFrame, label: str, most: int = 3) -> DataFrame:
    """``scored`` with ``baseline``, ``contributions`` and ``reasons`` in place of its ``features``.

    ``contributions`` has one number per model input; ``reasons`` names up to
    ``most`` inputs that raised the probability of ``label``, the largest first.
    The trees are walked for whole batches of rows at once.
    """
    trees = class_trees(scored.sparkSession, fitted, label)
    rows = scored.withColumn("features", vector_to_array("features"))
    schema = StructType([f for f in rows.schema if f.name != "features"])
    schema = schema.add("baseline", "double").add("contributions", ArrayType(DoubleType())).add("reasons", ArrayType(StringType()))
    return rows.mapInArrow(_explain(trees, fitted.features, most), schema)
