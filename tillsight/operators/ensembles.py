"""Convert trained trees to native Spark ML models for scoring, explanation and persistence."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from tillsight.operators.boosting import Tree
from tillsight.session import create_small_dataframe, new_work_folder
from tillsight.sources import files

_TREE_METADATA_SCHEMA = "_1 int, _2 string, _3 double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def to_spark_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    weights: Sequence[float],
    edges: Sequence[np.ndarray],
    params: Mapping[str, object],
) -> GBTClassificationModel:
    """Write the trees to a new work folder in Spark ML's model format, then load the model."""

    def build_metadata(
        class_name: str, param_map: Mapping[str, object], **extra_metadata: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": class_name.rpartition(".")[2],
        }
        header |= {"timestamp": 0, "sparkVersion": spark.version}
        defaults = {"impurity": "variance"}
        return json.dumps(
            {
                **header,
                "paramMap": param_map,
                "defaultParamMap": defaults,
                **extra_metadata,
            }
        )

    folder = new_work_folder(spark, "ensemble")
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    metadata_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _flatten_subtree(tree, edges)
    ]
    create_small_dataframe(spark, metadata_rows, _TREE_METADATA_SCHEMA).coalesce(
        1
    ).write.parquet(f"{folder}/treesMetadata")
    create_small_dataframe(spark, node_rows, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/data"
    )
    size_metadata = {"numFeatures": len(edges), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **size_metadata
    )
    files.create_text(spark, f"{folder}/metadata/part-00000", model_metadata)
    return GBTClassificationModel.load(folder)


def _flatten_subtree(
    tree: Tree, edges: Sequence[np.ndarray], node: int = 1, first_id: int = 0
) -> list[dict]:
    """Return a subtree's nodes in preorder. Impurity (variance) is unused, so it is set to NaN."""
    row_count = int(tree.rows[node])
    prediction = float(tree.value[node])
    gain = float(tree.gain[node])
    left, right, feature, threshold = [], [], -1, []
    if gain:
        left = _flatten_subtree(tree, edges, 2 * node, first_id + 1)
        right = _flatten_subtree(tree, edges, 2 * node + 1, first_id + 1 + len(left))
        feature = int(tree.predictor[node])
        threshold = [float(edges[feature][tree.cut[node]])]
    split = {
        "featureIndex": feature,
        "leftCategoriesOrThreshold": threshold,
        "numCategories": -1,
    }
    node_data = {
        "id": first_id,
        "prediction": prediction,
        "impurity": math.nan,
        "impurityStats": [float(row_count), row_count * prediction, math.nan],
        "rawCount": row_count,
        "gain": gain or -1.0,
        "leftChild": left[0]["id"] if left else -1,
        "rightChild": right[0]["id"] if right else -1,
        "split": split,
    }
    return [node_data, *left, *right]
