"""Spark ML training on a customer table: multiclass boosted trees and multivariate k-means.

Spark ML samples within each partition, so a seed alone does not make training reproducible. Rows
are therefore partitioned and sorted deterministically first.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillsight.config import BoostingParams
from tillsight.functions.money import mean_amount
from tillsight.operators import boosting
from tillsight.operators.boosting import (
    MIN_LEAF_CUSTOMERS,
    SPLIT_CANDIDATES,
    EnsembleSpec,
    TrainingSubset,
)
from tillsight.operators.ensembles import to_spark_model
from tillsight.session import (
    checkpoint,
    run_concurrently,
    get_setting,
    create_small_dataframe,
)
from tillsight.sources import files

log = logging.getLogger(__name__)

SEED = 1
TRAINING_ROWS_PER_TASK = 50_000
KMEANS_MAX_ITERATIONS = 1_000
KMEANS_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BoostedTrees:
    """A one-vs-rest multiclass classifier with one boosted ensemble per class.

    Unlike Spark's `OneVsRest`, it fits only the classes present in the data, and saves and loads
    the ensembles concurrently.
    """

    predictors: tuple[str, ...]
    ensembles: dict[int, GBTClassificationModel]

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        predictors: Sequence[str],
        label: str,
        params: BoostingParams,
    ) -> BoostedTrees:
        """Fit a classifier on all rows. `label` must be a low-cardinality integer column."""
        ((classifier,),) = cls.fit_each(
            customers, predictors, label, [params], [lit(True)]
        )
        return classifier

    @classmethod
    def fit_each(
        cls,
        customers: DataFrame,
        predictors: Sequence[str],
        label: str,
        param_grid: Sequence[BoostingParams],
        subsets: Sequence[Column],
    ) -> list[list[BoostedTrees]]:
        """For each entry in `param_grid`, fit one classifier per filter condition in `subsets`.

        If every subset is small enough for one task, Spark ML fits each ensemble separately.
        Otherwise `boosting` trains them with the same algorithm, in shared passes over the data.
        """
        class_counts = (
            customers.groupBy(label).agg(array(*map(count_if, subsets))).collect()
        )
        classes = [
            sorted(c for c, counts in class_counts if counts[s])
            for s in range(len(subsets))
        ]
        sizes = [
            sum(counts[s] for _, counts in class_counts) for s in range(len(subsets))
        ]
        if not all(sizes):
            log.warning(
                "no rows to learn %s from; the model will always predict 0", label
            )

        goals = [
            EnsembleSpec(subset, target, params)
            for params in param_grid
            for subset, targets in enumerate(classes)
            for target in targets
        ]
        fit = (
            _fit_separately
            if _get_task_count(customers, max(sizes)) == 1
            else _fit_jointly
        )
        models = dict(
            zip(goals, fit(customers, predictors, label, subsets, sizes, goals))
        )
        return [
            [
                cls(
                    tuple(predictors),
                    {c: models[EnsembleSpec(subset, c, params)] for c in targets},
                )
                for subset, targets in enumerate(classes)
            ]
            for params in param_grid
        ]

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add `predicted`, the class with the highest margin. Ties go to the lowest class."""
        if not self.ensembles:
            return customers.withColumn("predicted", lit(0))
        scored = customers.select("*", _assemble_features(map(col, self.predictors)))
        for target, model in self.ensembles.items():
            output_cols = {
                model.rawPredictionCol: f"margin_{target}",
                model.probabilityCol: "",
                model.predictionCol: "",
            }
            scored = model.transform(scored, output_cols)
        margins = array(
            *(vector_to_array(f"margin_{target}")[1] for target in self.ensembles)
        )
        scored = scored.withColumn("margins", margins)
        argmax = array_position("margins", array_max("margins")).cast("int")
        predicted = element_at(lit(list(self.ensembles)), argmax)
        return scored.select(*customers.columns, predicted.alias("predicted"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the `importance` (share of split gain) of each `feature` per `class`."""
        rows = [
            (feature, target, float(importance))
            for target, model in self.ensembles.items()
            for feature, importance in zip(
                self.predictors, model.featureImportances.toArray()
            )
        ]
        return create_small_dataframe(
            spark, rows, "feature string, class int, importance double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ensembles to a new directory in Spark ML's native format."""
        run_concurrently(
            spark,
            [
                partial(model.save, f"{path}/class_{c}")
                for c, model in self.ensembles.items()
            ],
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, predictors: Sequence[str]
    ) -> BoostedTrees:
        """Load a classifier written by `save`. `predictors` must match the training order."""
        classes = sorted(
            int(name.split("_")[1]) for name in files.list_names(spark, path)
        )
        loaders = [
            partial(GBTClassificationModel.load, f"{path}/class_{c}") for c in classes
        ]
        return cls(
            tuple(predictors), dict(zip(classes, run_concurrently(spark, loaders)))
        )


def with_joint_clusters(
    customers: DataFrame, features: Sequence[Column], k: int, order_by: str
) -> DataFrame:
    """Add `cluster` from k-means on standardised features, numbered by ascending `order_by` mean.

    There are fewer than `k` clusters only if there are fewer than `k` distinct points.
    """
    row_count = customers.count()
    if not row_count:
        return customers.withColumn("cluster", lit(0))
    partitioned = checkpoint(_repartition_deterministically(customers, row_count))
    points = partitioned.select(
        "*", _assemble_features(_standardise(partitioned, features))
    )
    clustered = (
        KMeans(k=k, maxIter=KMEANS_MAX_ITERATIONS, seed=SEED)
        .fit(points)
        .transform(points)
    )
    clustered = fill_empty_clusters(clustered, len(features), k)

    mean = mean_amount(F.sum(order_by), count("*"))
    means = dict(clustered.groupBy("prediction").agg(mean).collect())
    sorted_clusters = sorted(means, key=lambda cluster: (means[cluster], cluster))
    rank = array_position(lit(sorted_clusters), col("prediction")) - 1
    return clustered.select(*customers.columns, rank.cast("int").alias("cluster"))


def fill_empty_clusters(clustered: DataFrame, num_features: int, k: int) -> DataFrame:
    """Reassign `prediction` until there are `k` clusters, or one per distinct `features` vector.

    Each empty cluster is reseeded at the point farthest from its nearest centroid, and Lloyd's
    algorithm then runs until the centroids converge.
    """
    point = vector_to_array("features")
    coords = [point[i] for i in range(num_features)]

    def collect_cluster_stats(df: DataFrame) -> list:
        aggs = array(*map(avg, coords)), F.min(point) < F.max(point)
        return sorted(df.groupBy("prediction").agg(*aggs).collect())

    def squared_distances(centroids: Sequence[Sequence[float]]) -> Column:
        return array(
            *(
                sum((x - c) ** 2 for x, c in zip(coords, centroid))
                for centroid in centroids
            )
        )

    prev_centroids = None
    for _ in range(k * KMEANS_MAX_ITERATIONS):
        _, centroids, splittable = map(list, zip(*collect_cluster_stats(clustered)))
        if len(centroids) < k and any(splittable):
            farthest = F.max(
                struct(array_min(squared_distances(centroids)), point.alias("point"))
            )
            centroids.append(clustered.agg(farthest["point"]).first()[0])
        elif (
            prev_centroids is None
            or max(map(math.dist, centroids, prev_centroids)) < KMEANS_TOLERANCE
        ):
            break
        nearest = (
            array_position(
                squared_distances(centroids), array_min(squared_distances(centroids))
            )
            - 1
        )
        clustered = clustered.withColumn("prediction", nearest.cast("int"))
        prev_centroids = centroids
    return clustered


def _fit_separately(
    customers: DataFrame,
    predictors: Sequence[str],
    label: str,
    subsets: Sequence[Column],
    sizes: Sequence[int],
    goals: Sequence[EnsembleSpec],
) -> list[GBTClassificationModel]:
    spark = customers.sparkSession

    def fit_class(train_df: DataFrame, spec: EnsembleSpec) -> GBTClassificationModel:
        is_target = (col(label) == spec.target).cast("double")
        estimator = GBTClassifier(**_learner_params(spec.settings))
        return estimator.fit(train_df.withColumn("is_target", is_target))

    def fit_classes(
        subset: int, specs: Sequence[EnsembleSpec]
    ) -> list[GBTClassificationModel]:
        train_df = _repartition_deterministically(
            customers.filter(subsets[subset]), sizes[subset]
        )
        train_df = checkpoint(
            train_df.select(_assemble_features(map(col, predictors)), label)
        )
        return run_concurrently(
            spark, [partial(fit_class, train_df, spec) for spec in specs]
        )

    spec_groups = groupby(goals, lambda spec: (spec.subset, spec.settings))
    fit_jobs = [
        partial(fit_classes, subset, list(specs)) for (subset, _), specs in spec_groups
    ]
    return list(chain.from_iterable(run_concurrently(spark, fit_jobs)))


def _fit_jointly(
    customers: DataFrame,
    predictors: Sequence[str],
    label: str,
    subsets: Sequence[Column],
    sizes: Sequence[int],
    goals: Sequence[EnsembleSpec],
) -> list[GBTClassificationModel]:
    spark = customers.sparkSession
    customers = customers.withColumn(
        "features", vector_to_array(_assemble_features(map(col, predictors)))
    )

    def build_subset(condition: Column, row_count: int) -> TrainingSubset:
        feature_cols = (col("features")[i] for i in range(len(predictors)))
        df = _repartition_deterministically(
            customers.filter(condition), row_count
        ).select(*feature_cols)
        return TrainingSubset(
            condition, boosting.compute_bin_edges(df, row_count) if row_count else []
        )

    def build_model(
        spec: EnsembleSpec, trees: Sequence[boosting.Tree]
    ) -> GBTClassificationModel:
        weights = [boosting.tree_weight(spec.settings, i) for i in range(len(trees))]
        edges = training_subsets[spec.subset].edges
        return to_spark_model(
            spark, trees, weights, edges, _learner_params(spec.settings)
        )

    training_subsets = run_concurrently(
        spark, [partial(build_subset, *args) for args in zip(subsets, sizes)]
    )
    # There are hundreds of short passes, so each should take just one wave of tasks.
    num_tasks = min(
        _get_task_count(customers, sum(sizes)), spark.sparkContext.defaultParallelism
    )
    ensembles = boosting.grow_ensembles(
        customers, label, training_subsets, goals, num_tasks
    )
    return run_concurrently(
        spark, [partial(build_model, *args) for args in zip(goals, ensembles)]
    )


def _learner_params(params: BoostingParams) -> dict[str, object]:
    return {
        "labelCol": "is_target",
        "maxDepth": params.max_depth,
        "stepSize": float(params.learning_rate),
        "maxIter": params.trees,
        "maxBins": SPLIT_CANDIDATES,
        "minInstancesPerNode": MIN_LEAF_CUSTOMERS,
        "seed": SEED,
    }


def _get_task_count(customers: DataFrame, row_count: int) -> int:
    """`spark.tillsight.trainingRowsPerTask` trades work per task against their number."""
    rows_per_task = int(
        get_setting(customers.sparkSession, "trainingRowsPerTask")
        or TRAINING_ROWS_PER_TASK
    )
    return math.ceil(row_count / rows_per_task) or 1


def _repartition_deterministically(customers: DataFrame, row_count: int) -> DataFrame:
    """Partition and sort by `customer_id`, independently of input layout and Spark cluster size."""
    num_partitions = _get_task_count(customers, row_count)
    return customers.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )


def _assemble_features(columns) -> Column:
    return array_to_vector(array(*(c.cast("double") for c in columns))).alias(
        "features"
    )


def _standardise(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(
        *(struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features)
    ).first()
    return [
        (x - mean) / std if std else lit(0.0)
        for x, (mean, std) in zip(features, moments)
    ]
