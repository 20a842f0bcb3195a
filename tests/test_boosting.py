"""Tests for boosted ensembles trained in shared passes: Spark ML parity and Spark job counts."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, greatest, lit, pmod, when, xxhash64

from tests.checks import assert_same_rows, count_jobs, sorted_tuples
from tillsight.config import BoostingParams
from tillsight.operators.learning import BoostedTrees

PREDICTORS = ["wide", "sparse", "few", "constant"]
ROWS_PER_TASK_KEY = "spark.tillsight.trainingRowsPerTask"


def customers(spark, size: int):
    def hash_bucket(seed: int, num_buckets: int):
        return pmod(xxhash64(lit(seed), "id"), lit(num_buckets))

    high_cardinality = hash_bucket(1, 9_000) / 100 - 30
    low_cardinality = hash_bucket(3, 4)
    sparse = greatest(hash_bucket(2, 300) - 200, lit(0))
    score = high_cardinality + sparse / 2 + low_cardinality * 5 + hash_bucket(4, 120)
    label = (score > 70).cast("int") + (score > 110).cast("int")
    df = spark.range(size).select(
        "id", high_cardinality, sparse, low_cardinality, lit(7), label
    )
    return df.toDF("customer_id", *PREDICTORS, "y")


def test_shared_pass_training_matches_spark_ml(spark, settings, tmp_path):
    settings(ROWS_PER_TASK_KEY, 10_000)
    df = customers(spark, 30_000)
    BoostedTrees.fit(df, PREDICTORS, "y", BoostingParams(3, 0.3, 3)).save(
        spark, str(tmp_path)
    )
    actual = BoostedTrees.load(spark, str(tmp_path), PREDICTORS).ensembles[1]

    train_df = df.repartition(3, "customer_id").sortWithinPartitions("customer_id")
    train_df = train_df.withColumn("features", array_to_vector(array(*PREDICTORS)))
    classifier = GBTClassifier(
        maxDepth=3, stepSize=0.3, maxIter=3, maxBins=64, minInstancesPerNode=5, seed=1
    )
    expected = classifier.fit(
        train_df.withColumn("label", (col("y") == 1).cast("double"))
    )

    columns = "customer_id", vector_to_array("rawPrediction")[1]
    margins = [
        sorted_tuples(model.transform(train_df).select(*columns))
        for model in (actual, expected)
    ]
    np.testing.assert_allclose(*margins, rtol=0, atol=1e-8)
    assert actual.totalNumNodes == expected.totalNumNodes
    assert list(actual.featureImportances) == pytest.approx(
        list(expected.featureImportances)
    )


def test_passes_are_shared_across_hyperparameters_folds_and_classes(spark, settings):
    settings(ROWS_PER_TASK_KEY, 1_900)
    df = customers(spark, 4_000)
    param_grid = [BoostingParams(1, 0.1, 4), BoostingParams(2, 0.3, 17)]
    folds = [col("customer_id") % 2 == fold for fold in range(2)]
    models, num_jobs = count_jobs(
        spark, lambda: BoostedTrees.fit_each(df, PREDICTORS, "y", param_grid, folds)
    )
    num_levels = sum(params.max_depth * params.trees for params in param_grid)
    assert num_jobs < num_levels * len(folds) * 3

    for params, fold_models in zip(param_grid, models):
        tree_counts = [
            ensemble.getNumTrees
            for model in fold_models
            for ensemble in model.ensembles.values()
        ]
        assert tree_counts == [params.trees] * 6
    settings(ROWS_PER_TASK_KEY, 2_000)
    standalone_model = BoostedTrees.fit(
        df.filter(folds[1]), PREDICTORS, "y", param_grid[0]
    )
    assert_same_rows(models[0][1].predict(df), standalone_model.predict(df))


def test_shared_pass_training_handles_zero_depth_single_class_and_empty_subsets(
    spark, settings
):
    settings(ROWS_PER_TASK_KEY, 50)
    df = customers(spark, 300)
    subsets = [when(col("y") == 2, True), lit(False)]
    param_grid = [BoostingParams(0, 0.1, 1), BoostingParams(2, 0.1, 2)]
    for single_class_model, empty_model in BoostedTrees.fit_each(
        df, PREDICTORS, "y", param_grid, subsets
    ):
        assert set(sorted_tuples(single_class_model.predict(df), "predicted")) == {(2,)}
        assert set(sorted_tuples(empty_model.predict(df), "predicted")) == {(0,)}
