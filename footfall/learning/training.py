"""Helpers for training MLlib models on inputs of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.runtime import checkpoint

_NUM_HASHED_FEATURES = 4096
_PATTERN_PARTITIONS = 8


def deduplicate_with_weights(examples: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``weight``.

    Bucketed features yield far fewer distinct rows than examples, so training scans the full data only once.
    MLlib seeds its RNG per partition, so the rows are hash-partitioned into a fixed number of partitions and
    sorted within each. This makes the fit independent of input order and partitioning.
    """
    weighted_df = examples.groupBy(*examples.columns).agg(F.count("*").alias("weight"))
    partitioned_df = weighted_df.repartition(_PATTERN_PARTITIONS, *examples.columns)
    return checkpoint(partitioned_df.sortWithinPartitions(*examples.columns))


def train_classifier(
    examples: DataFrame, features: Sequence[str], label: str, path: str
) -> None:
    """Fit a logistic regression for a 0/1 ``label`` and save it to ``path``, which must not already exist.

    String features are categorical and numeric features are used as is. Feature hashing allows nulls and
    values unseen in training to be scored. One example with all-null features is added per class so the fit
    is still defined when a class is missing.
    """
    priors = examples.sparkSession.range(2, numPartitions=1).toDF(label)
    weighted_df = deduplicate_with_weights(
        examples.select(*features, label).unionByName(priors, allowMissingColumns=True)
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    classifier = LogisticRegression(
        labelCol=label, weightCol="weight", regParam=0.01, maxIter=50, tol=1e-5
    )
    Pipeline(stages=[hasher, classifier]).fit(weighted_df).save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Add the positive-class ``probability`` predicted by the classifier saved at ``path``."""
    scored = PipelineModel.load(path).transform(df)
    return scored.select(
        *df.columns, F.round(vector_to_array("probability")[1], 6).alias("probability")
    )
