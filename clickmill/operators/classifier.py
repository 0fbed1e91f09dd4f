"""Binary classifier training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEATURE_SLOTS = 4096
_MAX_ITERATIONS = 30


def holdout_split(uuid: Column) -> Column:
    """Assign UUIDs ending in 0-3 (about 25%) to ``test`` and the rest to ``train``."""
    return F.when(F.right(uuid, F.lit(1)).isin(*"0123"), "test").otherwise("train")


def log2_bucket(value: Column) -> Column:
    """Bin a value into a log2-scale string category so a linear model can fit nonlinear effects."""
    return F.coalesce(F.floor(F.log2(value + 1)).cast("string"), F.lit("none"))


def with_score(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> DataFrame:
    """Train on rows whose ``split`` is ``train`` and add ``score``, the predicted probability of ``label_col``.

    Uses logistic regression. String and boolean features are hashed to avoid building a vocabulary.
    ``penalty`` is the L2 strength; it is divided by the training row count, so it weakens as the data grows.
    If the training set is missing a class, no model is fitted and all rows get the smoothed positive rate.
    """
    is_training = F.col("split") == "train"
    train_count, positive_count = (
        df.filter(is_training).agg(F.count("*"), F.count_if(label_col)).first()
    )
    if positive_count in (0, train_count):
        return df.withColumn("score", F.lit((positive_count + 1) / (train_count + 2)))

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_FEATURE_SLOTS
    )
    features_df = hasher.transform(df)
    estimator = LogisticRegression(
        regParam=penalty / train_count, standardization=False, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(
        features_df.filter(is_training).select(
            "features", F.col(label_col).cast("double").alias("label")
        )
    )
    return model.transform(features_df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
