"""Shared binary classification pipeline: logistic regression over categorical features."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.joins import union_all
from tierline.sources.scratch import materialize
from tierline.sources.store import Snapshot, publishing

PREDICTIONS_TABLE = "predictions"

# Size of the hashed feature vector. Hashing allows scoring categories that were not seen in training.
NUM_HASH_FEATURES = 4096
# Precision of the Gaussian prior on each coefficient (L2 regularization). It shrinks rare categories
# toward the mean, and its effect diminishes as the training set grows.
PRIOR_PRECISION = 6.0


def train_and_score(
    examples: DataFrame, features: Sequence[str], label: str, location: str
) -> DataFrame:
    """Train on the `is_training` rows and return the holdout rows with a `probability` from the saved model.

    The model, the predictions and the `held_out_rows` and `mean_squared_error` metadata are published together.
    """
    with publishing(examples.sparkSession, location) as draft:
        examples = materialize(examples)
        model_dir = f"models/{uuid4().hex}"
        _fit(examples.filter("is_training"), features, label).save(
            f"{draft.location}/{model_dir}"
        )
        draft.notes.update(model=model_dir, features=list(features))
        holdout_df = examples.filter(~F.col("is_training")).drop("is_training")
        predictions = draft.replace(
            PREDICTIONS_TABLE, score(holdout_df, draft).drop(*features)
        )
        residual = F.col("probability") - F.col(label).cast("int")
        row_count, mse = predictions.agg(
            F.count("*"), F.avg(residual * residual)
        ).first()
        draft.notes.update(held_out_rows=row_count, mean_squared_error=mse)
    return predictions


def score(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add a `probability` column using the snapshot's model. `df` must contain the model's feature columns."""
    model = LogisticRegressionModel.load(
        f"{snapshot.location}/{snapshot.notes['model']}"
    )
    scored = model.transform(_hash_features(df, snapshot.notes["features"]))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    categorical_cols = {
        f"{name}_category": F.coalesce(F.col(name).cast("string"), F.lit("(none)"))
        for name in features
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    return hasher.transform(df.withColumns(categorical_cols))


def _fit(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LogisticRegressionModel:
    """Fit on one weighted row per feature and label combination, so that iterations never rescan the training data.

    A featureless pseudo-observation of weight 0.5 per class keeps the fit well defined when a class is absent.
    """
    label_col = F.col(label).cast("double").alias("label")
    combinations = train_df.groupBy(*features, label_col).agg(
        F.count("*").alias("weight")
    )
    pseudo_rows = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        F.lit(0.5).alias("weight"),
        F.lit(None).cast("string").alias("blank"),
    )
    prior_df = FeatureHasher(
        inputCols=["blank"], outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(pseudo_rows)
    weighted_df = materialize(
        union_all([_hash_features(combinations, features), prior_df]).select(
            "features", "label", "weight"
        )
    )
    total_weight = weighted_df.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / total_weight,
        standardization=False,
        tol=1e-4,
    )
    return estimator.fit(weighted_df)
