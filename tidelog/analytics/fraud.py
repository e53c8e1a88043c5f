"""Score visits for fraud risk with a model trained on staff-assigned fraud labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, log1p, pmod, when

from tidelog.folders import materialize, create_scratch_folder
from tidelog.functions.numbers import is_finite
from tidelog.functions.times import HOUR_MS, floor_div

_NUM_HASH_FEATURES = 2**15

# Precision of the Gaussian prior on each coefficient (L2 regularization). It shrinks estimates
# for cashiers with few visits toward the mean, and has less effect as the sample size grows.
_PRIOR_PRECISION = 2.0


def score_visits(visits: DataFrame, cutoff_ms: int) -> DataFrame:
    """Train on visits created before `cutoff_ms` and score those created at or after it.

    The model is a logistic regression on features available at the point of sale, and its `score`
    ranges from 0 to 1. Visits with the same features and label are aggregated into one weighted
    example, so training scans the table once and the cost of an iteration doesn't grow with the
    table. IDs are hashed into a fixed-size feature vector.
    """
    features = _build_features()
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    label = (col("is_fraud") != 0).cast("double").alias("label")
    training_df = visits.where(col("created_at") < cutoff_ms)
    examples = materialize(
        training_df.groupBy(label, *feature_cols).count(), "examples"
    )
    scoring_df = visits.where(col("created_at") >= cutoff_ms).select(
        "id", "is_fraud", *feature_cols
    )

    label_counts = dict(examples.groupBy("label").agg(F.sum("count")).collect())
    if len(label_counts) < 2:
        return scoring_df.select(
            "id", lit(max(label_counts, default=0.0)).alias("score"), "is_fraud"
        )

    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(features), outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / sum(label_counts.values()),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    # A newly fitted model references the SparkSession, which can't always be serialized for
    # executors. Saving and reloading the model drops that reference.
    model_path = (create_scratch_folder(visits.sparkSession, "fraud") / "model").path
    estimator.fit(hasher.transform(examples)).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(scoring_df)
    )
    score = vector_to_array(col("probability"))[1]
    return predictions.select("id", score.alias("score"), "is_fraud")


def _build_features() -> dict[str, Column]:
    def to_log_bucket(amount: Column) -> Column:
        rounded_log = F.round(4 * log1p(amount)) / 4
        return when(is_finite(amount) & (amount > 0), rounded_log).otherwise(0)

    return {
        "receipt": to_log_bucket(col("receipt")),
        "unpaid": ~coalesce(col("receipt") > 0, lit(False)),
        "extra_points": to_log_bucket(col("points") - col("receipt")),
        "hour": pmod(floor_div(col("created_at"), HOUR_MS), lit(24)).cast("string"),
        "has_order": isnotnull("order_id"),
        "sync_mechanism": col("sync_mechanism"),
        "cashier_id": col("cashier_id"),
    }
