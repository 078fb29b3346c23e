"""Classify faulty clocks from timing features, using technician inspections as labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.feeds import READINGS
from tidemark.functions.time import DAY, SECOND, elapsed_micros, to_micros

_HOLDOUT_MODULUS = 5


def extract_timing_features(readings_df: DataFrame) -> DataFrame:
    """Build a ``features`` array for each sensor using only its event and arrival times."""
    feed = READINGS
    # Count arrivals in the same second once, since they indicate a retry rather than a stuck clock.
    events_df = (
        readings_df.filter(feed.is_complete())
        .groupBy(*feed.identity)
        .agg(
            (elapsed_micros(F.min(feed.arrival), feed.time) / to_micros(SECOND)).alias(
                "lead"
            ),
            F.count_distinct(F.unix_seconds(feed.arrival)).alias("sendings"),
        )
    )

    def normalize_error(seconds: Column) -> Column:
        """Log-scale a clock error from 0 (normal delivery latency) to 1 (about a minute or more)."""
        return F.least(
            F.log1p(F.greatest(seconds - 2, F.lit(0))) / F.log1p(F.lit(60)), F.lit(1)
        )

    lead = F.col("lead")
    send_count = F.col("sendings")
    is_on_time = lead.between(-2, 2)
    features = F.array(
        normalize_error(F.max(lead)),
        normalize_error(-F.max(lead)),
        F.bool_or(lead < -365 * DAY.total_seconds()).cast("double"),
        F.avg(is_on_time.cast("double")),
        F.avg(lead.between(-600, -2).cast("double")),
        F.log(F.max(send_count)),
        F.log(F.max(F.when(is_on_time, send_count).otherwise(1))),
        F.max(send_count) / F.sum(send_count),
        F.avg(send_count.between(2, 4).cast("double")),
        F.log(F.count("*")),
    )
    features_df = events_df.groupBy("sensor_id").agg(features.alias("features"))
    return (
        readings_df.select("sensor_id")
        .dropna()
        .distinct()
        .join(features_df, "sensor_id", "left")
    )


def with_labels(sensors_df: DataFrame, inspections_df: DataFrame) -> DataFrame:
    """Add the latest inspection result as ``label`` and assign each sensor a ``split``.

    Labelled sensors whose ID is a multiple of five are held out for testing.
    """
    labels_df = (
        inspections_df.filter(F.col("clock_faulty").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.max_by("clock_faulty", F.struct("inspected_at", "inspection_id")).alias(
                "label"
            )
        )
    )
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("sensor_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return sensors_df.join(labels_df, "sensor_id", "left").withColumn("split", split)


def train(sensors_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the training split, or return None if either class is missing."""
    train_df = sensors_df.filter(
        (F.col("split") == "train") & F.col("features").isNotNull()
    ).select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    if train_df.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=0.005, tol=1e-5).fit(train_df)


def score_sensors(
    sensors_df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of a faulty clock.

    The score defaults to 0.5 if there is no model or the sensor has no features.
    """
    default_scores_df = sensors_df.withColumn("score", F.lit(0.5))
    if model is None:
        return default_scores_df.drop("features")
    has_features = F.col("features").isNotNull()
    predictions_df = model.transform(
        sensors_df.filter(has_features).withColumn(
            "features", array_to_vector("features")
        )
    ).withColumn("score", F.round(vector_to_array("probability")[1], 6))
    fallback_df = default_scores_df.filter(~has_features).drop("features")
    return predictions_df.select(*fallback_df.columns).union(fallback_df)


def evaluate_holdout(scores_df: DataFrame) -> dict[str, float | None]:
    """Return the total and faulty sensor counts, accuracy and ROC AUC for the test split."""
    test_df = scores_df.filter(F.col("split") == "test").select(
        "score", F.col("label").cast("double")
    )
    metrics = test_df.agg(
        F.count("*").alias("sensors"),
        F.count_if(F.col("label") == 1).alias("faulty"),
        F.avg((F.round("score") == F.col("label")).cast("double")).alias("accuracy"),
    ).first()
    has_both_classes = 0 < metrics.faulty < metrics.sensors
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return {
        **metrics.asDict(),
        "area_under_roc": evaluator.evaluate(test_df) if has_both_classes else None,
    }
