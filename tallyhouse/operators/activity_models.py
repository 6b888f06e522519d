"""Spark ML models trained on users' date lists.

Many users have the same history, so duplicate examples are aggregated into weighted rows before
training.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    datediff,
    exists,
    explode,
    getbit,
    lit,
    log1p,
    size,
    transform,
)

from tallyhouse.functions.bitmasks import MASK_DAYS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# Lookback windows for counting active days, each ending on the prediction date.
FEATURE_WINDOW_DAYS = (3, 7, 14, 32)
KMEANS_NUM_INITS = 3


def predict_return_probability(
    date_lists: DataFrame, as_of: date, horizon_days: int = 7, training_periods: int = 4
) -> DataFrame:
    """Add the ``return_probability`` that a user is active in the horizon after ``as_of``.

    Trains a logistic regression on cutoff dates one to ``training_periods`` horizons earlier,
    whose labels are known by ``as_of``. Later dates in ``dates_active`` are ignored, and users
    first seen after ``as_of`` are excluded.
    """
    cutoff_date = col("_asked_on")
    training_dates = [
        as_of - timedelta(days=horizon_days * n) for n in range(1, training_periods + 1)
    ]
    has_returned = exists(
        "dates_active", lambda day: datediff(day, cutoff_date).between(1, horizon_days)
    )
    training_df = materialize(
        _with_features(date_lists.withColumn("_asked_on", explode(lit(training_dates))))
        .groupBy("_features", has_returned.cast("double").alias("label"))
        .agg(count("*").alias("weight")),
        "examples",
    )
    users = _with_features(date_lists.withColumn("_asked_on", lit(as_of)))
    label_counts = dict(training_df.groupBy("label").sum("weight").collect())
    if len(label_counts) < 2:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        return users.select(
            *date_lists.columns, lit(base_rate).alias("return_probability")
        )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="return_probability",
        regParam=1e-3,
        tol=1e-3,
    )
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector("_features"))
    )
    predictions = model.transform(
        users.withColumn("features", array_to_vector("_features"))
    )
    return predictions.select(*date_lists.columns, "return_probability")


def cluster_activity_patterns(
    bitmasks: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster ``datelist_int`` patterns with k-means and add the cluster id as ``segment``."""
    mask = col("datelist_int")
    daily_flags = [getbit(mask, lit(bit)).cast("double") for bit in range(MASK_DAYS)]
    features = array_to_vector(array(*daily_flags))
    patterns = materialize(
        bitmasks.groupBy(mask).agg(count("*").alias("weight")), "patterns"
    )
    k = min(num_segments, patterns.count())
    if k < 2:
        return bitmasks.withColumn("segment", lit(0))
    training_df = patterns.withColumn("features", features)
    # K-means can converge to a poor local optimum, so keep the best of several initializations.
    estimators = (
        KMeans(
            k=k, maxIter=10, seed=seed + i, weightCol="weight", predictionCol="segment"
        )
        for i in range(KMEANS_NUM_INITS)
    )
    models = run_concurrently(
        bitmasks.sparkSession,
        *(partial(kmeans.fit, training_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(bitmasks.withColumn("features", features)).drop(
        "features"
    )


def _with_features(date_lists: DataFrame) -> DataFrame:
    """Keep users seen by ``_asked_on`` and add recency, tenure and frequency as of that date."""
    cutoff_date = col("_asked_on")
    known_dates = F.filter("dates_active", lambda day: day <= cutoff_date)
    ages = col("_ages")

    def count_active_days(window_days: int) -> Column:
        return size(F.filter(ages, lambda age: age < window_days))

    features = [array_min(ages), array_max(ages), size(ages)]
    features += [count_active_days(window_days) for window_days in FEATURE_WINDOW_DAYS]
    return (
        date_lists.filter(col("dates_active")[0] <= cutoff_date)
        .withColumn(
            "_ages", transform(known_dates, lambda day: datediff(cutoff_date, day))
        )
        .withColumn("_features", array(*(log1p(feature) for feature in features)))
    )
