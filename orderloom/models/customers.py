"""Customer segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import EPOCH, to_micros, newest, utc_date
from orderloom.functions.money import revenue
from orderloom.operators.kmeans import k_means
from orderloom.reports.customers import filter_identified_orders
from orderloom.sources.scratch import materialize

PREDICTION_HORIZON = timedelta(days=14)

_FEATURES = ("last_week", "last_month", "all_time", "idle_days", "known_days")


def segment_customers(mart_df: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Assign four RFM segments using standardized recency, log order count and log revenue.

    K-means is initialized with the usual recent/lapsed and frequent/infrequent quadrants, and no
    iteration can increase within-cluster variance. This also keeps segment IDs stable across runs.
    """
    as_of_date = (newest(mart_df, "created_at") or EPOCH).date()
    features = {
        "recency": F.col("recency_days").cast("double"),
        "frequency": F.log1p("order_count"),
        "value": F.log1p(F.greatest("revenue", F.lit(0))),
    }
    customers = materialize(
        filter_identified_orders(mart_df)
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of_date), utc_date(F.max("created_at"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            revenue("price").alias("revenue"),
        ),
        **{
            name: F.array(F.avg(feature), F.stddev_pop(feature))
            for name, feature in features.items()
        },
    )
    scaled_features = [
        _standardise(feature, *customers.measures[name])
        for name, feature in features.items()
    ]
    # These centroids initially split customers at the mean recency and mean frequency.
    initial_centroids = [
        (recency, frequency, 0.0)
        for recency in (-1.0, 1.0)
        for frequency in (-1.0, 1.0)
    ]
    clustering = k_means(customers.rows, scaled_features, initial_centroids, tolerance)
    return customers.rows.withColumn("segment", clustering.cluster)


def predict_repeat_purchases(
    mart_df: DataFrame, horizon: timedelta = PREDICTION_HORIZON
) -> DataFrame:
    """Return each existing customer's purchase probability and outcome for the last ``horizon``.

    A logistic regression is trained on the preceding horizon to avoid label leakage.
    """
    cutoff = (newest(mart_df, "created_at") or EPOCH) - horizon
    orders_df = filter_identified_orders(mart_df).select("user_id", "created_at")
    history_df = orders_df.filter(F.col("created_at") <= cutoff)
    probability = _fit_repeat_purchase_model(
        _build_customer_features(history_df, cutoff - horizon)
    )
    return _build_customer_features(orders_df, cutoff).select(
        "user_id", "bought_again", probability.alias("probability")
    )


def _standardise(feature: Column, mean: float | None, stddev: float | None) -> Column:
    return (feature - mean) / stddev if stddev else F.lit(0.0)


def _build_customer_features(orders_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Build log-scaled features and a repeat purchase label for customers known at the cutoff."""
    age_days = (to_micros(cutoff - EPOCH) - F.unix_micros("created_at")) / to_micros(
        timedelta(days=1)
    )
    days_before_cutoff = F.when(age_days >= 0, age_days)
    aggregates = (
        F.count_if(days_before_cutoff < 7),
        F.count_if(days_before_cutoff < 28),
        F.count(days_before_cutoff),
        F.min(days_before_cutoff),
        F.max(days_before_cutoff),
    )
    features_df = orders_df.groupBy("user_id").agg(
        F.bool_or(age_days < 0).alias("bought_again"),
        *[
            F.log1p(aggregate).alias(name)
            for name, aggregate in zip(_FEATURES, aggregates, strict=True)
        ],
    )
    return features_df.filter(F.col("all_time") > 0)


def _fit_repeat_purchase_model(features_df: DataFrame) -> Column:
    """Fit the model and return a probability expression, or the base rate if a class is absent."""
    training_data = materialize(features_df, returned=F.count_if("bought_again"))
    positive_count = training_data.measures["returned"]
    if positive_count in (0, training_data.count):
        return F.lit(
            positive_count / training_data.count if training_data.count else 0.5
        )
    assembled_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(
        training_data.rows.withColumn("label", F.col("bought_again").cast("double"))
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(assembled_df)
    weights = zip(_FEATURES, model.coefficients, strict=True)
    logit = sum(
        (F.col(name) * float(weight) for name, weight in weights),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-logit))
