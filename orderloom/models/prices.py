"""City price tier clustering and order price prediction."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import to_cents
from orderloom.operators.kmeans import k_means
from orderloom.operators.quantiles import exact_quantiles
from orderloom.operators.skew import join_dimension
from orderloom.sources.scratch import materialize
from orderloom.staging.tiers import HIGH_TIER, LOW_TIER

MIN_PRICES_PER_CITY = 5

# Model factors from coarse to fine, each with the row count at which its effect is shrunk by half.
# A city or product needs many rows to shift the estimate based on the city's initial.
_FACTORS = {"initial": 0, "user_city": 100, "product_id": 200}


def cluster_city_tiers(mart_df: DataFrame) -> DataFrame:
    """Cluster cities into low and high tiers using k-means (k=2) on their median prices."""
    with_city_df = mart_df.filter(F.col("user_city").isNotNull())
    medians_df = exact_quantiles(
        with_city_df, ["user_city"], "price", {"median_price": Fraction(1, 2)}
    )
    eligible_df = medians_df.filter(F.col("value_count") >= MIN_PRICES_PER_CITY).drop(
        "value_count"
    )
    cities_df = materialize(eligible_df).rows
    # Whole cents sum exactly, so the centroids don't depend on row order.
    initial_centroids = [
        (float(price * 100),) for price in (min(LOW_TIER), max(HIGH_TIER))
    ]
    clustering = k_means(
        cities_df, [to_cents("median_price").cast("double")], initial_centroids
    )
    centroids = [cents / 100 for (cents,) in clustering.centres]
    return cities_df.select(
        "*",
        F.get(F.lit(["low", "high"]), clustering.cluster).alias("tier"),
        F.get(F.lit(centroids), clustering.cluster).alias("tier_centre"),
    )


@dataclass(frozen=True)
class PriceModel:
    """Multiplicative model: a baseline price times factors for city initial, city and product.

    Each factor is fitted to the median residual of the preceding factors, making it robust to
    outliers such as misplaced decimal points. Unseen values get a factor of 1.
    """

    log_price: float
    effects: tuple[tuple[str, DataFrame], ...] = ()

    @classmethod
    def fit(cls, orders_df: DataFrame) -> PriceModel | None:
        """Fit the model on orders with a positive price. Return None if there are none."""
        training_df = orders_df.select(
            "user_city", "product_id", F.log("price").alias("actual")
        )
        baseline = training_df.agg(_median(F.col("actual"))).first()[0]
        if baseline is None:
            return None
        model = cls(baseline)
        for factor, prior_count in _FACTORS.items():
            shrinkage_weight = F.count("*") / (F.count("*") + prior_count)
            effect = (
                _median(F.col("actual") - F.col("log_price")) * shrinkage_weight
            ).alias("effect")
            effects_df = materialize(
                model._score(training_df).groupBy(factor).agg(effect)
            ).rows
            model = cls(baseline, (*model.effects, (factor, effects_df)))
        return model

    def predict(self, orders_df: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to rows that have ``user_city`` and ``product_id``."""
        predicted_price = F.exp("log_price").alias("predicted_price")
        return self._score(orders_df).select(*orders_df.columns, predicted_price)

    def _score(self, orders_df: DataFrame) -> DataFrame:
        city_initial = F.coalesce(F.substring("user_city", 1, 1), F.lit(""))
        features_df = orders_df.withColumn("initial", city_initial)
        scored_df = features_df.withColumn("log_price", F.lit(self.log_price))
        for factor, effects_df in self.effects:
            joined_df = join_dimension(
                scored_df,
                effects_df,
                [factor],
                "left",
                nulls_match=True,
                skew_of=features_df,
            )
            adjusted_log_price = F.col("log_price") + F.coalesce("effect", F.lit(0.0))
            scored_df = joined_df.withColumn("log_price", adjusted_log_price).drop(
                "effect"
            )
        return scored_df


def predict_latest_delivery(staging_df: DataFrame) -> DataFrame:
    """Train on earlier batches and return predicted and actual prices for the latest batch."""
    latest_batch_id = staging_df.agg(F.max("batch_id")).first()[0]
    valid_df = staging_df.filter(F.col("price") > 0)
    is_latest_batch = F.col("batch_id") == F.lit(latest_batch_id)
    model = PriceModel.fit(valid_df.filter(~is_latest_batch))
    if model is None:
        return valid_df.select(
            "seq", "price", F.lit(0.0).alias("predicted_price")
        ).limit(0)
    holdout_df = valid_df.filter(is_latest_batch).select(
        "seq", "price", "user_city", "product_id"
    )
    return model.predict(holdout_df).select("seq", "price", "predicted_price")


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 1_000)
