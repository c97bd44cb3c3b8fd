"""Predict each buyer's repeat purchase probability from recency and frequency features.

The model is trained on the last horizon before the cutoff: buyers known at its start are labelled
by whether they purchased again within it. Data on or after the cutoff never affects the score.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.functions.times import utc_date

RIDGE_PENALTY = 0.01
LOOKBACK_DAYS = (4, 14)


def shopping_days(purchases: DataFrame) -> DataFrame:
    return (
        purchases.dropna(subset=["uid", "event_time"])
        .groupBy("uid", utc_date(F.col("event_time")).alias("day"))
        .agg(F.count("*").alias("purchases"))
    )


def build_buyer_features(
    daily_counts: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build features for buyers seen before `cutoff`, labelled `bought_again` within `horizon`."""
    age = F.datediff(F.lit(cutoff), "day")
    past_age = F.when(age > 0, age)
    active_days = F.count(past_age)
    tenure_days = F.max(past_age)
    features = F.array(
        F.log(F.min(past_age)),
        F.log(active_days / (tenure_days + horizon.days)),
        # Expected number of visits since the last one, at the buyer's historical frequency.
        F.log1p(
            F.min(past_age) * (active_days - 1) / (tenure_days - F.min(past_age) + 1)
        ),
        *(
            F.log1p(F.sum(F.exp(-past_age / decay_days)))
            for decay_days in LOOKBACK_DAYS
        ),
    )
    return (
        daily_counts.filter(age > -horizon.days)
        .groupBy("uid")
        .agg(
            F.sum(F.when(age > 0, F.col("purchases"))).alias("purchases_before"),
            F.max(age <= 0).alias("bought_again"),
            features.alias("features"),
        )
        .filter(F.isnotnull("purchases_before"))
        .withColumn("features", array_to_vector(F.col("features")))
    )


def score_buyers(purchases: DataFrame, cutoff: date, horizon: timedelta) -> DataFrame:
    """Score buyers seen before the UTC date `cutoff` by repurchase probability within `horizon`."""
    daily_counts = storage.materialize(shopping_days(purchases), "shopping-days")
    examples = build_buyer_features(daily_counts, cutoff - horizon, horizon)
    training = storage.materialize(
        examples.select(
            "features", F.col("bought_again").cast("double").alias("label")
        ),
        "training",
    )
    buyers = build_buyer_features(daily_counts, cutoff, horizon)
    num_examples, num_positive = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_positive < num_examples:
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(training)
        buyers = model.transform(buyers)
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.lit((num_positive + 1) / (num_examples + 2))
    return buyers.select(
        "uid", "purchases_before", "bought_again", score.alias("score")
    )
