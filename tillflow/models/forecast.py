"""Forecast the mean price of a buyer's next block from their previous blocks.

Prices are skewed, so the regression uses an inverse hyperbolic sine transform, which is log-like
but also handles refunds and zeros. The back-transformed prediction approximates the median, which
keeps the absolute error low. The label is the deviation from the buyer's historical mean level.
The ridge penalty has a fixed total weight, so regularisation is strong on small training sets and
weak on large ones.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.operators.ordered import preceding_max, preceding_sum, overall_max, scan
from tillflow.operators.spend import full_blocks, number_purchases

RIDGE_PENALTY = 1.0

# The solver can't standardise labels that differ only by rounding error. Their mean is an exact fit.
MIN_LABEL_SPREAD = 1e-6

# Beyond this, the hyperbolic sine would overflow a double.
_MAX_LEVEL = 700.0


def _clamp_level(level: Column) -> Column:
    return F.greatest(F.lit(-_MAX_LEVEL), F.least(level, F.lit(_MAX_LEVEL)))


def block_examples(purchases: DataFrame) -> DataFrame:
    """Build an example per full block after a buyer's first. `features` use only earlier blocks."""
    price_level = F.avg(F.asinh("amount")).alias("price_level")
    blocks = storage.materialize(
        full_blocks(number_purchases(purchases), price_level), "blocks"
    )
    block_level = _clamp_level(F.asinh("average"))
    num_prior = F.col("window_no")
    history = scan(
        blocks,
        ["uid"],
        ["window_no"],
        price_levels=preceding_sum(F.col("price_level")),
        block_levels=preceding_sum(block_level),
        before=preceding_max(F.struct("window_no", "average", "price_level")),
        last_no=overall_max(num_prior),
    ).filter(num_prior > 0)
    avg_price_level = F.col("price_levels") / num_prior
    baseline = F.col("block_levels") / num_prior
    # The last two features let the model give less weight to a short history.
    features = F.array(
        avg_price_level,
        baseline,
        F.col("before.price_level"),
        1 / num_prior,
        avg_price_level / num_prior,
    )
    return history.select(
        "uid",
        "window_no",
        "last_no",
        F.col("average").alias("actual"),
        F.col("before.average").alias("previous"),
        baseline.alias("usual_level"),
        array_to_vector(features).alias("features"),
        (block_level - baseline).alias("label"),
    )


def forecast_last_blocks(purchases: DataFrame) -> DataFrame:
    """Hold out each buyer's last full block, train on the rest, and predict its mean price."""
    examples = storage.materialize(block_examples(purchases), "block-examples")
    is_holdout = F.col("window_no") == F.col("last_no")
    # Weight buyers equally, as in the forecasts, so a shared account can't dominate.
    training = examples.filter(~is_holdout).withColumn(
        "weight", 1 / (F.col("last_no") - 1)
    )
    holdout = examples.filter(is_holdout)
    summary = training.agg(
        F.sum("weight"), F.max("label") - F.min("label"), F.avg("label")
    )
    num_buyers, label_spread, label_mean = summary.fillna(0).first()
    if label_spread < MIN_LABEL_SPREAD:
        scored = holdout.withColumn("prediction", F.lit(label_mean))
    else:
        penalty = RIDGE_PENALTY / num_buyers
        regression = LinearRegression(
            regParam=penalty, weightCol="weight", solver="normal"
        )
        scored = regression.fit(training).transform(holdout)
    predicted = F.sinh(_clamp_level(F.col("usual_level") + F.col("prediction"))).alias(
        "predicted"
    )
    return scored.select("uid", "window_no", "actual", "previous", predicted)
