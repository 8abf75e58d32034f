"""A repeat-purchase propensity model for existing customers."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    when,
)

from salesflow.sources import datasets
from salesflow.sources.parquet import materialize

# Features of a synthetic customer with a single sale a month ago.
_PSEUDO_CUSTOMER = {
    "sale_count": 1,
    "recent_count": 1,
    "recency_days": 30,
    "tenure_days": 30,
}


def score_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_days: int = 92
) -> DataFrame:
    """Score each existing customer's probability of buying in the ``horizon_days`` starting at ``cutoff``.

    The model is trained on features as of one horizon earlier, labelled by whether the customer bought
    again before the cutoff. Sales on or after the cutoff never leak into the scores; they only determine
    the ``bought_again`` label used for evaluation.
    """
    valid_sales = sales.dropna(subset=["customer_id", "sale_date"])
    horizon = timedelta(days=horizon_days)
    score = _fit_logistic_regression(
        materialize(_build_customer_features(valid_sales, cutoff - horizon, horizon))
    )
    return _build_customer_features(valid_sales, cutoff, horizon).select(
        "customer_id",
        "sale_count",
        "recency_days",
        "bought_again",
        score.alias("score"),
    )


def _build_customer_features(
    sales: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    days_before_cutoff = when(
        col("sale_date") < cutoff, datediff(lit(cutoff), "sale_date")
    )
    by_customer = sales.where(col("sale_date") < cutoff + horizon).groupBy(
        "customer_id"
    )
    return by_customer.agg(
        count(days_before_cutoff).alias("sale_count"),
        count_if(days_before_cutoff <= horizon.days).alias("recent_count"),
        F.min(days_before_cutoff).alias("recency_days"),
        F.max(days_before_cutoff).alias("tenure_days"),
        bool_or(days_before_cutoff.isNull()).alias("bought_again"),
    ).where(col("sale_count") > 0)


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit an L2-regularised logistic regression and return its predicted probability as a column expression.

    The same synthetic customer is added once per class, so the model can be fitted even if all real
    customers have the same label. With no real training examples, every score is 0.5.
    """
    synthetic_examples = examples.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("bought_again"),
        *(lit(value).alias(name) for name, value in _PSEUDO_CUSTOMER.items())
    )
    # Unlike a raw count, a rate is comparable across short and long purchase histories.
    daily_rate = col("sale_count") / (col("tenure_days") + 30)
    features = [
        log(daily_rate),
        log1p("recent_count"),
        log1p(col("recency_days") * daily_rate),
    ]
    training_data = examples.unionByName(
        synthetic_examples, allowMissingColumns=True
    ).select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    # The loss is averaged over rows, so this penalty equals a standard normal prior on each standardised weight.
    model = LogisticRegression(
        regParam=1 / training_data.count(), maxIter=25, tol=1e-5
    ).fit(training_data)
    # Round the coefficients for reproducible scores, since their last digits depend on partitioning.
    intercept, *weights = (
        round(float(weight), 5) for weight in (model.intercept, *model.coefficients)
    )
    weighted_features = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + exp(-sum(weighted_features, lit(intercept))))


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Score customers in the stored sales for a repeat purchase in the quarter starting at ``cutoff``."""
    return score_repeat_purchases(datasets.read_stored_sales(spark, data_dir), cutoff)
