"""Predict sale amounts to impute missing values and validate recent sales."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, lit, log, struct, try_divide

from salesflow.functions.money import is_finite
from salesflow.operators.percentiles import compute_approx_medians
from salesflow.operators.skew import MaterializedLookup, salted_join
from salesflow.sources import datasets
from salesflow.sources.parquet import materialize

# Pseudo-count of sales that shrinks the billed-units estimate towards the ordered quantity.
_PRIOR_SALES = 2


@dataclass(frozen=True)
class AmountModel:
    """Models a sale amount as the product's unit price times the billed units for the quantity and region.

    Billed units are estimated rather than assumed equal to the quantity. They capture regional price
    levels and volume discounts, and give a sensible amount when the quantity is null, zero or a known
    data entry error. Both factors are medians, so they are robust to outliers such as amounts inflated
    100x. Unseen products fall back to the geometric mean of the known prices.
    """

    unit_prices: DataFrame
    billed_units: MaterializedLookup
    typical_price: float

    @classmethod
    def fit(cls, sales: DataFrame) -> Self:
        """Fit the model on sales with finite amounts."""
        prices = compute_approx_medians(
            sales, ["product_id"], try_divide("sale_amount", "quantity"), "unit_price"
        )
        prices = materialize(prices.drop("value_count"))
        (typical_price,) = prices.agg(F.round(exp(avg(log("unit_price"))), 2)).first()

        with_prices = salted_join(sales, prices, ["product_id"]).select("*", _terms())
        units = compute_approx_medians(
            with_prices,
            ["terms"],
            try_divide("sale_amount", "unit_price"),
            "billed_units",
        )
        return cls(prices, MaterializedLookup(units), typical_price or 0.0)

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_amount``, which is finite even for null or unseen inputs."""
        with_prices = salted_join(sales, self.unit_prices, ["product_id"], "left")
        with_units = self.billed_units.join_to(
            with_prices.select("*", _terms()), ["terms"], "left"
        )
        price = coalesce("unit_price", lit(self.typical_price))
        quantity = coalesce("quantity", lit(1.0))
        n_samples = coalesce("value_count", lit(0))
        units = quantity + (
            coalesce("billed_units", quantity) - quantity
        ) * n_samples / (n_samples + _PRIOR_SALES)
        return with_units.select(
            *sales.columns, F.round(price * units, 2).alias("predicted_amount")
        )


def predict_amounts(sales: DataFrame, train_before: date) -> DataFrame:
    """Train on sales with finite amounts before ``train_before`` and predict amounts for all other sales."""
    is_training = (col("sale_date") < train_before) & is_finite("sale_amount")
    predictions = AmountModel.fit(sales.where(is_training)).predict(
        sales.where(~is_training.eqNullSafe(True))
    )
    return predictions.select("sale_id", "sale_amount", "predicted_amount")


def _terms() -> Column:
    """Combine quantity and region into a null-safe composite join key."""
    return struct("quantity", "region").alias("terms")


def sale_amount_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict amounts for stored sales that are recent, undated or missing a finite amount."""
    return predict_amounts(datasets.read_stored_sales(spark, data_dir), train_before)
