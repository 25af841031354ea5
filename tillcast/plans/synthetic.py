"""Reproducible sampling for real transactions. Each sample is determined by the seed and the transaction key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.draws import (
    sample_business_hours_second,
    sample_quantity,
    uniform,
)
from tillcast.functions.times import format_sale_time
from tillcast.operators.sampling import assign_weighted, with_normalized_weight

SEED = 42
TRANSACTION_KEYS = ["date_key", "transaction_id"]


def _composite_key(*columns: str) -> Column:
    return F.concat_ws("/", *columns)


def distinct_transactions(raw_sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct combinations of ``date_key``, non-null ``transaction_id`` and any ``extra_columns``."""
    return (
        raw_sales.filter(F.col("transaction_id").isNotNull())
        .select(*TRANSACTION_KEYS, *extra_columns)
        .distinct()
    )


def choice_probabilities(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Return the sampling probability of each store and each product."""

    def normalize(
        kind: str, choices: DataFrame, id_col: str, weight_col: str
    ) -> DataFrame:
        weights_df = choices.select(F.lit(kind), id_col, weight_col).toDF(
            "kind", "choice_id", "weight"
        )
        return with_normalized_weight(weights_df, "weight", "probability")

    return normalize("store", stores, "store_id", "weight").union(
        normalize("product", products, "id", "prob_weight")
    )


def draw_stores_and_products(
    transactions: DataFrame, stores: DataFrame, products: DataFrame, seed: int = SEED
) -> DataFrame:
    """Add ``drawn_store_id`` and ``drawn_product_id`` using independent weighted sampling."""
    key = _composite_key(*TRANSACTION_KEYS)
    store_draw = uniform(key, "store", seed)
    product_draw = uniform(key, "product", seed)
    with_store_df = assign_weighted(
        transactions, "drawn_store_id", store_draw, stores, "store_id", "weight"
    )
    return assign_weighted(
        with_store_df, "drawn_product_id", product_draw, products, "id", "prob_weight"
    )


def draw_units(
    line_items: DataFrame, products: DataFrame, seed: int = SEED
) -> DataFrame:
    """Add the product's ``base_units`` and ``drawn_units`` sampled around it. Unknown products are dropped."""
    base_units_df = products.select(
        F.col("id").alias("product_id"), F.col("base").alias("base_units")
    )
    units = sample_quantity(
        F.col("base_units"), _composite_key(*TRANSACTION_KEYS, "product_id"), seed
    )
    return line_items.join(base_units_df, "product_id").select(
        *line_items.columns, "base_units", units.alias("drawn_units")
    )


def draw_sale_times(transactions: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``drawn_sale_date``, a time sampled within business hours on the row's ``date_key``."""
    second = sample_business_hours_second(_composite_key(*TRANSACTION_KEYS), seed)
    sampled_df = transactions.withColumn("_second", second)
    return sampled_df.withColumn(
        "drawn_sale_date", format_sale_time(F.col("date_key"), F.col("_second"))
    ).drop("_second")
