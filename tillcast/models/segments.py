"""Store segmentation, for comparing weather effects among stores with a similar product mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.kmeans import kmeans
from tillcast.plans.sales import with_product_attributes


def build_category_profiles(
    raw_sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each known store's categorized ``n_sales`` and its ``profile`` of shares, ordered by category name."""
    counts = (
        with_product_attributes(raw_sales, products)
        .filter(F.col("category").isNotNull())
        .groupBy("store_id", "category")
        .count()
    )
    category_mixes = counts.groupBy("store_id").agg(
        F.sum("count").alias("n_sales"),
        F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias("mix"),
    )
    known_stores = category_mixes.join(stores, "store_id", "left_semi")
    known_stores = known_stores.withColumn(
        "categories", products.select(F.sort_array(F.collect_set("category"))).scalar()
    )
    shares = F.transform(
        "categories",
        lambda category: F.coalesce(F.try_element_at("mix", category), F.lit(0))
        / F.col("n_sales"),
    )
    return known_stores.select("store_id", "n_sales", shares.alias("profile"))


def cluster_stores(
    raw_sales: DataFrame, stores: DataFrame, products: DataFrame, n_segments: int = 4
) -> DataFrame:
    """Run k-means on the category profiles and return each store's ``segment`` and ``distance`` to its centroid."""
    clustered = kmeans(
        build_category_profiles(raw_sales, stores, products), "profile", n_segments
    )
    return clustered.select(
        "store_id", "n_sales", F.col("cluster").alias("segment"), "distance"
    )
