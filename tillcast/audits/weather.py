"""Audits of stored weather documents and the API calls that fetched them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.times import STORE_TIMEZONE, to_local_date
from tillcast.plans.weather_collection import DOCUMENT_KEY, with_reply_class

_CALL_CLASS_BY_COLUMN = {
    "n_unanswered": "UNANSWERED",
    "n_http_errors": "HTTP_ERROR",
    "n_bad_bodies": "BAD_BODY",
    "n_good": "GOOD",
}


def find_coverage_gaps(stores: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the date ranges in which each store has no document, within the period spanned by all documents.

    Gaps are derived from the previous document's date, so no date spine is needed. A sentinel row on the day
    after the period closes each store's trailing gap.
    """
    day = F.col("date_key")
    before_period = documents.select(F.date_sub(F.min(day), 1)).scalar()
    after_period = documents.select(F.date_add(F.max(day), 1)).scalar()
    covered_days = documents.join(stores, "store_id", "left_semi").select(
        "store_id", "date_key"
    )
    boundaries = covered_days.union(stores.select("store_id", after_period))
    previous_day = F.coalesce(
        F.lag(day).over(Window.partitionBy("store_id").orderBy(day)), before_period
    )
    gaps = boundaries.select(
        "store_id",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub(day, 1).alias("gap_end"),
    )
    return gaps.withColumn("n_days", F.datediff("gap_end", "gap_start") + 1).filter(
        F.col("n_days") > 0
    )


def find_misfiled_documents(silver: DataFrame, zone: str = STORE_TIMEZONE) -> DataFrame:
    """Return documents whose UTC observation date does not match their partition date, with the likely cause."""
    observed_at = F.col("timestamp")
    offset_days = F.datediff(to_local_date(observed_at), "date_key")
    cause = (
        F.when(observed_at.isNull(), "NO_TIME")
        .when(to_local_date(observed_at, zone) == F.col("date_key"), "ZONE")
        .when(offset_days > 0, "BACKFILLED")
        .otherwise("STALE")
    )
    return silver.filter(~offset_days.eqNullSafe(0)).select(
        "store_id",
        "date_key",
        observed_at.alias("observed_at"),
        offset_days.alias("days_off"),
        cause.alias("verdict"),
    )


def summarize_service_reliability(responses: DataFrame, stores: DataFrame) -> DataFrame:
    """Count API calls by outcome, and stores that recovered on retry or never succeeded, per day and region."""
    reply_class = F.col("reply_class")
    per_store = (
        with_reply_class(responses)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count("*").alias("n_calls"),
            *(
                F.count_if(reply_class == label).alias(name)
                for name, label in _CALL_CLASS_BY_COLUMN.items()
            ),
            F.min("reply_id").alias("first_call"),
            F.min(F.when(reply_class == "GOOD", F.col("reply_id"))).alias("first_good"),
        )
    )
    return (
        per_store.join(stores, "store_id", "left")
        .groupBy("date_key", "region")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_calls", *_CALL_CLASS_BY_COLUMN)),
            F.count("*").alias("n_stores"),
            F.count_if(F.col("first_good") > F.col("first_call")).alias(
                "stores_recovered"
            ),
            F.count_if(F.col("first_good").isNull()).alias("stores_failed"),
        )
    )
