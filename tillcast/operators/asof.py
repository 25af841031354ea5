"""As-of join: match each event to the most recent preceding reading with the same key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.salting import sample_for_skew, salted_join


def asof_join(
    events: DataFrame,
    readings: DataFrame,
    *,
    key: str,
    event_time: str,
    reading_time: str,
    tie_break: str,
    max_age_seconds: int,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Left-join each event to the latest reading at or before it that is at most ``max_age_seconds`` old.

    Timestamps are compared in whole seconds, and ties go to the greater ``tie_break``. ``key`` must be the only
    column name the two sides share. Time is split into buckets of ``max_age_seconds``, so a reading can match
    only events in its own bucket or the next. Within a bucket each reading is valid until the following one, which
    reduces the join to an equi-join on key and bucket with at most one match per event. Events are never sorted
    by time. The join is salted; see ``salted_join`` for how the ``sample`` of events is used.
    """
    if max_age_seconds <= 0:
        raise ValueError("max_age_seconds must be positive.")
    reading_seconds = F.unix_seconds(reading_time)
    event_seconds = F.unix_seconds(event_time)
    reading_bucket = F.floor(reading_seconds / max_age_seconds)
    event_bucket = F.floor(event_seconds / max_age_seconds)
    window = Window.partitionBy(key, "_slot").orderBy(reading_time, tie_break)
    validity_intervals = (
        readings.filter(F.col(reading_time).isNotNull())
        .withColumn("_slot", F.explode(F.array(reading_bucket, reading_bucket + 1)))
        .withColumn(
            "_expires",
            F.least(
                F.lead(reading_seconds).over(window),
                reading_seconds + max_age_seconds + 1,
            ),
        )
    )
    sample = sample_for_skew(events) if sample is None else sample
    joined = salted_join(
        events.withColumn("_slot", event_bucket),
        validity_intervals,
        [key, "_slot"],
        "left",
        also=[reading_seconds <= event_seconds, event_seconds < F.col("_expires")],
        sample=sample.withColumn("_slot", event_bucket),
        deal_by=[event_time],
    )
    return joined.drop("_slot", "_expires")
