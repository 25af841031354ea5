"""Streaming deduplication of redelivered queue messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.sources.lake import Lake
from tillcast.streaming.runner import run_stream

_MESSAGE_COLUMNS = ("message_id", "published_at", "body")


def keep_first_notices(
    lake: Lake, messages_df: DataFrame, every: str | None = None
) -> DataFrame:
    """Append the first message for each request ID to a log, dropping duplicates no matter how late they arrive.

    Spark's ``dropDuplicates`` would keep an arbitrary message among duplicates in a micro-batch, not the first.
    The output log doubles as the deduplication state, so the two cannot diverge.
    """
    output_table = lake.table(
        "queue/ready_first", f"{schemas.READY_MESSAGES}, batch_id bigint", "batch_id"
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_messages_df = batch_df.groupBy("request_id").agg(
            F.min(F.struct(*_MESSAGE_COLUMNS)).alias("first")
        )
        seen_df = output_table.read().filter(F.col("batch_id") < batch_id)
        output_table.write_batch(
            first_messages_df.join(seen_df, "request_id", "left_anti").select(
                "request_id", "first.*"
            ),
            batch_id,
        )

    run_stream(
        messages_df, deduplicate_batch, lake.checkpoint("first_notices"), every=every
    )
    return output_table.read().select("request_id", *_MESSAGE_COLUMNS)
