"""Queue of ready notices for gold partitions, stored as an append-only directory that can be read as a stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.sources import storage


@dataclass(frozen=True)
class ReadyLog:
    """A message log ordered by ``message_id``. Assumes a single publisher at a time; files are immutable."""

    spark: SparkSession
    root: str

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(schemas.READY_MESSAGES).parquet(
            self._existing_root()
        )

    def stream(self) -> DataFrame:
        """Read existing and future messages as a stream."""
        return self.spark.readStream.schema(schemas.READY_MESSAGES).parquet(
            self._existing_root()
        )

    def append(self, notices_df: DataFrame) -> None:
        """Publish notices (``request_id`` and ``body``, one row per day) in ``date_key`` order.

        The notices are written to a single file so that they become visible to readers atomically.
        """
        if notices_df.isEmpty():
            return
        last_id = self.read().select(F.max("message_id")).first()[0] or 0
        messages_df = (
            notices_df.repartition(1)
            .sortWithinPartitions("date_key")
            .select(
                (F.monotonically_increasing_id() + last_id + 1).alias("message_id"),
                "request_id",
                F.current_timestamp().alias("published_at"),
                "body",
            )
        )
        messages_df.write.mode("append").parquet(self.root)

    def _existing_root(self) -> str:
        filesystem, path = storage.resolve_hadoop_path(self.spark, self.root)
        filesystem.mkdirs(path)
        return self.root
