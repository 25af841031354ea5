"""Redo log for rewriting partitions in place. Data is staged first so an overwrite never destroys the only copy."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillcast.sources import storage


@dataclass(frozen=True)
class RedoLog:
    """Stages each change in full under ``root`` so that ``apply`` can replay it after a failure."""

    spark: SparkSession
    root: str
    apply: Callable[[str], None]

    def run(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on a new staging directory, apply the staged change, then delete the directory."""
        staging_dir = storage.join(self.root, uuid.uuid4().hex)
        write_fn(staging_dir)
        storage.create_marker_files(
            self.spark, [storage.join(staging_dir, "_COMPLETE")]
        )
        self.apply(staging_dir)
        filesystem, hadoop_path = storage.resolve_hadoop_path(self.spark, staging_dir)
        filesystem.delete(hadoop_path.suffix("/_COMPLETE"), False)
        filesystem.delete(hadoop_path, True)

    def finish_stopped(self) -> None:
        """Replay changes that an interrupted run fully staged but may not have finished applying."""
        for marker in storage.list_matching_paths(self.spark, self.root, "*/_COMPLETE"):
            staging_dir = storage.join(self.root, marker.removesuffix("/_COMPLETE"))
            if not storage.exists(self.spark, storage.join(staging_dir, "_APPLIED")):
                self.apply(staging_dir)
                storage.create_marker_files(
                    self.spark, [storage.join(staging_dir, "_APPLIED")]
                )
