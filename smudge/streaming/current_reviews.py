"""The current-review table kept up to date while crawl files arrive, with restarts after a stop.

Crawl files land in a folder. A Structured Streaming query reads them (any order, any batch size) and, per
micro-batch, reduces the batch to its latest row per review and writes that to a change folder named by the
batch id. Spark's checkpoint records which files each batch read, so after a stop the query resumes with the
next unread file; a batch that is run again after a failure overwrites its own change folder, so no row is
applied twice.

The table is merge-on-read: the current version of a review is its row with the greatest ``loaded_at`` over the
last snapshot and the change folders written after it. A row older than the version held never wins, and exact
repeats change nothing. ``compact`` folds the change folders into a new snapshot, so reads stay bounded by the
table size rather than by the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smudge.session import finished_parts
from smudge.sources.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA, latest_reviews


class CurrentReviewTable:
    """Folder layout: ``changes/batch=<id>/`` per micro-batch, ``snapshots/upto=<id>/`` per compaction."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.path}/_checkpoint"

    def _latest_snapshot(self, spark: SparkSession) -> tuple[DataFrame | None, int]:
        """The newest complete snapshot and its last batch; one that a stop left half written doesn't count."""
        done = finished_parts(spark, self.snapshots_path, "upto")
        if not done:
            return None, -1
        upto = max(done)
        return spark.read.schema(REVIEW_SCHEMA).parquet(done[upto]).select(*REVIEW_COLUMNS), upto

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: one row per review_id, its most recent load.

        Only a missing folder counts as empty; any other read error is raised.
        """
        snapshot, upto = self._latest_snapshot(spark)
        newer = [path for batch, path in finished_parts(spark, self.changes_path, "batch").items() if batch > upto]
        rows = snapshot if snapshot is not None else spark.createDataFrame([], REVIEW_SCHEMA).select(*REVIEW_COLUMNS)
        if newer:
            rows = rows.unionByName(spark.read.schema(REVIEW_SCHEMA).parquet(*newer).select(*REVIEW_COLUMNS))
        return latest_reviews(rows, with_versions=False).select(*REVIEW_COLUMNS)

    def upsert_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's newest row per review (overwriting a replay of the same batch)."""
        latest = latest_reviews(batch.select(*REVIEW_COLUMNS), with_versions=False).select(*REVIEW_COLUMNS)
        latest.write.mode("overwrite").parquet(f"{self.changes_path}/batch={batch_id}")

    def compact(self, spark: SparkSession) -> None:
        """Fold every change folder written so far into a new snapshot (older files are left in place)."""
        upto = max(finished_parts(spark, self.changes_path, "batch"), default=-1)
        if upto <= self._latest_snapshot(spark)[1]:
            return
        current = self.read(spark)
        current.write.mode("overwrite").parquet(f"{self.snapshots_path}/upto={upto}")


def start(
    spark: SparkSession,
    landing_dir: str,
    table: CurrentReviewTable,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream from ``landing_dir`` into ``table`` (resuming from its checkpoint)."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(landing_dir)
    writer = (
        stream.writeStream.foreachBatch(table.upsert_batch)
        .option("checkpointLocation", table.checkpoint_path)
        .queryName(f"current-reviews-{uuid.uuid4().hex[:8]}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing_dir: str, table: CurrentReviewTable,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every file now in the landing folder, then stop (a scheduled, restartable run)."""
    q = start(spark, landing_dir, table, max_files_per_trigger, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
