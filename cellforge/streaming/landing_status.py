"""Keep per-dataset transfer status current while downloader status rows keep arriving.

The landing listing is read as a file stream. Each micro-batch is merged into
a table of current file rows (one per (dataset_id, path): highest attempt,
then latest modification), so a late, older row can never win. Only datasets
touched by the batch are recomputed; their status rows are replaced in the
status table. The stream's checkpoint records which files were consumed, and
every batch writes to folders named by its batch id, so a restarted stream
neither loses nor double-counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators.files import current_files, retry_worklist
from cellforge.plans.storage import exists, fresh_work_dir
from cellforge.sources.tables import SCHEMAS

LISTING_COLUMNS = [f.name for f in SCHEMAS["file_listing"].fields]


class LandingStatus:
    """State folders of one status stream: current file rows and per-dataset status, versioned by batch."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    def _version_path(self, kind: str, batch_id: int) -> str:
        return os.path.join(self.state_dir, kind, f"batch={batch_id:012d}")

    def latest(self, kind: str, before: int | None = None) -> DataFrame | None:
        """The newest complete version of a state table (optionally older than a batch)."""
        root = os.path.join(self.state_dir, kind)
        if not exists(self.spark, root):
            return None
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(root)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                b = int(name.split("=")[1])
                if before is None or b < before:
                    done.append(b)
        if not done:
            return None
        return self.spark.read.parquet(self._version_path(kind, max(done)))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch into the current-file table and refresh the touched datasets' status."""
        prev = self.latest("files", before=batch_id)
        rows = batch.select(*LISTING_COLUMNS).distinct()
        merged = rows if prev is None else prev.select(*LISTING_COLUMNS).unionByName(rows)
        files = current_files(merged)
        files.write.mode("overwrite").parquet(self._version_path("files", batch_id))
        files = self.spark.read.parquet(self._version_path("files", batch_id))
        touched = rows.select("dataset_id").distinct()
        fresh = retry_worklist(files.join(touched, "dataset_id", "left_semi"))
        prev_status = self.latest("status", before=batch_id)
        status = fresh if prev_status is None else prev_status.join(touched, "dataset_id", "left_anti").unionByName(
            fresh)
        status.write.mode("overwrite").parquet(self._version_path("status", batch_id))


def start_landing_status_stream(spark: SparkSession, listing_dir: str, state_dir: str, checkpoint_dir: str,
                                file_glob: str = "*.parquet", available_now: bool = True):
    """Start the status stream over Parquet listing files arriving in ``listing_dir``."""
    tracker = LandingStatus(spark, state_dir)
    source = (spark.readStream.schema(SCHEMAS["file_listing"]).option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", 1).parquet(listing_dir))
    writer = source.writeStream.foreachBatch(tracker.merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), tracker


def landing_status(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the stream over the landing listing until caught up and return the current status table."""
    state_dir = state_dir or fresh_work_dir(spark, "landing-status")
    query, tracker = start_landing_status_stream(
        spark, base_dir, os.path.join(state_dir, "state"), os.path.join(state_dir, "checkpoint"),
        file_glob="file_listing.parquet")
    query.awaitTermination()
    status = tracker.latest("status")
    if status is None:
        return retry_worklist(spark.createDataFrame([], SCHEMAS["file_listing"]))
    return status.select("dataset_id", "n_files", "n_failed", "status")
