"""An update log of streaming aggregate rows, one committed folder per micro-batch.

``foreachBatch`` writes the rows that changed in batch ``e`` to
``<log>/epoch=<e>``, overwriting that folder if the batch is replayed after a
failure, so a replay is idempotent.  Readers take only folders whose write
finished and keep, for each key, the row of the latest epoch.  The log grows
with the number of changed rows per batch; compacting it is a batch rewrite of
:func:`latest_rows`.

Counts of values need no state of their own: with ``counted``, each folder holds how often each value occurs among
the new rows of its batch, and :func:`total_counts` adds them up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablens.workspace import committed_children


def start_logged(
    stream: DataFrame,
    log_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    name: str | None = None,
    counted: Sequence[str] | None = None,
) -> StreamingQuery:
    """Run ``stream`` in update mode, appending to the log its changed rows (of an aggregate) or, with the columns
    ``counted``, the number ``n`` of its new rows for each of their values."""

    def write_batch(batch: DataFrame, epoch: int) -> None:
        if counted:
            batch = batch.groupBy(*counted).agg(F.count(F.lit(1)).alias("n"))
        batch.write.mode("overwrite").parquet(f"{log_dir}/epoch={epoch:012d}")

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_logged(stream: DataFrame, log_dir: str, checkpoint_dir: str, counted: Sequence[str] | None = None) -> None:
    """Process everything available now, then stop."""
    query = start_logged(stream, log_dir, checkpoint_dir, counted=counted)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_rows(spark: SparkSession, log_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """For each key, its row from the latest committed epoch (empty with ``schema`` when nothing is logged)."""
    logged = _logged(spark, log_dir)
    if logged is None:
        return spark.createDataFrame([], schema)
    fields = [c for c in logged.columns if c not in keys and c != "epoch"]
    latest = logged.groupBy(*keys).agg(F.max_by(F.struct(*fields), F.col("epoch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in fields])


def total_counts(spark: SparkSession, log_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """``keys`` and their count ``n`` over all committed epochs of a log of counts (empty with ``schema`` when nothing is logged)."""
    logged = _logged(spark, log_dir)
    if logged is None:
        return spark.createDataFrame([], schema)
    return logged.groupBy(*keys).agg(F.sum("n").alias("n"))


def _logged(spark: SparkSession, log_dir: str) -> DataFrame | None:
    done = committed_children(spark, log_dir)
    return spark.read.option("basePath", log_dir).parquet(*done) if done else None
