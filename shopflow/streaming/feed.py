"""Reading the event feed as a stream and keeping what it brought.

The feed is a folder of Parquet files, and its rows may come in any order.  Every micro-batch writes its results under
its own number, so a batch that is repeated after a crash replaces what it wrote, and a restart goes on after the last
finished batch.  Nothing is kept in memory between batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.functions.timeexpr import hour_start
from shopflow.session import output_path

#: Bytes of feed files that one micro-batch takes (at least one file).
BATCH_BYTES = 256 << 30
_MONTH = "event_month"
_PLACE = "_place"


def feed_files(base_dir: str) -> str:
    """Glob of the event feed's files in an exports folder."""
    return f"{base_dir.rstrip('/')}/user_events*.parquet"


def stream_location(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """(checkpoint folder, results folder) of stream ``name`` reading ``source``.

    Checkpoints go under ``spark.sql.streaming.checkpointLocation`` when the
    cluster sets it, else next to the results under the warehouse root.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    root = output_path(spark, f"streams/{name}-{tag}")
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    checkpoint = f"{configured.rstrip('/')}/{name}-{tag}" if configured else f"{root}/checkpoint"
    return checkpoint, f"{root}/results"


def without_copies(events: DataFrame) -> DataFrame:
    """Each different row once.

    Rows are brought together by session and hour before copies are dropped.  Few rows are copies, so dropping them
    before the shuffle would fill each task's memory with nearly all it reads.  Sessions also stay together in the files,
    which makes these smaller, and so are the shuffles of what is summed up from them.
    """
    place = F.xxhash64(F.coalesce("session_id", "event_id"), hour_start(F.col("event_timestamp")))
    return events.withColumn(_PLACE, place).repartition(_PLACE).distinct().drop(_PLACE)


def _store_new(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Store the events of a batch that no earlier batch brought, and return them.

    Copies of an event carry the same month, so only those between the batch's first and last are searched.
    """
    dated = batch.withColumn(_MONTH, F.coalesce(F.substring(F.col("event_timestamp").cast("string"), 1, 7), F.lit("undated")))
    new = without_copies(dated)
    if batch_id > 0:
        first, last = dated.agg(F.min(_MONTH), F.max(_MONTH)).first()
        stored = (
            batch.sparkSession.read.schema(f"event_id string, batch long, {_MONTH} string").parquet(folder)
            .filter((F.col("batch") < batch_id) & F.col(_MONTH).between(first, last))
        )
        new = new.join(stored.select("event_id"), "event_id", "left_anti")
    path = f"{folder}/batch={batch_id}"
    in_order = new.sortWithinPartitions(_MONTH, "session_id", "event_timestamp")
    in_order.write.mode("overwrite").partitionBy(_MONTH).parquet(path)
    return batch.sparkSession.read.schema(schemas.USER_EVENTS).parquet(path)


def stored_events(spark: SparkSession, results: str) -> DataFrame:
    """Every event that the feed has brought, once."""
    return spark.read.schema(schemas.USER_EVENTS).parquet(f"{results}/events").select(*schemas.USER_EVENTS.fieldNames())


def follow_feed(
    spark: SparkSession,
    source: str,
    summaries: Mapping[str, Callable[[DataFrame], DataFrame]],
    batch_bytes: int = BATCH_BYTES,
) -> str:
    """Take in what the feed brought since the last run; return the folder of the results.

    ``events`` in that folder holds each event once.  For each of ``summaries`` there is a folder of its name with what
    the function made of every batch's new events.  One run at a time may follow a source.
    """
    checkpoint, results = stream_location(spark, "events", source)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        new = _store_new(batch, batch_id, f"{results}/events")
        for name, summarise in summaries.items():
            summarise(new).write.mode("overwrite").parquet(f"{results}/{name}/batch={batch_id}")

    stream = spark.readStream.schema(schemas.USER_EVENTS).option("maxBytesPerTrigger", batch_bytes).parquet(source)
    query = stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return results
