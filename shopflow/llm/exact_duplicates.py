"""Exact deduplication of documents by a streaming job whose keyed state never expires.

Documents pass as a stream of fingerprints.  For each digest the state holds how many documents had it, the one to keep
(the largest id, which is stable however the stream is cut) and the file that holds its text.  State lives on disk in
the RocksDB store and is checkpointed to shared storage.  The texts of documents that share
a digest are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.case import lower_ascii
from shopflow.session import materialize, release, scratch_folder

_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # else every partition of the state takes megabytes of disk before it holds a row
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _keyed_state(fingerprints: DataFrame, files_per_batch: int) -> DataFrame:
    """For each digest: ``keep_id``, the ``file`` of that document and ``group_size``, kept by a stateful stream."""
    spark = fingerprints.sparkSession
    source, updates, progress = (scratch_folder(spark, f"exact-{x}") for x in ("source", "updates", "progress"))
    fingerprints.write.parquet(source)
    groups = (
        spark.readStream.schema(fingerprints.schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "file")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
    )

    def store(batch: DataFrame, number: int) -> None:
        # one folder for each batch, replaced if the batch is repeated after a failure
        batch.write.mode("overwrite").parquet(f"{updates}/batch={number}")

    before = {key: spark.conf.get(key, None) for key in _STORE}
    for key, value in _STORE.items():
        spark.conf.set(key, value)
    try:
        writer = groups.writeStream.outputMode("update").option("checkpointLocation", progress).foreachBatch(store)
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    release(source, progress)
    schema = groups.schema.add("batch", "long")
    # both the id to keep and the count only grow, so the largest of all updates is the latest
    return (
        spark.read.schema(schema).parquet(updates)
        .groupBy("digest").agg(F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size"))
        .select("digest", F.col("keeper.doc_id").alias("keep_id"), F.col("keeper.file").alias("file"), "group_size")
    )


def exact_duplicates(documents: DataFrame, files_per_batch: int = 1000) -> DataFrame:
    """Each document with the equal document that stays: the one with the largest ``doc_id``.

    Texts are equal when they are identical after lower-casing A-Z; a null text equals an empty one.  Returns
    ``doc_id``, ``keep_id``, ``group_size`` (documents with that text), ``kept`` and ``text_sha256``, the digest of the
    lower-cased text.  A repeated ``doc_id`` counts each time; its rows with equal texts stay or go together.  A null ``doc_id`` is
    smaller than all others, so such a row stays only if all its equals lack an id too.  Other columns are ignored.
    Raises ValueError if two different texts share a digest.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    fingerprints = materialize(
        texts.select("doc_id", F.sha2(lower_ascii(F.col("text")), 256).alias("digest"), F.input_file_name().alias("file")),
        "fingerprints",
    )
    groups = materialize(_keyed_state(fingerprints, files_per_batch), "text-groups")

    # a digest alone could be that of a third of all rows, so texts are dealt by their id too
    members = fingerprints.join(groups.filter("group_size > 1"), "digest").select("doc_id", "digest").distinct()
    # the texts of a group are all equal if its smallest equals its largest
    compared = (
        texts.select("doc_id", lower_ascii(F.col("text")).alias("text")).withColumn("digest", F.sha2("text", 256))
        .join(members, ["doc_id", "digest"]).groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    )
    if collisions := compared.filter("low <> high").select("digest").take(1):
        raise ValueError(f"different texts share the digest {collisions[0][0]}")
    return fingerprints.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
