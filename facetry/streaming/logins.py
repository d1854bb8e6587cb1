"""Per-email login state kept by a Structured Streaming aggregation.

Only logins with an email count, each seq once (the stream's de-duplication state keeps every seq seen,
without a watermark, since accounts never expire). State per email: first and latest login by seq, the
latest provider id, name and picture, and the number of distinct logins. A late event (older time, larger
seq) still counts as later; a smaller seq arriving late never replaces a larger one.

The query runs in update mode; each micro-batch writes the emails it changed to a folder keyed by batch id. At the
end of a run the new updates are merged into a table with one row per email, so the next run reads that table and
newer updates, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.sources.schemas import ACCOUNT_EVENTS
from facetry.streaming.folders import written

UPDATES = "updates"
CURRENT = "current"
MERGED = "merged"  # one row per finished merge, so a table left half written is never read


def login_state(events: DataFrame) -> DataFrame:
    """The aggregation itself; works on a stream or a table of account events."""
    logins = events.filter((F.col("kind") == "login") & F.col("email").isNotNull()).dropDuplicates(["seq"])
    return logins.groupBy("email").agg(
        F.min("seq").alias("first_seq"), F.min_by("event_ts", "seq").alias("first_login"),
        F.max("seq").alias("last_seq"), F.max_by("event_ts", "seq").alias("last_login"),
        F.max_by("google_id", "seq").alias("google_id"), F.max_by("full_name", "seq").alias("full_name"),
        F.max_by("profile_image", "seq").alias("profile_image"), F.count(F.lit(1)).alias("login_count"),
    )


def _write_updates(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{out_dir}/{UPDATES}/batch_id={batch_id}")


def stream_logins(spark: SparkSession, events_path: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the login stream over everything available now and return the current state per email."""
    reader = spark.readStream.schema(ACCOUNT_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = login_state(reader.parquet(events_path))
    query = (
        state.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _write_updates(df, bid, out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_state(spark, out_dir)


def current_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per email as of the latest batch. Updates since the last merge are merged into a new table first."""
    merges = written(spark, f"{out_dir}/{MERGED}")
    last = -1 if merges is None else merges.agg(F.max("last_batch")).first()[0]
    if last < 0:
        current = login_state(spark.createDataFrame([], ACCOUNT_EVENTS))
    else:
        current = spark.read.parquet(f"{out_dir}/{CURRENT}/last_batch={last}")
    updates = written(spark, f"{out_dir}/{UPDATES}")
    newer = None if updates is None else updates.where(F.col("batch_id") > last)
    newest = None if newer is None else newer.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return current
    state = [c for c in current.columns if c != "email"]
    rows = current.withColumn("batch_id", F.lit(last)).unionByName(newer)
    merged = rows.groupBy("email").agg(F.max_by(F.struct(*state), "batch_id").alias("s")).select("email", *[f"s.{c}" for c in state])
    path = f"{out_dir}/{CURRENT}/last_batch={newest}"
    merged.write.mode("overwrite").parquet(path)
    spark.range(1).select(F.lit(newest).cast("bigint").alias("last_batch")).write.mode("append").parquet(f"{out_dir}/{MERGED}")
    return spark.read.parquet(path)
