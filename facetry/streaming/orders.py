"""Continuous checkout processing with Structured Streaming.

Each micro-batch is validated and numbered like the batch job, continuing from the numbers and ids of the
batches before it, and written as nested orders to its own folder keyed by batch id. A replayed batch
therefore overwrites its own output and gets the same numbers; the checkpoint lets a stopped stream resume
without renumbering. Headers and lines are derived from the nested output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.config import ORDER_PREFIX
from facetry.operators import checkout
from facetry.sources.schemas import CHECKOUTS
from facetry.streaming.folders import written

BATCHES = "batches"
MARKS = "marks"


def starting_marks(tables: dict, prefix: str = ORDER_PREFIX) -> tuple[int, int, int]:
    """(highest order number, highest order id, highest line id) of the snapshot, computed once per stream
    start with one aggregate each (three numbers reach the driver)."""
    orders, lines = tables["shop_orders"], tables["order_lines"]
    number = orders.select(checkout.order_number_high_water(orders, prefix).alias("n")).limit(1).first()
    n = number["n"] if number else 0
    o = orders.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    line = lines.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return int(n or 0), int(o), int(line)


def _previous_marks(spark: SparkSession, out_dir: str, batch_id: int):
    """Highest number and ids written by earlier batches: one small row per batch."""
    marks = written(spark, f"{out_dir}/{MARKS}")
    if marks is None:
        return None
    return marks.filter(F.col("batch_id") < batch_id).agg(
        F.max("number").alias("number"), F.max("order_id").alias("order_id"), F.max("line_id").alias("line_id")
    ).first()


def process_checkout_batch(batch: DataFrame, batch_id: int, tables: dict, out_dir: str, start: tuple,
                           prefix: str = ORDER_PREFIX) -> None:
    """Validate, number and write one micro-batch of checkouts (see module docstring).

    ``batch`` holds only seqs the stream has not seen before (its de-duplication state is checkpointed), and
    numbers continue from ``start`` or from the marks of earlier batches, whichever is higher.
    """
    spark = batch.sparkSession
    number_high, order_high, line_high = start
    previous = _previous_marks(spark, out_dir, batch_id)
    if previous is not None:
        number_high = max(number_high, previous["number"] or 0)
        order_high = max(order_high, previous["order_id"] or 0)
        line_high = max(line_high, previous["line_id"] or 0)
    validated = checkout.validate_checkouts(batch, tables["shoppers"])
    accepted = validated.filter(F.col("outcome") == "accepted")
    numbered = checkout.number_checkouts(accepted, F.lit(number_high), F.lit(order_high), prefix).checkpoint()
    headers, new_lines = checkout.split_orders(numbered, F.lit(line_high))
    new_lines = new_lines.checkpoint()
    nested_lines = new_lines.groupBy(F.col("order_id").alias("_oid")).agg(
        F.array_sort(F.collect_list(F.struct(*new_lines.columns))).alias("lines"))
    results = checkout.checkout_results(validated, numbered)
    nested = (
        results.join(numbered.select(F.col("seq").alias("_s"), "order_id", "_number"), F.col("seq") == F.col("_s"), "left")
        .join(headers.select(F.col("id").alias("_hid"), F.struct(*headers.columns).alias("header")),
              F.col("order_id") == F.col("_hid"), "left")
        .join(nested_lines, F.col("order_id") == F.col("_oid"), "left")
        .drop("_s", "_hid", "_oid")
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    )
    nested.write.mode("overwrite").parquet(f"{out_dir}/{BATCHES}/batch_id={batch_id}")
    marks = numbered.agg(F.max("_number").alias("number"), F.max("order_id").alias("order_id")).crossJoin(
        new_lines.agg(F.max("id").alias("line_id")))
    marks.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{out_dir}/{MARKS}/batch_id={batch_id}")


def stream_orders(spark: SparkSession, checkouts_path: str, tables: dict, out_dir: str,
                  max_files_per_trigger: int | None = None, prefix: str = ORDER_PREFIX) -> DataFrame:
    """Run the checkout stream over everything available now, then return the per-seq results.

    ``checkouts_path`` is a Parquet folder or path pattern that receives checkout files. Output and the
    stream's checkpoint live under ``out_dir``; rerunning with the same ``out_dir`` resumes where the stream
    stopped. Repeated deliveries of a seq are dropped by the stream's own de-duplication state, which has no
    watermark because a repeat may arrive at any time.
    """
    reader = spark.readStream.schema(CHECKOUTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(checkouts_path).dropDuplicates(["seq"])
    start = starting_marks(tables, prefix)
    query = (
        source.writeStream.foreachBatch(
            lambda df, bid: process_checkout_batch(df, bid, tables, out_dir, start, prefix))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream_results(spark, out_dir)


def stream_results(spark: SparkSession, out_dir: str) -> DataFrame:
    done = spark.read.parquet(f"{out_dir}/{BATCHES}")
    return done.select(*checkout.RESULT_COLUMNS)


def stream_headers(spark: SparkSession, out_dir: str) -> DataFrame:
    """New shop_orders rows derived from the nested stream output."""
    return spark.read.parquet(f"{out_dir}/{BATCHES}").filter(F.col("header").isNotNull()).select("header.*")


def stream_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """New order_lines rows derived from the nested stream output."""
    done = spark.read.parquet(f"{out_dir}/{BATCHES}").filter(F.col("lines").isNotNull())
    return done.select(F.explode("lines").alias("l")).select("l.*")


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Side output: (seq, reason) of rejected checkouts."""
    done = spark.read.parquet(f"{out_dir}/{BATCHES}")
    return done.filter(F.col("outcome") != "accepted").select("seq", F.col("outcome").alias("reason"))
