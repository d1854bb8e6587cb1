"""Exact copies by an extendible-hash index on shared files.

Texts are hashed to 64 bits, and the leading bits name a bucket. The directory starts with as many bits as an even
spread needs and doubles for the buckets that hold more distinct hashes than fit: each is split by its next bit until
all fit. The index is written to shared files in bucket order, so that every task owns a range of keys. Texts under the
same hash form a chain, told apart by their bytes.

Copies are merged before anything is shuffled, so a text that makes up a third of all rows costs one row per task.
Everything is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetry.functions.storage import materialise

#: Distinct hashes per bucket.
CAPACITY = 4096


def _prefix(depth: int | Column) -> Column:
    """The leading ``depth`` bits of the hash, marked by a leading one so that prefixes of all depths differ."""
    bits = F.lit(depth) if isinstance(depth, int) else depth
    return F.call_function("shiftleft", F.lit(1).cast("long"), bits) + F.when(bits == 0, 0).otherwise(
        F.call_function("shiftrightunsigned", F.col("hash"), (64 - bits).cast("int")))


def bucket_directory(hashes: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, int, int]:
    """The directory for the distinct values of ``hash``: ``bucket, depth``, and the least and greatest depth.

    Hashes of equal value can't be split and count once. Each round looks only at the buckets that are still overfull;
    with an even hash there are few rounds.
    """
    size = hashes.count()
    depth = least = max(0, (size // capacity).bit_length())
    left, levels = hashes, []
    while True:
        counts = materialise(left.groupBy(_prefix(depth).alias("bucket")).agg(F.count(F.lit(1)).alias("n")), "directory")
        levels.append(counts.where(F.col("n") <= capacity).select("bucket", F.lit(depth).alias("depth")))
        overfull = counts.where(F.col("n") > capacity).select("bucket")
        if overfull.isEmpty():
            return reduce(DataFrame.union, levels), least, depth
        left = left.withColumn("bucket", _prefix(depth)).join(overfull, "bucket", "left_semi").select("hash")
        depth += 1


def _with_bucket(entries: DataFrame, directory: DataFrame, least: int, greatest: int) -> DataFrame:
    """Look each hash up in the directory, one depth at a time."""
    out = entries.withColumn("bucket", F.lit(None).cast("long"))
    for depth in range(least, greatest + 1):
        level = directory.where(F.col("depth") == depth).select(F.col("bucket").alias("at"))
        out = out.join(level, _prefix(depth) == F.col("at"), "left").withColumn(
            "bucket", F.coalesce("bucket", "at")).drop("at")
    return out


def build_index(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The index on shared files: ``bucket, hash, link, sha256, keep_id, group_size``, a row for each distinct text.

    ``link`` is the place in the chain of texts with one hash; ``keep_id`` is the largest ``doc_id`` with the text.
    """
    text = F.coalesce("text", F.lit(""))
    # Grouping by the text itself compares bytes; the digest then stands for it in the index.
    entries = materialise(
        documents.select("doc_id", text.alias("text")).groupBy(F.xxhash64("text").alias("hash"), "text").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select(
            "hash", F.unhex(F.sha2("text", 256)).alias("sha256"), "keep_id", "group_size"), "copies")
    directory, least, greatest = bucket_directory(entries.select("hash").distinct(), capacity)
    chained = entries.withColumn("link", F.row_number().over(Window.partitionBy("hash").orderBy("sha256")))
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialise(_with_bucket(chained, directory, least, greatest).repartitionByRange(tasks, "hash").select(
        "bucket", "hash", "link", "sha256", "keep_id", "group_size"), "copy-index")


def exact_copies(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, sha256`` for every row of ``documents``.

    Texts are equal if their bytes are; a null text is an empty one. Of equal texts the row with the largest ``doc_id``
    is kept; rows that repeat that ``doc_id`` are all marked so. ``sha256`` is the digest of the text. If no copy of a
    text has a ``doc_id``, ``keep_id`` is null and its rows are kept. Other columns are ignored.
    """
    index = build_index(documents, capacity)
    text = F.coalesce("text", F.lit(""))
    keys = documents.select("doc_id", F.xxhash64(text).alias("hash"), F.unhex(F.sha2(text, 256)).alias("sha256"))
    return keys.join(index.select("hash", "sha256", "keep_id", "group_size"), ["hash", "sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "sha256")
