"""Upload screening: a folder of uploaded image files checked against the manifest that describes them.

File sizes come from ``binaryFile`` listings; the bytes themselves are never read (only ``path`` and
``length`` are selected, and the reader skips the content column when it is not used).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared types accepted for upload.
ALLOWED_TYPES = ("image/jpeg", "image/png", "image/webp")
MAX_FILE_BYTES = 10 * 1024 * 1024
MAX_PRODUCT_FILES = 20
# Upload targets other than product galleries, with the file-name prefix each uses.
TARGET_PREFIXES = {"categories": "category", "collections": "collection", "occasions": "occasion",
                   "banners": "banner"}
PRODUCT_PREFIX = "product"


def list_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length) of every file under ``folder``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "length"))


def _safe_segment(c, fallback: str):
    cleaned = F.regexp_replace(c, "(?i)[^a-z0-9-]", "")
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(fallback)).otherwise(cleaned)


def media_intake(files: DataFrame, manifest: DataFrame):
    """Screen uploads. ``manifest``: (request_id, path, mime_type, entity_type, product_id, folder, event_ts).
    ``files`` has (path, length), and request_id where a path may be uploaded by several requests. If both have ``seq``, it
    names the upload, so that files sent under one path stay apart.

    A file fails on an undeclared or unsupported type ('unsupported_type'), on a size over 10 MiB
    ('too_large') or when it is missing from the folder ('missing_file'). A product request takes at most 20
    files and needs a product id; any other request must target categories, collections, occasions or banners
    with exactly one file. One bad file rejects its whole request. Accepted files get a storage path
    ``<type>[/<folder>]/<prefix>_<millis>_<6 chars>.<ext>`` derived from the row, so reruns agree.
    Returns (accepted (request_id, path, entity_type, product_id, storage_path, event_ts), rejects
    (request_id, path, reason)), both with ``seq`` if the uploads have it.
    """
    keys = [c for c in ("seq", "request_id", "path") if c in files.columns]
    names = list(dict.fromkeys([*keys, "request_id", "path"]))
    rows = manifest.join(files.select(*keys, "length"), keys, "left")
    file_problem = (
        F.when(F.col("length").isNull(), F.lit("missing_file"))
        .when(~F.coalesce(F.col("mime_type").isin(*ALLOWED_TYPES), F.lit(False)), F.lit("unsupported_type"))
        .when(F.col("length") > MAX_FILE_BYTES, F.lit("too_large"))
    )
    rows = rows.withColumn("_file_problem", file_problem)
    per_request = rows.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_files"), F.count("_file_problem").alias("_bad_files"),
        F.first("entity_type", ignorenulls=True).alias("_type"),
        F.max(F.col("product_id").isNull().cast("int")).alias("_no_product"),
    )
    is_product = F.col("_type") == "products"
    request_problem = (
        F.when(is_product & (F.col("_files") > MAX_PRODUCT_FILES), F.lit("too_many_files"))
        .when(is_product & (F.col("_no_product") == 1), F.lit("missing_product"))
        .when(~is_product & ~F.coalesce(F.col("_type").isin(*TARGET_PREFIXES), F.lit(False)), F.lit("invalid_target"))
        .when(~is_product & (F.col("_files") != 1), F.lit("one_file_only"))
        .when(F.col("_bad_files") > 0, F.lit("bad_file"))
    )
    rows = rows.join(per_request.withColumn("_request_problem", request_problem), "request_id")
    reason = F.coalesce("_file_problem", "_request_problem")
    rejects = rows.filter(reason.isNotNull()).select(*names, reason.alias("reason"))
    ok = rows.filter(reason.isNull())
    prefix = F.when(F.col("entity_type") == "products", F.lit(PRODUCT_PREFIX))
    for target, p in TARGET_PREFIXES.items():
        prefix = prefix.when(F.col("entity_type") == target, F.lit(p))
    ext = F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1))
    name = F.concat_ws("", prefix, F.lit("_"), F.unix_millis("event_ts").cast("string"), F.lit("_"),
                       F.substring(F.sha2(F.concat_ws("\u0001", *names), 256), 1, 6),
                       F.when(ext != "", F.concat(F.lit("."), ext)).otherwise(F.lit("")))
    segments = F.when(F.col("entity_type") == "products",
                      F.concat_ws("/", F.lit("products"), _safe_segment(F.col("folder"), "uncategorized")))
    segments = segments.otherwise(_safe_segment(F.col("entity_type"), "products"))
    accepted = ok.select(*names, "entity_type", "product_id",
                         F.concat(F.lit("/uploads/"), segments, F.lit("/"), name).alias("storage_path"), "event_ts")
    return accepted, rejects
