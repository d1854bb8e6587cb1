"""Product galleries: ordered image rows, media search, slot counts and gallery edits applied in bulk.

Image rows are (id, product_id, image_path, is_thumbnail, display_order, created_at). Several rows may share a
path; rows whose product no longer exists (orphans) are kept until a job removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.config import UPLOAD_BASE_URL
from facetry.functions.expressions import contains_term, image_url
from facetry.functions.numbering import assign_ids, ordered_positions

def gallery_order():
    """Gallery display order: slot, then upload time, then id."""
    return [F.col("display_order").asc(), F.col("created_at").asc(), F.col("id").asc()]


def gallery_rows(images: DataFrame, base_url: str = UPLOAD_BASE_URL) -> DataFrame:
    """Every image row with its ``position`` in its gallery and its URL, orphans included."""
    ranked = ordered_positions(images, gallery_order(), ["product_id"])
    return ranked.select("id", "product_id", "position", "image_path", image_url("image_path", base_url)
                         .alias("url"), "is_thumbnail", "display_order")


def search_media(images: DataFrame, term: str | None = None, product_id: str | None = None) -> DataFrame:
    """Image rows whose path contains the term (case-insensitive, LIKE wildcards), newest first, with
    ``position``. Rows sharing a path each appear."""
    rows = images
    if term:
        rows = rows.filter(contains_term("image_path", term))
    if product_id is not None:
        rows = rows.filter(F.col("product_id") == product_id)
    return ordered_positions(rows, [F.col("created_at").desc(), F.col("id").asc()])


def image_counts(images: DataFrame) -> DataFrame:
    """(product_id, image_count) over all image rows."""
    return images.groupBy("product_id").agg(F.count(F.lit(1)).alias("image_count"))


def next_gallery_slots(products: DataFrame, images: DataFrame) -> DataFrame:
    """Per product: image row count, which is the next slot (the count, not the highest slot plus one),
    and whether the gallery is empty."""
    counts = image_counts(images).withColumnRenamed("product_id", "_pid")
    joined = products.select(F.col("id").alias("product_id")).join(
        counts, F.col("product_id") == F.col("_pid"), "left"
    )
    n = F.coalesce(F.col("image_count"), F.lit(0)).cast("bigint")
    return joined.select("product_id", n.alias("image_count"), n.cast("int").alias("next_slot"),
                         (n == 0).alias("is_empty"))


def orphan_images(images: DataFrame, products: DataFrame) -> DataFrame:
    """Image rows whose product does not exist."""
    return images.join(products.select(F.col("id").alias("product_id")), "product_id", "left_anti")


def orphan_image_report(images: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan rows with how many other rows share their path and how many orphans their product id has."""
    orphans = orphan_images(images, products)
    path_refs = images.groupBy("image_path").agg((F.count(F.lit(1)) - 1).alias("shared_by"))
    per_product = orphans.groupBy("product_id").agg(F.count(F.lit(1)).alias("orphan_count"))
    return orphans.join(path_refs, "image_path").join(per_product, "product_id").select(
        "id", "product_id", "image_path", F.col("shared_by").cast("bigint"), F.col("orphan_count").cast("bigint")
    )


def replacement_impact(images: DataFrame, replaced_ids: DataFrame) -> DataFrame:
    """(image_id, image_path, product_id): every gallery each replaced file also appears in.

    Replacing a file changes no row. Galleries are deduplicated per path before the join, so a path shared
    by many rows of one product contributes that product once.
    """
    replaced = images.join(replaced_ids.select(F.col("image_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("image_id"), "image_path"
    )
    holders = images.select("image_path", "product_id").distinct()
    return replaced.join(holders, "image_path").select("image_id", "image_path", "product_id")


def shared_path_rows(images: DataFrame) -> DataFrame:
    """Ids of image rows whose path is shared with at least one other row."""
    shared = images.groupBy("image_path").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return images.join(shared.select("image_path"), "image_path", "left_semi").select(
        F.col("id").alias("image_id")
    )


def append_images(images: DataFrame, additions: DataFrame, id_start=None) -> tuple[DataFrame, DataFrame]:
    """Append (product_id, image_path, seq, event_ts) additions in seq order.

    Each addition takes slot = the product's row count at that moment (snapshot rows plus earlier
    additions) and is the thumbnail only when that count was 0. Returns (new image table, appended rows).
    New ids continue after the table's largest id.
    """
    counts = image_counts(images).withColumnRenamed("product_id", "_pid")
    ranked = ordered_positions(additions, [F.col("seq").asc()], ["product_id"], "_nth")
    slotted = ranked.join(counts, ranked["product_id"] == counts["_pid"], "left").withColumn(
        "_before", F.coalesce(F.col("image_count"), F.lit(0)) + F.col("_nth") - 1
    )
    high = images.agg(F.coalesce(F.max("id"), F.lit(0))).scalar() if id_start is None else F.lit(id_start)
    appended = assign_ids(slotted, [F.col("seq").asc()], high).select(
        "id", "product_id", "image_path", (F.col("_before") == 0).alias("is_thumbnail"),
        F.col("_before").cast("int").alias("display_order"), F.col("event_ts").alias("created_at"), "seq",
    )
    new_images = images.unionByName(appended.drop("seq"))
    return new_images, appended


def attach_images(images: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach existing files to other galleries: requests (seq, image_id, target_product_id, event_ts).

    Each request appends the source row's path to the target by the upload slot rule; duplicates are kept.
    Returns (new image table, appended rows with ``source_image_id``).
    """
    sources = images.select(F.col("id").alias("image_id"), "image_path")
    resolved = requests.join(sources, "image_id").select(
        "seq", "event_ts", F.col("image_id").alias("source_image_id"),
        F.col("target_product_id").alias("product_id"), "image_path",
    )
    new_images, appended = append_images(images, resolved.drop("source_image_id"))
    appended = appended.join(resolved.select("seq", "source_image_id"), "seq")
    return new_images, appended


def reorder_galleries(images: DataFrame, orderings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply orderings (seq, product_id, image_ids array). Each listed id of that product takes its list
    index as slot and index 0 becomes a thumbnail; a foreign id uses up its index and changes nothing.
    Unlisted rows stay. When several orderings list a row, the one with the largest seq wins, and a repeated
    id in one list takes its last index. Returns (new table, changed rows)."""
    listed = orderings.select("seq", "product_id", F.posexplode("image_ids").alias("_idx", "id"))
    latest = listed.groupBy("id", "product_id").agg(
        F.max(F.struct("seq", "_idx")).alias("_last")
    ).select("id", F.col("product_id").alias("_pid"), F.col("_last._idx").cast("int").alias("_slot"))
    joined = images.join(latest, (images["id"] == latest["id"]) & (images["product_id"] == latest["_pid"]),
                         "left").drop(latest["id"])
    hit = F.col("_slot").isNotNull()
    new_images = joined.select(
        "id", "product_id", "image_path",
        F.when(hit, F.col("_slot") == 0).otherwise(F.col("is_thumbnail")).alias("is_thumbnail"),
        F.when(hit, F.col("_slot")).otherwise(F.col("display_order")).alias("display_order"),
        "created_at", hit.alias("_changed"),
    )
    return new_images.drop("_changed"), new_images.filter("_changed").drop("_changed")


def renumber_galleries(images: DataFrame, product_ids: DataFrame, order) -> DataFrame:
    """Renumber the named galleries densely from 0 in ``order``; the first row is the only thumbnail."""
    touched = images.join(product_ids.select("product_id").distinct(), "product_id", "left_semi")
    ranked = ordered_positions(touched, order, ["product_id"], "_pos")
    return ranked.withColumn("display_order", (F.col("_pos") - 1).cast("int")).withColumn(
        "is_thumbnail", F.col("_pos") == 1
    ).drop("_pos").select(*images.columns)


def _replace_rows(images: DataFrame, changed: DataFrame) -> DataFrame:
    kept = images.join(changed.select("id"), "id", "left_anti")
    return kept.unionByName(changed.select(*images.columns))


def set_thumbnails(images: DataFrame, picks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Make each picked image (seq, image_id) its gallery's thumbnail: picked row first, then the others by
    display_order and id; slots become 0, 1, 2, ... When a gallery has several picks, the latest seq wins.
    Returns (new table, rows of the renumbered galleries)."""
    pick_rows = picks.join(images.select(F.col("id").alias("image_id"), "product_id"), "image_id")
    latest = pick_rows.groupBy("product_id").agg(F.max_by("image_id", "seq").alias("_picked"))
    marked = images.join(latest, "product_id", "left")
    order = [(F.col("id") == F.col("_picked")).desc(), F.col("display_order").asc(), F.col("id").asc()]
    touched = marked.filter(F.col("_picked").isNotNull())
    ranked = ordered_positions(touched, order, ["product_id"], "_pos")
    changed = ranked.withColumn("display_order", (F.col("_pos") - 1).cast("int")).withColumn(
        "is_thumbnail", F.col("_pos") == 1
    ).select(*images.columns)
    return _replace_rows(images, changed), changed


def irregular_galleries(images: DataFrame) -> DataFrame:
    """Product ids whose gallery does not have exactly one thumbnail and slots exactly 0..n-1."""
    stats = images.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("is_thumbnail"), 1)).alias("_thumbs"),
        F.min("display_order").alias("_lo"), F.max("display_order").alias("_hi"),
        F.count_distinct("display_order").alias("_distinct"),
    )
    regular = (F.col("_thumbs") == 1) & (F.col("_lo") == 0) & (F.col("_hi") == F.col("_n") - 1) & (
        F.col("_distinct") == F.col("_n")
    )
    return stats.filter(~regular).select("product_id")


def repair_galleries(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Renumber irregular galleries by thumbnail first, then slot, time and id: dense slots from 0 and one
    thumbnail. Returns (new table, rows of the repaired galleries)."""
    order = [F.col("is_thumbnail").desc(), F.col("display_order").asc(), F.col("created_at").asc(),
             F.col("id").asc()]
    changed = renumber_galleries(images, irregular_galleries(images), order)
    return _replace_rows(images, changed), changed


def delete_images(images: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove image rows (``id``) without renumbering or choosing a new thumbnail.

    Returns (new table, released paths): one row per distinct removed path with how many removed rows had
    it and how many rows still reference it. Files are not deleted; a path with no remaining references is
    free to remove.
    """
    removed = images.join(ids.select("id"), "id", "left_semi")
    remaining = images.join(ids.select("id"), "id", "left_anti")
    removed_counts = removed.groupBy("image_path").agg(F.count(F.lit(1)).alias("removed_rows"))
    remaining_counts = remaining.groupBy("image_path").agg(F.count(F.lit(1)).alias("remaining_references"))
    released = removed_counts.join(remaining_counts, "image_path", "left").select(
        "image_path", F.col("removed_rows").cast("bigint"),
        F.coalesce("remaining_references", F.lit(0)).cast("bigint").alias("remaining_references"),
    )
    return remaining, released
