"""Hand-worked cases for drafts, new and patched taxonomy entries, and gallery repairs."""

from __future__ import annotations

from facetry.operators import galleries

from . import builders as b


def test_repair_puts_the_thumbnail_first_and_leaves_regular_galleries(spark):
    images = b.images(spark, [
        {"id": i, "product_id": product, "image_path": f"{i}.webp", "display_order": slot, "is_thumbnail": thumbnail}
        for i, product, slot, thumbnail in [
            (1, "p", 0, False), (2, "p", 3, True), (3, "p", 1, True), (4, "q", 0, True), (5, "q", 1, False)]])
    table, changed = galleries.repair_galleries(images)
    repaired = {(3, 0, True), (2, 1, False), (1, 2, False)}
    assert {(r.id, r.display_order, r.is_thumbnail) for r in changed.collect()} == repaired
    assert {(r.id, r.display_order, r.is_thumbnail) for r in table.collect()} == repaired | {(4, 0, True), (5, 1, False)}
