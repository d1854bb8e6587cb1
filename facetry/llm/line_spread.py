"""Removal of boilerplate lines: lines that many different sites share are kept once and dropped elsewhere.

For each distinct line a HyperLogLog sketch of its sites is built, merged as the rows are aggregated. A sketch is a
good estimate of a few per cent, so lines near the threshold get an exact count. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.functions.storage import materialise

#: Sketches have 2^10 registers: an error of about 3.3 per cent.
LOG_REGISTERS = 10
#: Estimates within this share of the threshold (over six standard errors) are counted exactly.
NEAR = 0.2


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_table(documents: DataFrame, site: str) -> DataFrame:
    """``doc_id, at, line, site`` for every line that isn't blank; ``line`` is a hash of the trimmed line."""
    return documents.select("doc_id", F.col(site).alias("site"), F.posexplode(_lines(F.col("text"))).alias("at", "text")).select(
        "doc_id", "at", "site", F.trim("text").alias("text")).where("text <> ''").select(
        "doc_id", "at", F.xxhash64("text", F.length("text")).alias("line"), "site")


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line, sites`` for the lines that at least ``min_sites`` different sites have."""
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", LOG_REGISTERS).alias("sketch"), F.count(F.lit(1)).alias("n"))
    # A line with fewer rows than sites asked for can't be widespread, whatever its sketch says.
    spread = materialise(sketches.where(F.col("n") >= min_sites).select(
        "line", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line").select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    return spread.where(F.col("sites") > min_sites * (1 + NEAR)).union(exact).where(F.col("sites") >= min_sites)


def drop_widespread_lines(documents: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """``documents`` with the columns they have and ``lines_dropped``; widespread lines go from all but one document.

    A line is widespread if at least ``min_sites`` different values of the column ``site`` have it, white space at its
    ends aside. It stays in the document of the smallest ``doc_id`` that has it, at its first place there, so no text
    is lost to the corpus. The default is well below the spread of real boilerplate, as a few sites may hold most of the
    documents, and above that of most near copies. A column ``lines_dropped`` that is there already is replaced. Blank lines stay. Every row stays, even if all its lines go; a null text stays null. A null
    site is no site. Rows that share a ``doc_id`` lose the lines at the same places, so ids should be unique; rows
    without one are left as they are.
    """
    lines = materialise(line_table(documents, site), "lines")
    wide = materialise(widespread_lines(lines, min_sites).select("line"), "wide-lines")
    hits = materialise(lines.join(wide, "line").where("doc_id is not null").select("line", "doc_id", "at"), "wide-hits")
    first = hits.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    drops = hits.join(first, "line").where(F.struct("doc_id", "at") != F.col("first")).groupBy(
        F.col("doc_id").alias("drop_id")).agg(F.collect_set("at").alias("places"))
    # Merged at every size, so that the documents are moved alike for few drops and for many.
    drops = drops.hint("merge")
    places = drops["places"]  # taken from its table, as the documents may have a column of that name
    kept = F.array_join(F.filter(_lines(F.col("text")), lambda line, at: ~F.array_contains(places, at)), "\n")
    joined = documents.join(drops, documents["doc_id"] == drops["drop_id"], "left")
    changed = places.isNotNull()
    return joined.select(
        *[F.when(changed, kept).otherwise(F.col(c)).alias(c) if c == "text" else documents[c] for c in documents.columns if c != "lines_dropped"],
        F.coalesce(F.when(changed, F.size(places)), F.lit(0)).alias("lines_dropped"))
