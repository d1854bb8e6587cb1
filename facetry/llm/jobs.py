"""Named jobs over a folder of tables: each reads whole tables and reports one row per document or piece.

The operators return texts, spans and token ids; these jobs turn them into compact reports with digests, which are
easy to store and to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.llm.byte_pairs import decode_documents, encode_documents
from facetry.llm.credentials import KINDS, find_credentials
from facetry.llm.decontamination import find_contamination
from facetry.llm.exact_copies import exact_copies
from facetry.llm.language_model import score_documents
from facetry.llm.line_spread import drop_widespread_lines
from facetry.llm.near_duplicates import near_duplicate_groups
from facetry.llm.packing import pack_documents
from facetry.llm.quality import score_quality
from facetry.llm.repetitions import collapse_repetitions
from facetry.llm.token_files import read_token_files, write_token_files
from facetry.llm.toxicity import score_toxicity
from facetry.session import new_output_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document is under a language model of the whole corpus."""
    return score_documents(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the labels is held out to measure the result."""
    held_out = _remainder(3) == 1
    labels = _table(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(_table(spark, data_dir, "documents"), labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a fifth of the labels is held out to measure the result."""
    held_out = _remainder(5) == 0
    labels = _table(spark, data_dir, "labels").where(~held_out)
    return score_quality(_table(spark, data_dir, "documents"), labels).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that five or more sites share, and how many lines each lost."""
    return drop_widespread_lines(_table(spark, data_dir, "documents"))


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text."""
    return exact_copies(_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha256")).alias("text_sha256"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages shared with benchmark items, and with how many items."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates that it belongs to."""
    return near_duplicate_groups(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials: counts by known pattern, and all spans."""
    def joined(spans: Column) -> Column:
        places = {kind: k for k, kind in enumerate((*KINDS, *(f"like_{kind}" for kind in KINDS)))}
        rank = F.create_map(*[F.lit(x) for pair in places.items() for x in pair])
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank[s["kind"]], s["end"], s["kind"])))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_credentials(_table(spark, data_dir, "documents"))
    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in KINDS], F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
                        joined(F.concat("known", "learnt")).alias("spans"))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in document order, and report what reading them back gives."""
    path = new_output_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repetition_report(documents: DataFrame) -> DataFrame:
    """How each document repeats itself: its runs, the one with most periods, and digests of runs and collapsed text."""
    # Runs come by start and period, so that the first of equals stays.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_repetitions(documents).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def byte_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as byte-level token ids, decode them, and report digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return decode_documents(encode_documents(_table(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
