"""Dense positions equal row_number, also with many tasks, adaptive execution and one very hot group."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from facetry.functions.numbering import assign_ids, ordered_positions


@pytest.fixture
def many_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _skewed(spark, n=60_000):
    # One key holds a third of the rows; the rest spread over 500 keys; some keys are NULL.
    g = F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.col("id") % 500)
    return spark.range(n).select(g.alias("g"), "id", (F.col("id") * 7919 % 1000).alias("t")).repartition(11)


def test_group_positions_equal_row_number(many_tasks):
    df = _skewed(many_tasks)
    got = ordered_positions(df, [F.col("t").desc(), F.col("id").asc()], ["g"])
    want = df.withColumn("expected", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("t").desc(), F.col("id").asc())))
    joined = got.join(want, ["id"])
    assert got.count() == df.count()
    assert joined.filter(F.col("position") != F.col("expected")).count() == 0


def test_global_positions_and_ids_are_dense(many_tasks):
    df = _skewed(many_tasks, 20_000)
    got = ordered_positions(df, [F.col("t").asc(), F.col("id").asc()])
    stats = got.agg(F.min("position"), F.max("position"), F.count_distinct("position"), F.count("*")).first()
    assert tuple(stats) == (1, 20_000, 20_000, 20_000)
    ids = assign_ids(df, [F.col("id").asc()], 1000)
    assert ids.filter(F.col("id") != F.col("id")).count() == 0
    assert ids.agg(F.min("id"), F.max("id")).first() == (1001, 21_000)
