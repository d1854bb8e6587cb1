"""Dense positions in a total order, globally or per group, without sending a group to one task.

A window ``row_number`` over ``partitionBy(group)`` puts each group in one task, and a global one puts the
whole table in one task. Here the rows are range-partitioned on (group, order) into a fixed number of tasks
(the session's shuffle partition count), so a hot group is split across many tasks. Each row's index inside its task, plus the number of rows in earlier tasks (a table
with one row per task), is its global index; a group's first global index, a partial aggregate, turns that into
a position within the group. The order must be total (end it with a unique key) so reruns agree.

The numbered rows are written once to the session's shared folder, so a lost
executor cannot make two branches of the plan see different task boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetry.functions.storage import materialise

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_fx_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_fx_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner").drop(*[f"_fx_r_{k}" for k in keys])


def ordered_positions(df: DataFrame, order_by: list[Column], group_by: list[str] | tuple = (),
                      name: str = "position", kind: str = "int") -> DataFrame:
    """Add ``name`` (of type ``kind``, from 1): the row's position in ``order_by`` within its ``group_by`` group."""
    group_by = list(group_by)
    sort_keys = [F.col(g).asc_nulls_first() for g in group_by] + list(order_by)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(tasks, *sort_keys).sortWithinPartitions(*sort_keys)
    # The task index of a row is only meaningful for one evaluation of the range shuffle (its bounds come from
    # a sample of the input), so the indexed rows are materialised once in the shared folder and every
    # branch below reads that copy. Callers number narrow projections and join wide columns back afterwards.
    indexed = materialise(ranged.withColumn("_fx_mid", F.monotonically_increasing_id()), "numbered")
    indexed = indexed.withColumn("_fx_task", F.shiftrightunsigned("_fx_mid", _LOCAL_BITS)).withColumn(
        "_fx_local", F.col("_fx_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    # One row per task: bounded by the partition count, so broadcasting it is safe.
    task_sizes = indexed.groupBy("_fx_task").agg(F.count(F.lit(1)).alias("_fx_n"))
    task_starts = task_sizes.select(
        "_fx_task",
        (F.sum("_fx_n").over(Window.orderBy("_fx_task")) - F.col("_fx_n")).alias("_fx_start"),
    )
    globally = indexed.join(F.broadcast(task_starts), "_fx_task").withColumn(
        "_fx_gidx", F.col("_fx_start") + F.col("_fx_local")
    )
    if group_by:
        firsts = globally.groupBy(*group_by).agg(F.min("_fx_gidx").alias("_fx_first"))
        globally = _null_safe_join(globally, firsts, group_by)
        position = F.col("_fx_gidx") - F.col("_fx_first") + 1
    else:
        position = F.col("_fx_gidx") + 1
    return globally.withColumn(name, position.cast(kind)).drop(
        "_fx_mid", "_fx_task", "_fx_local", "_fx_start", "_fx_gidx", "_fx_first"
    )


def assign_ids(df: DataFrame, order_by: list[Column], start, name: str = "id") -> DataFrame:
    """Number rows ``start + 1``, ``start + 2``, ... in a total order. ``start`` is a Column or a number.

    Pass the table's current high-water mark as ``start`` so new ids never reuse old ones.
    """
    numbered = ordered_positions(df, order_by, (), "_fx_pos", "bigint")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(name, (start_col + F.col("_fx_pos")).cast("bigint")).drop("_fx_pos")

