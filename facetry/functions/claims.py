"""Who holds a value at a moment: changes of (owner, value) applied in the order of their seq.

Used for unique values that change over a run (slugs, provider ids): a change is refused when another owner
holds the value at that moment. An owner that re-asserts its value stays one holder.

Whether a change is refused depends on the changes before it, in chains that grow with the feed. The feed is therefore cut
into stretches of a bounded number of changes. Each task applies one stretch in order, beginning with what the stretches
before it left. That is known for the first stretch; the others are repeated until nothing changes between them.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetry.functions.storage import materialise

BEFORE_ALL = -(2**62)  # seq given to snapshot assignments
#: Changes that one task applies in order.
STRETCH = 100_000

_COUNT, _START, _CHANGE = range(3)
_COLUMNS = ("step", "seq", "owner", "value", "name", "there", "claims", "n")


def _apply_stretch(rows: pa.Table) -> pa.Table:
    """Apply the changes of one stretch: a row for each refused one (``seq``), and one for each owner's state at the end."""
    holders, owners, refused = defaultdict(int), {}, []
    ordered = rows.sort_by([("step", "ascending"), ("seq", "ascending")])
    for step, seq, owner, value, name, there, claims, n in zip(*(ordered[c].to_pylist() for c in _COLUMNS), strict=True):
        if step == _COUNT:
            holders[value] = n
            continue
        if step == _START:
            owners[owner] = (value, name, there)
            continue
        held, called, exists = owners[owner]
        if there is False:
            holders[held] -= 1
            owners[owner] = (None, None, False)
        elif there or exists:
            wanted = held
            if claims:
                wanted = called if value is None else value
                if wanted is not None and holders[wanted] > (wanted == held):
                    refused.append(seq)
                    continue
                holders[held] -= 1
                holders[wanted] += 1
            owners[owner] = (wanted, called if name is None else name, True)
    none, stretch = [None] * len(refused), rows["stretch"][0].as_py()
    value, name, there = zip(*owners.values(), strict=True)
    columns = {"stretch": [stretch] * (len(refused) + len(owners)), "seq": refused + [None] * len(owners), "owner": none + list(owners),
               "value": none + list(value), "name": none + list(name), "there": none + list(there)}
    return pa.table({c: pa.array(v, rows.schema.field(c).type) for c, v in columns.items()})


def _contested(changes: DataFrame, seeds: DataFrame) -> DataFrame:
    """The changes of owners that may want or hold a value that another owner may want or hold too."""
    known = seeds.join(changes.select("owner").distinct(), "owner", "left_semi").select("owner", F.col("name").alias("value"))
    wanted = changes.select("owner", F.explode(F.array("value", "name")).alias("value")).union(seeds.select("owner", "value")).union(known)
    shared = wanted.groupBy("value").agg(F.min("owner").alias("least"), F.max("owner").alias("top")).where("value is not null and least < top")
    return changes.join(wanted.join(shared, "value", "left_semi").select("owner").distinct(), "owner", "left_semi")


def _in_stretches(changes: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Number the stretches of ``changes`` in a column ``stretch``, and say how many there are."""
    parts = -(-changes.count() // size)
    if parts < 2:
        return changes.withColumn("stretch", F.lit(0)), parts
    ends = changes.agg(F.percentile_approx("seq", [k / parts for k in range(1, parts)], 10_000)).first()[0]
    return changes.withColumn("stretch", F.size(F.filter(F.lit(ends), lambda end: end < F.col("seq")))), parts


def _apply_all(changes: DataFrame, seeds: DataFrame, owners: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Apply every stretch once, beginning with what the stretches before it left when they were ``applied`` last."""
    state = F.struct("value", "name", "there")
    ends = owners.withColumn("end", F.lit(None).cast(owners.schema["seed"].dataType)) if applied is None else owners.join(
        applied.where("seq is null").select("stretch", "owner", state.alias("end")), ["stretch", "owner"], "left")
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.withColumn("start", F.coalesce(F.last("end", ignorenulls=True).over(earlier.partitionBy("owner")), "seed"))
    # How many hold each value when a stretch begins: those at the start, and the moves of the stretches before.
    moves = starts.where("end is not null").select("stretch", F.explode(F.array(
        F.struct("start.value", F.lit(-1).alias("n")), F.struct("end.value", F.lit(1).alias("n")))).alias("m")).select("stretch", "m.value", "m.n")
    asked = changes.select("stretch", F.explode(F.array("value", "name")).alias("value")).union(starts.select("stretch", "start.name"))
    counted = seeds.select(F.lit(-1).alias("stretch"), "value", F.lit(1).alias("n")).union(moves).union(
        asked.withColumn("n", F.lit(0))).where("value is not null").groupBy("value", "stretch").agg(F.sum("n").alias("n"))
    counts = counted.withColumn("n", F.sum("n").over(earlier.partitionBy("value"))).where("stretch >= 0")
    rows = changes.withColumn("step", F.lit(_CHANGE)).unionByName(
        starts.select("stretch", "owner", "start.*", F.lit(_START).alias("step")), allowMissingColumns=True).unionByName(
        counts.withColumn("n", F.coalesce("n", F.lit(0))).withColumn("step", F.lit(_COUNT)), allowMissingColumns=True)
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("stretch", "seq", "owner", "value", "name", "there")}
    return rows.groupBy("stretch").applyInArrow(_apply_stretch, ", ".join(f"{c} {kind}" for c, kind in kinds.items()))


def taken_from_others(changes: DataFrame, seeds: DataFrame, stretch: int | None = None) -> DataFrame:
    """``seq`` of the ``changes`` that are refused because another owner holds their value at that moment.

    ``changes`` (seq, owner, value) may also have ``name``, a value that later changes of the owner take if they bring none,
    ``claims`` (false: the change takes no value) and ``there`` (true: it begins its owner, false: it ends it, which frees the
    value). ``seeds`` are the (owner, value) pairs held at the start. If they have a ``name`` too, only owners with one
    exist at the start, and changes of owners that don't exist take nothing. A task applies ``stretch`` changes at once.
    """
    named, nothing = "name" in seeds.columns, F.lit(None).cast(changes.schema["value"].dataType)
    optional = {"name": nothing, "claims": F.lit(True), "there": F.lit(None).cast("boolean")}
    changes = changes.withColumns({c: default for c, default in optional.items() if c not in changes.columns})
    seeds = (seeds if named else seeds.withColumn("name", nothing)).where("owner is not null").groupBy("owner").agg(
        F.max("value").alias("value"), F.max("name").alias("name"))
    changes, stretches = _in_stretches(materialise(_contested(changes, seeds), "claims"), stretch or STRETCH)
    unknown = F.struct(nothing.alias("value"), nothing.alias("name"), F.lit(not named).alias("there"))
    owners = changes.select("stretch", "owner").distinct().join(seeds.select(
        "owner", F.struct("value", "name", (F.col("name").isNotNull() | F.lit(not named)).alias("there")).alias("seed")), "owner", "left").withColumn(
        "seed", F.coalesce("seed", unknown))
    applied, before = None, None
    for _ in range(max(stretches, 1)):
        applied = materialise(_apply_all(changes, seeds, owners, applied), "applied")
        if stretches > 1:
            state = applied.agg(F.count("seq"), F.expr("bit_xor(xxhash64(*))")).first()
            if state == before:
                break
            before = state
    return applied.where("seq is not null").select("seq")


def refuse_taken(tested: DataFrame, seeds: DataFrame) -> DataFrame:
    """``seq`` of tested (seq, owner, value) changes refused because another owner holds the value at that moment.

    ``seeds`` are the (owner, value) pairs held at the start. An accepted change moves its owner to the new value,
    which frees the old one for later changes.
    """
    return taken_from_others(materialise(tested.select("seq", "owner", "value"), "tested"), seeds.select("owner", "value"))
