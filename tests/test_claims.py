"""Who may take a value that another owner wants too."""

from __future__ import annotations

from random import Random

import pytest

from facetry.functions import claims
from facetry.functions.claims import refuse_taken, taken_from_others
from facetry.functions.storage import materialise


def _one_by_one(changes, seeds):
    held, refused = dict(seeds), set()
    for seq, owner, value in sorted(changes):
        if value is not None and any(v == value for o, v in held.items() if o != owner):
            refused.add(seq)
        else:
            held[owner] = value
    return refused


def test_many_owners_want_few_values(spark):
    changes = [(i, f"o{i * 7 % 17}", None if i % 23 == 0 else f"v{i * i % 29}") for i in range(1, 40)]
    seeds = [(f"o{i}", f"v{i}") for i in range(0, 60, 5)]
    tested = spark.createDataFrame(changes, "seq bigint, owner string, value string")
    held = spark.createDataFrame(seeds, "owner string, value string")
    got = {r.seq for r in refuse_taken(tested, held).collect()}
    assert got == _one_by_one(changes, seeds)


def test_claims_of_a_value_are_not_compared_with_each_other(spark):
    tested = spark.range(1, 200).selectExpr("id AS seq", "concat('o', id) AS owner", "'same' AS value")
    held = spark.createDataFrame([("o1", "own")], "owner string, value string")
    taken = taken_from_others(tested, held, None)
    plan = taken._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" not in plan
    assert taken.count() == 198


def test_written_tables_between_passes_keep_size_estimates_small(spark):
    rows = spark.range(50).selectExpr("id AS seq", "concat('o', id % 9) AS owner", "concat('v', id % 4) AS value")
    refused = refuse_taken(rows, spark.createDataFrame([("o1", "v1")], "owner string, value string"))
    assert refused._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40


def _feed_one_by_one(changes, seeds):
    held = {owner: value for owner, value, _ in seeds}
    called = {owner: name for owner, _, name in seeds}
    refused = set()
    for seq, owner, value, name, claims, there in changes:
        if there is False:
            held.pop(owner, None)
            called.pop(owner, None)
        elif there or owner in called:
            wanted = called.get(owner) if value is None else value
            if claims and any(v == wanted for o, v in held.items() if o != owner):
                refused.add(seq)
                continue
            if claims:
                held[owner] = wanted
            called[owner] = name or called.get(owner)
    return refused


def test_long_chains_of_claims_settle_in_few_passes(spark, monkeypatch):
    # Every owner wants the value that the next one has just left, so each change depends on the one before it.
    written = []
    monkeypatch.setattr(claims, "materialise", lambda df, name: written.append(name) or materialise(df, name))
    held = spark.range(61).selectExpr("concat('o', id) AS owner", "concat('v', id) AS value")
    tested = spark.range(1, 61).selectExpr("id AS seq", "concat('o', id) AS owner", "concat('v', id - 1) AS value")
    moved = tested.union(spark.createDataFrame([(0, "o0", "free")], tested.schema))
    assert refuse_taken(moved, held).count() == 0
    assert {r.seq for r in refuse_taken(tested, held).collect()} == set(range(1, 61))
    assert len(written) < 10


@pytest.mark.parametrize("stretch", [40, 1000])
def test_changes_in_stretches_equal_changes_one_by_one(spark, stretch):
    pick = Random(5)
    seeds = [(f"o{i}", f"v{i}", f"v{i % 4}") for i in range(12)]
    changes = []
    for seq in range(1, 120):
        owner, name = f"o{pick.randrange(18)}", f"v{pick.randrange(15)}"
        changes.append((seq, owner, *pick.choice([
            (name, name, True, True), (name, name, True, None), (name, None, True, None), (None, None, True, None),
            (None, name, False, None), (None, None, False, False)])))
    feed = spark.createDataFrame(changes, "seq bigint, owner string, value string, name string, claims boolean, there boolean")
    got = taken_from_others(feed, spark.createDataFrame(seeds, "owner string, value string, name string"), stretch)
    assert {r.seq for r in got.collect()} == _feed_one_by_one(changes, seeds)
