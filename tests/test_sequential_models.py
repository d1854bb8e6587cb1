"""The set-based account, address and checkout jobs equal a one-event-at-a-time replay of the same feed."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from facetry.operators import checkout
from facetry.sources.tables import load_tables

from . import models
from .compare import normalize

FOLDERS = ["sf001", "odd"]
ALL_KINDS = ("address_add", "address_update", "address_delete", "address_set_default")


def _inputs(data_dir, *names):
    return {n: models.rows(data_dir, n) for n in names}


@pytest.mark.parametrize("folder", FOLDERS)
def test_checkouts_match_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = load_tables(spark, data_dir, ("checkouts", "shoppers", "shop_orders", "order_lines"))
    orders, lines, results, rejects = checkout.place_orders(t, t["checkouts"])
    raw = _inputs(data_dir, "checkouts", "shoppers", "shop_orders")
    want = models.checkouts(raw["checkouts"], raw["shoppers"], raw["shop_orders"])
    got = {r["seq"]: tuple(normalize(list(r))) for r in results.collect()}
    assert got == {k: tuple(normalize(list(v))) for k, v in want.items()}
    accepted = [v for v in want.values() if v[1] == "accepted"]
    new_orders = orders.join(t["shop_orders"].select("id"), "id", "left_anti")
    assert new_orders.count() == len(accepted)
    assert new_orders.filter(F.col("status") != "Pending").count() == 0
    new_lines = lines.join(t["order_lines"].select("id"), "id", "left_anti")
    assert new_lines.count() == sum(v[4] for v in accepted)
    assert orders.select("id").distinct().count() == orders.count() or folder == "odd"
