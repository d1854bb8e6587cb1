"""Linked accounts, stock allocation and retention on small tables with awkward rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from facetry.operators.customers import linked_accounts
from facetry.operators.fulfilment import allocate_stock
from facetry.operators.reports import customer_retention

from . import builders


def test_accounts_are_linked_through_chains_and_shared_phones(spark):
    """Made-up accounts: a chain of 40 shared phones, a phone of 30 others, one email in two spellings, short phones."""
    people = [{"id": i, "email": f"u{i}@example.org", "phone": f"+91 98000-{i:05d}"} for i in range(1, 41)]
    people += [{"id": i, "email": f"u{i}@example.org", "phone": "(070) 1111 2222"} for i in range(101, 131)]
    people += [{"id": 201, "email": " Ann@Example.org\t", "phone": "12345"}, {"id": 202, "email": "ann@example.org", "phone": None},
               {"id": 203, "email": "bo@example.org", "phone": "12345"}]
    book = [{"id": i, "customer_id": i, "recipient_phone": f"098000{i + 1:05d}"} for i in range(1, 40)]
    bought = [{"id": 1, "customer_id": 999, "recipient_phone": "12345 67890"}, {"id": 2, "customer_id": 203, "recipient_phone": "12345 67890"}]
    got = linked_accounts(builders.shoppers(spark, people), builders.addresses(spark, book), builders.orders(spark, bought)).collect()
    want = {i: (1, 40) for i in range(1, 41)} | {i: (101, 30) for i in range(101, 131)} | {201: (201, 2), 202: (201, 2), 203: (203, 1)}
    assert len(got) == len(want) and {r.customer_id: (r.group_id, r.account_count) for r in got} == want


def test_no_links_and_no_accounts(spark):
    none = builders.addresses(spark, []), builders.orders(spark, [])
    one = builders.shoppers(spark, [{"id": 5, "email": "a@example.org"}])
    assert [tuple(r) for r in linked_accounts(one, *none).collect()] == [(5, 5, 1)]
    assert linked_accounts(builders.shoppers(spark, []), *none).count() == 0


def test_stock_goes_to_the_oldest_orders(spark):
    later = builders.T0 + dt.timedelta(days=1)
    orders = builders.orders(spark, [{"id": 1, "created_at": later}, {"id": 2}, {"id": 3}, {"id": 4, "status": "Shipped"}, {"id": 5, "status": "pending"}])
    rows = [(10, 1, "a", 2), (11, 2, "a", 3), (12, 2, "gone", 0), (13, 3, "a", 4), (14, 3, "owed", 1), (15, 4, "a", 9), (16, 5, "a", 9),
            (17, 2, "b", -1), (18, 1, "gone", 1), (19, 77, "a", 1)]
    lines = builders.lines(spark, [dict(zip(("id", "order_id", "product_id", "quantity"), r, strict=True)) for r in rows])
    stock = builders.products(spark, [{"id": "a", "stock_qty": 5}, {"id": "b", "stock_qty": 1}, {"id": "owed", "stock_qty": -2}])
    got = {r.line_id: (r.allocated, r.order_ready) for r in allocate_stock(orders, lines, stock).collect()}
    assert got == {11: (3, True), 12: (0, True), 17: (0, True), 13: (2, False), 14: (0, False), 10: (0, False), 18: (0, False)}


def test_retention_counts_calendar_months(spark):
    rows = [(1, dt.datetime(2024, 12, 31, 23, 59), 5), (1, dt.datetime(2025, 1, 1), 7), (1, dt.datetime(2025, 1, 9), 1), (2, dt.datetime(2024, 12, 1), 2)]
    orders = builders.orders(spark, [{"id": n, "customer_id": c, "created_at": t, "grand_total": Decimal(v)} for n, (c, t, v) in enumerate(rows)])
    start = dt.date(2024, 12, 1)
    assert sorted(tuple(r) for r in customer_retention(orders).collect()) == [(start, 0, 2, 2, 2, 7), (start, 1, 2, 1, 2, 8)]
