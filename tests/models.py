"""Row-at-a-time Python models of the order-dependent jobs, written directly from their rules.

They replay a feed one event at a time, exactly as a single-threaded service would, and serve as the
reference the set-based Spark jobs are compared with. They are for small test tables only.
"""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

ADDRESS_REQUIRED = ("recipient_name", "recipient_phone", "address_line", "city", "state", "pincode")
_WS = re.compile(r"^[\s   -     　﻿]+|"
                 r"[\s   -     　﻿]+$")


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def distinct_by_seq(events: list[dict]) -> list[dict]:
    seen = {}
    for e in events:
        seen.setdefault(e["seq"], e)
    return [seen[k] for k in sorted(seen)]


def blank(v) -> bool:
    return v is None or v == ""


def trim(v):
    return None if v is None else _WS.sub("", v)


def gate(status: dict, customer_id):
    if customer_id is None or customer_id not in status:
        return "unknown_customer"
    if status[customer_id] == "disabled":
        return "disabled"
    return None


def address_book(addresses, events, shoppers, kinds):
    """Replay address events. Returns (final rows by id with source_seq, rejected seqs, accepted events,
    removed {id: seq}, non-gated events)."""
    status = {s["id"]: s["status"] for s in shoppers}
    book = {a["id"]: {**a, "source_seq": None} for a in addresses}
    next_id = max([a["id"] for a in addresses], default=0) + 1
    rejected, accepted, removed, non_gated = {}, [], {}, []
    for e in distinct_by_seq(events):
        if e["kind"] not in kinds:
            continue
        c = e["customer_id"]
        why = gate(status, c)
        if why:
            rejected[e["seq"]] = why
            continue
        non_gated.append(e)
        a = e["address"]
        mine = [x for x in book.values() if x["customer_id"] == c]
        if e["kind"] == "address_add":
            if a is None or any(blank(a[f]) for f in ADDRESS_REQUIRED):
                rejected[e["seq"]] = "missing_field"
                continue
            default = bool(a["is_default"]) or not mine
            if a["is_default"]:
                for x in mine:
                    x["is_default"] = False
            book[next_id] = {
                "id": next_id, "customer_id": c, "label": "Home" if blank(a["label"]) else a["label"],
                **{f: a[f] for f in ADDRESS_REQUIRED}, "landmark": None if a["landmark"] == "" else a["landmark"],
                "is_default": default, "created_at": e["event_ts"], "updated_at": e["event_ts"],
                "source_seq": e["seq"],
            }
            next_id += 1
        else:
            target = book.get(e["address_id"])
            owned = target is not None and target["customer_id"] == c
            if e["kind"] == "address_set_default":
                for x in mine:
                    x["is_default"] = False
                if owned:
                    target["is_default"] = True
                else:
                    rejected[e["seq"]] = "not_found"
                    continue
            elif not owned:
                rejected[e["seq"]] = "not_found"
                continue
            elif e["kind"] == "address_delete":
                del book[target["id"]]
                removed[target["id"]] = (c, e["seq"])
            elif e["kind"] == "address_update":
                if a is None or any(a[f] is None for f in ("label",) + ADDRESS_REQUIRED):
                    rejected[e["seq"]] = "not_null"
                    continue
                if a["is_default"]:
                    for x in mine:
                        x["is_default"] = False
                target.update({f: a[f] for f in ("label",) + ADDRESS_REQUIRED})
                target["landmark"] = None if a["landmark"] == "" else a["landmark"]
                target["is_default"] = bool(a["is_default"])
                target["updated_at"] = e["event_ts"]
        accepted.append(e)
    return book, rejected, accepted, removed, non_gated


def logins(shoppers, events, placeholder="Customer"):
    """Replay logins. Returns (accounts by email with is_new, rejected {seq: reason})."""
    accounts = {s["email"]: {**s, "is_new": False} for s in shoppers}
    rejected = {}
    for e in distinct_by_seq(events):
        if e["kind"] != "login":
            continue
        email = e["email"]
        if email is None:
            rejected[e["seq"]] = "missing_email"
            continue
        if any(acc["google_id"] == e["google_id"] and other != email for other, acc in accounts.items()
               if e["google_id"] is not None):
            rejected[e["seq"]] = "google_id_taken"
            continue
        acc = accounts.get(email)
        if acc is None:
            acc = accounts[email] = {"email": email, "status": "active", "phone": None,
                                     "created_at": e["event_ts"], "is_new": True}
        acc.update({"google_id": e["google_id"], "full_name": e["full_name"] if e["full_name"] is not None
                    else placeholder, "profile_image": e["profile_image"], "last_login": e["event_ts"],
                    "touched": True})
    return accounts, rejected


def profiles(shoppers, events):
    people = {s["id"]: dict(s) for s in shoppers}
    status = {s["id"]: s["status"] for s in shoppers}
    rejected, touched = {}, set()
    for e in distinct_by_seq(events):
        if e["kind"] != "profile_edit":
            continue
        why = gate(status, e["customer_id"])
        if why:
            rejected[e["seq"]] = why
            continue
        p = people[e["customer_id"]]
        name = trim(e["full_name"])
        if not blank(name):
            p["full_name"] = name
        phone = trim(e["phone"])
        p["phone"] = None if blank(phone) else phone
        p["updated_at"] = e["event_ts"]
        touched.add(p["id"])
    return people, rejected, touched


def people(shoppers, events, placeholder="Customer"):
    """Replay logins and profile edits together. Returns (accounts by email, rejected {seq: reason})."""
    by_email = {s["email"]: dict(s) for s in shoppers}
    by_id = {p["id"]: p for p in by_email.values()}
    holders = {p["google_id"]: p["email"] for p in by_email.values()}
    rejected, next_id = {}, max(by_id, default=0) + 1
    for e in distinct_by_seq(events):
        if e["kind"] == "login":
            email, google = e["email"], e["google_id"]
            if email is None or (google is not None and holders.get(google, email) != email):
                rejected[e["seq"]] = "missing_email" if email is None else "google_id_taken"
                continue
            if email not in by_email:
                by_email[email] = by_id[next_id] = {"id": next_id, "email": email, "phone": None, "status": "active",
                                                    "google_id": google}
                next_id += 1
            p = by_email[email]
            holders.pop(p["google_id"], None)
            holders[google] = email
            p.update(google_id=google, updated_at=e["event_ts"],
                     full_name=placeholder if e["full_name"] is None else e["full_name"])
        elif e["kind"] == "profile_edit":
            why = gate({i: p["status"] for i, p in by_id.items() if i == e["customer_id"]}, e["customer_id"])
            if why:
                rejected[e["seq"]] = why
                continue
            p, name, phone = by_id[e["customer_id"]], trim(e["full_name"]), trim(e["phone"])
            p.update(phone=None if blank(phone) else phone, updated_at=e["event_ts"],
                     full_name=p["full_name"] if blank(name) else name)
    return by_email, rejected


def checkouts(checkout_rows, shoppers, orders, prefix="OR"):
    status = {s["id"]: s["status"] for s in shoppers}
    high = 0
    for o in orders:
        m = re.fullmatch(prefix + r"([0-9]+)", o["order_number"] or "")
        if m:
            high = max(high, int(m.group(1)))
    results = {}
    for c in distinct_by_seq(checkout_rows):
        outcome = gate(status, c["customer_id"])
        if not outcome:
            if any(blank(c[f]) for f in ("recipient_name", "recipient_phone", "address", "city", "state", "pincode")):
                outcome = "missing_delivery_details"
            elif not c["items"]:
                outcome = "no_items"
            elif any(any(i[f] is None for f in ("product_id", "name", "quantity", "price", "line_total"))
                     for i in c["items"]):
                outcome = "bad_item"
        if outcome:
            results[c["seq"]] = (c["seq"], outcome, None, c["customer_id"], None, None)
            continue
        high += 1
        total = c["grand_total"] if c["grand_total"] is not None else 0
        results[c["seq"]] = (c["seq"], "accepted", f"{prefix}{high:04d}", c["customer_id"], len(c["items"]), total)
    return results
