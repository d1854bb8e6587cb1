"""Row-at-a-time Python model of the admin product feed, written from the job rules, for small test tables."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from .models import distinct_by_seq, trim

NUMBER_KEYS = ("price", "oldPrice", "costPrice", "stockQty", "deliveryDays", "returnDays", "rating", "reviewCount")
FLAG_KEYS = ("codAvailable", "isBestSeller", "isNewArrival", "isFeatured", "isTrending", "isComingSoon",
             "isPublished")
ID_KEYS = ("categoryId", "collectionId")
# (key, column, kind, required)
FIELDS = (
    ("name", "name", "text", True), ("sku", "sku", "text", False), ("brand", "brand", "text", False),
    ("categoryId", "category_id", "id", False), ("collectionId", "collection_id", "id", False),
    ("occasion", "occasion", "text", False), ("price", "price", "money", True),
    ("oldPrice", "old_price", "money", False), ("costPrice", "cost_price", "money", True),
    ("stockQty", "stock_qty", "int", True), ("material", "material", "text", False),
    ("stone", "stone", "text", False), ("color", "color", "text", False), ("rating", "rating", "rating", True),
    ("reviewCount", "review_count", "int", True), ("description", "description", "text", False),
    ("shortDescription", "short_description", "text", False),
    ("careInstructions", "care_instructions", "text", False), ("tags", "tags", "tags", True),
    ("specs", "specs", "object", True), ("deliveryDays", "delivery_days", "int", True),
    ("returnDays", "return_days", "int", True), ("codAvailable", "cod_available", "bool", True),
    ("variants", "variants", "array", True), ("ringSizes", "ring_sizes", "json", False),
    ("isBestSeller", "is_best_seller", "bool", True), ("isNewArrival", "is_new_arrival", "bool", True),
    ("isFeatured", "is_featured", "bool", True), ("isTrending", "is_trending", "bool", True),
    ("isComingSoon", "is_coming_soon", "bool", True), ("isPublished", "is_published", "bool", True),
)
LIMITS = {"name": 255, "sku": 100, "brand": 150, "occasion": 50, "material": 100, "stone": 100, "color": 100}
_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
_INTEGER = re.compile(r"^[+-]?[0-9]+$")
ABSENT = object()


def parse(body):
    if body is None:
        return None
    try:
        value = json.loads(body, parse_float=Decimal)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def is_number(v) -> bool:
    return isinstance(v, (int, Decimal, float)) and not isinstance(v, bool)


def number(v):
    if is_number(v):
        return Decimal(v)
    if isinstance(v, str) and _DECIMAL.match(trim(v) or ""):
        return Decimal(trim(v))
    return None


def slugify(text):
    if text is None:
        return None
    return re.sub(r"^-+|-+$", "", re.sub(r"[^a-z0-9]+", "-", text.lower()))


def failures(body: dict, require_name: bool) -> list[tuple[str, str]]:
    out = []
    name = body.get("name", ABSENT)
    bad_name = name is ABSENT or not isinstance(name, str) or trim(name) == ""
    if (require_name and bad_name) or (not require_name and name is not ABSENT and bad_name):
        out.append(("name", "required"))
    for k in NUMBER_KEYS:
        v = body.get(k, ABSENT)
        if v is ABSENT or v is None or v == "":
            continue
        n = number(v)
        if n is None or n < 0:
            out.append((k, "invalid_number"))
    for k in FLAG_KEYS:
        if k in body and not isinstance(body[k], bool):
            out.append((k, "invalid_boolean"))
    for k in ID_KEYS:
        v = body.get(k, ABSENT)
        if v is ABSENT or v is None or v == "":
            continue
        n = number(v)
        if n is None or n != n.to_integral_value():
            out.append((k, "invalid_id"))
    for k, kind in (("tags", list), ("specs", dict), ("variants", list)):
        if k in body and not isinstance(body[k], kind):
            out.append((k, "invalid_type"))
    return out


def stored(kind, column, v):
    """(value, ok) for a non-null JSON value."""
    if kind == "text":
        text = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), default=str)
        return text, len(text) <= LIMITS.get(column, 10**9)
    if kind in ("money", "rating"):
        n = number(v)
        if n is None:
            return None, False
        q = n.quantize(Decimal("0.01") if kind == "money" else Decimal("0.1"), rounding=ROUND_HALF_UP)
        return q, abs(q) < (Decimal("1e8") if kind == "money" else Decimal("10"))
    if kind in ("int", "id"):
        if isinstance(v, str):
            if not _INTEGER.match(trim(v) or ""):
                return None, False
            n = int(trim(v))
        else:
            n0 = number(v)
            if n0 is None or n0 != n0.to_integral_value():
                return None, False
            n = int(n0)
        bound = 2**31 if kind == "int" else 2**63
        return n, -bound <= n < bound
    if kind == "bool":
        if isinstance(v, bool):
            return v, True
        if isinstance(v, str):
            w = (trim(v) or "").lower()
            if w in ("t", "true", "y", "yes", "on", "1"):
                return True, True
            if w in ("f", "false", "n", "no", "off", "0"):
                return False, True
            return None, False
        if is_number(v) and Decimal(v) in (0, 1):
            return Decimal(v) == 1, True
        return None, False
    if kind == "tags":
        return (v, True) if isinstance(v, list) and all(isinstance(x, str) for x in v) else (None, False)
    if kind == "object":
        return (v, True) if isinstance(v, dict) else (None, False)
    if kind == "array":
        return (v, True) if isinstance(v, list) else (None, False)
    return v, True


def value_problem(body: dict):
    """(key, reason) of the first stored-value problem: 'invalid' values first, then nulls on NOT NULL."""
    for key, column, kind, _ in FIELDS:
        if key in body and body[key] is not None:
            _, ok = stored(kind, column, body[key])
            if not ok:
                return key, "invalid"
    for key, _, _, required in FIELDS:
        if required and key in body and body[key] is None:
            return key, "not_null"
    return None


def apply_fields(row: dict, body: dict) -> None:
    for key, column, kind, _ in FIELDS:
        if key in body:
            row[column] = None if body[key] is None else stored(kind, column, body[key])[0]


def patches(products: list[dict], changes: list[dict], op="patch", require_name=False, allow_insert=False):
    """Replay patches (or saves). Returns (table by id, rejects {seq: reason}, touched ids, new ids)."""
    table = {p["id"]: dict(p) for p in products}
    holders = {}
    for p in products:
        holders.setdefault(p["slug"], set()).add(p["id"])
    rejects, touched, new_ids = {}, set(), set()
    for c in distinct_by_seq(changes):
        if c["op"] != op:
            continue
        pid = c["product_id"]
        if not allow_insert and (pid is None or pid not in table):
            rejects[c["seq"]] = "not_found"
            continue
        body = parse(c["body"])
        if body is None:
            rejects[c["seq"]] = "malformed"
            continue
        fails = failures(body, require_name)
        if fails:
            rejects[c["seq"]] = fails[0][1]
            continue
        problem = value_problem(body)
        if problem:
            rejects[c["seq"]] = problem[1]
            continue
        if pid is None:
            pid = ("new", c["seq"])
        current = table.get(pid)
        regen = "slug" in body or "name" in body
        if regen:
            src = body["slug"] if isinstance(body.get("slug"), str) and body["slug"] != "" else (
                body["name"] if isinstance(body.get("name"), str) else (current or {}).get("name"))
            slug = slugify(src)
            if holders.get(slug, set()) - {pid}:
                rejects[c["seq"]] = "slug_taken"
                continue
            if current is not None:
                holders[current["slug"]].discard(pid)
            holders.setdefault(slug, set()).add(pid)
        if current is None:
            current = table[pid] = {"id": pid, "name": "", "slug": pid, "brand": "House Label",
                                    "price": Decimal("0.00"), "old_price": None, "stock_qty": 0,
                                    "category_id": None, "is_featured": False, "is_published": True,
                                    "created_at": c["event_ts"]}
            new_ids.add(pid)
        apply_fields(current, body)
        if regen:
            current["slug"] = slug
        current["updated_at"] = c["event_ts"]
        touched.add(pid)
    return table, rejects, touched, new_ids


def bulk(products: list[dict], changes: list[dict]):
    table = {p["id"]: dict(p) for p in products}
    outcomes = {}
    for c in distinct_by_seq(changes):
        if c["op"] != "bulk_patch":
            continue
        ids = c["product_ids"]
        body = parse(c["body"])
        if not ids:
            outcomes[c["seq"]] = ("no_ids", 0)
        elif body is None:
            outcomes[c["seq"]] = ("malformed", 0)
        elif not any(k in body for k, *_ in FIELDS):
            outcomes[c["seq"]] = ("no_fields", 0)
        elif value_problem(body):
            outcomes[c["seq"]] = ("invalid", 0)
        else:
            hit = {i for i in ids if i in table}
            for i in hit:
                apply_fields(table[i], body)
                table[i]["updated_at"] = c["event_ts"]
            outcomes[c["seq"]] = ("applied", len(hit))
    return table, outcomes


def validation_rows(changes: list[dict]) -> set:
    out = set()
    for c in distinct_by_seq(changes):
        if c["op"] not in ("save", "patch"):
            continue
        body = parse(c["body"])
        if body is None:
            out.add((c["seq"], 0, "", "malformed"))
            continue
        for pos, (field, code) in enumerate(failures(body, c["op"] == "save")):
            out.add((c["seq"], pos, field, code))
    return out


NEW_PRODUCT = {"name": "", "brand": "House Label", "price": Decimal("0.00"), "old_price": None, "stock_qty": 0, "category_id": None,
               "is_featured": False, "is_published": True}


def feed(products: list[dict], images: list[dict], changes: list[dict]):
    """Replay a whole feed of mixed kinds. Returns (table by id, image rows (product, path, slot), reasons {seq: reason}).

    Ids that a change makes are pairs of its op and seq."""
    table = {p["id"]: dict(p) for p in products}
    galleries = {}
    for image in images:
        galleries.setdefault(image["product_id"], []).append((image["image_path"], image["display_order"]))
    holders = {}
    for p in products:
        holders.setdefault(p["slug"], set()).add(p["id"])
    reasons = {}

    def remove(pid):
        holders.get(table.pop(pid)["slug"], set()).discard(pid)
        galleries.pop(pid, None)

    def refusal(c, pid, body):
        if c["op"] == "patch" and pid not in table:
            return "not_found"
        if body is None:
            return "malformed"
        fails = failures(body, c["op"] == "save")
        return fails[0][1] if fails else (value_problem(body) or (None, None))[1]

    for c in distinct_by_seq(changes):
        op, pid, seq, body = c["op"], c["product_id"], c["seq"], parse(c["body"])
        reasons[seq] = None
        if op == "draft":
            table["draft", seq] = {**NEW_PRODUCT, "brand": None, "is_published": False, "slug": ("draft", seq), "updated_at": c["event_ts"]}
        elif op in ("save", "patch"):
            pid = ("save", seq) if pid is None and op == "save" else pid
            reasons[seq] = refusal(c, pid, body)
            if reasons[seq]:
                continue
            current = table.get(pid, {**NEW_PRODUCT, "slug": None})
            if "slug" in body or "name" in body:
                text = body["slug"] if isinstance(body.get("slug"), str) and body["slug"] else body.get("name", current["name"])
                slug = slugify(text)
                if holders.get(slug, set()) - {pid}:
                    reasons[seq] = "slug_taken"
                    continue
                holders.get(current["slug"], set()).discard(pid)
                holders.setdefault(slug, set()).add(pid)
                current["slug"] = slug
            table[pid] = current
            apply_fields(current, body)
            current["updated_at"] = c["event_ts"]
        elif op == "bulk_patch":
            problem = "no_ids" if not c["product_ids"] else "malformed" if body is None else (
                "no_fields" if not any(k in body for k, *_ in FIELDS) else "invalid" if value_problem(body) else None)
            reasons[seq] = problem
            for i in set(c["product_ids"] or ()) & set(table) if problem is None else ():
                apply_fields(table[i], body)
                table[i]["updated_at"] = c["event_ts"]
        elif op in ("delete", "duplicate") and pid not in table:
            reasons[seq] = "not_found"
        elif op == "delete":
            remove(pid)
        elif op == "bulk_delete":
            for i in set(c["product_ids"] or ()) & set(table):
                remove(i)
        elif op == "duplicate":
            table["duplicate", seq] = {**table[pid], "name": table[pid]["name"] + " (Copy)", "is_published": False, "slug": None,
                                       "updated_at": c["event_ts"]}
            galleries["duplicate", seq] = list(galleries.get(pid, []))
    return table, [(i, *row) for i, rows in galleries.items() for row in rows], reasons
