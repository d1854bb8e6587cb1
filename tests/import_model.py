"""Row-at-a-time Python model of the catalogue import, written from the job rules."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

from .models import distinct_by_seq
from .product_models import FIELDS, slugify, stored


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _parse(doc):
    try:
        d = json.loads(doc, parse_float=Decimal)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


DEFAULTS = {"brand": "House Label", "price": Decimal("0.00"), "cost_price": Decimal("0.00"), "stock_qty": 0,
            "rating": Decimal("0.0"), "review_count": 0, "delivery_days": 5, "return_days": 7,
            "cod_available": True, "is_published": True, "is_best_seller": False, "is_new_arrival": False,
            "is_featured": False, "is_trending": False, "is_coming_soon": False}


def import_catalog(imports, categories, collections, products, images):
    tax = {"categories": {c["slug"]: dict(c) for c in categories},
           "collections": {c["slug"]: dict(c) for c in collections}}
    next_id = {k: max([r["id"] for r in v.values()], default=0) + 1 for k, v in tax.items()}
    prods = {p["id"]: dict(p) for p in products}
    snapshot_slugs = {}
    for p in products:
        snapshot_slugs.setdefault(p["slug"], set()).add(p["id"])
    counts = Counter(i["product_id"] for i in images)
    claims, report = {}, []
    for doc in sorted(imports, key=lambda r: r["seq"]):
        d = _parse(doc["document"])
        iid = doc["import_id"]
        if d is None:
            report.append((iid, "document", 0, None, "failed", "malformed"))
            continue
        slug_ids = {}
        for section in ("categories", "collections"):
            arr = d.get(section)
            if not isinstance(arr, list):
                continue
            for pos, item in enumerate(arr):
                item = item if isinstance(item, dict) else {}
                if item.get("name") is None:
                    report.append((iid, section, pos, None, "failed", "missing_name"))
                    continue
                s = item.get("slug")
                slug = slugify(s if isinstance(s, str) and s != "" else _text(item["name"]))
                table = tax[section]
                row = table.get(slug)
                if row is None:
                    row = table[slug] = {"id": next_id[section], "slug": slug, "image": None,
                                         "created_at": doc["event_ts"]}
                    next_id[section] += 1
                row.update(name=_text(item["name"]), description=_text(item.get("description")),
                           hidden=bool(item.get("hidden") or False), display_order=item.get("displayOrder") or 0,
                           updated_at=doc["event_ts"])
                if item.get("image") is not None:
                    row["image"] = _text(item["image"])
                if section == "categories":
                    slug_ids[slug] = row["id"]
                report.append((iid, section, pos, None, "ok", None))
        by_name = {}
        for row in tax["collections"].values():
            by_name[row["name"]] = max(by_name.get(row["name"], row["id"]), row["id"])
        arr = d.get("products")
        for pos, item in enumerate(arr if isinstance(arr, list) else []):
            item = item if isinstance(item, dict) else {}
            pid = _text(item.get("id"))
            if pid is None:
                report.append((iid, "products", pos, None, "failed", "missing_id"))
                continue
            if not isinstance(item.get("name"), str):
                report.append((iid, "products", pos, None, "failed", "missing_name"))
                continue
            s = item.get("slug")
            slug = slugify(s if isinstance(s, str) and s != "" else item["name"])
            bad = any(k in item and item[k] is not None and not stored(kind, col, item[k])[1]
                      for k, col, kind, _ in FIELDS if col not in ("category_id", "collection_id"))
            if snapshot_slugs.get(slug, set()) - {pid} or (claims.get(slug, pid) != pid and not bad):
                report.append((iid, "products", pos, None, "failed", "slug_taken"))
                continue
            if bad:
                report.append((iid, "products", pos, None, "failed", "invalid"))
                continue
            claims.setdefault(slug, pid)
            old = prods.get(pid)
            row = {"id": pid, "slug": slug, "name": item["name"], **DEFAULTS,
                   "created_at": old["created_at"] if old else doc["event_ts"], "updated_at": doc["event_ts"]}
            for k, col, kind, _ in FIELDS:
                if k in item and item[k] is not None and col not in ("category_id", "collection_id"):
                    row[col] = stored(kind, col, item[k])[0]
            cat = item.get("category")
            row["category_id"] = slug_ids.get(cat) if isinstance(cat, str) else None
            coll = item.get("collection")
            row["collection_id"] = by_name.get(coll) if isinstance(coll, str) else None
            prods[pid] = row
            report.append((iid, "products", pos, None, "ok", None))
            urls = item.get("images")
            for ipos, _ in enumerate(urls if isinstance(urls, list) else []):
                report.append((iid, "products", pos, ipos, "ok", None))
                counts[pid] += 1
    return tax, prods, report, counts
