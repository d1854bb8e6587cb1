"""Many search terms at once against the products whose texts they match."""

from __future__ import annotations

from facetry.operators import catalog

from . import builders as b
from .test_plans import plan_text


def _terms(spark, terms):
    return spark.createDataFrame([(term,) for term in terms], "term string")


def _matches(spark, products, terms):
    found = catalog.search_text_matches(products, b.taxonomy(spark, [{"id": 1, "slug": "r", "name": "Rings & Co"}]), _terms(spark, terms))
    return sorted((r.term, r.product_id) for r in found.collect())


def test_wildcards_escapes_and_odd_terms(spark):
    products = b.products(spark, [
        {"id": "a", "name": "Gold Ring", "material": "Gold", "category_id": 1},
        {"id": "b", "name": "Étoile 50% off", "sku": "X_1"},
        {"id": "c", "name": "back\\slash"},
        {"id": "d", "name": "Gold Ring", "is_published": False},
        {"id": "e", "name": None, "stone": "Opal"},
    ])
    expected = {
        "gold": "a", "d_r": "a", "g%g": "a", "& co": "a", "étoile": "b", "0\\%": "b", "x\\_1": "b", "x\\\\_1": "",
        "k\\\\s": "c", "g\\old": "a", "o": "abe", "": "abce", "%": "abce", "_": "abce", "pearl": "", "gold ring set": "",
    }
    got = _matches(spark, products, [*expected, "gold", None])
    assert got == sorted((term, product) for term, ids in expected.items() for product in ids)


def test_no_limit_on_the_number_of_terms(spark):
    products = b.products(spark, [{"id": f"p{n}", "name": f"Item no {n};"} for n in range(0, 20_000, 100)])
    terms = [f"NO {n};" for n in range(20_000)]
    assert _matches(spark, products, terms) == sorted((f"NO {n};", f"p{n}") for n in range(0, 20_000, 100))


def test_terms_meet_texts_by_equal_keys(spark):
    products = b.products(spark, [{"id": "a", "name": "Gold Ring"}])
    categories = b.taxonomy(spark, [{"id": 1, "slug": "r", "name": "Rings"}])
    text = plan_text(catalog.search_text_matches(products, categories, _terms(spark, ["ring"])))
    assert "NestedLoop" not in text and "Cartesian" not in text
