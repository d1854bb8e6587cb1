"""Column rules shared by the jobs. All are built-in Spark expressions, so they stay in generated code."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetry.config import UPLOAD_BASE_URL

# White space a trim removes: Java's \s plus Unicode space separators and the byte-order mark.
_WS = r"[\s\p{Z}\x{FEFF}]"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_percent(price="price", old_price="old_price") -> Column:
    """Whole-number discount: round((old - price) / old * 100) half away from zero, in exact decimal.

    Zero unless the old price is present and above the price.
    """
    p, o = col(price), col(old_price)
    exact = (o - p) * F.lit(100) / o
    return (
        F.when(o.isNotNull() & (o > p) & (o != 0), F.round(exact, 0).cast("int"))
        .otherwise(F.lit(0))
        .cast("int")
    )


def slugify(text) -> Column:
    """Lower-case, turn every run outside a-z0-9 into '-', strip '-' from both ends. NULL stays NULL."""
    lowered = F.lower(col(text))
    return F.regexp_replace(F.regexp_replace(lowered, "[^a-z0-9]+", "-"), "^-+|-+$", "")


def is_absolute_url(path) -> Column:
    return col(path).rlike("(?i)^https?://")


def image_url(path, base_url: str = UPLOAD_BASE_URL) -> Column:
    """Gallery URL: absolute http(s) paths pass through, others get the upload base in front."""
    p = col(path)
    return F.when(is_absolute_url(p), p).otherwise(F.concat(F.lit(base_url), p))


def taxonomy_image_url(image, base_url: str = UPLOAD_BASE_URL) -> Column:
    """Taxonomy image URL: NULL and '' pass through, as do absolute http(s) URLs."""
    p = col(image)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p == "", F.lit(""))
        .when(is_absolute_url(p), p)
        .otherwise(F.concat(F.lit(base_url), p))
    )


def is_blank(c) -> Column:
    """NULL or the empty string. White space is not blank."""
    return col(c).isNull() | (col(c) == "")


def trim_ws(c) -> Column:
    """Trim leading and trailing white space, tabs, newlines and Unicode spaces included."""
    return F.regexp_replace(col(c), f"^{_WS}+|{_WS}+$", "")


def blank_to_null(c) -> Column:
    return F.when(col(c) == "", F.lit(None).cast("string")).otherwise(col(c))


def like_pattern(term: str) -> str:
    """Substring pattern for a user search term. '%' and '_' stay wildcards.

    A backslash before an ordinary character is dropped (it escapes nothing), so the pattern is always valid.
    """
    fixed = re.sub(r"\\(?![%_\\])", "", term)
    if fixed.endswith("\\") and not fixed.endswith("\\\\"):
        fixed = fixed[:-1]
    return f"%{fixed}%"


def contains_term(c, term: str) -> Column:
    """Case-insensitive substring test with LIKE wildcards; NULL never matches."""
    return F.coalesce(col(c).ilike(like_pattern(term)), F.lit(False))


def any_contains(columns, term: str) -> Column:
    result = F.lit(False)
    for c in columns:
        result = result | contains_term(c, term)
    return result


def stable_hex_id(prefix: str, *parts) -> Column:
    """Id derived from the change row, so a retried task or a rerun produces the same id."""
    key = F.concat_ws("\u0001", *[col(p).cast("string") for p in parts])
    return F.concat(F.lit(prefix), F.substring(F.sha2(key, 256), 1, 32))
