"""Customer reads and the gate that admits customer-submitted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.functions.components import connected_components
from facetry.functions.expressions import any_contains, trim_ws
from facetry.functions.numbering import ordered_positions

PHONE_DIGITS = 10  # of a phone number, without prefixes for the country or for long distance
PROFILE_FIELDS = ("id", "email", "full_name", "profile_image", "phone", "status", "created_at", "last_login")


def search_customers(shoppers: DataFrame, term: str) -> DataFrame:
    """Customers whose name, email or phone contains the term, case-insensitively (NULL never matches)."""
    return shoppers.filter(any_contains(("full_name", "email", "phone"), term))


def customer_profiles(shoppers: DataFrame) -> DataFrame:
    """Public account profile: eight fields, never the provider id or the update time."""
    return shoppers.select(*PROFILE_FIELDS)


def address_books(addresses: DataFrame) -> DataFrame:
    """Each customer's addresses with ``position``: defaults first, then oldest first, ties by id."""
    ranked = ordered_positions(
        addresses, [F.col("is_default").desc(), F.col("created_at").asc(), F.col("id").asc()], ["customer_id"]
    )
    return ranked.select("customer_id", "position", F.col("id").alias("address_id"), "label", "is_default")


def address_counts(shoppers: DataFrame, addresses: DataFrame) -> DataFrame:
    """(customer_id, address_count, default_count) for every shopper, 0 when none."""
    counts = addresses.groupBy(F.col("customer_id").alias("_cid")).agg(
        F.count(F.lit(1)).alias("address_count"),
        F.count(F.when(F.col("is_default"), 1)).alias("default_count"),
    )
    people = shoppers.select(F.col("id").alias("customer_id"))
    return people.join(counts, people["customer_id"] == counts["_cid"], "left").select(
        "customer_id",
        F.coalesce("address_count", F.lit(0)).cast("bigint").alias("address_count"),
        F.coalesce("default_count", F.lit(0)).cast("bigint").alias("default_count"),
    )


def customer_gate(rows: DataFrame, shoppers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Add ``gate``: 'unknown_customer' (NULL or no such shopper), 'disabled' (status exactly 'disabled')
    or NULL when the row may proceed. Any other status passes."""
    status = shoppers.select(F.col("id").alias("_gate_id"), F.col("status").alias("_gate_status"))
    joined = rows.join(status, rows[key] == status["_gate_id"], "left")
    gate = (
        F.when(F.col("_gate_id").isNull(), F.lit("unknown_customer"))
        .when(F.col("_gate_status") == "disabled", F.lit("disabled"))
    )
    return joined.withColumn("gate", gate).drop("_gate_id", "_gate_status")


def active_customer_rows(rows: DataFrame, shoppers: DataFrame) -> DataFrame:
    """(seq, customer_id, outcome) per distinct seq: 'accepted', 'unknown_customer' or 'disabled'."""
    distinct = rows.select("seq", "customer_id").dropDuplicates(["seq"])
    return customer_gate(distinct, shoppers).select(
        "seq", "customer_id", F.coalesce("gate", F.lit("accepted")).alias("outcome")
    )


def linked_accounts(shoppers: DataFrame, addresses: DataFrame, orders: DataFrame) -> DataFrame:
    """Groups of accounts that share an email (apart from case and outer white space) or a phone, directly or through others.

    Returns (customer_id, group_id, account_count) for every account; a group is named by its smallest id. The phones are
    those of the account, its saved addresses and its orders, compared by their last ten digits. Accounts with one email or
    phone in common are each linked to the smallest of them, never to one another, so a number that thousands share adds
    one link an account.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    recipients = [t.select("customer_id", F.col("recipient_phone").alias("phone")) for t in (addresses, orders)]
    people = shoppers.select(F.col("id").alias("customer_id"))
    given = recipients[0].unionByName(recipients[1]).distinct().join(people, "customer_id", "left_semi")
    phones = given.unionByName(shoppers.select(F.col("id").alias("customer_id"), "phone")).where(
        F.length(digits) >= PHONE_DIGITS).select("customer_id", F.lit("phone").alias("kind"), F.right(digits, F.lit(PHONE_DIGITS)).alias("value"))
    emails = shoppers.select(F.col("id").alias("customer_id"), F.lit("email").alias("kind"), F.lower(trim_ws("email")).alias("value"))
    marks = phones.unionByName(emails.where("value is not null")).distinct()
    first = marks.groupBy("kind", "value").agg(F.min("customer_id").alias("first"))
    groups = connected_components(marks.join(first, ["kind", "value"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    placed = people.join(groups, people["customer_id"] == groups["node"], "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    return placed.join(placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("account_count")), "group_id").select(
        "customer_id", "group_id", "account_count")
