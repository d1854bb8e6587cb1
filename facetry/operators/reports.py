"""Sales and audit reports over orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPANIONS = 8


def audit_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored amounts disagree with their lines or with each other.

    Checkout stores the amounts that the client sends, so they may be wrong. Lines are summed per order before the join.
    """
    off = F.col("line_total") != F.col("price") * F.col("quantity")
    sums = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("_lines"), F.count(F.when(off, 1)).alias("bad_lines"))
    none = F.lit(0).cast("bigint")
    report = orders.join(sums, orders["id"] == sums["order_id"], "left").select(
        F.col("id").alias("order_id"), "order_number", F.coalesce("line_count", none).alias("line_count"),
        (F.col("subtotal") - F.coalesce("_lines", F.lit(0))).cast("decimal(20,2)").alias("subtotal_gap"),
        (F.col("grand_total") - (F.col("subtotal") - F.col("discount") + F.col("shipping_fee"))).cast(
            "decimal(20,2)").alias("grand_total_gap"),
        F.coalesce("bad_lines", none).alias("bad_lines"))
    return report.where("subtotal_gap <> 0 OR grand_total_gap <> 0 OR bad_lines > 0")


def monthly_category_sales(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders, units and revenue per month, category and order status.

    Lines of products that are gone or have no category form a group of their own (NULL). Lines are first summed per
    order and category, so distinct orders are counted without keeping sets of them.
    """
    slugs = categories.select(F.col("id").alias("category_id"), F.col("slug").alias("category_slug"))
    of_product = products.select(F.col("id").alias("product_id"), "category_id").join(slugs, "category_id")
    placed = orders.select(F.col("id").alias("order_id"), "status", F.trunc("created_at", "month").alias("month"))
    per_order = lines.select("order_id", "product_id", "quantity", "line_total").join(
        of_product, "product_id", "left").join(placed, "order_id").groupBy(
        "order_id", "month", "category_slug", "status").agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    return per_order.groupBy("month", "category_slug", "status").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def bought_together(lines: DataFrame, products: DataFrame, companions: int = COMPANIONS) -> DataFrame:
    """For each published product the published products that most orders name beside it.

    Pairs are counted once, in one direction, and mirrored after the count. Spark keeps only the best ``companions`` of
    each task before it gathers a product's list.
    """
    visible = products.where("is_published").select(F.col("id").alias("product_id"))
    baskets = lines.select("order_id", "product_id").join(visible, "product_id", "left_semi").distinct()
    counts = baskets.withColumnRenamed("product_id", "a").join(
        baskets.withColumnRenamed("product_id", "b"), "order_id").where("a < b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("order_count"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                              F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id"))))
    best = Window.partitionBy("product_id").orderBy(F.col("order_count").desc(), "companion_id")
    return counts.select(sides.alias("p"), "order_count").select("p.*", "order_count").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= companions).select(
        "product_id", "rank", "companion_id", "order_count")


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order: how many customers order again in each later month, how often and for how much.

    Orders are first summed per customer and month, so finding a customer's first month costs at most one row a month.
    """
    monthly = orders.groupBy("customer_id", F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("grand_total").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    number = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = monthly.withColumn("cohort_month", first).groupBy("cohort_month", number.cast("int").alias("month_number")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("order_count"),
        F.sum("spent").cast("decimal(20,2)").alias("revenue"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "month_number", size.alias("cohort_size"), "customers", "order_count", "revenue")
