"""Typed scans of the shop tables and snapshot writes.

Every scan checks the file's own schema against the declaration first, so a renamed column or a changed type
fails the job instead of silently reading NULLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetry.session import prepare_session
from facetry.sources.schemas import ALL_TABLES, SNAPSHOT_TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch when a declared column is missing or typed differently."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(found[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one table with its declared schema after checking the stored one."""
    declared = schema or ALL_TABLES[name]
    prepare_session(spark)
    path = table_path(data_dir, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def load_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """Typed scans of the named tables (all twelve by default), keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in (names or ALL_TABLES)}


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row count (repeats included) and top-level column count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_snapshot(tables: dict[str, DataFrame], out_dir: str, sort_keys: dict[str, str] | None = None) -> DataFrame:
    """Write each table as ``<out_dir>/<name>.parquet`` into a folder that must not exist yet.

    Files are sorted by each table's lookup key so later scans can skip row groups. Returns the row count
    read back from every written table, so a short write cannot go unnoticed.
    """
    keys = {"products": "id", "product_images": "product_id", "shoppers": "id", "addresses": "customer_id",
            "shop_orders": "customer_id", "order_lines": "order_id", **(sort_keys or {})}
    spark = next(iter(tables.values())).sparkSession
    written = {}
    for name, df in tables.items():
        path = table_path(out_dir, name)
        out = df.sortWithinPartitions(keys[name]) if name in keys else df
        out.write.mode("errorifexists").parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written")
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, parts)
