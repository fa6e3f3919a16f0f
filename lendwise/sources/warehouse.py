"""Catalog tables of the risk warehouse.

``publish_table`` replaces a table's contents in one step: the new rows are
written to a folder of their own, and only after that write has succeeded is
the table pointed at it (``ALTER TABLE ... SET LOCATION``, a metadata change).  Readers therefore see
the old contents or the new ones, never a mix or a half-written table, and
a failed run leaves the published table as it was.  Folders of earlier
contents stay until the warehouse's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendwise.sources.tables import COMPACT


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def point_table(spark: SparkSession, database: str, table: str, location: str, schema: StructType, root: str) -> None:
    """Make ``database.table`` read the Parquet files at ``location``, which hold at least the columns of ``schema``.

    A table keeps its columns: readers would find no table while it is dropped
    and created again.  To change them, drop the table first, at a time when
    nobody reads it; its files stay.
    """
    ensure_database(spark, database, f"{root}/{database}.db")
    name = f"`{database}`.`{table}`"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")
        return
    plain = lambda columns: [(f.name, f.dataType) for f in columns]
    if plain(spark.table(name).schema) != plain(schema):
        raise ValueError(f"{name} has other columns; drop it to publish new ones")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {name}")


def publish_table(spark: SparkSession, df: DataFrame, database: str, table: str, root: str) -> str:
    """Replace ``database.table`` with ``df``; returns the new storage location."""
    target = f"{root}/{database}.db/{table}/publish-{uuid.uuid4().hex}"
    df.write.options(**COMPACT).parquet(target)
    point_table(spark, database, table, target, df.schema, root)
    return target


def set_table_property(spark: SparkSession, database: str, table: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE `{database}`.`{table}` SET TBLPROPERTIES ('{key}' = '{value}')")


def table_property(spark: SparkSession, database: str, table: str, key: str) -> str | None:
    """A property of the table; None if the table or the property does not exist."""
    name = f"`{database}`.`{table}`"
    if not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(name):
        return None
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(key)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a warehouse table by database and table name."""
    return spark.table(f"`{database}`.`{table}`")
