"""Register the stored tables in the metastore so that other sessions and BI tools can query them.

Only metadata is registered; no data is moved. Each view is pinned to the snapshot that was published
at registration time, so register again after a build.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickmart.ingest.raw_store import STORED_TRADES_SCHEMA, RawStore
from tickmart.plans.warehouse import Warehouse
from tickmart.sources import files
from tickmart.sources.table import Table


def register_raw_tables(store: RawStore, database: str = "raw") -> None:
    """Register ``trades``, ``price_targets`` and ``recommendations`` in ``database``, creating them if missing."""
    store.create_tables()
    snapshots = {
        "price_targets": store.price_targets,
        "recommendations": store.recommendations,
    }
    _register_views(store.spark, database, snapshots)
    catalog = store.spark.catalog
    trades_table = f"{database}.trades"
    if not catalog.tableExists(trades_table):
        location = files.qualify_path(store.spark, store.trades_path)
        catalog.createTable(
            trades_table, location, "parquet", StructType.fromDDL(STORED_TRADES_SCHEMA)
        )
    catalog.refreshTable(trades_table)


def register_warehouse(warehouse: Warehouse, database: str = "analytics") -> None:
    """Register the dimension, fact and mart tables in ``database``, skipping any not yet built."""
    existing_tables = {
        name: table for name, table in warehouse.tables.items() if table.exists()
    }
    _register_views(warehouse.spark, database, existing_tables)


def _register_views(
    spark: SparkSession, database: str, tables: Mapping[str, Table]
) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, table in tables.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {table.as_sql()}")
