"""An asset dimension that merges new versions of the asset list and retains retired symbols."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when

from tickmart.ingest.assets import parse_asset_lines
from tickmart.marts.staging import asset_dimension
from tickmart.quality.checks import Checks
from tickmart.sources.table import Table

DIMENSION_CHECKS = Checks(unique="symbol", not_null=("symbol",))


def parse_asset_list(lines: DataFrame) -> DataFrame:
    """Parse a hand-edited CSV asset list, keeping the last line for each symbol."""
    return (
        parse_asset_lines(lines)
        .filter(isnotnull("symbol"))
        .groupBy("symbol")
        .agg(max_by(struct("asset_name", "category"), "line_no").alias("entry"))
        .select("symbol", "entry.*")
    )


class AssetDimension:
    """The asset dimension table. Retired symbols are soft-deleted so that historical trades keep their names."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, sort_by=("symbol",))

    def seed(self, assets: DataFrame) -> None:
        """Initialize the dimension from the current asset list."""
        null_string = lit(None).cast("string")
        history_columns = {
            "change": lit("added"),
            "old_asset_name": null_string,
            "old_category": null_string,
        }
        self.table.replace(
            asset_dimension(assets).withColumns(history_columns),
            audit=DIMENSION_CHECKS.enforce,
        )

    def update(self, assets: DataFrame) -> None:
        """Seed the dimension, or merge the list into it if it exists."""
        (self.merge if self.table.exists() else self.seed)(assets)

    def merge(self, assets: DataFrame) -> None:
        """Merge a new asset list, recording the change type in ``change`` and previous values in ``old_*``."""
        attributes = struct("asset_name", "category")
        existing = self.table.read().select(
            "symbol", attributes.alias("old"), col("change").alias("last_change")
        )
        old, new = col("old"), col("new")
        change_type = (
            when(new.isNull(), "retired")
            .when(old.isNull() | (col("last_change") == "retired"), "added")
            .when(new == old, "unchanged")
            .otherwise("changed")
        )
        merged = (
            existing.join(
                assets.select("symbol", attributes.alias("new")), "symbol", "full"
            )
            .withColumn("entry", coalesce(new, old))
            .select(
                "symbol",
                "entry.*",
                change_type.alias("change"),
                old["asset_name"].alias("old_asset_name"),
                old["category"].alias("old_category"),
            )
        )
        self.table.replace(merged, audit=DIMENSION_CHECKS.enforce)
