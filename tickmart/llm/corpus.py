"""Schemas and loader for a dataset's text tables."""

from pyspark.sql import DataFrame, SparkSession

from tickmart.session import configure
from tickmart.sources.dataset import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a text table from a dataset using its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[table])
        .parquet(table_path(data_dir, table))
    )
