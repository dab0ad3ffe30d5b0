"""One-off warehouse jobs over a dataset, each writing to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tickmart.ingest.raw_store import RawStore
from tickmart.marts import dashboard
from tickmart.plans import compaction
from tickmart.plans.dimension import AssetDimension, parse_asset_list
from tickmart.plans.warehouse import Sources, Warehouse, query_live
from tickmart.session import run_concurrently
from tickmart.sources.dataset import follow, load, load_payloads
from tickmart.sources.scratch import create_scratch_folder

ADVISOR_SUMMARY = """
SELECT symbol, current_price, upside_potential_percent, estimated_gain_3m_percent, consensus_rating
FROM mart_investment_advisor
"""


def warehouse_refresh_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily build on the unmodified raw tables and return the result of every check."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return warehouse.refresh(Sources.of_dataset(spark, data_dir)).to_frame(spark)


def advisor_summary_sql(
    spark: SparkSession, data_dir: str, query: str = ADVISOR_SUMMARY
) -> DataFrame:
    """Run a SQL query against the raw tables and models. Defaults to the advisor summary."""
    return query_live(Sources.of_dataset(spark, data_dir), query)


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: ingest landed frames and responses, build validated marts and return the ranked dashboard."""
    store = RawStore(spark, create_scratch_folder(spark, "raw"))
    run_concurrently(
        spark,
        lambda: store.ingest_trades(
            follow(spark, data_dir, "feed_frames"), interval=None
        ).awaitTermination(),
        lambda: store.load_price_targets(
            load_payloads(spark, data_dir, "target_responses")
        ),
        lambda: store.load_recommendations(
            load_payloads(spark, data_dir, "rating_responses")
        ),
    )
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    report = warehouse.refresh(Sources.of_store(store, load(spark, data_dir, "assets")))
    if not report.succeeded:
        raise RuntimeError(f"the build failed its checks: {report.results}")
    return dashboard.overview(
        warehouse.read("mart_investment_advisor"), warehouse.read("mart_ohlcv")
    )


def asset_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updated asset list and return the dimension with its change tracking columns."""
    dimension = AssetDimension(spark, create_scratch_folder(spark, "dim_assets"))
    dimension.seed(load(spark, data_dir, "assets"))
    dimension.merge(parse_asset_list(load(spark, data_dir, "asset_csv_lines")))
    return dimension.table.read()


def compact_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the trades into sorted daily files and report on the new layout."""
    table = compaction.compact_trades(
        load(spark, data_dir, "raw_trades"),
        create_scratch_folder(spark, "compacted_trades"),
    )
    return compaction.layout_report(table)
