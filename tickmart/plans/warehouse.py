"""The daily build: staging views, dimension, incremental fact and both marts, validated layer by layer."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tickmart.ingest.raw_store import RawStore
from tickmart.marts import advisor, ohlcv, staging
from tickmart.operators.stacking import union_by_name
from tickmart.plans.dimension import DIMENSION_CHECKS, AssetDimension
from tickmart.plans.fact import FACT_CHECKS, IncrementalFact
from tickmart.quality.checks import Checks, Failures, QualityError
from tickmart.session import configure, run_concurrently
from tickmart.sources.dataset import load

log = logging.getLogger(__name__)


class Sources(NamedTuple):
    """Source tables for the build. The field names are also their SQL view names."""

    raw_trades: DataFrame
    raw_price_targets: DataFrame
    raw_recommendations: DataFrame
    assets: DataFrame

    @classmethod
    def of_dataset(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Load each source from the dataset table of the same name."""
        return cls(*[load(spark, data_dir, name) for name in cls._fields])

    @classmethod
    def of_store(cls, store: RawStore, assets: DataFrame) -> "Sources":
        """Return a snapshot of the raw store, unaffected by later writes from a running collector."""
        return cls(
            store.stored_trades(),
            store.price_targets.read(),
            store.recommendations.read(),
            assets,
        )


@dataclass(frozen=True)
class Model:
    """A warehouse view or table, built from ``inputs`` by ``select`` and validated by ``checks``."""

    name: str
    materialization: str
    select: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    checks: Checks = Checks()


def _build_ohlcv_mart(fact: DataFrame, assets: DataFrame) -> DataFrame:
    return ohlcv.ohlcv_mart(staging.as_ticks(fact), assets)


def _build_advisor_mart(staged_trades: DataFrame, *others: DataFrame) -> DataFrame:
    """Build the advisor mart from staging, not the fact table, so its price can be newer than the latest bar."""
    return advisor.advisor_mart(staging.as_ticks(staged_trades), *others)


_STAGED_TRADE_CHECKS = Checks(
    "trade_id", not_null=("trade_id", "symbol", "price", "volume", "trade_timestamp")
)
_ADVISOR_INPUTS = (
    "stg_trades",
    "stg_price_targets",
    "stg_recommendations",
    "dim_assets",
)

STAGING = (
    Model(
        "stg_trades",
        "view",
        staging.stage_trades,
        ("raw_trades",),
        _STAGED_TRADE_CHECKS,
    ),
    Model(
        "stg_price_targets", "view", staging.stage_price_targets, ("raw_price_targets",)
    ),
    Model(
        "stg_recommendations",
        "view",
        staging.stage_recommendations,
        ("raw_recommendations",),
    ),
)
DIMENSION = Model(
    "dim_assets", "table", staging.asset_dimension, ("assets",), DIMENSION_CHECKS
)
FACT = Model(
    "fct_trades", "incremental", staging.trade_facts, ("stg_trades",), FACT_CHECKS
)
MARTS = (
    Model(
        "mart_ohlcv",
        "table",
        _build_ohlcv_mart,
        ("fct_trades", "dim_assets"),
        Checks(not_null=("symbol", "window_start")),
    ),
    Model(
        "mart_investment_advisor",
        "table",
        _build_advisor_mart,
        _ADVISOR_INPUTS,
        advisor.MART_CHECKS,
    ),
)

# Models within a layer are independent and are built concurrently.
LAYERS = ((*STAGING, DIMENSION), (FACT,), MARTS)
MODELS = (*STAGING, DIMENSION, FACT, *MARTS)

_REPORT_SCHEMA = pa.schema(
    [
        *[
            (name, pa.string())
            for name in ("model", "column_name", "check_name", "status")
        ],
        ("failures", pa.int64()),
    ]
)


@dataclass(frozen=True)
class BuildReport:
    """The check results of the models that were built. Any other model was skipped."""

    results: Mapping[str, Failures]

    def passed(self, model_name: str) -> bool:
        """Return whether the model was built and passed all of its checks."""
        return model_name in self.results and not any(self.results[model_name].values())

    @property
    def succeeded(self) -> bool:
        """Whether the whole build passed."""
        return all(self.passed(model.name) for model in MODELS)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with status pass, fail or skipped."""
        rows = []
        for model in MODELS:
            for column, check in model.checks.names():
                failures = self.results.get(model.name, {}).get((column, check))
                status = (
                    "skipped" if failures is None else "fail" if failures else "pass"
                )
                rows.append(
                    dict(
                        zip(
                            _REPORT_SCHEMA.names,
                            (model.name, column, check, status, failures),
                            strict=True,
                        )
                    )
                )
        return spark.createDataFrame(pa.Table.from_pylist(rows, _REPORT_SCHEMA))


class Warehouse:
    """The analytics tables under one root path. ``full_refresh`` reloads the fact table instead of appending."""

    def __init__(self, spark: SparkSession, root: str, full_refresh: bool = False):
        self.spark = configure(spark)
        self.full_refresh = full_refresh
        self.fact = IncrementalFact(spark, f"{root}/fct_trades")
        self.dimension = AssetDimension(spark, f"{root}/dim_assets")
        self.tables = {
            "dim_assets": self.dimension.table,
            "fct_trades": self.fact.table,
            "mart_ohlcv": ohlcv.ohlcv_table(spark, f"{root}/mart_ohlcv"),
            "mart_investment_advisor": advisor.advisor_table(
                spark, f"{root}/mart_investment_advisor"
            ),
        }
        self._views: dict[str, DataFrame] = {}

    def read(self, model_name: str) -> DataFrame:
        """Return a table's latest published snapshot, or a staging view over the sources of the last refresh."""
        return (
            self.tables[model_name].read()
            if model_name in self.tables
            else self._views[model_name]
        )

    def refresh(
        self, sources: Sources, on_built: Callable[[str], None] | None = None
    ) -> BuildReport:
        """Build every model whose inputs passed their checks, and register the models as temp views.

        Tables are validated before publishing, so readers keep the last valid snapshot after a failed
        check or a crash, and rerunning is always safe. ``on_built`` is called with each passing model's
        name before the next layer starts.
        """
        self._views = _build_views(sources, STAGING)
        results: dict[str, Failures] = {}
        report = BuildReport(results)
        for layer in LAYERS:
            valid_inputs = {*Sources._fields, *filter(report.passed, results)}
            ready_models = [
                model for model in layer if valid_inputs.issuperset(model.inputs)
            ]
            layer_results = run_concurrently(
                self.spark, *[partial(self._build, model) for model in ready_models]
            )
            for model, failures in zip(ready_models, layer_results, strict=True):
                results[model.name] = failures
                if on_built is not None and report.passed(model.name):
                    on_built(model.name)
        _register_temp_views(self._views | self._published())
        if not report.succeeded:
            log.error(
                "build failed for %s",
                ", ".join(m.name for m in MODELS if not report.passed(m.name)),
            )
        return report

    def refresh_with_retry(
        self,
        sources: Sources,
        retries: int = 1,
        delay_seconds: float = 300,
        on_built: Callable[[str], None] | None = None,
        on_failure: Callable[[Exception], None] | None = None,
    ) -> BuildReport:
        """Refresh, retrying on exceptions. Failed checks are not retried because the data would be the same."""
        for _ in range(retries):
            try:
                return self.refresh(sources, on_built)
            except Exception as error:
                log.warning(
                    "build stopped (%s); trying again in %s seconds",
                    error,
                    delay_seconds,
                )
                if on_failure is not None:
                    on_failure(error)
                time.sleep(delay_seconds)
        return self.refresh(sources, on_built)

    def register_views(self, sources: Sources | None = None) -> None:
        """Register published tables as temp views, plus the raw and staging layers if ``sources`` is given."""
        _register_temp_views(
            self._published() | (_build_views(sources, STAGING) if sources else {})
        )

    def inventory(self, report: BuildReport) -> DataFrame:
        """Return row, symbol and check counts for each model that passed in ``report``."""

        def summarize_model(model: Model) -> DataFrame:
            symbol_counts = self.read(model.name).groupBy("symbol").count()
            failures = report.results[model.name]
            return symbol_counts.agg(
                lit(model.name).alias("model"),
                lit(model.materialization).alias("materialization"),
                zeroifnull(F.sum("count")).alias("row_count"),
                F.count("symbol").alias("symbol_count"),
                lit(len(failures)).alias("checks_run"),
                lit(sum(count > 0 for count in failures.values())).alias(
                    "checks_failed"
                ),
            )

        return union_by_name(
            [summarize_model(model) for model in MODELS if report.passed(model.name)]
        )

    def _published(self) -> dict[str, DataFrame]:
        return {
            name: table.read() for name, table in self.tables.items() if table.exists()
        }

    def _build(self, model: Model) -> Failures:
        inputs = [self.read(name) for name in model.inputs]
        audit = model.checks.enforce
        try:
            if model.materialization == "view":
                audit(self._views[model.name])
            elif model is DIMENSION:
                self.dimension.update(model.select(*inputs))
            elif model.materialization == "table":
                self.tables[model.name].replace(model.select(*inputs), audit=audit)
            elif self.full_refresh:
                self.fact.reload(*inputs, checks=model.checks)
            else:
                self.fact.load(*inputs, checks=model.checks)
        except QualityError as error:
            log.error("%s: %s", model.name, error)
            return error.failures
        return dict.fromkeys(model.checks.names(), 0)


def query_live(sources: Sources, query: str) -> DataFrame:
    """Run a SQL query against the raw tables and all models without a build.

    Models are registered as views over the current sources, so only what the query needs is computed.
    """
    _register_temp_views(_build_views(sources, MODELS))
    return sources.assets.sparkSession.sql(query)


def _build_views(sources: Sources, models: Iterable[Model]) -> dict[str, DataFrame]:
    views = sources._asdict()
    for model in models:
        views[model.name] = model.select(*[views[name] for name in model.inputs])
    return views


def _register_temp_views(views: Mapping[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
