"""Load strategies for the trade fact table: incremental append, or upsert by trade key."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tickmart.functions.clock import ingest_date, utc_date
from tickmart.marts.staging import deduplicate_trades, trade_facts
from tickmart.operators.joins import is_broadcastable, semi_join_by_hash
from tickmart.quality.checks import Checks
from tickmart.sources.schemas import TIMESTAMP_TO_DATE_COLUMN
from tickmart.sources.scratch import materialize, scratch_scope
from tickmart.sources.table import Table, collect_partition_values

FACT_ORDER = ("symbol", "trade_timestamp")
FACT_CHECKS = Checks(unique="trade_key", not_null=("trade_key", "symbol"))
# The ingestion timestamp is required to compare a trade with duplicates that arrive later.
MERGE_CHECKS = Checks(
    unique=FACT_CHECKS.unique, not_null=(*FACT_CHECKS.not_null, "ingested_at")
)


def watermark_column(trades: DataFrame) -> str:
    """Return the storage timestamp column: the collector's ``stored_at`` if present, otherwise ``ingested_at``."""
    return "stored_at" if "stored_at" in trades.columns else "ingested_at"


class IncrementalFact:
    """An append-only fact table partitioned by ``load_run``.

    The watermark tracks storage time, so a trade is loaded by the first run after it reaches the
    raw table, regardless of when it was executed or received.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, partition_by="load_run", sort_by=FACT_ORDER, clustered=True
        )

    def next_run(self) -> int:
        """Return the run number following the last run that wrote to the table."""
        return (self.table.last_batch() or 0) + 1

    def high_water_mark(self, trades: DataFrame) -> Column | None:
        """Return the maximum loaded value of the :func:`watermark_column` of ``trades``, as a literal.

        It is nearly always in the latest load, so filtering on that load's maximum lets Parquet statistics skip the rest.
        """
        load_runs = self.table.partitions()
        watermark_col = watermark_column(trades)
        if not load_runs:
            return None
        loaded = self.table.read()
        if watermark_column(loaded) != watermark_col:
            raise ValueError(
                f"the fact was loaded by {watermark_column(loaded)}, not {watermark_col}: it needs a full refresh"
            )
        lower_bound = (
            self.table.read([max(load_runs, key=int)])
            .agg(F.max(watermark_col))
            .scalar()
        )
        micros = (
            loaded.filter(col(watermark_col) >= lower_bound)
            .agg(unix_micros(F.max(watermark_col)))
            .first()[0]
        )
        return timestamp_micros(lit(micros))

    def pending(self, staged_trades: DataFrame, *, strict: bool = False) -> DataFrame:
        """Return fact rows for trades not yet loaded, pruning date partitions before the watermark.

        Ticks with the same ``stored_at`` become visible atomically. However, ``ingested_at`` has second
        precision, so a trade stored after a load can have a timestamp equal to the watermark. Unless
        ``strict`` is set, these trades are found by an anti join against the keys loaded for that second.
        """
        watermark = self.high_water_mark(staged_trades)
        watermark_col = watermark_column(staged_trades)
        if watermark is None:
            return trade_facts(staged_trades)
        if TIMESTAMP_TO_DATE_COLUMN[watermark_col] in staged_trades.columns:
            staged_trades = staged_trades.filter(
                col(TIMESTAMP_TO_DATE_COLUMN[watermark_col]) >= utc_date(watermark)
            )
        facts = trade_facts(staged_trades)
        new_facts = facts.filter(col(watermark_col) > watermark)
        if strict or watermark_col == "stored_at":
            return new_facts
        loaded_keys = (
            self.table.read()
            .filter(col(watermark_col) == watermark)
            .select("trade_key")
        )
        return new_facts.unionByName(
            facts.filter(col(watermark_col) == watermark).join(
                loaded_keys, "trade_key", "left_anti"
            )
        )

    def load(
        self,
        staged_trades: DataFrame,
        *,
        run: int | None = None,
        strict: bool = False,
        checks: Checks = Checks(),
    ) -> None:
        """Append any :meth:`pending` trades. Only their keys are validated against the existing rows."""
        pending_facts = self.pending(staged_trades, strict=strict)
        run = run or self.next_run()
        is_initial_load = not self.table.exists()
        if is_initial_load or not pending_facts.isEmpty():
            with scratch_scope(self.table.spark):
                audit = (
                    checks.enforce
                    if is_initial_load
                    else partial(checks.enforce, changed=pending_facts)
                )
                self.table.append(
                    pending_facts.withColumn("load_run", lit(run)),
                    audit=audit,
                    batch=run,
                )

    def reload(self, staged_trades: DataFrame, *, checks: Checks = Checks()) -> None:
        """Fully refresh the fact table. Use this after the raw table has been rebuilt."""
        run = self.next_run()
        facts = trade_facts(staged_trades).withColumn("load_run", lit(run))
        self.table.replace(facts, audit=checks.enforce, batch=run)


class MergedFact:
    """A fact table deduplicated by trade key, for deliveries that overlap or arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by="ingest_date", sort_by=FACT_ORDER)

    def read(self) -> DataFrame:
        """Return the stored trades, with the ``delivery_no`` that last wrote each."""
        return self.table.read().drop("ingest_date")

    def merge(self, staged_trades: DataFrame, delivery_no: int) -> None:
        """Insert new trades, and replace an existing trade only if the incoming one was ingested earlier.

        Existing trades are matched on key and timestamp alone, and a trade with no key conflict is
        shuffled only for the write. Only partitions with replaced rows are rewritten. Replaying a
        delivery is a no-op.
        """
        incoming = trade_facts(staged_trades).select(
            "*", lit(delivery_no).alias("delivery_no"), ingest_date()
        )
        is_initial_load = not self.table.exists()
        existing = incoming.limit(0) if is_initial_load else self.table.read()
        with scratch_scope(self.table.spark):
            candidates = (
                incoming if is_initial_load else self._without_repeats(incoming)
            )
            if not is_initial_load and candidates.isEmpty():
                return
            inserts, conflicts, existing_keys = _split_by_key_conflict(
                candidates, _select_existing_keys(existing)
            )
            resolved = materialize(
                deduplicate_trades(conflicts, "trade_key")
                .join(existing_keys, "trade_key", "left")
                .filter(_should_upsert())
            )
            upserts = inserts.unionByName(resolved.drop("known_at", "known_date"))
            if is_initial_load:
                self.table.append(upserts, audit=MERGE_CHECKS.enforce)
            elif not upserts.isEmpty():
                self._apply(upserts, resolved.filter(isnotnull("known_date")))

    def _without_repeats(self, incoming: DataFrame) -> DataFrame:
        """Drop trades already stored in the delivery's date partitions with the same or an earlier ingestion time."""
        overlapping_dates = sorted(
            self.table.partitions().intersection(
                collect_partition_values(incoming, "ingest_date")
            )
        )
        if not overlapping_dates:
            return incoming
        in_existing_partition = (
            col("ingest_date")
            .isin(list(map(date.fromisoformat, overlapping_dates)))
            .eqNullSafe(True)
        )
        overlapping = incoming.filter(in_existing_partition)
        earliest_by_key = (
            overlapping.select("trade_key", "ingested_at")
            .unionByName(
                _select_existing_keys(self.table.read(overlapping_dates)),
                allowMissingColumns=True,
            )
            .groupBy("trade_key")
            .agg(
                F.min("ingested_at").alias("ingested_at"),
                F.min("known_at").alias("known_at"),
            )
        )
        remaining = materialize(
            semi_join_by_hash(
                overlapping, earliest_by_key.filter(_should_upsert()), "trade_key"
            )
        )
        return incoming.filter(~in_existing_partition).unionByName(remaining)

    def _apply(self, upserts: DataFrame, updates: DataFrame) -> None:
        affected_dates = collect_partition_values(updates, "known_date")
        unchanged = self.table.read(affected_dates).join(
            updates.select("trade_key"), "trade_key", "left_anti"
        )
        audit = partial(MERGE_CHECKS.enforce, changed=upserts)
        self.table.replace_partitions(
            unchanged.unionByName(upserts), affected_dates, audit=audit
        )


def _select_existing_keys(existing: DataFrame) -> DataFrame:
    return existing.select(
        "trade_key",
        col("ingested_at").alias("known_at"),
        col("ingest_date").alias("known_date"),
    )


def _should_upsert() -> Column:
    return isnull("known_at") | (col("ingested_at") < col("known_at"))


def _split_by_key_conflict(
    candidates: DataFrame, existing_keys: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return candidates with a guaranteed unique key, candidates that may conflict, and the matching existing keys.

    Only key hashes are shuffled for the split; hash collisions are resolved later by exact key comparison.
    If there are too many duplicate hashes to broadcast, all rows are treated as potential conflicts.
    """
    key_hash = xxhash64("trade_key")
    if not existing_keys.isEmpty() and is_broadcastable(candidates):
        existing_keys = semi_join_by_hash(existing_keys, candidates, "trade_key")
    hash_counts = (
        candidates.select("trade_key")
        .union(existing_keys.select("trade_key"))
        .groupBy(key_hash.alias("_shared"))
        .count()
    )
    duplicate_hashes = materialize(
        hash_counts.filter(col("count") > 1).select("_shared")
    )
    if not is_broadcastable(duplicate_hashes):
        return candidates.limit(0), candidates, existing_keys
    join_args = broadcast(duplicate_hashes), key_hash == col("_shared")
    return (
        candidates.join(*join_args, "left_anti"),
        candidates.join(*join_args, "left_semi"),
        existing_keys.join(*join_args, "left_semi"),
    )
