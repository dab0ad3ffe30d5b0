"""Exact deduplication as a stateful streaming query, using only DataFrame functions.

Texts are duplicates if they are identical after removing ASCII whitespace. A RocksDB state store with no TTL
maps each SHA-256 digest to the id and locator (file and row) of the first document with that digest.
A later document with the same digest is a duplicate candidate: both texts are fetched by locator and
compared byte for byte before the ledger records them as duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    isnull,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tickmart.llm.steps import select_texts
from tickmart.llm.words import WHITESPACE
from tickmart.operators.joins import broadcast_if_small, salted_join
from tickmart.session import settings, get_shuffle_partitions
from tickmart.sources.dataset import DEFAULT_BATCH_BYTES, read_file_stream
from tickmart.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_tables,
)
from tickmart.sources.sinks import for_each_batch, require_single_stream_writer
from tickmart.sources.table import RETAINED_SNAPSHOTS, Batch, Table

_SOURCE_SCHEMA = "doc_id bigint, text string"
_LEDGER_SCHEMA = "doc_id bigint, code_points int, digest binary, content_key binary"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # An executor may host many state partitions, so share one memory budget and disable disk preallocation.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of ``content`` as 32 bytes."""
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates documents streamed from Parquet files at ``source``, storing state and ledger in ``folder``.

    Source files must stay in place because locators reference them. The stream can be stopped and
    restarted at any time, and each document is deduplicated against all earlier ones, regardless of age.
    """

    spark: SparkSession
    source: str
    folder: str
    batch_bytes: int = DEFAULT_BATCH_BYTES
    digest: Callable[[Column], Column] = sha256

    def start(self, interval: float | None = None) -> StreamingQuery:
        """Process new files every ``interval`` seconds, or process the available files and stop if ``None``."""
        self._ledger.create(_LEDGER_SCHEMA)
        new_docs = _select_texts_with_locator(
            read_file_stream(
                self.spark, self.source, _SOURCE_SCHEMA, batch_bytes=self.batch_bytes
            )
        ).select(
            self.digest(_normalized_content()).alias("digest"),
            "doc_id",
            "locator",
            length("text").alias("code_points"),
        )
        # current_timestamp() is the micro-batch timestamp, so it is unchanged when a batch is replayed.
        arrival_order = struct(
            current_timestamp().alias("seen_at"), "doc_id", "locator"
        )
        state = (
            new_docs.withColumn("arrival", arrival_order)
            .groupBy("digest")
            .agg(F.min("arrival").alias("first"))
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        with settings(self.spark, _STATE_STORE_CONF | shuffle_conf):
            docs_and_state = new_docs.unionByName(state, allowMissingColumns=True)
            return for_each_batch(docs_and_state, self.folder, interval, self._record)

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each processed document.

        Each duplicate group keeps the text with the most code points, breaking ties by smallest id. Null, empty
        and blank texts form one group. Repeated rows are each counted and get the same result. Rows with a
        null id are dropped, and other source columns are not read.
        """
        ledger = self._ledger.read()
        keep_id = F.min(struct(-col("code_points"), "doc_id"))["doc_id"]
        groups = ledger.groupBy("content_key").agg(
            keep_id.alias("keep_id"), count("*").alias("group_size")
        )
        return salted_join(
            ledger,
            materialize(groups),
            "content_key",
            size="group_size",
            spread_by="doc_id",
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            (col("doc_id") == col("keep_id")).alias("kept"),
            "digest",
        )

    @cached_property
    def _ledger(self) -> Table:
        return Table(self.spark, self.folder, kept_states=RETAINED_SNAPSHOTS)

    def _record(self, docs_and_state: DataFrame, batch: Batch) -> None:
        require_single_stream_writer(self._ledger, batch)
        with short_lived_tables(self.spark) as materialize_temp:
            # State is committed only when the batch is computed, so materialize it even on replay.
            batch_df = materialize_temp(docs_and_state)
            if self._ledger.has_batch(batch):
                return
            new_docs = batch_df.filter(isnull("first")).drop("first")
            digests = batch_df.groupBy("digest").agg(
                F.max("first.locator").alias("original"),
                count("locator").alias("arrivals"),
            )
            matched = materialize_temp(
                salted_join(
                    new_docs,
                    materialize_temp(digests),
                    "digest",
                    size="arrivals",
                    spread_by="locator",
                )
            )
            is_candidate = col("locator") != col("original")
            entries = self._compare(
                matched.filter(is_candidate), materialize_temp
            ).unionByName(
                matched.filter(~is_candidate).select(
                    "doc_id",
                    "code_points",
                    "digest",
                    col("digest").alias("content_key"),
                )
            )
            self._ledger.append(entries, batch=batch)

    def _compare(
        self, candidates: DataFrame, materialize_temp: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Verify duplicate candidates and return their ledger rows. Hash collisions are keyed by digest and content."""
        contents = materialize_temp(
            self._fetch(
                candidates.select(
                    explode(array("locator", "original")).alias("locator")
                ),
                materialize_temp,
            )
        )
        originals = (
            candidates.groupBy("original")
            .count()
            .join(contents.toDF("original", "original_content"), "original")
        )
        candidates_with_content = candidates.join(contents, "locator")
        pairs = salted_join(
            candidates_with_content,
            materialize_temp(originals),
            "original",
            size="count",
            spread_by="locator",
        )
        is_duplicate = col("content") == col("original_content")
        content_key = when(is_duplicate, col("digest")).otherwise(
            concat("digest", "content")
        )
        return pairs.select(
            "doc_id", "code_points", "digest", content_key.alias("content_key")
        )

    def _fetch(
        self, locators: DataFrame, materialize_temp: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the normalized ``content`` at each ``locator``, opening only the referenced files."""
        paths = [
            row[0]
            for row in locators.select(_decode_path(col("locator.file")))
            .distinct()
            .collect()
        ]
        locator_hashes = materialize_temp(
            locators.select(xxhash64("locator").alias("mark")).distinct()
        )
        docs = _select_texts_with_locator(
            self.spark.read.schema(_SOURCE_SCHEMA).parquet(*paths)
        )
        docs = docs.join(
            broadcast_if_small(locator_hashes),
            xxhash64("locator") == col("mark"),
            "left_semi",
        )
        return docs.select("locator", _normalized_content().alias("content"))


def deduplicate_files(spark: SparkSession, source: str) -> DataFrame:
    """Stream the files at ``source`` once, with fresh state, and return :meth:`ExactDeduplicator.decisions`."""
    deduplicator = ExactDeduplicator(
        spark, source, create_scratch_folder(spark, "exact-dedup")
    )
    deduplicator.start().awaitTermination()
    return deduplicator.decisions()


def _select_texts_with_locator(docs: DataFrame) -> DataFrame:
    locator = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )
    return select_texts(docs, locator.alias("locator"))


def _decode_path(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _normalized_content() -> Column:
    # Literal replacements operate on bytes and are several times faster than a regex.
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, col("text")
    ).cast("binary")
