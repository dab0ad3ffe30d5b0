"""An exact Jaccard self-join of word shingles, by partitioning their universe (Deng et al., 2015).

Within a size band, shingles are hashed into segments. Matching sets differ in few shingles, so by the
pigeonhole principle any large enough choice of segments includes one where they are equal or differ
by a single shingle. The cost of a key is the number of sets that have it. For each segment, a set
emits no key, its subset, or its subset plus the one-deletion neighbourhood, chosen so as to prune
its costliest keys. All sets rank keys in the same order, so two matching sets both emit their
cheapest common key.

Deletions multiply the number of keys, so they are generated only for sets that cannot avoid a costly
subset (flagged ``crowded``). Any match that involves an unflagged set is found by subsets alone.

Candidate pairs are never enumerated. Sets that emit the same key are grouped under one pivot set,
and groups are verified against the actual words in tiles of bounded size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tickmart.llm import arrays
from tickmart.llm.shingles import ShingleSets
from tickmart.llm.steps import (
    frees_memory,
    deduplicate_by_id,
    limit_arrow_batch_size,
    select_texts,
    workspace,
)
from tickmart.llm.words import text_slices
from tickmart.operators.components import connected_components
from tickmart.operators.joins import (
    broadcast_if_small,
    broadcast_or_salted_join,
    salted_join,
)
from tickmart.sources.scratch import materialize

CHEAP_KEY_SETS = 16
BLOCK_DOCS = 96
# Blocks that are compared pairwise are larger, because a text is shuffled once per block it is compared with.
STRAY_BLOCK_DOCS = 1024
BLOCK_SHINGLES = 200_000

_MEMBER = ["pivot", "doc_id"]
_SET_SCHEMA = (
    "doc_id bigint, digest binary, n_shingles bigint, "
    "bands array<struct<band: bigint, spare: bigint, keys: array<bigint>>>"
)
_KEY_SCHEMA = "doc_id bigint, band bigint, spare bigint, segments bigint, key bigint, segment bigint, whole boolean"


class SimilarityConfig(NamedTuple):
    """Sets of ``width``-word shingles match if their intersection is at least ``percent`` of their union."""

    width: int = 5
    percent: int = 80


def find_similar_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per ``doc_id``.

    Text is split on whitespace and A-Z is lowercased. A text with too few words is one shingle; a
    null, empty or blank text has none and matches nothing. The similarity threshold is inclusive.
    Rows are deduplicated by ``doc_id``, keeping the greatest text. Rows with a null ``doc_id``
    are dropped, and other columns are ignored.
    """
    if config.width < 1 or not 0 < config.percent <= 100:
        raise ValueError(
            f"shingles need a word and the threshold must be 1 to 100: {config}"
        )
    with limit_arrow_batch_size(docs.sparkSession), workspace(
        docs.sparkSession
    ) as persist_result:
        corpus = deduplicate_by_id(select_texts(docs))
        sets = materialize(_build_shingle_sets(corpus, config))
        duplicates = materialize(_copies(sets))
        deduplicated = sets.join(
            broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        subsets = deduplicated.select("doc_id", inline("bands"))
        postings = _allocate_subsets(
            subsets.select("doc_id", "band", "spare", explode("keys").alias("key"))
        )

        cost_flags = materialize(
            postings.groupBy("doc_id").agg(
                (F.max("cost") > CHEAP_KEY_SETS).alias("crowded")
            )
        )
        candidates = materialize(corpus.join(broadcast_if_small(cost_flags), "doc_id"))
        deletion_postings = _allocate_with_deletions(
            _build_keys_with_deletions(candidates.filter("crowded"), config)
        )
        groups = _build_candidate_groups(
            postings.filter(col("cost") <= CHEAP_KEY_SETS).unionByName(
                deletion_postings
            )
        )
        members = materialize(
            groups.join(sets.select("doc_id", "n_shingles"), "doc_id")
        )

        edges = _verify_candidates(members, candidates.drop("crowded"), config)
        components = connected_components(materialize(edges.union(duplicates)))
        labelled = sets.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return persist_result(
            labelled.select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
        )


def _build_shingle_sets(corpus: DataFrame, config: SimilarityConfig) -> DataFrame:
    @frees_memory
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = ShingleSets(batch["text"], config.width)
            sigs = sets.signatures(config.percent, deletions=False)
            fields = (
                sigs.band,
                sigs.spare,
                arrays.to_list_array(sigs.keys, sigs.offsets),
            )
            entries = pa.StructArray.from_arrays(fields, ["band", "spare", "keys"])
            bands = arrays.to_list_array(
                entries,
                arrays.lengths_to_offsets(np.bincount(sigs.row, minlength=len(batch))),
            )
            yield batch.drop_columns("text").append_column(
                "n_shingles", sets.sizes
            ).append_column("bands", bands)

    return corpus.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
        compute_signatures, _SET_SCHEMA
    )


def _copies(sets: DataFrame) -> DataFrame:
    """Return an edge from each exact duplicate to its canonical document, the smallest id with the same text."""
    non_empty = sets.filter(col("n_shingles") > 0).select("doc_id", "digest")
    groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("rows")
    )
    duplicate_groups = materialize(groups.filter(col("rows") > 1))
    duplicates = salted_join(
        non_empty, duplicate_groups, "digest", size="rows", spread_by="doc_id"
    )
    return duplicates.filter(col("doc_id") != col("root")).select("doc_id", "root")


def _build_keys_with_deletions(
    corpus: DataFrame, config: SimilarityConfig
) -> DataFrame:
    @frees_memory
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sigs = ShingleSets(batch["text"], config.width).signatures(
                config.percent, deletions=True
            )
            doc_id = batch["doc_id"].to_numpy()[sigs.row]
            segments = sigs.segments[sigs.offsets[1:] - 1] + 1
            entries = {
                "doc_id": doc_id,
                "band": sigs.band,
                "spare": sigs.spare,
                "segments": segments,
            }
            repeated = {
                name: np.repeat(values, np.diff(sigs.offsets))
                for name, values in entries.items()
            }
            yield pa.record_batch(
                repeated
                | {"key": sigs.keys, "segment": sigs.segments, "whole": sigs.whole}
            )

    return corpus.select("doc_id", "text").mapInArrow(compute_signatures, _KEY_SCHEMA)


def _allocate_subsets(keys: DataFrame) -> DataFrame:
    costs = keys.groupBy("key").agg(count("*").alias("cost"))
    return _prune_costliest_keys(keys, costs, units=lit(1), leads=lit(True))


def _allocate_with_deletions(keys: DataFrame) -> DataFrame:
    """Select the subset and deletion keys that each set emits.

    Pruning any key of a segment spends its second unit, and pruning the subset spends its first. A key
    that is not a whole subset of any set could only detect a difference of two, so it is never needed.

    A subset that no other set has, even as a deletion, implies one difference from every other set, and
    these differences add up across a pair. So in any matching pair, one set has at most half of the allowed
    differences in such subsets and is flagged ``leads``. This avoids verifying large groups of pages that
    share a template but differ too much to match.
    """
    costs = keys.groupBy("key").agg(
        count("*").alias("cost"), F.max("whole").alias("needed")
    )
    is_first_in_segment = row_number().over(_cost_desc_window("segment")) == 1
    units = is_first_in_segment.cast("int") + col("whole").cast("int")
    unshared_count = col("segments") - count_if("whole").over(
        Window.partitionBy("doc_id", "band")
    )
    leads = 2 * unshared_count < 2 * col("segments") - col("spare")
    return _prune_costliest_keys(
        keys, costs.filter("needed").drop("needed"), units, leads
    )


def _prune_costliest_keys(
    keys: DataFrame, costs: DataFrame, units: Column, leads: Column
) -> DataFrame:
    """Drop unshared keys, which cannot match, then prune each set's costliest keys up to its spare ``units``."""
    shared = salted_join(
        keys,
        materialize(costs.filter(col("cost") > 1)),
        "key",
        size="cost",
        spread_by="doc_id",
    )
    ranked = shared.repartition("doc_id", "band").withColumn("units", units)
    ranked = ranked.withColumns(
        {
            "spent": F.sum("units").over(_cost_desc_window()),
            "centrality": F.sum("cost").over(Window.partitionBy("doc_id", "band")),
            "leads": leads,
        }
    )
    postings = ranked.filter(col("spent") > col("spare"))
    return materialize(postings.select("doc_id", "key", "cost", "centrality", "leads"))


def _cost_desc_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy("doc_id", "band", *partition_cols).orderBy(
        desc("cost"), desc("key")
    )


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Return (``pivot``, ``doc_id``) rows such that all sets that emit the same key share a group.

    A key's ``host`` is its highest-centrality set, and its pivot is the highest-centrality set that shares a
    key with that host. Near-duplicates share many keys, but nearly all of them resolve to the same pivot.
    """
    most_central = F.max(struct("centrality", "doc_id")).alias("central")
    key_stats = postings.groupBy("key").agg(
        most_central, count("*").alias("rows"), F.max("leads").alias("led")
    )
    key_stats = materialize(key_stats.filter((col("rows") > 1) & col("led")))
    doc_hosts = salted_join(
        postings.select("doc_id", "key"),
        key_stats,
        "key",
        size="rows",
        spread_by="doc_id",
    )
    doc_hosts = materialize(
        doc_hosts.select(
            "doc_id", "central", col("central.doc_id").alias("host")
        ).distinct()
    )
    pivots = doc_hosts.groupBy(col("doc_id").alias("host")).agg(
        F.max("central")["doc_id"].alias("pivot")
    )
    hosts = materialize(doc_hosts.groupBy("host").count().join(pivots, "host"))
    return (
        salted_join(doc_hosts, hosts, "host", size="count", spread_by="doc_id")
        .select(_MEMBER)
        .distinct()
    )


def _verify_candidates(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges with the same connectivity as the matching pairs in the groups.

    Each block of a group is first verified with the pivot. Members connected to the pivot in this pass need
    no comparison with each other. Only the unmatched members of multi-block groups are then compared with
    every block, skipping those with too many unshared shingles to reach the threshold.
    """
    blocked = materialize(
        _assign_blocks(members, materialize(_count_blocks(members, BLOCK_DOCS)))
    )
    block_ids = when(
        col("doc_id") == col("pivot"), _index_sequence("blocks")
    ).otherwise(array("block"))
    with_texts = blocked.join(candidates, "doc_id")
    first_pass = materialize(
        _link_tiles(
            with_texts.withColumn("block", explode(block_ids)), ["block"], config
        )
    )
    edges = first_pass.select("doc_id", "root")

    unmatched = blocked.filter(col("blocks") > 1).join(
        first_pass.filter(~col("attached")), _MEMBER, "left_semi"
    )
    unmatched = materialize(unmatched.select(*_MEMBER, "rows"))
    if not unmatched.isEmpty():
        groups = materialize(unmatched.select("pivot", "rows").distinct())
        affected = broadcast_or_salted_join(
            members, groups, "pivot", size="rows", spread_by="doc_id"
        ).drop("rows")
        linkable = materialize(
            _filter_linkable_members(
                materialize(affected.join(candidates, "doc_id")), config
            )
        )
        unmatched = materialize(linkable.join(unmatched, _MEMBER, "left_semi"))
        edges = edges.union(
            _link_unmatched_members(unmatched, linkable, config).select(
                "doc_id", "root"
            )
        )
    return edges.filter(col("doc_id") != col("root"))


def _filter_linkable_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep members that share enough shingles with their whole group to possibly match its smallest set."""

    @frees_memory
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = ShingleSets(batch["text"], config.width)
            group_hashes = (
                sets.hashes().view(np.int64) + batch["pivot"].to_numpy()[sets.rows]
            )
            shingles, first_indices, doc_freqs = np.unique(
                group_hashes, return_index=True, return_counts=True
            )
            first_members = batch.select(_MEMBER).take(sets.rows[first_indices])
            yield first_members.append_column("shingle", shingles).append_column(
                "sets", doc_freqs
            )

    counts = members.mapInArrow(
        count_shingles, "pivot bigint, doc_id bigint, shingle bigint, sets bigint"
    )
    doc_freqs = counts.groupBy("pivot", "shingle").agg(
        F.sum("sets").alias("sets"), F.min("doc_id").alias("doc_id")
    )
    unshared = (
        doc_freqs.filter(col("sets") == 1)
        .groupBy(*_MEMBER)
        .agg(count("*").alias("private"))
    )
    sizes = materialize(
        members.groupBy("pivot").agg(
            F.min("n_shingles").alias("smallest"), count("*").alias("rows")
        )
    )
    with_sizes = broadcast_or_salted_join(
        members.join(unshared, _MEMBER, "left"),
        sizes,
        "pivot",
        size="rows",
        spread_by="doc_id",
    )
    size = col("n_shingles")
    percent = config.percent
    can_match = (size - zeroifnull("private")) * (100 + percent) >= (
        size + col("smallest")
    ) * percent
    return with_sizes.filter(can_match).select(members.columns)


def _link_unmatched_members(
    unmatched: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify each block of a group's unmatched members against each block of all its members."""
    unmatched_counts = _count_blocks(unmatched, STRAY_BLOCK_DOCS).select(
        "pivot", col("blocks").alias("stray_blocks")
    )
    block_counts = materialize(
        _count_blocks(members, STRAY_BLOCK_DOCS).join(unmatched_counts, "pivot")
    )
    tagged = unmatched.withColumn("is_stray", lit(True)).unionByName(
        members.withColumn("is_stray", lit(False))
    )
    row_block = array(pmod(xxhash64("doc_id"), col("stray_blocks")))
    tiles = (
        _assign_blocks(tagged, block_counts)
        .withColumn(
            "row",
            explode(
                when(col("is_stray"), row_block).otherwise(
                    _index_sequence("stray_blocks")
                )
            ),
        )
        .withColumn(
            "column",
            explode(
                when(col("is_stray"), _index_sequence("blocks")).otherwise(
                    array("block")
                )
            ),
        )
    )
    return _link_tiles(tiles, ["row", "column"], config)


def _count_blocks(members: DataFrame, docs_per_block: int) -> DataFrame:
    block_count = ceil(
        greatest(count("*") / docs_per_block, F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    return members.groupBy("pivot").agg(
        block_count.alias("blocks"), count("*").alias("rows")
    )


def _assign_blocks(members: DataFrame, counts: DataFrame) -> DataFrame:
    with_counts = salted_join(members, counts, "pivot", size="rows", spread_by="doc_id")
    return with_counts.withColumn("block", pmod(xxhash64("doc_id"), col("blocks")))


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _link_tiles(
    tiles: DataFrame, tile_cols: list[str], config: SimilarityConfig
) -> DataFrame:
    """Return each document's smallest connected id within its tile, and whether it is connected to the pivot."""

    def link_tile(tile: pa.Table) -> pa.Table:
        doc_ids, rows = np.unique(tile["doc_id"].to_numpy(), return_index=True)
        roots = _find_component_roots(
            ShingleSets(tile["text"].take(rows), config.width).links(config.percent)
        )
        pivot = tile["pivot"].to_numpy()[rows]
        in_pivot_component = np.isin(roots, roots[doc_ids == pivot])
        return pa.table(
            {
                "pivot": pivot,
                "doc_id": doc_ids,
                "root": doc_ids[roots],
                "attached": in_pivot_component,
            }
        )

    by_tile = tiles.select("pivot", *tile_cols, "doc_id", "text").groupBy(
        "pivot", *tile_cols
    )
    return by_tile.applyInArrow(
        link_tile, "pivot bigint, doc_id bigint, root bigint, attached boolean"
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency), dtype=np.int32)
    while (
        (min_adjacent_roots := np.where(adjacency, roots, len(roots)).min(axis=1))
        < roots
    ).any():
        roots = np.minimum(roots, min_adjacent_roots)
        roots = roots[roots]
    return roots
