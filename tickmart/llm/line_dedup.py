"""Near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008).

Each line's distinct tokens are sorted by ascending frequency, and only a prefix is added to an
inverted index. Two postings in the same list form a candidate pair if they pass the length filter, the
positional filter and a parity check on the line suffixes. Candidates are verified on the actual words.

A frequent token's posting list would grow with the corpus, so it is partitioned by a second shared token.
Similar lines are guaranteed to have one when the prefix is extended by one token (Wang et al., 2012).

One earlier match is enough to remove a line, so the first pass verifies only each line's best candidate.
Long posting lists are searched in blocks, with the list's earliest line replicated to every block. This
keeps the cost linear for large clusters of near-duplicates. A second pass checks unresolved lines against
all their candidates, in every block that could contain one.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bit_get,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickmart.llm import arrays
from tickmart.llm.shingles import ShingleSets
from tickmart.llm.steps import (
    VECTOR_SCHEMA,
    bucket_count,
    frees_memory,
    deduplicate_by_id,
    apply_per_bucket,
    limit_arrow_batch_size,
    sum_vectors,
    select_texts,
    split_vector,
    workspace,
)
from tickmart.llm.words import SLICE_ROW_BITS, Words, text_slices
from tickmart.operators.joins import broadcast_if_small, salted_join
from tickmart.session import settings
from tickmart.sources.scratch import materialize

PERCENT = 80
COUNTER_BITS = 22
FREQUENT_COUNT = 1024
# The number of token pairs is quadratic in the prefix length, so longer lines index single tokens only.
MAX_PAIRED_SIZE = 256
BLOCK_POSTINGS = 256
BUCKET_POSTINGS = 250_000

_PAIRS_AT_ONCE = 2**17
# Each token is packed into one sort key that orders a slice by line, then frequency class, then hash.
_RARITY_BITS = 6
_HASH_BITS = 64 - SLICE_ROW_BITS - _RARITY_BITS
# Postings are fixed-width, so Spark can skip checking the Arrow batch size after every row.
_UNMEASURED_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
_LINE = ["doc_id", "line_no"]
_PREFIX_SCHEMA = (
    "doc_id bigint, line_no int, high bigint, low bigint, size int, "
    "lists array<bigint>, positions array<int>, parities array<bigint>"
)
_CANDIDATE_SCHEMA = "doc_id bigint, line_no int, earlier_doc bigint, earlier_no int, list bigint, distance bigint, only boolean"


def deduplicate_lines(
    docs: DataFrame, percent: int = PERCENT, counter_bits: int = COUNTER_BITS
) -> DataFrame:
    """Remove each line whose token set has a Jaccard similarity of at least ``percent`` with an earlier line's.

    Lines are split on line feeds and ordered by ``doc_id``, then position. They are compared against the
    input, so the earlier line may itself be removed. Tokens are split on whitespace, with A-Z lowercased.
    The result has all columns of ``docs``, with the remaining lines as ``text``; ``n_lines`` and
    ``n_removed_lines`` are added, replacing any columns of the same name.

    Lines without tokens are always kept; a null text stays null and counts as one such line. Rows are
    deduplicated by ``doc_id``, keeping the greatest text, and rows with a null id are dropped. Token
    frequencies are tracked in ``2 ** counter_bits`` hashed counters, which affects only performance.
    """
    if not 0 < percent <= 100:
        raise ValueError("the threshold must be 1 to 100")
    docs = deduplicate_by_id(docs)
    corpus = select_texts(docs)
    with limit_arrow_batch_size(docs.sparkSession), workspace(
        docs.sparkSession
    ) as keep:
        lines = materialize(
            _drop_exact_duplicates(
                _build_prefix_index(
                    corpus, _broadcast_frequency_classes(corpus, counter_bits), percent
                )
            )
        )
        retained = lines.select(*_LINE).join(
            _find_near_duplicates(lines, corpus, percent), _LINE, "left_anti"
        )
        retained = keep(
            retained.groupBy("doc_id").agg(
                sort_array(collect_list("line_no")).alias("staying")
            )
        )

    def rebuild_text(lines: Column) -> Column:
        return array_join(
            transform(line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    line_nos = coalesce("staying", array())
    split_lines = split("text", "\n")
    n_lines = coalesce(array_size(split_lines), lit(1)).cast("bigint")
    columns = {name: col("row")[name] for name in docs.columns} | {
        # Bind the split to a lambda argument so it runs once. Catalyst would otherwise inline it for every line.
        "text": transform(
            array(split_lines),
            lambda lines: when(lines.isNotNull(), rebuild_text(lines)),
        )[0],
        "n_lines": n_lines,
        "n_removed_lines": n_lines - F.size(line_nos),
    }
    rows = docs.select("doc_id", struct("*").dropFields("text").alias("row"), "text")
    return rows.join(retained, "doc_id", "left").select(
        *(column.alias(name) for name, column in columns.items())
    )


def _broadcast_frequency_classes(corpus: DataFrame, counter_bits: int) -> Broadcast:
    """Count the corpus tokens in hashed counters and broadcast each counter's log-scale frequency class."""

    @frees_memory
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**counter_bits, np.float32)
        for batch in text_slices(batches):
            np.add.at(
                counts,
                (Words(batch["text"]).hashes() >> 64 - counter_bits).view(np.int64),
                np.float32(1),
            )
        if counts.any():
            yield split_vector(counts)

    counts = sum_vectors(
        corpus.select("text").mapInArrow(count_tokens, VECTOR_SCHEMA), 2**counter_bits
    )
    return corpus.sparkSession.sparkContext.broadcast(_frequency_class(counts))


def _frequency_class(counts: np.ndarray | int) -> np.ndarray:
    return np.minimum(2 * np.log2(counts + 1), 2**_RARITY_BITS - 1).astype(np.uint8)


def _explode_lines(corpus: DataFrame) -> DataFrame:
    return corpus.select(
        *corpus.drop("text").columns,
        posexplode(split("text", "\n")).alias("line_no", "text"),
    )


def _build_prefix_index(
    corpus: DataFrame, frequency_classes: Broadcast, percent: int
) -> DataFrame:
    """Return each line's 128-bit digest, token set ``size`` and postings."""
    frequent_class = int(_frequency_class(FREQUENT_COUNT))

    @frees_memory
    def index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens, sizes = _sort_token_sets(
                Words(batch["text"]), frequency_classes.value
            )
            indexed = batch.drop_columns("text").append_column(
                "size", sizes.astype(np.int32)
            )
            for name, column in _build_postings(
                tokens, sizes, percent, frequent_class
            ).items():
                indexed = indexed.append_column(name, column)
            yield indexed

    digest = {"high": xxhash64("text"), "low": xxhash64(lit(1), "text")}
    return (
        _explode_lines(corpus)
        .withColumns(digest)
        .mapInArrow(index_lines, _PREFIX_SCHEMA)
    )


def _sort_token_sets(
    words: Words, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct tokens, rarest first and packed as frequency class and hash, and the set sizes."""
    hashes = words.hashes()
    token_bits = _RARITY_BITS + _HASH_BITS
    counter_bits = len(classes).bit_length() - 1
    keys = (
        arrays.lengths_to_row_indices(words.counts) << _RARITY_BITS
        | classes[(hashes >> 64 - counter_bits).view(np.int64)]
    )
    keys = np.sort(keys.view(np.uint64) << _HASH_BITS | hashes >> 64 - _HASH_BITS)
    keys = keys[arrays.run_start_mask(keys)]
    return keys & 2**token_bits - 1, np.bincount(
        (keys >> token_bits).view(np.int64), minlength=len(words.counts)
    )


def _build_postings(
    tokens: np.ndarray, sizes: np.ndarray, percent: int, frequent_class: int
) -> dict[str, pa.Array]:
    """Build each line's postings: the list id, the number of skipped tokens and the suffix parity bitmap.

    Every token flips one of 64 bits, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference. Frequent tokens' lists, the only ones that can be long, have negative ids.
    """

    def can_pair(size: np.ndarray) -> np.ndarray:
        return (size * percent > 100) & (size <= MAX_PAIRED_SIZE)

    prefix_lengths = np.minimum(sizes, sizes * (100 - percent) // 100 + 1)
    line_offsets = arrays.lengths_to_offsets(sizes)
    line_idx = arrays.lengths_to_row_indices(prefix_lengths)
    position = arrays.ranges(0, prefix_lengths)
    first_idx = line_offsets[line_idx] + position
    is_frequent = tokens[first_idx] >> _HASH_BITS >= frequent_class
    all_matches_can_pair = can_pair(-(-sizes * percent // 100)) & can_pair(
        sizes * 100 // percent
    )
    emit_single = ~(is_frequent & all_matches_can_pair[line_idx])
    counts = emit_single + (is_frequent & can_pair(sizes)[line_idx]) * (
        prefix_lengths[line_idx] - position
    )

    prefix_idx = arrays.lengths_to_row_indices(counts)
    gap = arrays.ranges(1 - emit_single, counts)
    last_idx = first_idx[prefix_idx] + gap
    list_ids = tokens[last_idx] + arrays.mix64(tokens[first_idx[prefix_idx]]) * (
        gap > 0
    )
    prefix_xor = np.append(
        0, np.bitwise_xor.accumulate(np.uint64(1) << (tokens & 63)).view(np.int64)
    )
    columns = {
        "lists": list_ids.view(np.int64)
        | is_frequent[prefix_idx].astype(np.int64) << 63,
        "positions": (position[prefix_idx] + np.maximum(gap - 1, 0)).astype(np.int32),
        "parities": prefix_xor[last_idx]
        ^ prefix_xor[line_offsets[line_idx[prefix_idx] + 1]],
    }
    offsets = arrays.lengths_to_offsets(counts)[
        arrays.lengths_to_offsets(prefix_lengths)
    ]
    return {
        name: arrays.to_list_array(values, offsets) for name, values in columns.items()
    }


def _drop_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Keep each line's first occurrence and all lines without tokens. Spark drops most duplicates before the shuffle."""
    blank_line_key = when(col("size") == 0, struct(*_LINE))
    row_number = F.row_number().over(
        Window.partitionBy("high", "low", blank_line_key).orderBy(*_LINE)
    )
    return (
        lines.withColumn("copy_no", row_number)
        .where(col("copy_no") == 1)
        .drop("copy_no", "high", "low")
    )


def _find_near_duplicates(
    lines: DataFrame, corpus: DataFrame, percent: int
) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of lines that match an earlier line."""
    exploded = lines.select(
        *_LINE,
        "size",
        "positions",
        "parities",
        posexplode("lists").alias("entry", "list"),
    )
    posting_cols = get("positions", "entry").alias("position"), get(
        "parities", "entry"
    ).alias("parity")
    postings = exploded.select(*_LINE, "size", "list", *posting_cols)
    frequent_postings = materialize(postings.where(col("list") < 0))
    long_lists = materialize(_find_long_posting_lists(frequent_postings, percent))
    block_counts = broadcast_if_small(
        long_lists.select("list", "blocks", "leading_blocks")
    )
    in_index_prefix = _is_in_index_prefix(percent)
    blocks = col("blocks")
    leading_blocks = col("leading_blocks")
    indexed = (
        frequent_postings.join(block_counts, "list", "left")
        .unionByName(postings.where(col("list") >= 0), allowMissingColumns=True)
        .fillna({"blocks": 1, "leading_blocks": 1})
        .where(leading_blocks > 0)
        .withColumn(
            "block",
            pmod(
                F.hash(*_LINE), when(in_index_prefix, leading_blocks).otherwise(blocks)
            ),
        )
    )
    earliest = long_lists.select(
        "earliest.*", "blocks", "leading_blocks", _explode_blocks(blocks)
    )
    n_buckets = bucket_count(
        lines.sparkSession,
        lines.agg(F.sum(F.size("positions"))).first()[0],
        BUCKET_POSTINGS,
    )
    with settings(lines.sparkSession, _UNMEASURED_BATCHES):
        best_candidates = materialize(
            _select_best_candidates(
                _generate_candidates(indexed.unionByName(earliest), n_buckets, percent)
            )
        )
    matched = _verify_candidates(best_candidates, corpus, percent)

    long_list_lines = (
        frequent_postings.join(block_counts, "list")
        .where(leading_blocks > 0)
        .select(*_LINE, "list")
    )
    unresolved = best_candidates.select(*_LINE, explode("untried").alias("list")).union(
        long_list_lines
    )
    unresolved = materialize(unresolved.join(matched, _LINE, "left_anti"))
    if unresolved.isEmpty():
        return matched
    return matched.union(
        _verify_candidates(
            materialize(_find_all_candidates(unresolved, indexed, percent)),
            corpus,
            percent,
        )
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each line's nearest candidate. If it has others, ``untried`` holds the posting lists to search."""
    earlier = struct("distance", "earlier_doc", "earlier_no")
    is_only_candidate = F.min("only") & (
        F.min(earlier.dropFields("distance")) == F.max(earlier.dropFields("distance"))
    )
    untried = when(~is_only_candidate, collect_set("list")).alias("untried")
    per_line = candidates.groupBy(*_LINE).agg(F.min(earlier).alias("earlier"), untried)
    return per_line.select(*_LINE, "earlier.*", "untried")


def _find_all_candidates(
    unresolved: DataFrame, indexed: DataFrame, percent: int
) -> DataFrame:
    """Find all candidates of the unresolved lines, reading each posting list only up to its last unresolved document."""
    list_bounds = materialize(
        unresolved.groupBy("list").agg(F.max("doc_id").alias("last_doc"))
    )
    build_side = indexed.join(broadcast_if_small(list_bounds), "list").where(
        col("doc_id") <= col("last_doc")
    )
    build_side = materialize(build_side.drop("last_doc"))
    n_probe_blocks = when(_is_in_index_prefix(percent), col("blocks")).otherwise(
        col("leading_blocks")
    )
    probe_side = build_side.join(unresolved, [*_LINE, "list"], "left_semi").withColumn(
        "block", _explode_blocks(n_probe_blocks)
    )
    postings = probe_side.withColumn("probing", lit(True)).unionByName(
        build_side.withColumn("probing", lit(False))
    )
    n_buckets = bucket_count(indexed.sparkSession, postings.count(), BUCKET_POSTINGS)
    return (
        _generate_candidates(postings, n_buckets, percent)
        .select(*_LINE, "earlier_doc", "earlier_no")
        .distinct()
    )


def _is_in_index_prefix(percent: int) -> Column:
    """Check if a posting is early enough in its line to match an equal or longer line. Every pair needs such a posting."""
    return col("position").cast("bigint") * (100 + percent) <= col("size").cast(
        "bigint"
    ) * (100 - percent)


def _find_long_posting_lists(postings: DataFrame, percent: int) -> DataFrame:
    """Return multi-block posting lists with their total and index-prefix block counts and ``earliest`` posting."""
    sizes = {
        "blocks": count("*"),
        "leading_blocks": count_if(_is_in_index_prefix(percent)),
    }
    blocks = [
        ceil(size / BLOCK_POSTINGS).cast("int").alias(name)
        for name, size in sizes.items()
    ]
    earliest = F.min(struct(*postings.columns)).alias("earliest")
    return (
        postings.where(col("list") < 0)
        .groupBy("list")
        .agg(*blocks, earliest)
        .where(col("blocks") > 1)
    )


def _explode_blocks(blocks: Column) -> Column:
    return explode(sequence(lit(0), blocks - 1)).alias("block")


def _generate_candidates(
    postings: DataFrame, n_buckets: int, percent: int
) -> DataFrame:
    """Generate candidates per block: all those of ``probing`` postings if that column exists, otherwise only the best."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return pa.concat_tables(_filter_pairs(bucket, percent))

    # Assign a list's blocks round-robin, so they share a bucket only when they outnumber the buckets.
    bucket = pmod(F.hash("list").cast("bigint") + col("block"), lit(n_buckets)).cast(
        "int"
    )
    bucketed = postings.withColumn("bucket", bucket).drop("blocks", "leading_blocks")
    return apply_per_bucket(bucketed, n_buckets, search_bucket, _CANDIDATE_SCHEMA)


def _filter_pairs(bucket: pa.Table, percent: int) -> Iterator[pa.Table]:
    """Yield pairs that pass the filters, assuming they share no skipped token. This holds in at least one posting list."""
    block_keys = arrays.mix64(bucket["list"].to_numpy().view(np.uint64)) + bucket[
        "block"
    ].to_numpy().astype(np.uint64)
    sort_keys = pd.factorize(block_keys)[0] << 32 | bucket["size"].to_numpy()
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    columns = {name: bucket[name].to_numpy()[order] for name in bucket.column_names}
    doc_id = columns["doc_id"]
    line_no = columns["line_no"]
    position = columns["position"]
    size = columns["size"].astype(np.int64)
    parity = columns["parity"].view(np.uint64)
    # Length filter, tightened by position: the suffix must be long enough to reach the required overlap.
    max_size = np.clip(
        (size - position) * (100 + percent) // percent - size, 0, 2**32 - 1
    )
    next_idx = np.arange(1, len(sort_keys) + 1)
    pair_counts = np.maximum(
        np.searchsorted(sort_keys, sort_keys - size + max_size, "right") - next_idx, 0
    )
    for chunk in arrays.iter_chunks(pair_counts, _PAIRS_AT_ONCE):
        short = chunk.start + arrays.lengths_to_row_indices(pair_counts[chunk])
        long = arrays.ranges(next_idx[chunk], pair_counts[chunk])
        # Positional filter: skipped tokens and any difference in suffix length count as mismatches.
        suffix_length_diff = np.abs(
            size[long] - position[long] - size[short] + position[short]
        )
        suffix_distance = np.maximum(
            suffix_length_diff, np.bitwise_count(parity[short] ^ parity[long])
        )
        distance = position[short] + position[long] + suffix_distance
        passing = np.flatnonzero(
            distance * (100 + percent) <= (size[short] + size[long]) * (100 - percent)
        )
        short = short[passing]
        long = long[passing]
        distance = distance[passing]
        same_doc = doc_id[short] == doc_id[long]
        short_first = np.where(
            same_doc, line_no[short] < line_no[long], doc_id[short] < doc_id[long]
        )
        earlier = np.where(short_first, short, long)
        later = np.where(short_first, long, short)
        selected = np.flatnonzero(~same_doc | (line_no[short] != line_no[long]))
        if "probing" in columns:
            selected = selected[
                columns["probing"][later[selected]]
                & ~columns["probing"][earlier[selected]]
            ]
        else:
            selected = selected[np.argsort(later[selected] << 32 | distance[selected])]
            selected = selected[arrays.run_start_mask(later[selected])]
        yield pa.table(
            {
                "doc_id": doc_id[later[selected]],
                "line_no": line_no[later[selected]],
                "earlier_doc": doc_id[earlier[selected]],
                "earlier_no": line_no[earlier[selected]],
                "list": columns["list"][later[selected]],
                "distance": distance[selected],
                "only": np.bincount(later)[later[selected]] == 1,
            }
        )


def _verify_candidates(
    candidates: DataFrame, corpus: DataFrame, percent: int
) -> DataFrame:
    """Return the later line of each materialized candidate pair whose exact Jaccard similarity meets the threshold."""

    @frees_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            token_sets = ShingleSets(
                pc.split_pattern(batch["text"], "\n").flatten(), width=1
            )
            pair_idx = token_sets.rows // 2
            overlap = np.bincount(
                pair_idx[pd.Index(token_sets.ids * len(batch) + pair_idx).duplicated()],
                minlength=len(batch),
            )
            is_similar = (
                overlap * (100 + percent)
                >= (token_sets.sizes[::2] + token_sets.sizes[1::2]) * percent
            )
            yield batch.drop_columns("text").filter(is_similar)

    pairs = candidates.select(
        array(*_LINE).alias("later"),
        array("earlier_doc", "earlier_no").alias("earlier"),
    )
    line_counts = materialize(
        pairs.select(explode(array(*pairs)).alias("line")).groupBy("line").count()
    )
    line_texts = materialize(_with_line_text(line_counts, corpus))
    for side, other_side in ("later", "earlier"), ("earlier", "later"):
        side_texts = line_texts.toDF(side, "count", f"{side}_text")
        pairs = salted_join(
            pairs, side_texts, side, size="count", spread_by=other_side
        ).drop("count")
    later = col("later")
    pair_texts = pairs.select(
        later[0], later[1].cast("int"), concat_ws("\n", "later_text", "earlier_text")
    )
    return materialize(
        pair_texts.toDF(*_LINE, "text").mapInArrow(verify, "doc_id bigint, line_no int")
    )


def _with_line_text(requested_lines: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add the ``text`` of each ``line``. A per-document bitmask filters out nearly all other lines during the scan."""
    line = col("line")
    bit = call_function("shiftleft", lit(1).cast("bigint"), (line[1] % 64).cast("int"))
    masks = materialize(
        requested_lines.groupBy(line[0].alias("doc_id")).agg(bit_or(bit).alias("mask"))
    )
    lines = _explode_lines(corpus.join(broadcast_if_small(masks), "doc_id")).where(
        bit_get("mask", col("line_no") % 64) == 1
    )
    return requested_lines.join(
        lines.select(array(*_LINE).alias("line"), "text"), "line"
    )
