"""Packing examples into training sequences using vector bin packing (Panigrahy et al., 2011).

Each example consumes capacity in three dimensions: tokens, one segment, and loss tokens. Each task
packs its own partition in bounded-size pools, so packing needs no shuffle. To mix sources within
sequences, repartition the input first.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
)

from tickmart.llm.steps import frees_memory, select_texts, text_or_empty, workspace
from tickmart.llm.tokenizing import ID_TYPE, Encoder
from tickmart.llm.words import text_slices
from tickmart.operators.joins import salted_join
from tickmart.operators.ordering import ROW_BITS, segment, with_position
from tickmart.operators.running import with_preceding_sum
from tickmart.session import configure
from tickmart.sources.scratch import materialize

POOL_PIECES = 2048
PART_TOKENS = 2**16
ENCODE_SLICE_BYTES = 4 * 2**20

_PIECE_SCHEMA = (
    "example_id bigint, example_tokens bigint, start bigint, length bigint, loss_tokens bigint, "
    "ids binary, loss_mask binary, sequence_id bigint, offset bigint"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class _Part(NamedTuple):
    """A span of an example's token ids beginning at ``start``, or the whole example if ``example_tokens`` is None."""

    example_id: int
    ids: bytes
    loss_mask: bytes | None
    start: int = 0
    example_tokens: int | None = None


class _Piece(NamedTuple):
    example_id: int
    example_tokens: int
    start: int
    length: int
    loss_tokens: int
    ids: bytes
    loss_mask: bytes | None


def pack_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack examples into sequences that satisfy all ``limits``, and return one row per piece.

    ``ids`` holds an example's little-endian 32-bit token ids. ``loss_mask`` has one byte per token, non-zero
    if the token contributes to the loss; null means that all do. An example is split only if it cannot fit
    in an empty sequence. A piece has ``example_id``, ``example_tokens``, its ``start`` in the example, ``length``,
    ``loss_tokens``, ``ids``, ``loss_mask``, and its gapless ``offset`` in sequence ``sequence_id``.

    Examples with a null id or no tokens are dropped, duplicate rows are packed independently, ties between
    pieces are broken by input order, and other columns are ignored. Sequence ids are unique but not consecutive.
    """
    _validate_limits(limits)
    configure(examples.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_parts(
            (
                part
                for batch in batches
                for part in map(_Part, *batch.to_pydict().values())
            ),
            limits,
        )

    valid_examples = examples.dropna(subset=["example_id", "ids"])
    return valid_examples.select(
        col("example_id").cast("bigint"), "ids", "loss_mask"
    ).mapInArrow(pack_partition, _PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame, encoder: Encoder, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Encode documents and pack them as :func:`pack_examples` does, with loss on every token.

    ``example_id`` is the ``doc_id``; rows with a null id are dropped. A null or empty text encodes to just
    the end token, and a long text is split into full sequences and a remainder.
    """
    _validate_limits(limits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
        for batch in text_slices(batches, ENCODE_SLICE_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                yield _Part(doc_id, ids, None)

    return select_texts(docs).mapInArrow(
        frees_memory(lambda batches: _pack_parts(encode(batches), limits)),
        _PIECE_SCHEMA,
    )


def pack_conversations(
    turns: DataFrame,
    encoder: Encoder,
    limits: SequenceLimits = SequenceLimits(),
    target_role: str = "assistant",
) -> DataFrame:
    """Pack conversations as :func:`pack_examples` does, with loss only on the turns of ``target_role``.

    ``example_id`` is the ``conv_id``; rows with a null id are dropped, and other columns are ignored. An example
    concatenates its turns in order, each followed by an end token. Null turn numbers sort first, ties are broken
    by role and a digest of the text, rows are deduplicated, and a null text is treated as empty.

    Conversations are grouped in parts of about ``PART_TOKENS``, so no task has to hold all of a very long one.
    """
    _validate_limits(limits)

    def iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
        for batch in batches:
            for conv_id, total_tokens, part_turns in zip(
                *batch.to_pydict().values(), strict=True
            ):
                mask = b"".join(
                    bytes([turn["role"] == target_role]) * turn["tokens"]
                    for turn in part_turns
                )
                yield _Part(
                    conv_id,
                    b"".join(turn["ids"] for turn in part_turns),
                    mask,
                    part_turns[0]["start"],
                    total_tokens,
                )

    part_idx = floor(col("start") / max(PART_TOKENS, limits.tokens)).alias("part")
    sorted_turns = sort_array(
        collect_list(struct("start", "tokens", "role", "ids"))
    ).alias("turns")
    with workspace(turns.sparkSession) as keep:
        encoded = materialize(_encode_turns(turns, encoder))
        grouped = (
            encoded.join(_compute_turn_offsets(encoded), "row")
            .groupBy("conv_id", "total", part_idx)
            .agg(sorted_turns)
        )
        # Use a deterministic order so that a retried task produces the same sequences.
        grouped = grouped.sortWithinPartitions("conv_id", "part").drop("part")
        return keep(
            grouped.mapInArrow(
                lambda batches: _pack_parts(iter_parts(batches), limits), _PIECE_SCHEMA
            )
        )


def fill_sequences(demands: np.ndarray, limits: SequenceLimits) -> Iterator[list[int]]:
    """Greedily pack the rows of ``demands`` and yield each sequence's row indices. Every row must fit an empty sequence.

    Of the pieces that fit, the next is the one whose demand has the largest dot product with the remaining
    capacity. Both vectors are normalised by the limits, and scarce dimensions are weighted more heavily.
    """
    capacity = np.array(limits, np.float32)
    pending = np.array(demands.T, np.float32, order="C")
    relative_demands = pending / capacity[:, None]
    weighted_demands = (
        relative_demands * (relative_demands.mean(axis=1) / capacity)[:, None]
    )
    n_pending = len(demands)
    while n_pending:
        remaining, piece_indices = capacity.copy(), []
        while (
            remaining[0]
            and (
                candidates := np.flatnonzero(
                    (pending <= remaining[:, None]).all(axis=0)
                )
            ).size
        ):
            best = candidates[(remaining @ weighted_demands)[candidates].argmax()]
            piece_indices.append(int(best))
            remaining -= pending[:, best]
            pending[0, best] = np.inf
        n_pending -= len(piece_indices)
        yield piece_indices


def _validate_limits(limits: SequenceLimits) -> None:
    if min(limits) < 1:
        raise ValueError(f"every limit must be at least 1: {limits}")


def _encode_turns(turns: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace each turn's text with ``digest``, ``ids`` and ``tokens`` columns, and add a unique ``row`` id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, ENCODE_SLICE_BYTES):
            yield batch.drop_columns("text").append_column(
                "ids", pa.array(encoder.encode(batch["text"]), pa.binary())
            )

    content_cols = text_or_empty().alias("text"), unhex(
        sha2(text_or_empty(), 256)
    ).alias("digest")
    valid_turns = turns.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("bigint"), "turn", "role", *content_cols
    )
    encoded = valid_turns.mapInArrow(
        encode, valid_turns.drop("text").schema.add("ids", "binary")
    )
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("bigint")
    return encoded.withColumns(
        {"row": monotonically_increasing_id(), "tokens": n_tokens}
    )


def _compute_turn_offsets(encoded: DataFrame) -> DataFrame:
    """Return one ``row`` per distinct turn, with its ``start`` token offset and its conversation's ``total`` tokens."""
    sort_cols = "conv_id", "turn", "role", "digest"
    distinct_turns = encoded.groupBy(*sort_cols, "tokens").agg(
        F.min("row").alias("row")
    )
    ordered = materialize(
        with_position(distinct_turns, *sort_cols).select(
            "conv_id", "position", "row", "tokens"
        )
    )
    offsets = with_preceding_sum(
        ordered,
        "start",
        keys=["conv_id"],
        segment=segment(),
        order="position",
        value="tokens",
    )
    totals = materialize(
        ordered.groupBy("conv_id").agg(
            F.sum("tokens").alias("total"), count("*").alias("turns")
        )
    )
    return salted_join(
        offsets, totals, "conv_id", size="turns", spread_by="row"
    ).select("row", "start", "total")


def _pack_parts(
    parts: Iterable[_Part], limits: SequenceLimits
) -> Iterator[pa.RecordBatch]:
    sequence_id = TaskContext.get().partitionId() << ROW_BITS
    for pool in batched(
        (piece for part in parts for piece in _split_into_pieces(part, limits)),
        POOL_PIECES,
    ):
        packed_rows = []
        for piece_indices in fill_sequences(
            np.array([(piece.length, 1, piece.loss_tokens) for piece in pool]), limits
        ):
            offset = 0
            for piece_idx in piece_indices:
                packed_rows.append((*pool[piece_idx], sequence_id, offset))
                offset += pool[piece_idx].length
            sequence_id += 1
        columns = zip(
            (*_Piece._fields, "sequence_id", "offset"),
            zip(*packed_rows, strict=True),
            strict=True,
        )
        types = {"ids": pa.binary(), "loss_mask": pa.binary()}
        yield pa.record_batch(
            {
                name: pa.array(values, types.get(name, pa.int64()))
                for name, values in columns
            }
        )


def _split_into_pieces(part: _Part, limits: SequenceLimits) -> Iterator[_Piece]:
    """Split a part into the fewest consecutive pieces that each fit an empty sequence."""
    ids = part.ids
    mask = part.loss_mask
    bytes_per_id = ID_TYPE.itemsize
    n_tokens, start = len(ids) // bytes_per_id, 0
    while start < n_tokens:
        length = min(limits.tokens, n_tokens - start)
        loss_positions = (
            range(length)
            if mask is None
            else np.flatnonzero(np.frombuffer(mask, np.uint8, length, start))
        )
        if len(loss_positions) > limits.loss_tokens:
            length = int(loss_positions[limits.loss_tokens])
        end = start + length
        n_loss_tokens = min(len(loss_positions), limits.loss_tokens)
        content = (
            ids[bytes_per_id * start : bytes_per_id * end],
            mask and mask[start:end],
        )
        yield _Piece(
            part.example_id,
            part.example_tokens or n_tokens,
            part.start + start,
            length,
            n_loss_tokens,
            *content,
        )
        start = end
