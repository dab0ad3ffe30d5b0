import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows
from tickmart.llm.corpus import load
from tickmart.llm.packing import (
    SequenceLimits,
    fill_sequences,
    pack_conversations,
    pack_documents,
    pack_examples,
)
from tickmart.llm.queries import CONVERSATION_LIMITS, conversation_packing, word_encoder
from tickmart.llm.tokenizing import Encoder
from tickmart.operators.ordering import ROW_BITS


def encode_reference_ids(encoder, texts):
    encodings = Tokenizer.from_file(encoder.path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, encoder.end_id], "<u4").tobytes()
        for encoding in encodings
    ]


def validate_sequences(chunks, limits):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        assert (
            sum(chunk.length for chunk in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(chunk.loss_tokens for chunk in sequence) <= limits.loss_tokens
    return sequences


def reassemble_examples(chunks, column="ids"):
    parts_by_example = defaultdict(dict)
    for chunk in chunks:
        parts_by_example[chunk.example_id][chunk.start] = chunk[column]
    return {
        example_id: b"".join(part for _, part in sorted(parts.items()))
        for example_id, parts in parts_by_example.items()
    }


def test_documents_round_trip_with_high_packing_efficiency(spark, sample_dir):
    docs = load(spark, sample_dir, "documents")
    encoder = word_encoder()
    packed = pack_documents(docs, encoder)
    chunks, (doc_ids, texts) = packed.collect(), zip(
        *collect_rows(docs.select("doc_id", "text")), strict=True
    )
    assert reassemble_examples(chunks) == dict(
        zip(doc_ids, encode_reference_ids(encoder, texts), strict=True)
    )
    assert sum(chunk.length for chunk in chunks) > 0.99 * 2048 * len(
        validate_sequences(chunks, SequenceLimits())
    )
    assert "Exchange" not in get_physical_plan(packed)


def test_token_ids_are_correct_when_word_cache_overflows(sample_dir, monkeypatch):
    monkeypatch.setattr("tickmart.llm.tokenizing.REMEMBERED_WORDS", 2000)
    encoder = word_encoder()
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].combine_chunks()
    for start in range(0, 100, 20):
        batch = texts[start : start + 20]
        assert encoder.encode(batch) == encode_reference_ids(encoder, batch.to_pylist())


def test_dot_product_heuristic_pairs_complementary_examples():
    few_loss_tokens = (60, 1, 5)
    all_loss_tokens = (40, 1, 40)
    demands = np.array(
        [all_loss_tokens, all_loss_tokens, few_loss_tokens, few_loss_tokens]
    )
    assert sorted(map(sorted, fill_sequences(demands, SequenceLimits(100, 4, 50)))) == [
        [0, 2],
        [1, 3],
    ]


def test_respects_all_limits_and_splits_only_oversized_examples(spark):
    rng = random.Random(5)
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    masks = [
        bytes(rng.random() < loss_fraction for _ in range(rng.randint(1, 90)))
        for loss_fraction in [0, 0.2, 0.9] * 60
    ]
    rows = [
        (example_id, rng.randbytes(4 * len(mask)), mask)
        for example_id, mask in enumerate(masks)
    ]
    invalid_rows = [(None, b"1234", None), (-1, None, None), (-2, b"", b"")]
    chunks = pack_examples(
        create_df(
            spark,
            "example_id bigint, ids binary, loss_mask binary",
            rows + invalid_rows,
        ),
        limits,
    )
    chunks = chunks.collect()
    validate_sequences(chunks, limits)
    assert reassemble_examples(chunks) == {
        example_id: ids for example_id, ids, _ in rows
    }
    assert reassemble_examples(chunks, "loss_mask") == dict(enumerate(masks))
    assert all(chunk.loss_tokens == sum(chunk.loss_mask) for chunk in chunks)
    oversized_ids = {
        example_id
        for example_id, mask in enumerate(masks)
        if len(mask) > 64 or sum(mask) > 24
    }
    assert {chunk.example_id for chunk in chunks if chunk.start} == oversized_ids


def test_only_assistant_turns_contribute_to_loss(spark):
    encoder = Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    # Synthetic conversation turns.
    turns = [
        (1, 1, "assistant", "It is four."),
        (1, 0, "user", "Two plus two?"),
        (2, None, None, None),
    ]
    turns += [turns[0], (None, 0, "user", "")]
    turns = create_df(
        spark, "conv_id bigint, turn int, role string, text string", turns
    )
    question, answer, empty_turn = encode_reference_ids(
        encoder, ["Two plus two?", "It is four.", ""]
    )
    mask = bytes(len(question) // 4) + b"\x01" * (len(answer) // 4)
    chunks = pack_conversations(
        turns.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash"))),
        encoder,
    )
    assert_rows_equal(
        chunks.select("example_id", "ids", "loss_mask"),
        [(1, question + answer, mask), (2, empty_turn, b"\x00")],
    )
    assert pack_conversations(turns.limit(0), encoder).isEmpty()


@pytest.mark.usefixtures("small_pieces")
def test_long_conversation_is_split_across_partitions_and_round_trips(
    spark, monkeypatch
):
    monkeypatch.setattr("tickmart.llm.packing.PART_TOKENS", 500)
    rng = random.Random(7)
    encoder = word_encoder()
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=100)
    # Synthetic conversation turns.
    texts = [
        *(generate_text(rng, rng.randint(0, 30)) for _ in range(300)),
        LONG_TEXT,
        "the end",
    ]
    turns = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    turns = create_df(
        spark,
        "conv_id bigint, turn int, role string, text string",
        rng.sample(turns * 2, 2 * len(turns)),
    )
    chunks = pack_conversations(turns, encoder, limits).collect()
    ids = encode_reference_ids(encoder, texts)
    validate_sequences(chunks, limits)
    mask = b"".join(bytes([i % 2]) * (len(turn) // 4) for i, turn in enumerate(ids))
    assert reassemble_examples(chunks) == {1: b"".join(ids)} and reassemble_examples(
        chunks, "loss_mask"
    ) == {1: mask}
    assert (
        {chunk.example_tokens for chunk in chunks}
        == {sum(chunk.length for chunk in chunks)}
        == {len(mask)}
    )
    assert len({chunk.sequence_id >> ROW_BITS for chunk in chunks}) > 4


def test_sample_conversations_respect_limits_and_preserve_token_and_loss_counts(
    spark, sample_dir
):
    turns = load(spark, sample_dir, "conversations").distinct().collect()
    token_counts = Counter()
    for turn, ids in zip(
        turns,
        encode_reference_ids(word_encoder(), [turn.text for turn in turns]),
        strict=True,
    ):
        token_counts[turn.conv_id, turn.role == "assistant"] += len(ids) // 4
    chunks = conversation_packing(spark, sample_dir)
    validate_sequences(chunks.collect(), CONVERSATION_LIMITS)
    expected = {
        (
            conv_id,
            token_counts[conv_id, False] + token_counts[conv_id, True],
            token_counts[conv_id, True],
        )
        for conv_id, _ in token_counts
    }
    assert_rows_equal(chunks.groupBy("conv_id").sum("length", "loss_tokens"), expected)


def test_edge_case_rows(spark):
    encoder = word_encoder()
    extra_rows = [(20, "a<|endoftext|>b   J̌ ́x It's 1984")]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    chunks, (doc_ids, texts) = pack_documents(docs, encoder).collect(), zip(
        *EDGE_CASE_DOCS, *extra_rows, strict=True
    )
    expected = encode_reference_ids(encoder, texts)
    validate_sequences(chunks, SequenceLimits())
    assert reassemble_examples(chunks) == dict(zip(doc_ids, expected, strict=True))
    assert sum(chunk.length for chunk in chunks) == sum(map(len, expected)) // 4


def test_empty_input_and_invalid_limits(spark):
    assert pack_documents(documents(spark, []), word_encoder()).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        pack_documents(documents(spark, []), word_encoder(), SequenceLimits(segments=0))
