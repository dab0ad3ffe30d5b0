import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import create_df, collect_rows
from tickmart.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from tickmart.sources.scratch import materialize


def write_tables(spark, output_dir, **tables):
    for name, rows in tables.items():
        create_df(spark, SCHEMAS[name], rows).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    rng = random.Random(11)
    clean = {
        doc_id: "\n".join(generate_text(rng, 60) for _ in range(3))
        for doc_id in range(60)
    }
    question = generate_text(rng, 20)
    footer = generate_text(rng, 15)
    injected = {
        # Synthetic low-quality text.
        100: " ".join(f"#{rng.getrandbits(40):x}#" for _ in range(100)),
        101: f"{generate_text(rng, 180)}\n{footer}",
        102: f"{generate_text(rng, 180)}\n{footer} w0",
        # This duplicate has different line breaks, so line deduplication does not catch it.
        103: clean[7].replace("\n", " "),
        104: f"{generate_text(rng, 160)} w299 {question}",
    }
    rows = [
        (doc_id, text, "en", "test", len(text))
        for doc_id, text in (clean | injected).items()
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(20)]
    data_dir = write_tables(spark, tmp_path, labels=labels, benchmark=[(1, question)])

    docs, expected = create_df(spark, SCHEMAS["documents"], rows), clean | injected
    changes = [
        {100: None},
        {102: injected[102].split("\n")[0]},
        {103: None},
        {104: injected[104].removesuffix(question)},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES, changes, strict=False):
        docs = materialize(stage(spark, docs, data_dir))
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        assert (
            tuple(docs.columns) == DOCUMENT_COLUMNS
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        assert dict(collect_rows(docs.select("doc_id", "text"))) == expected
    chunks = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    completeness = chunks.groupBy("doc_id").agg(F.sum("length") == F.max("doc_tokens"))
    assert dict(completeness.collect()) == dict.fromkeys(expected, True)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_good_quality, []),
        (corpus_pipeline.remove_repeated_lines, [-9, 8]),
        (corpus_pipeline.drop_near_duplicates, [-9, 8]),
        (corpus_pipeline.remove_benchmark_passages, [5]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, dropped):
    data_dir = write_tables(spark, tmp_path, labels=[], benchmark=[(1, "x" * 70_000)])
    result = stage(spark, make_edge_case_documents(spark), data_dir)
    assert tuple(result.columns) == DOCUMENT_COLUMNS
    assert sorted([row.doc_id for row in result.collect()] + dropped) == [
        -9,
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_limits_arrow_batch_size(spark, tmp_path, monkeypatch, stage):
    # 4 MB of synthetic random text in a single file.
    rng = random.Random(5)
    words = [rng.randbytes(250).hex() for _ in range(400)]
    rows = [
        (doc_id, " ".join(rng.sample(words, 20)), "en", "test", 10_019)
        for doc_id in range(400)
    ]
    docs = materialize(create_df(spark, SCHEMAS["documents"], rows).coalesce(1))
    original_map_in_arrow = type(docs).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 3 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", checked_map_in_arrow)
    result = stage(
        spark,
        docs,
        write_tables(spark, tmp_path, labels=[], benchmark=[(1, "a question")]),
    )
    assert {row.doc_id for row in result.select("doc_id").collect()} == set(range(400))


def test_run_with_empty_inputs(spark, tmp_path):
    chunks = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert chunks.isEmpty()
    assert (
        chunks.columns
        == corpus_pipeline.pack_sequences(spark, documents(spark, []), "").columns
    )
