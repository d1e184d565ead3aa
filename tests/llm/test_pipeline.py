"""Tests for the corpus pipeline on injected test cases. The insults and the credential are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from priceloom.scratch import materialize
from tests.llm.helpers import make_df, generate_words, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
TOXIC, COPY, NEAR_COPY, LEAK, SECRET, EMPTY, NULL = range(1000, 1007)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(12)
    input_dir = tmp_path_factory.mktemp("corpus")

    def generate_text(num_words=60):
        return " ".join(generate_words(rng, num_words))

    benchmark_text = generate_text(25)
    texts = {
        doc_id: generate_text() + " you nitwit" * (doc_id < 40) for doc_id in range(200)
    }
    texts |= {
        TOXIC: f"{generate_text()} you nitwit {generate_text()}",
        COPY: texts[100],
        NEAR_COPY: texts[101] + " and more",
        LEAK: f"{generate_text()} {benchmark_text} {generate_text()}",
        SECRET: f'{generate_text()} token = "made-up-0123"',
        EMPTY: "",
        NULL: None,
    }
    rows = [
        (n, text, "xx", ("a", "b", None)[n % 3], None if text is None else len(text))
        for n, text in texts.items()
    ]
    tables = {
        "documents": with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA)),
        "labels": make_df(
            spark,
            [(doc_id, int(doc_id < 40)) for doc_id in range(200)],
            "doc_id LONG, toxic INT",
        ),
        "benchmark": make_df(spark, [(1, benchmark_text)], "item_id LONG, text STRING"),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir), texts


def test_each_stage_removes_only_its_target_documents(spark, planted):
    input_dir, texts = planted
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    schema, remaining_ids = docs.schema, set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{*range(40), TOXIC}, {COPY, NEAR_COPY}, {LEAK}, set()]
    ):
        docs = materialize(stage(spark, docs, input_dir))
        remaining_ids -= removed_ids
        assert docs.schema == schema and sorted(
            row.doc_id for row in docs.collect()
        ) == sorted(remaining_ids)

    expected = {doc_id: texts[doc_id] for doc_id in remaining_ids}
    expected[SECRET] = texts[SECRET].replace("made-up-0123", "[REDACTED]")
    assert dict(docs.select("doc_id", "text").collect()) == expected

    mixed = corpus_pipeline.run(spark, input_dir).collect()
    assert all(
        expected[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in mixed
    )
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed) and {
        row.epoch for row in mixed
    } == {0, 1}
    num_words = sum(len((text or "").split()) for text in expected.values())
    assert sum(len(row.text.split()) for row in mixed) == pytest.approx(
        1.5 * num_words, abs=2
    )


def test_each_stage_handles_edge_case_rows_as_documented(spark, planted):
    input_dir, texts = planted
    long_text = (
        " ".join(texts[doc_id] for doc_id in range(50, 200)) + " filler" * 100_000
    )
    duplicate_row = (1, texts[100], None, None, None)
    null_id_row = (None, texts[101], "xx", "a", 0)
    other_rows = [
        null_id_row,
        null_id_row,
        (2, long_text, "xx", "a", len(long_text)),
        (3, "", "xx", "", 0),
        (None,) * 5,
    ]
    docs = with_clashing_columns(
        make_df(spark, [duplicate_row] * 3 + other_rows, DOCUMENT_SCHEMA)
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_copies in zip(filter_stages, [3, 1, 1, 1], strict=True):
        docs = materialize(stage(spark, docs, input_dir))
        assert Counter(row[:5] for row in docs.collect()) == Counter(
            [duplicate_row] * expected_copies + other_rows
        )

    mixed = mix_stage(spark, docs, input_dir).collect()
    num_words = sum(len((row[1] or "").split()) for row in [duplicate_row, *other_rows])
    assert all(row.taken == len(row.text.split()) > 0 for row in mixed)
    assert sum(row.taken for row in mixed) == pytest.approx(1.5 * num_words, abs=2)


def test_each_stage_returns_empty_output_for_empty_input(spark, planted):
    docs = make_df(spark, [], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, planted[0]))
        assert result.isEmpty() and result.columns[: len(docs.columns)] == docs.columns
