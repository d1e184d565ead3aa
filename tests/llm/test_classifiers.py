"""Tests for the toxicity and quality classifiers on held-out texts. Toxic and low-quality examples are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from priceloom.llm import corpus, queries
from priceloom.llm.learning import (
    fit_logistic,
    fit_mlp,
    sample_labelled_documents,
    sigmoid,
)
from priceloom.llm.quality import (
    fit_quality,
    fit_temperature,
    fit_word_vectors,
    pool_word_vectors,
    quality_score,
)
from priceloom.llm.toxicity import fit_toxicity, ngram_hashes, toxicity_score
from tests.llm.helpers import (
    apply_to_texts,
    collect_by_key,
    make_documents,
    make_df,
    generate_words,
    read_sample_rows,
    with_clashing_columns,
)

EXAMPLE_SCHEMA = "text STRING, label DOUBLE"


def make_prose(rng, extra_words=()):
    words = [
        word
        for content_word in generate_words(rng, rng.randint(15, 80))
        for word in (rng.choice(["the", "of", "a"]), content_word)
    ]
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def make_toxic_text(rng):
    return make_prose(rng, rng.sample(["dolt", "Nitwit", "numbskull", "BUFFOON"], 2))


def make_low_quality_text(rng):
    words = generate_words(rng, rng.randint(15, 80))
    return rng.choice(
        [
            " | ".join(words),
            " ".join(f"{word}$$$" for word in words),
            f"{words[0]} " * len(words),
        ]
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    texts = [(1, "a"), (2, "a"), (3, None), (4, "b"), (4, "b"), (None, "c"), (5, "d")]
    docs = make_df(spark, texts, "doc_id LONG, text STRING")
    labels = make_df(
        spark,
        [(1, 1), (2, 0), (3, 0), (4, 1), (None, 1), (5, None), (5, 7), (9, 1)],
        "doc_id LONG, y INT",
    )
    docs = with_clashing_columns(docs)
    labels = with_clashing_columns(labels)
    assert sorted(sample_labelled_documents(docs, labels, "y", 100).collect()) == [
        ("", 0.0),
        ("a", 0.5),
        ("b", 1.0),
    ]
    assert (
        sample_labelled_documents(docs, labels.filter("doc_id < 5"), "y", 1).count()
        == 1
    )


def test_models_recover_known_target_functions():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(4000, 2))
    assert fit_logistic(inputs, sigmoid(inputs @ [2.0, -1.0]), 1e-6) == pytest.approx(
        [2, -1], abs=1e-3
    )
    assert fit_temperature(
        6 * inputs[:, 0], sigmoid(2 * inputs[:, 0])
    ) == pytest.approx(3, abs=0.05)
    same_sign = inputs.prod(axis=1) > 0
    network = fit_mlp(
        inputs[:3000], np.eye(2)[same_sign[:3000].astype(int)], 16, 600, 1e-4
    )
    assert (
        network.logits(inputs[3000:]).argmax(axis=1) == same_sign[3000:]
    ).mean() > 0.95


def test_ngrams_are_preserved_across_chunk_boundaries():
    expected = set(np.concatenate(list(ngram_hashes(".......nitwit......."))))
    for length in range(2**16 - 8, 2**16 + 1):
        assert (
            set(
                np.unique(
                    np.concatenate(list(ngram_hashes("." * length + "nitwit.......")))
                )
            )
            == expected
        )


def test_toxicity_on_held_out_and_edge_case_texts(spark):
    rng = random.Random(4)
    examples = [(make_toxic_text(rng), 1.0) for _ in range(80)] + [
        (make_prose(rng), float(n < 6)) for n in range(400)
    ]
    model = fit_toxicity(
        with_clashing_columns(make_df(spark, examples, EXAMPLE_SCHEMA))
    )
    long_text = " ".join(make_prose(rng) for _ in range(1500))
    toxic = [*(make_toxic_text(rng) for _ in range(50)), long_text + " nitwit dolt"]
    clean = [
        *(make_prose(rng) for _ in range(50)),
        long_text,
        long_text,
        "😀",
        "",
        None,
    ]
    scores = apply_to_texts(
        spark, lambda text: toxicity_score(text, model), toxic + clean
    )
    assert min(scores[: len(toxic)]) > 0.5 and max(scores[len(toxic) :]) < 0.1
    assert scores[-1] == scores[-2] and scores[-4] == scores[-5]


def test_words_in_similar_contexts_get_similar_vectors_regardless_of_partitioning(
    spark,
):
    docs = make_documents(
        spark,
        ["the cat sleeps", "the dog sleeps", "go north now", "alone", "", None] * 3,
    )
    vectors = fit_word_vectors(with_clashing_columns(docs))
    words = (
        make_documents(spark, ["cat", "dog", "north", "alone"])
        .toArrow()["text"]
        .combine_chunks()
    )
    learned_vectors = vectors - fit_word_vectors(docs.limit(0))
    cat, dog, north, alone = pool_word_vectors(words, learned_vectors)[
        :, : vectors.shape[1]
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ north) < 0.5 and not alone.any()
    assert (fit_word_vectors(docs.coalesce(1)) == vectors).all()


def test_quality_on_held_out_and_edge_case_texts(spark):
    rng = random.Random(5)
    rows = (
        [(make_prose(rng), 1.0) for _ in range(300)]
        + [(make_low_quality_text(rng), 0.0) for _ in range(100)]
        + [("", 0.0)]
    )
    examples = with_clashing_columns(make_df(spark, rows, EXAMPLE_SCHEMA))
    model = fit_quality(examples, fit_word_vectors(examples))
    high_quality = [
        *(make_prose(rng) for _ in range(50)),
        " ".join(make_prose(rng) for _ in range(1500)),
    ]
    low_quality = [
        *(make_low_quality_text(rng) for _ in range(50)),
        make_prose(rng) + " spam |" * 100_000,
    ]
    *scores, empty_score, null_score = apply_to_texts(
        spark,
        lambda text: quality_score(text, model),
        [*high_quality, *low_quality, "", None],
    )
    assert min(scores[: len(high_quality)]) > 0.5 > max(scores[len(high_quality) :])
    assert 0 <= empty_score == null_score <= 1


def test_scores_are_defined_for_empty_or_single_class_training_data(spark):
    empty_df = make_df(spark, [], EXAMPLE_SCHEMA)
    clean_df = make_df(spark, [(f"text {n}", 0.0) for n in range(9)], EXAMPLE_SCHEMA)
    assert apply_to_texts(
        spark, lambda text: toxicity_score(text, fit_toxicity(empty_df)), ["a", None]
    ) == [0.5, 0.5]
    assert (
        apply_to_texts(
            spark, lambda text: toxicity_score(text, fit_toxicity(clean_df)), ["a"]
        )[0]
        < 0.1
    )
    untrained = fit_quality(empty_df, fit_word_vectors(empty_df))
    assert apply_to_texts(
        spark, lambda text: quality_score(text, untrained), ["a", None]
    ) == [0.5, 0.5]
    assert apply_to_texts(spark, lambda text: quality_score(text, untrained), []) == []


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, corpus.TOXIC), (queries.quality_scores, corpus.QUALITY)],
)
def test_predicts_held_out_sample_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label
):
    report = collect_by_key(query(spark, medium_dir), "doc_id")
    assert len(report) == len(read_sample_rows(medium_dir, "documents"))
    for doc_id, row in report.items():
        assert row["held_out"] == (
            zlib.crc32(str(doc_id).encode()) % label.folds == label.held_out_fold
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row
        for row in read_sample_rows(medium_dir, "labels")
        if report[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                report[row["doc_id"]]["predicted"] == row[label.column]
                for row in held_out
            ]
        )
        > 0.92
    )

    flipped_label = when(label.held_out(), 1 - col(label.column)).otherwise(
        col(label.column)
    )
    labels = corpus.read_table(spark, medium_dir, "labels").withColumn(
        label.column, flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_docs = corpus.read_table(spark, medium_dir, "documents").select(
        "doc_id", "text"
    )
    text_only_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_key(query(spark, str(tmp_path)), "doc_id") == report
