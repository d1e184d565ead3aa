"""Tests for source mixing, using hand-computed targets and word counts of the mixed output."""

import random
from collections import Counter

import pytest

from priceloom.llm import corpus, queries
from priceloom.llm.mixing import MixConfig, mix, plan_mix
from tests.llm.helpers import (
    assert_built_in_only,
    collect_by_key,
    make_df,
    generate_words,
    read_sample_rows,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id LONG, source STRING, text STRING"
WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def sum_by_key(pairs):
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining, total_weight = 1.5 * sizes.total() - sum(targets.values()), sum(
            weights[s] for s in sizes if s not in targets
        )
        shares = {
            source: remaining * weights[source] / total_weight
            for source in sizes
            if source not in targets
        }
        if not (
            capped := {
                source: 2 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return targets | shares
        targets |= capped


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Splitting 300 words 3:1:2:3 gives B 100, capped at 20. Null then gets 140 of 280, capped at 120. The last 160 split 1:2.
    sizes = {"B": 10, "a": 70, "é": 60, None: 60}
    docs = make_df(
        spark,
        [
            (n, s, "w " * 10)
            for n, s in enumerate(Counter(sizes).elements())
            if n % 10 == 0
        ],
        DOCUMENT_SCHEMA,
    )
    plan = plan_mix(
        docs, corpus.assign_source_weights(docs), corpus.MIX_CONFIG
    ).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"B": 20, "a": 160 / 3, "é": 320 / 3, None: 120}
    )
    assert sum_by_key((row.source, row.taken) for row in plan) == {
        "B": 20,
        "a": 53,
        "é": 107,
        None: 120,
    }
    assert sorted(row.taken for row in plan if row.source == "é") == [
        10,
        17,
        20,
        20,
        20,
        20,
    ]


def test_mix_matches_planned_word_counts_with_skew_and_edge_cases(spark, as_if_large):
    rng = random.Random(11)
    sources = ["hot"] * 5 + ["small", "unweighted", None]
    rows = [
        (n, rng.choice(sources), " \n".join(generate_words(rng, rng.randrange(30))))
        for n in range(900)
    ]
    rows += [(1000, "repeated", " one two\tthree ")] * 7 + [
        (None, "hot", "no id"),
        (None, "hot", "none at all"),
    ]
    rows += [
        (1001, "hot", None),
        (1002, "wordless", ""),
        (1003, "long", "word " * 60_000),
    ]
    weights = {
        "hot": 3,
        "small": 9,
        None: 0.1,
        "repeated": 0.0101,
        "wordless": 1,
        "long": 9,
        "absent": 5,
    }
    docs = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    weights = make_df(
        spark, [*weights.items(), ("hot", 1), ("unweighted", None)], WEIGHT_SCHEMA
    )
    config = MixConfig(scale=0.8, max_epochs=3)

    plan = plan_mix(docs, weights, config).collect()
    planned_words = sum_by_key((row.source, row.taken) for row in plan)
    assert (
        len(plan) == len(rows)
        and planned_words["unweighted"] == planned_words["wordless"] == 0
        and planned_words["repeated"] % 21
    )
    assert all(
        abs(planned_words[row.source] - row.target) <= 0.5
        and 0 <= row.taken <= 3 * row.size
        for row in plan
    )
    assert planned_words.total() == pytest.approx(
        0.8 * sum(row.size for row in plan), abs=3
    )

    mixed = mix(docs.repartition(3), weights, config)
    assert mixed.columns == [*docs.columns, "epoch", "taken"]
    mixed = mixed.collect()
    assert sum_by_key(
        (row.doc_id, len(row.text.split())) for row in mixed
    ) == +sum_by_key((r.doc_id, r.taken) for r in plan)
    texts = {text for *_, text in rows}
    assert (
        max(Counter(row.source for row in mixed if row.text not in texts).values()) == 1
    )


def test_empty_input_returns_empty_mix(spark):
    docs = make_df(spark, [], DOCUMENT_SCHEMA)
    assert mix(docs, corpus.assign_source_weights(docs)).isEmpty()


def test_mix_plan_matches_reference_on_sample_documents(spark, medium_dir):
    result = queries.source_mix(spark, medium_dir)
    assert_built_in_only(result)
    plan = collect_by_key(result, "doc_id")
    docs = read_sample_rows(medium_dir, "documents")
    sizes = sum_by_key(
        (doc["source"], len(doc["text"].encode().split())) for doc in docs
    )
    targets = reference_targets(sizes)
    planned_words = sum_by_key((row["source"], row["taken"]) for row in plan.values())
    assert len(plan) == len(docs)
    for doc in docs:
        row, source = plan[doc["doc_id"]], doc["source"]
        assert (row["size"], row["source_size"]) == (
            len(doc["text"].encode().split()),
            sizes[source],
        )
        assert (
            row["target"] == pytest.approx(targets[source])
            and abs(planned_words[source] - targets[source]) <= 0.5
        )
