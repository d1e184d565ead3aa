"""Tests for benchmark overlap detection against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from priceloom.llm import queries
from priceloom.llm.decontamination import SHARD_BYTES, with_benchmark_overlap
from priceloom.llm.wu_manber import Matcher
from tests.llm.helpers import (
    assert_equals_sql,
    make_documents,
    make_df,
    generate_words,
    get_executed_plan,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id LONG, text STRING"


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlaps(texts, items):
    """Yield the word count, matched word positions and matched item IDs for each text."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[tuple(words[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, items_by_ngram))
    for words in map(words_of, texts):
        matched_positions, matched_items = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        yield len(words), sorted(matched_positions), sorted(matched_items)


@pytest.mark.parametrize("length", [1, 2, 3, 4, 10])
def test_matcher_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    words = rng.integers(2, size=5000)
    patterns = np.unique(rng.integers(2, size=(length, length)), axis=0)
    pattern_ids = {tuple(pattern): index for index, pattern in enumerate(patterns)}
    expected = [
        (i, pattern_ids[tuple(words[i : i + length])])
        for i in range(5000)
        if tuple(words[i : i + length]) in pattern_ids
    ]
    assert expected and sorted(zip(*Matcher.build(patterns).find(words))) == expected


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 1000])
def test_overlaps_match_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    rng = random.Random(9)
    passages = [
        generate_words(rng, rng.choice([2, 4, 9, 10, 11, 30])) for _ in range(25)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        (100, items[3][1]),
        items[4],
        (4, "Solo"),
        (None, "no id here"),
        (101, "?!"),
        (102, ""),
        (103, None),
    ]
    texts = [
        None,
        "",
        "...",
        "SOLO,solo_solo",
        "no id",
        "here",
        "No-ID here",
        "filler " * 150_000 + items[0][1],
    ]
    for _ in range(300):
        fragments = [
            rng.choice(passages)[rng.randrange(3) : rng.randrange(8, 40)]
            for _ in range(rng.randrange(4))
        ]
        fragments = [
            words + generate_words(rng, rng.randrange(2)) for words in fragments
        ]
        texts.append(
            " ".join(rng.choice([" ", ".\n"]).join(words) for words in fragments)
        )

    docs = with_clashing_columns(make_documents(spark, texts))
    docs = docs.union(docs.filter("doc_id = 3")).withColumn("overlap", docs["doc_id"])
    result = with_benchmark_overlap(
        docs,
        with_clashing_columns(make_df(spark, items, ITEM_SCHEMA)),
        shard_bytes=shard_bytes,
    )
    rows = result.collect()
    expected = list(reference_overlaps(texts, items))
    assert result.columns == docs.columns and len(rows) == len(texts) + 1
    for row in rows:
        n_words, n_matched, spans, matched_items = row["overlap"]
        positions = [position for start, end in spans for position in range(start, end)]
        assert (n_words, positions, matched_items) == expected[
            row["doc_id"]
        ] and n_matched == len(positions)


def test_empty_tables(spark):
    assert with_benchmark_overlap(
        make_documents(spark, ["a b"]), make_df(spark, [], ITEM_SCHEMA)
    ).first().overlap == (2, 0, [], [])
    assert with_benchmark_overlap(
        make_documents(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()


def test_contamination_report_matches_sql_on_sample_documents(spark, medium_dir):
    result = queries.benchmark_contamination(spark, medium_dir)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert not result.filter("contaminated").isEmpty()
    assert_equals_sql(result, queries.BENCHMARK_CONTAMINATION_SQL, medium_dir)
