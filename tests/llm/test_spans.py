"""Tests for array helpers and word tokenization against pure-Python equivalents."""

import random
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from priceloom.llm.spans import merge_spans, redact, prefix_scan
from priceloom.llm.words import WHITESPACE, build_byte_classes, split_words
from tests.llm.helpers import make_df


def test_prefix_scan_computes_cumulative_sums_across_array_lengths(spark):
    arrays = [
        [random.Random(size).randrange(100) + i for i in range(size)]
        for size in (*range(35), 1024, 1025)
    ]
    df = make_df(spark, [(array,) for array in arrays], "numbers ARRAY<INT>")
    for numbers, sums in df.select("numbers", prefix_scan(col("numbers"))).collect():
        assert sums == list(accumulate(numbers))


def test_overlapping_or_adjacent_spans_are_redacted_once(spark):
    cases = {
        "0123456789": ([(6, 8), (1, 5), (2, 3), (5, 6)], [(1, 8)], "0#89"),
        "😀é\ufeff😀x": ([(0, 2), (4, 5)], [(0, 2), (4, 5)], "#\ufeff😀#"),
        "plain": ([], [], "plain"),
        None: ([], [], None),
    }
    schema = "text STRING, spans ARRAY<STRUCT<start INT, end INT>>"
    spans = col("spans")
    df = make_df(spark, [(text, case[0]) for text, case in cases.items()], schema)
    for text, merged, redacted in df.select(
        "text", merge_spans(spans), redact(col("text"), spans, "#")
    ).collect():
        assert (list(map(tuple, merged)), redacted) == cases[text][1:]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé\x00 \t\n\x1c\u00a0😀", max_size=40)))
def test_words_match_python_split_and_hash_consistently(texts):
    actual, hashes = [], {}
    for words in split_words(
        pa.array(texts, pa.string()), build_byte_classes(WHITESPACE)
    ):
        strings = words.strings().to_numpy(zero_copy_only=False)
        actual += [list(text) for text in words.per_text(strings)]
        for word, word_hash in zip(strings, words.hashes(), strict=True):
            assert hashes.setdefault(word, word_hash) == word_hash
    assert actual == [(text or "").encode().lower().split() for text in texts]
    assert len(set(hashes.values())) == len(hashes)


def test_long_words_are_fully_hashed_and_large_batches_split_at_text_boundaries():
    texts = ["x" * 300_000 + f"{i} tail" for i in range(5)]
    batches = list(split_words(pa.array(texts), build_byte_classes(WHITESPACE)))
    assert len(batches) > 1
    assert len({word_hash for words in batches for word_hash in words.hashes()}) == 6
