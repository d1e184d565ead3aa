"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_list
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloom.llm import jaccard, queries
from priceloom.llm.jaccard import (
    count_near_duplicates,
    drop_near_duplicates,
    similarity_join,
)
from priceloom.llm.parity import SimilarityConfig, folded_sketch, segment_keys
from tests.brute_force import label_connected_components
from tests.llm.helpers import (
    assert_equals_sql,
    make_documents,
    make_df,
    generate_words,
    with_clashing_columns,
)


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def reference_components(texts: dict, similarity):
    shingles = {
        doc_id: set(map(hash, get_shingles(text, similarity.words)))
        for doc_id, text in texts.items()
    }
    roots = {doc_id: doc_id for doc_id in texts}
    for (a, set_a), (b, set_b) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            set_a
            and roots[a] != roots[b]
            and 100 * len(set_a) >= similarity.percent * len(set_b)
        ):
            n_shared = len(set_a & set_b)
            if 100 * n_shared >= similarity.percent * (
                len(set_a) + len(set_b) - n_shared
            ):
                min_root, max_root = sorted((roots[a], roots[b]))
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
    return sorted((doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in texts)


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(rng, 1)
    return words


def make_near_duplicate_corpus(rng):
    """Generate duplicates, large near-duplicate clusters, a chain, boilerplate-heavy texts and pairs at the threshold."""
    base_words = generate_words(rng, 130)
    boilerplate = generate_words(rng, 110)
    chain_words = generate_words(rng, 400)
    texts = [base_words] * 40 + [
        apply_random_edits(rng, base_words, rng.randrange(1, 6)) for _ in range(150)
    ]
    texts += [
        apply_random_edits(
            rng, base_words[:110] + boilerplate[:20], rng.randrange(1, 4)
        )
        for _ in range(60)
    ]
    texts += [
        boilerplate + generate_words(rng, rng.randrange(1, 40)) for _ in range(100)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 5)]
    for length in [*range(1, 45), *range(60, 80), 260, 520]:
        words = generate_words(rng, length)
        texts += [
            words,
            words + generate_words(rng, max(1, (length - 2) // 9)),
            words[: length - (length - 4) // 5],
        ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@settings(deadline=None)
@given(
    st.integers(1, 400),
    st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from([30, 80, 90, 100]),
)
def test_sketches_have_no_false_negatives(n_shared, n_first, n_second, percent):
    similarity = SimilarityConfig(percent=percent)
    hashes = np.random.default_rng(n_shared).integers(
        2**64, size=n_first + n_shared + n_second, dtype=np.uint64
    )
    pair = np.sort(hashes[: n_first + n_shared]), np.sort(hashes[n_first:])
    assert (
        np.bitwise_count(folded_sketch(pair[0], 2) ^ folded_sketch(pair[1], 2)).sum()
        <= n_first + n_second
    )
    is_match = 100 * n_shared >= percent * len(hashes)
    assert is_match == (
        n_first + n_second <= similarity.pair_slack(len(pair[0]) + len(pair[1]))
    )
    if is_match:
        band = similarity.bands(min(map(len, pair)))[-1]
        n_differing = np.count_nonzero(
            segment_keys(pair[0], band, similarity)
            != segment_keys(pair[1], band, similarity)
        )
        for shingle_hashes in pair:
            assert band in similarity.bands(len(shingle_hashes))
            assert (
                n_differing
                <= similarity.slack(len(shingle_hashes), band)
                < similarity.n_segments(band)
            )


@pytest.mark.parametrize(
    "similarity, block_sets",
    [(SimilarityConfig(3, 90), 16), (SimilarityConfig(5, 80), 24)],
)
def test_components_match_brute_force_when_candidate_groups_are_split(
    spark, as_if_large, similarity, block_sets
):
    texts = make_near_duplicate_corpus(random.Random(block_sets))
    result = similarity_join(
        make_documents(spark, texts), similarity, block_sets=block_sets
    )
    expected = reference_components(dict(enumerate(texts)), similarity)
    assert sorted(result.components.collect()) == expected

    adjacency = np.zeros((len(texts), len(texts)), bool)
    for left, right, score in result.links.collect():
        left_set, right_set = (
            get_shingles(texts[doc_id], similarity.words) for doc_id in (left, right)
        )
        assert (
            score
            == len(left_set & right_set) / len(left_set | right_set)
            >= similarity.percent / 100
        )
        adjacency[left, right] = True
    assert list(label_connected_components(adjacency | adjacency.T)) == [
        component for *_, component in expected
    ]
    assert adjacency.sum() < 2 * len(texts)


@pytest.mark.parametrize(
    "similarity, block_sets",
    [(SimilarityConfig(3, 90), 16), (SimilarityConfig(5, 80), 24)],
)
def test_near_duplicate_counts_match_brute_force_including_edge_cases(
    spark, similarity, block_sets
):
    rows = list(enumerate(make_near_duplicate_corpus(random.Random(block_sets))))
    rows += [*rows[:30], *((doc_id, rows[-doc_id][1]) for doc_id in range(30, 60))]
    rows += [(None, rows[0][1]), (-1, None), (-2, ""), (-3, "")]
    shingles = [
        set(map(hash, get_shingles(text, similarity.words))) for _, text in rows
    ]
    n_matches = [0] * len(rows)
    for i, j in combinations(
        [n for n, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[n]],
        2,
    ):
        if 100 * len(shingles[i] & shingles[j]) >= similarity.percent * len(
            shingles[i] | shingles[j]
        ):
            n_matches[i] += 1
            n_matches[j] += 1
    docs = with_clashing_columns(make_df(spark, rows, "doc_id LONG, text STRING"))
    expected = Counter(
        zip((doc_id for doc_id, _ in rows), map(len, shingles), n_matches)
    )
    assert (
        Counter(
            map(
                tuple,
                count_near_duplicates(
                    docs, similarity, block_sets=block_sets
                ).collect(),
            )
        )
        == expected
    )


def test_components_and_deduplication_handle_edge_case_rows(spark):
    rng = random.Random(10)
    long_text, first, second, third = (
        " ".join(generate_words(rng, count)) for count in (100_000, 50, 50, 50)
    )
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS "),
        (6, "two\tWORDS "),
    ]
    rows += [(7, "two"), (None, "two"), (-8, long_text), (9, long_text + " more")]
    rows += [(10, first), (11, first + " x"), (11, second), (12, second + " x")]
    rows += [(10, first), (13, first), (13, third), (14, third + " x")]
    docs = with_clashing_columns(make_df(spark, rows, "doc_id LONG, text STRING"))
    result = similarity_join(docs).components.collect()
    expected = {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
        None: None,
        -8: -8,
        9: -8,
        10: 10,
        11: 10,
        12: 10,
    }
    expected |= {13: 10, 14: 10}
    assert len(result) == len(rows)
    assert set(result) == {
        (doc_id, len(get_shingles(text, 5)), expected[doc_id]) for doc_id, text in rows
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        set(expected.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_join(make_documents(spark, [])).components.isEmpty()
    assert count_near_duplicates(make_documents(spark, [])).isEmpty()


def test_components_match_sql_on_sample_documents(spark, medium_dir):
    assert_equals_sql(
        queries.jaccard_components(spark, medium_dir),
        queries.JACCARD_COMPONENTS_SQL,
        medium_dir,
    )


def test_large_cluster_with_outlier_is_split_into_small_cells_without_duplicates(
    spark, monkeypatch
):
    cells_by_pass = []
    original_link_cells = jaccard._link_cells

    def spy_link_cells(cells, *args):
        cells_by_pass.append(
            cells.groupBy("band", "hub", "cell")
            .agg(collect_list("node").alias("nodes"))
            .collect()
        )
        return original_link_cells(cells, *args)

    monkeypatch.setattr(jaccard, "_link_cells", spy_link_cells)
    words = [f"w{i}" for i in range(200)]
    near_duplicates = [" ".join([*words, f"copy{i}"]) for i in range(600)]
    outlier = " ".join(words[:172] + [f"other{i}" for i in range(28)])
    components = similarity_join(
        make_documents(spark, [*near_duplicates, outlier]), block_sets=256
    ).components

    assert dict(components.groupBy("component_id").count().collect()) == {
        0: 600,
        600: 1,
    }
    assert len(cells_by_pass) == 2 and all(cells_by_pass)
    cell_nodes = [cell.nodes for pass_cells in cells_by_pass for cell in pass_cells]
    assert max(len(nodes) - len(set(nodes)) for nodes in cell_nodes) == 0
    assert max(map(len, cell_nodes)) < 80
