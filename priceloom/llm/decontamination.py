"""Detect benchmark contamination in documents by exact n-gram matching with the Wu-Manber algorithm.

The benchmark's n-gram index is shipped in the UDF closure, so scanning the corpus needs no shuffle. A benchmark
too large for that is split into shards of bounded size, and the corpus is scanned once per shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from priceloom.functions.binding import bind
from priceloom.llm.spans import merge_spans
from priceloom.llm.words import (
    TokenizedBatch,
    build_byte_classes,
    expand_ranges,
    split_words,
)
from priceloom.llm.wu_manber import Matcher
from priceloom.operators.skew import skew_join
from priceloom.scratch import materialize

# Target bytes of benchmark text per shard. A shard's lookup tables use about fifteen times as much memory.
SHARD_BYTES = 4 * 2**20

_BYTE_CLASSES = build_byte_classes(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "items": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index of the distinct windows of one length. Window i occurs in `items[bounds[i]:bounds[i + 1]]`."""

    matcher: Matcher
    bounds: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class _BenchmarkShard:
    """A subset of benchmark items, indexed for search. A word's id is its index in `vocabulary`."""

    item_ids: list[str]
    vocabulary: pa.Array
    windows: dict[int, _WindowIndex]


def _compile_shard(items: pa.Table, window_words: int) -> _BenchmarkShard:
    """Build one matcher per window length, so that a few short items don't reduce the shift distance for the rest."""
    batches = list(split_words(items["text"].combine_chunks(), _BYTE_CLASSES))
    words = pa.chunked_array([batch.strings() for batch in batches], pa.large_binary())
    encoded = words.combine_chunks().dictionary_encode()
    word_counts = np.array(
        [n_words for batch in batches for n_words in np.diff(batch.bounds)], np.intp
    )
    item_offsets = np.cumsum(word_counts) - word_counts
    window_lengths = np.minimum(word_counts, window_words)
    indexes_by_length = {}
    for length in np.unique(window_lengths[window_lengths > 0]).tolist():
        item_indices = np.flatnonzero(window_lengths == length)
        range_indices, starts = expand_ranges(
            item_offsets[item_indices], word_counts[item_indices] - length + 1
        )
        ngrams = sliding_window_view(encoded.indices.to_numpy(), length)[starts]
        patterns, pattern_ids, counts = np.unique(
            ngrams, axis=0, return_inverse=True, return_counts=True
        )
        postings = item_indices[range_indices[np.argsort(pattern_ids.ravel())]]
        indexes_by_length[length] = _WindowIndex(
            Matcher.build(patterns), np.append(0, np.cumsum(counts)), postings
        )
    return _BenchmarkShard(
        items["id"].to_pylist(), encoded.dictionary, indexes_by_length
    )


def _search_shard(batch: TokenizedBatch, shard: _BenchmarkShard) -> list[tuple]:
    """Return the word count, matched word spans and matched benchmark item ids for each document."""
    word_ids = pc.index_in(batch.strings(), shard.vocabulary).fill_null(-1).to_numpy()
    match_mask = np.zeros(len(word_ids), bool)
    items_by_doc = defaultdict(set)
    for length, index in shard.windows.items():
        starts, pattern_ids = index.matcher.find(word_ids)
        doc_indices = np.searchsorted(batch.bounds, starts, "right") - 1
        within_doc = starts + length <= batch.bounds[doc_indices + 1]
        match_mask[starts[within_doc, None] + np.arange(length)] = True
        for doc_index, pattern_id in set(
            zip(
                doc_indices[within_doc].tolist(),
                pattern_ids[within_doc].tolist(),
                strict=True,
            )
        ):
            items_by_doc[doc_index].update(
                index.items[
                    index.bounds[pattern_id] : index.bounds[pattern_id + 1]
                ].tolist()
            )

    results = [(n_words, [], []) for n_words in np.diff(batch.bounds).tolist()]
    for doc_index, matched_items in items_by_doc.items():
        doc_mask = match_mask[batch.bounds[doc_index] : batch.bounds[doc_index + 1]]
        span_bounds = np.flatnonzero(
            np.diff(doc_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_index] = (
            len(doc_mask),
            list(map(tuple, span_bounds.tolist())),
            sorted({shard.item_ids[item] for item in matched_items}),
        )
    return results


def _scan(text: Column, items: DataFrame, window_words: int) -> Column:
    shard = _compile_shard(items.toArrow(), window_words)

    @arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def benchmark_search(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for batch in split_words(texts, _BYTE_CLASSES)
                for row in _search_shard(batch, shard)
            ],
            _OVERLAP_TYPE,
        )

    return benchmark_search(text)


def _merge_scan_results(scans: Column) -> Column:
    """Merge a document's array of per-shard scan results into one overlap struct."""

    def build_overlap(spans: Column) -> Column:
        n_hit = aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        items = sort_array(array_distinct(flatten(scans["items"])))
        n_words = scans[0]["n_words"]
        return struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            spans.alias("spans"),
            items.alias("items"),
        )

    return bind(merge_spans(flatten(scans["spans"])), build_overlap)


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    output_col: str = "overlap",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add or replace `output_col`, a struct of n_words, n_hit, spans and items.

    A window is an n-gram of `window_words` words from a benchmark item, or the whole item if it is shorter.
    `spans` are the zero-based word ranges of the document covered by any matching window, and `n_hit`
    is their total length. `items` are the distinct ids of the matched items, sorted as strings.

    Null texts have no words, and an item without words matches nothing. A null item id is reported as ''.
    Every row of `docs` is preserved, including duplicates. An empty benchmark produces no matches.
    """
    item_id = coalesce(col(item_id_col).cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("id"), col(item_text_col).alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "id", "text")))).first()[0] or 1
    )
    n_shards = math.ceil(total_bytes / shard_bytes)

    def scan_shard(text: Column, shard_id: int) -> Column:
        return _scan(
            text,
            items.where(pmod(xxhash64("id", "text"), lit(n_shards)) == shard_id),
            window_words,
        )

    if n_shards == 1:
        return docs.withColumn(
            output_col, bind(array(scan_shard(col(text_col), 0)), _merge_scan_results)
        )

    # For each additional shard, materialize only its matches, keyed by text digest, before loading the next.
    digest = sha2(text_col, 256).alias("digest")
    shard_matches = []
    for shard_id in range(1, n_shards):
        nonempty_results = F.filter(
            array(scan_shard(col(text_col), shard_id)),
            lambda result: size(result["items"]) > 0,
        )
        shard_matches.append(
            materialize(
                docs.select(digest, explode(nonempty_results).alias("found")).distinct()
            )
        )
    matches_by_digest = materialize(
        reduce(DataFrame.union, shard_matches)
        .groupBy("digest")
        .agg(collect_list("found").alias("found"))
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), digest, spark_partition_id().alias("partition")
    )
    keyed_docs = skew_join(
        keyed_docs, matches_by_digest, ["digest"], spread_by=["partition"], how="left"
    )
    scans = concat(
        array(scan_shard(col("row")[text_col], 0)), coalesce("found", array())
    )
    passthrough_cols = [
        col("row")[column].alias(column)
        for column in docs.columns
        if column.lower() != output_col.lower()
    ]
    return keyed_docs.select(
        *passthrough_cols, bind(scans, _merge_scan_results).alias(output_col)
    )
