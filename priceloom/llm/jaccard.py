"""Cluster documents with an exact Jaccard self-join on word shingles, using parity sketches to prune candidates.

1. Deduplicate documents with identical shingle sets.
2. Count sketch segment frequencies per size band. A set with more unique segments than its maximum allowed
   difference cannot have a match. This prunes most of a corpus, and only the remaining sets are materialized.
3. Apply prefix filtering: index each remaining set by its rarest segments, as many as the pigeonhole principle
   requires. A passage shared by many documents then yields candidates only among those that consist mostly of it.
4. Merge heavily overlapping buckets into neighbourhoods, so each set is shuffled about once.
5. Compare each neighbourhood's sets in bounded-size blocks, first by Hamming distance and then exactly. Tasks emit
   only enough edges to connect the sets, or a match count per set. The full list of pairs is never built.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from priceloom.llm.parity import (
    BAND_MASK,
    SimilarityConfig,
    cluster_block,
    segment_keys,
    shingle_sets,
    sum_neighbour_weights,
)
from priceloom.operators.components import connected_components
from priceloom.operators.sizing import broadcast_if_small
from priceloom.operators.skew import skew_join
from priceloom.scratch import materialize

# Target number of sets per block, reduced if their combined size would exceed BLOCK_SHINGLES.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2**21

# Large blocks cut replication only when many blocks are paired. Otherwise, shrink them by this factor for parallelism.
_FINE_BLOCKS = 8

_NUM_ANCHORS = 8
_FINGERPRINT_BYTES = 16
_NEIGHBOURHOOD_KEY = ["band", "hub"]
_PROFILE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "bands": pa.list_(pa.struct({"band": pa.int64(), "slack": pa.int64()})),
    }
)
_SKETCHES_TYPE = pa.list_(
    pa.struct({"agreeing": pa.int32(), "keys": pa.list_(pa.int64())})
)
_EDGE_TYPE = pa.struct(
    {"left_id": pa.int64(), "right_id": pa.int64(), "jaccard": pa.float64()}
)


@dataclass(frozen=True)
class SimilarityJoinResult:
    """The result of `similarity_join`.

    `components` has one row per input row: its id, `n_shingles`, and `component_id`, the minimum id in its connected
    component. `links` holds the verified (left_id, right_id, jaccard) edges that connect each component.
    """

    components: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class _CandidateTables:
    """Materialized inputs to candidate verification.

    `profiles` summarizes each row's shingle set. `originals` has each distinct set's minimum id and number of `copies`.
    `sets` holds the shingles of the originals that may have matches, and `members` assigns them to neighbourhoods.
    """

    profiles: DataFrame
    originals: DataFrame
    sets: DataFrame
    members: DataFrame


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    return (
        hashlib.sha256(shingles).digest()[:_FINGERPRINT_BYTES]
        if len(shingles)
        else None
    )


def _profile_shingles(text: str, similarity: SimilarityConfig) -> Column:
    """Return the size, fingerprint and size bands of a text's shingle set, with the slack for each band."""

    def build_profile(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        return (
            size,
            _fingerprint(shingles),
            [(band, similarity.slack(size, band)) for band in similarity.bands(size)],
        )

    @arrow_udf(from_arrow_type(_PROFILE_TYPE))
    def profile_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(build_profile, shingle_sets(texts, similarity.words))),
            _PROFILE_TYPE,
        )

    return profile_udf(text)


def _pack_shingles(text: str, similarity: SimilarityConfig) -> Column:
    @arrow_udf("binary")
    def pack_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in shingle_sets(texts, similarity.words)],
            pa.binary(),
        )

    return pack_udf(text)


def _unpack_shingles(sets: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (np.frombuffer(packed.as_py(), np.uint64) for packed in sets)


def _explode_segment_keys(
    rows: DataFrame, id_col: str, content_col: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per segment `key` of each text or packed set. A match must share `agreeing` keys in that band."""

    def build_sketch(shingles: np.ndarray, band: int) -> tuple:
        keys = segment_keys(shingles, band, similarity)
        return len(keys) - similarity.slack(len(shingles), band), keys

    @arrow_udf(from_arrow_type(_SKETCHES_TYPE))
    def sketch_udf(batch: pa.Array) -> pa.Array:
        sets = (
            shingle_sets(batch, similarity.words)
            if content_col == "text"
            else _unpack_shingles(batch)
        )
        return pa.array(
            [
                [build_sketch(s, band) for band in similarity.bands(len(s))]
                for s in sets
            ],
            _SKETCHES_TYPE,
        )

    return rows.select(id_col, inline(sketch_udf(content_col))).select(
        id_col, "agreeing", explode("keys").alias("key")
    )


def _band_from_key() -> Column:
    return col("key").bitwiseAND(BAND_MASK).alias("band")


def _find_candidate_ids(
    texts: DataFrame, originals: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids in `originals` that share enough segments with documents other than their exact duplicates."""
    by_key = _explode_segment_keys(texts, "id", "text", similarity).groupBy("key")
    key_counts = by_key.agg(F.min("id").alias("id"), count("*").alias("copies"))
    unique_counts = key_counts.groupBy("id", _band_from_key(), "copies").agg(
        count("*").alias("private")
    )
    band_stats = originals.select("id", "copies", inline("bands")).join(
        unique_counts, ["id", "band", "copies"], "left"
    )
    # Counts for different texts with the same id are conflated, so they can't be used to prune that id.
    is_candidate = bool_or(zeroifnull("private") <= col("slack")) | (count("*") > 1)
    return (
        band_stats.groupBy("id", "band")
        .agg(is_candidate.alias("is_open"))
        .where("is_open")
        .select("id")
    )


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each set by its rarest shared segments, with their minimum node and a segment frequency score, `typical`.

    Prefix filtering relies on all sets sorting segments in the same order. A matching pair's first common segment
    is followed by at least `agreeing - 1` more, so the last `agreeing - 1` segments need not be indexed.
    """
    segments = _explode_segment_keys(sets, "node", "shingles", similarity)
    key_counts = segments.groupBy("key").agg(
        count("*").alias("holders"), F.min("node").alias("least")
    )
    shared_segments = skew_join(
        segments,
        materialize(key_counts.where("holders > 1")),
        ["key"],
        spread_by=["node"],
    )
    sorted_segments = shared_segments.groupBy("node", _band_from_key(), "agreeing").agg(
        sort_array(collect_list(struct("holders", "key", "least"))).alias("segments"),
        F.sum("holders").alias("typical"),
    )
    prefix_length = F.size("segments") - col("agreeing") + 1
    prefixes = sorted_segments.where(prefix_length > 0).withColumn(
        "segments", F.slice("segments", 1, prefix_length)
    )
    prefix_keys = materialize(
        prefixes.select(
            "node",
            "typical",
            array_min("segments.least").alias("least"),
            "segments.key",
        )
    )
    return prefix_keys.withColumn("key", explode("key"))


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return the members of each (band, hub). A whole bucket maps to one hub, the minimum node adjacent to any member."""
    buckets = postings.groupBy("key").agg(
        F.min("least").alias("hub"), count("*").alias("size")
    )
    hubs = materialize(buckets.where("size > 1").drop("size"))
    members = skew_join(postings.drop("least"), hubs, ["key"], spread_by=["node"])
    return materialize(
        members.select(_band_from_key(), "hub", "node", "typical").distinct()
    )


def _generate_candidates(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> _CandidateTables:
    rows = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    profiles = materialize(
        rows.select("id", _profile_shingles("text", similarity).alias("set")).select(
            "id", "set.*"
        )
    )
    texts = rows.where(col("id").isNotNull())
    by_fingerprint = profiles.dropna().groupBy("fingerprint", "bands")
    originals = materialize(
        by_fingerprint.agg(F.min("id").alias("id"), count("*").alias("copies"))
    )

    candidate_ids = broadcast_if_small(
        materialize(_find_candidate_ids(texts, originals, similarity))
    )
    sets = texts.join(candidate_ids, "id", "left_semi").select(
        "id", _pack_shingles("text", similarity).alias("shingles")
    )
    sets = materialize(sets.withColumn("node", monotonically_increasing_id()))
    return _CandidateTables(
        profiles.drop("bands"),
        originals,
        sets,
        _build_neighbourhoods(_build_postings(sets, similarity)),
    )


def _n_blocks(n_sets: Column, block_sets: Column | int) -> Column:
    block_size = least(lit(block_sets), ceil(BLOCK_SHINGLES / F.pow(2, "band")))
    return ceil(n_sets / block_size)


def _link_cells(
    cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each cell, returning the verified edges and each member's local `root`, an anchor if its cluster has one.

    Members with the same `known` label are already connected.
    """

    def cluster_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by(
            [("is_anchor", "descending"), ("id", "ascending"), ("node", "ascending")]
        )
        _, first_indices, inverse = np.unique(
            cell["known"].to_numpy(), return_index=True, return_inverse=True
        )
        labels, edges = cluster_block(
            list(_unpack_shingles(cell["shingles"])), first_indices[inverse], similarity
        )
        ids = cell["id"].to_pylist()
        id_edges = [(*sorted([ids[i], ids[j]]), jaccard) for i, j, jaccard in edges]
        result_columns = {
            "root": cell["node"].take(labels),
            "root_id": cell["id"].take(labels),
            "is_anchored": cell["is_anchor"].take(labels),
            "link": pa.array(
                id_edges + [None] * (len(ids) - len(id_edges)), _EDGE_TYPE
            ),
        }
        return pa.table(
            {name: cell[name] for name in (*_NEIGHBOURHOOD_KEY, "node", "id")}
            | result_columns
        )

    cell_sets = skew_join(
        materialize(cells), sets, ["node"], spread_by=[*_NEIGHBOURHOOD_KEY, "cell"]
    )
    schema = StructType.fromDDL(
        "band LONG, hub LONG, node LONG, id LONG, root LONG, root_id LONG, is_anchored BOOLEAN"
    )
    schema = schema.add("link", from_arrow_type(_EDGE_TYPE))
    return materialize(
        cell_sets.groupBy(*_NEIGHBOURHOOD_KEY, "cell").applyInArrow(
            cluster_cell, schema
        )
    )


def _assign_blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, replicating a few anchors to every block to connect large clusters."""
    sized_members = skew_join(members, sizes, _NEIGHBOURHOOD_KEY, spread_by=["node"])
    is_anchor = (col("n_blocks") > 1) & (
        (col("node") == col("most_typical"))
        | (pmod(F.hash("node"), "size") < _NUM_ANCHORS)
    )
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    hash_block = pmod(xxhash64("node"), "n_blocks")
    cell = explode(when(is_anchor, all_blocks).otherwise(array(hash_block))).alias(
        "cell"
    )
    return sized_members.select(
        *_NEIGHBOURHOOD_KEY,
        "node",
        col("node").alias("known"),
        is_anchor.alias("is_anchor"),
        cell,
    )


def _assign_block_ranges(
    members: DataFrame, fine_sets: int, block_sets: int
) -> DataFrame:
    """Assign each anchor's cluster a `side`: a range of `own_blocks` of the neighbourhood's `n_blocks`, starting at `first`.

    A cluster larger than half a block or half its neighbourhood gets its own side and needs no internal comparisons.
    All other sets go to side -1, which is compared with every block. Sides compared with few sets use small blocks.
    """
    window = Window.partitionBy(*_NEIGHBOURHOOD_KEY)
    clusters = (
        members.groupBy(*_NEIGHBOURHOOD_KEY, "anchor")
        .count()
        .withColumn("total", F.sum("count").over(window))
    )
    is_large = _n_blocks(2 * col("count"), least("total", lit(block_sets))) > 1
    side = when(is_large, col("anchor")).otherwise(-1).alias("side")
    sides = clusters.groupBy(*_NEIGHBOURHOOD_KEY, "total", side).agg(
        collect_list("anchor").alias("anchors"), F.sum("count").alias("size")
    )
    n_candidates = col("total") - when(col("side") == -1, 0).otherwise(col("size"))
    block_size = least(greatest(n_candidates, lit(fine_sets)), lit(block_sets))
    sides = sides.withColumn("own_blocks", _n_blocks(col("size"), block_size))
    first_block = F.sum("own_blocks").over(window.orderBy("side")) - col("own_blocks")
    block_ranges = sides.withColumns(
        {"first": first_block, "n_blocks": F.sum("own_blocks").over(window)}
    )
    return materialize(
        block_ranges.withColumn("anchor", explode("anchors")).drop(
            "anchors", "total", "size"
        )
    )


def _candidate_block_pairs(
    clustered: DataFrame, fine_sets: int, block_sets: int
) -> DataFrame:
    """Assign members of split neighbourhoods to the block pairs that may still contain matches."""
    # Deduplicate anchors: each is returned by every block, and its copies would grow one block without bound.
    deduped = clustered.groupBy(*_NEIGHBOURHOOD_KEY, "node", "is_anchored").agg(
        min_by("root", "root_id").alias("root")
    )
    members = materialize(
        deduped.withColumn(
            "anchor", when(col("is_anchored"), col("root")).otherwise(-1)
        )
    )
    block_ranges = _assign_block_ranges(members, fine_sets, block_sets)

    def needs_comparison(other: Column) -> Column:
        return (col("side") == -1) | ~(other - col("first")).between(
            0, col("own_blocks") - 1
        )

    block = col("first") + pmod(xxhash64("node"), "own_blocks")
    other_blocks = F.filter(sequence(lit(0), col("n_blocks") - 1), needs_comparison)
    cells = transform(
        other_blocks,
        lambda other: least(block, other) * col("n_blocks") + greatest(block, other),
    )
    return skew_join(
        members, block_ranges, [*_NEIGHBOURHOOD_KEY, "anchor"], spread_by=["node"]
    ).select(
        *_NEIGHBOURHOOD_KEY,
        "node",
        col("root").alias("known"),
        lit(False).alias("is_anchor"),
        explode(cells).alias("cell"),
    )


def _verify_candidates(
    candidates: _CandidateTables, similarity: SimilarityConfig, block_sets: int
) -> DataFrame:
    """Run `_link_cells` on enough cells to recover the exact connected components, and return its rows."""
    sets = candidates.sets
    members = candidates.members
    fine_sets = max(block_sets // _FINE_BLOCKS, 1)
    sizes = members.groupBy(*_NEIGHBOURHOOD_KEY).agg(
        count("*").alias("size"), max_by("node", "typical").alias("most_typical")
    )
    sizes = materialize(sizes.withColumn("n_blocks", _n_blocks(col("size"), fine_sets)))
    clustered = _link_cells(_assign_blocks(members, sizes), sets, similarity)

    split_keys = sizes.where("n_blocks > 1").select(*_NEIGHBOURHOOD_KEY)
    if not split_keys.isEmpty():
        cells = _candidate_block_pairs(
            skew_join(clustered, split_keys, _NEIGHBOURHOOD_KEY, spread_by=["node"]),
            fine_sets,
            block_sets,
        )
        clustered = clustered.union(_link_cells(cells, sets, similarity))
    return clustered


def _duplicate_id_edges(candidates: _CandidateTables) -> DataFrame:
    """Return edges from each duplicated id to the representative id of each of its texts."""
    rows = candidates.profiles.select("id", "fingerprint").dropna()
    duplicate_ids = rows.groupBy("id").count().where("count > 1").select("id")
    fingerprints = rows.join(
        broadcast_if_small(materialize(duplicate_ids)), "id", "left_semi"
    ).distinct()
    originals = candidates.originals.select("fingerprint", col("id").alias("original"))
    return skew_join(fingerprints, originals, ["fingerprint"], spread_by=["id"]).select(
        "id", "original"
    )


def similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = BLOCK_SETS,
) -> SimilarityJoinResult:
    """Self-join documents with integer ids on Jaccard similarity and group them into connected components.

    Text is split on ASCII whitespace, with A-Z lower-cased. Shingles are compared as 64-bit hashes;
    otherwise the join is exact, and the threshold is inclusive.

    Null or blank texts match nothing. Rows with a null id also match nothing and get a null component.
    Rows that share an id are one document with the matches of all its texts. Empty input returns no rows.
    """
    candidates = _generate_candidates(docs, similarity, id_col, text_col)
    verified = _verify_candidates(candidates, similarity, block_sets)
    edges = verified.select("id", "root_id").union(_duplicate_id_edges(candidates))
    roots = connected_components(edges).withColumnRenamed("node", "id")

    components = candidates.originals.join(roots, "id", "left").where(
        "copies > 1 OR root IS NOT NULL"
    )
    components = components.select(
        "fingerprint",
        col("id").alias("original"),
        coalesce("root", "id").alias("component"),
    )
    labelled = skew_join(
        candidates.profiles,
        materialize(components),
        ["fingerprint"],
        spread_by=["id"],
        how="left",
    )
    component_id = when(col("id").isNotNull(), coalesce("component", "id"))
    exact_edges = labelled.where("id != original").select("original", "id", lit(1.0))
    return SimilarityJoinResult(
        labelled.select(
            col("id").alias(id_col), "n_shingles", component_id.alias("component_id")
        ),
        verified.select("link.*")
        .where("left_id < right_id")
        .union(exact_edges)
        .distinct(),
    )


def _all_block_pairs(members: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each member, with its `lesser_hubs`, to every (`low`, `high`) block pair that includes its `block`."""
    hubs = collect_list("hub").over(Window.partitionBy("node", "band"))
    lesser_hubs = F.filter("hubs", lambda hub: hub < col("hub")).alias("lesser_hubs")
    member_hubs = members.withColumn("hubs", hubs).select(
        *_NEIGHBOURHOOD_KEY, "node", lesser_hubs
    )
    sizes = materialize(
        members.groupBy(*_NEIGHBOURHOOD_KEY).agg(
            _n_blocks(count("*"), block_sets).alias("n_blocks")
        )
    )
    replicated = skew_join(
        member_hubs, sizes, _NEIGHBOURHOOD_KEY, spread_by=["node"]
    ).select(
        *member_hubs.columns,
        pmod(xxhash64("node"), "n_blocks").alias("block"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("other"),
    )
    return replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other")


def _owned_pair_mask(cell: pa.Table, max_bands: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs assigned to this cell, so that no pair is counted twice.

    A pair may occur in several bands and neighbourhoods. It counts in the smaller set's top band, at the lowest shared hub.
    """
    blocks = cell["block"].to_numpy()
    band = cell["band"][0].as_py()
    pair_mask = np.triu(np.minimum.outer(max_bands, max_bands) == band, 1)
    if cell["low"][0] != cell["high"][0]:
        pair_mask &= blocks[:, None] != blocks
    lesser_hubs = cell["lesser_hubs"].combine_chunks()
    memberships = pa.table(
        {"hub": lesser_hubs.flatten(), "member": lesser_hubs.value_parent_indices()}
    )
    for hub_members in (
        memberships.group_by("hub")
        .aggregate([("member", "list")])["member_list"]
        .to_pylist()
    ):
        pair_mask[np.ix_(hub_members, hub_members)] = False
    return pair_mask


def count_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return each row's id, `n_shingles`, and `n_links`, the exact number of other rows in `docs` that it matches.

    Exact duplicates are counted without comparison. Near duplicates are verified pairwise in bounded-size blocks,
    so a cluster's cost is quadratic in its number of distinct texts. Tasks return counts, never pairs.

    Null or blank texts and rows with a null id have no matches. Duplicate rows match each other.
    Empty input returns no rows.
    """

    def count_matches(cell: pa.Table) -> pa.Table:
        sets = list(_unpack_shingles(cell["shingles"]))
        max_bands = np.array(
            [similarity.bands(len(shingles))[-1] for shingles in sets], np.int8
        )
        n_matches = sum_neighbour_weights(
            sets,
            cell["copies"].to_numpy(),
            _owned_pair_mask(cell, max_bands),
            similarity,
        )
        return pa.table(
            {"fingerprint": cell["fingerprint"], "partners": n_matches}
        ).filter(n_matches > 0)

    candidates = _generate_candidates(docs, similarity, id_col, text_col)
    fingerprint = substring(unhex(sha2("shingles", 256)), 1, _FINGERPRINT_BYTES).alias(
        "fingerprint"
    )
    # Duplicate ids can produce several nodes for one set. Use the minimum node to represent all its copies.
    nodes = candidates.sets.groupBy(fingerprint).agg(F.min("node").alias("node"))
    nodes = materialize(
        nodes.join(candidates.originals.select("fingerprint", "copies"), "fingerprint")
    )
    cells = materialize(
        _all_block_pairs(
            candidates.members.join(nodes, "node", "left_semi"), block_sets
        )
    )
    cell_sets = skew_join(
        cells,
        candidates.sets.drop("id").join(nodes, "node"),
        ["node"],
        spread_by=["hub", "low", "high"],
    )
    near_counts = cell_sets.groupBy(*_NEIGHBOURHOOD_KEY, "low", "high").applyInArrow(
        count_matches, "fingerprint BINARY, partners LONG"
    )

    exact_counts = candidates.originals.where("copies > 1").select(
        "fingerprint", col("copies") - 1
    )
    totals = materialize(
        near_counts.union(exact_counts)
        .groupBy("fingerprint")
        .agg(F.sum("partners").alias("partners"))
    )
    n_links = zeroifnull(when(col("id").isNotNull(), col("partners")))
    doc_counts = skew_join(
        candidates.profiles, totals, ["fingerprint"], spread_by=["id"], how="left"
    )
    return doc_counts.select(
        col("id").alias(id_col), "n_shingles", n_links.alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with each component's minimum id and the rows with a null id, preserving all columns.

    Rows with the same id and text are deduplicated to the one whose JSON sorts first. Only such rows need a shuffle.
    """
    components = similarity_join(docs, similarity, id_col, text_col).components
    ids = (
        components.select(col(id_col).alias("id"), "component_id")
        .dropna()
        .groupBy("id")
    )
    ids = ids.agg(
        (F.min("component_id") == col("id")).alias("stays"), count("*").alias("rows")
    )
    affected_ids = materialize(ids.where("NOT stays OR rows > 1"))
    rows = docs.select(col(id_col).cast("long").alias("id"), struct("*").alias("row"))
    unaffected_rows = rows.join(
        broadcast_if_small(affected_ids.select("id")), "id", "left_anti"
    ).select("row.*")

    duplicate_ids = affected_ids.where("stays").select("id")
    if duplicate_ids.isEmpty():
        return unaffected_rows
    duplicates = rows.join(broadcast_if_small(duplicate_ids), "id", "left_semi")
    duplicates = duplicates.groupBy("id", sha2(col("row")[text_col], 256))
    return unaffected_rows.union(
        duplicates.agg(min_by("row", to_json("row")).alias("row")).select("row.*")
    )
