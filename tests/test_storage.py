"""Tests for publishing, merging and compacting stored tables."""

import random
from functools import partial
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from priceloom import scratch
from priceloom.session import run_concurrently
from priceloom.storage.tables import (
    MAX_PARTS,
    NotPublishedError,
    Table,
    TableStore,
    bucket_by_id,
    partition_by_month,
)
from tests.tables import tuples

SCHEMA = "k INT, t INT, v INT"


@pytest.fixture
def store(spark, out_dir):
    return TableStore(spark, out_dir)


def test_reading_unpublished_table_raises(store):
    with pytest.raises(NotPublishedError):
        store.read("numbers")


def test_replace_preserves_snapshot_isolation_for_existing_readers(spark, store):
    original_df = store.replace("numbers", spark.range(3))
    store.replace("numbers", spark.range(5, 6))
    assert tuples(store.read("numbers")) == [(5,)]
    assert original_df.count() == 3


def test_failed_write_publishes_no_tables(spark, store):
    store.replace("a", spark.range(1))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"), store.revise() as draft:
        draft.replace("a", spark.range(2))
        draft.replace("b", failing_df)
    assert store.read("a").count() == 1 and "b" not in store.latest()


def test_conflicting_concurrent_write_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.revise() as stale_draft:
        stale_draft.replace("a", spark.range(1))
        store.replace("a", spark.range(2))
    assert store.read("a").count() == 2


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_merges_match_dict_reference_across_compactions(
    spark, store, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    by_time = Table("by_time", ["k"], ["t", "v"])
    by_arrival = Table("by_arrival", ["k"])
    log = Table("log")
    rng, keys, all_rows = random.Random(4), [None, *range(3_000)], []
    for batch_size in [len(keys) - 5, *[6] * (MAX_PARTS + 2)]:
        batch_keys = keys[5:] if not all_rows else rng.sample(keys[:15], batch_size)
        batch = [(key, rng.randrange(9), rng.randrange(10**6)) for key in batch_keys]
        all_rows += batch
        with store.revise() as draft:
            batch_df = spark.createDataFrame(batch, SCHEMA).repartition(1)
            run_concurrently(
                spark,
                *(
                    partial(draft.merge, table, batch_df)
                    for table in (by_time, by_arrival, log)
                ),
            )
        if len(all_rows) == len(batch):
            first_part = draft.folders("by_time")[0]

    version = store.latest()
    latest_rows = set(
        {row[0]: row for row in sorted(all_rows, key=lambda row: row[1:])}.values()
    )
    assert sorted(map(str, tuples(version.read("by_time")))) == sorted(
        map(str, latest_rows)
    )
    assert set(tuples(version.read("by_arrival"))) == set(
        {row[0]: row for row in all_rows}.values()
    )
    assert version.read("log").count() == len(all_rows)
    assert (
        len(version.folders("by_time")) <= MAX_PARTS
        and version.folders("by_time")[0] == first_part
    )
    for lookup_keys in ([7, 7, 2_000], [None, 1]):
        matched_df = version.lookup(
            "by_time", spark.createDataFrame(zip(lookup_keys), "k INT")
        )
        assert set(tuples(matched_df)) == {
            row for row in latest_rows if row[0] in lookup_keys
        }


@pytest.mark.parametrize(
    "prune_by", [partition_by_month("day"), bucket_by_id("market")]
)
def test_lookup_of_800_markets_prunes_unmatched_partitions(
    spark, store, out_dir, prune_by
):
    df = spark.range(6_000).selectExpr(
        "id % 2000 AS market", "make_date(2026, 1 + id div 2000, 1) AS day", "id"
    )
    store.replace(Table("state", ["market", "day"], prune_by=prune_by), df)
    expected_df = df.filter("id BETWEEN 2000 AND 2799")
    matched_partitions = {
        f"_partition={value}" for (value,) in expected_df.selectExpr(prune_by).collect()
    }
    pruned_files = [
        path
        for path in Path(out_dir).rglob("*.parquet")
        if path.parent.name not in matched_partitions
    ]
    for path in pruned_files:
        # Deliberately corrupt the file so that the lookup fails if it reads it.
        path.write_bytes(b"not parquet")
    assert pruned_files and tuples(
        store.latest().lookup("state", expected_df.drop("id"))
    ) == tuples(expected_df)


def test_merge_rejects_mismatched_columns(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(
        ValueError, match="columns of the stored table"
    ), store.revise() as draft:
        draft.merge(Table("a"), spark.range(1).toDF("renamed"))


def test_unused_paths_are_listed_but_never_deleted(spark, store):
    folders = []
    for size in range(3):
        store.replace("a", spark.range(size))
        folders += store.latest().folders("a")
    manifest, part = store.unused_paths(keep_versions=2)
    assert manifest.endswith("_published/0000000001.json") and part == folders[0]
    assert all(Path(urlparse(folder).path).is_dir() for folder in folders)


def test_root_path_supports_spaces_and_glob_characters(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "run [1] {a}"))
    store.replace("a", spark.range(1))
    store.replace("a", spark.range(2))
    assert store.read("a").count() == 2


def test_csv_round_trip_preserves_special_characters(spark, store):
    alphabet = "a \t\r\n\"',\\#\0\ufeff\u2028é"
    texts = [
        "".join(characters)
        for length in range(4)
        for characters in product(alphabet, repeat=length)
    ]
    stored_df = store.replace(
        Table("texts", format="csv"),
        spark.createDataFrame(enumerate(texts), "n INT, text STRING"),
    )
    assert tuples(stored_df.fillna("")) == list(enumerate(texts))


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_space_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.output_folder(cluster_session).startswith(
        "hdfs:///shared/priceloom/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_space_on_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_session(master, {}))
