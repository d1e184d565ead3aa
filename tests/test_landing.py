"""Tests for response validation, snapshot landing and record parsing. All response bodies are synthetic."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, repeat

from priceloom import files
from priceloom.jobs.landing import find_snapshot, ingest, land_responses, read_raw_feeds
from priceloom.sources.responses import records, validate
from priceloom.sources.tables import SCHEMAS
from priceloom.storage.tables import MAX_PARTS, TableStore
from tests.tables import parse_utc, tuples


def make_responses(spark, *rows):
    """Build HTTP 200 responses from (id, market, dataset, body) tuples. Higher IDs get later fetch times."""
    response_rows = [
        (
            response_id,
            market_id,
            dataset,
            parse_utc(f"2026-01-{response_id:02d}"),
            200,
            body,
        )
        for response_id, market_id, dataset, body in rows
    ]
    return spark.createDataFrame(response_rows, SCHEMAS["api_responses"])


def test_validate_accepts_only_well_formed_non_empty_json_arrays(spark):
    valid_bodies = {
        "[null]": 1,
        ' [1, "a", {}]\r\n': 3,
        '[{"a": 1, "a": 2}]': 1,
        '["]", "\\""]': 2,
        "[[]]": 1,
    }
    trailing_content_bodies = [
        "[1] x",
        "[1][2]",
        "[1],",
        "[1],0",
        "[1],0]",
        "[1]]",
        "[1],[0]",
    ]
    invalid_bodies = [
        *trailing_content_bodies,
        "[1",
        "[1,]",
        "[NaN]",
        "[01]",
        "['a']",
        '"[1]"',
        "[]",
        "",
        "null",
        "{}",
    ]
    responses_df = make_responses(
        spark, *((1, 1, "fuelprice", body) for body in [*valid_bodies, *invalid_bodies])
    )
    assert dict(
        tuples(validate(responses_df), "body", "n_records")
    ) == valid_bodies | dict.fromkeys(invalid_bodies)


def test_parsing_keeps_valid_fields_and_flags_malformed_records(spark):
    cases = {
        '{"state": " \\u00c9\\t", "index": 101.1, "extra": {"index": 1}}': (
            " É\t",
            101.1,
            False,
        ),
        '{"state": null, "index": "-7.50"}': (None, -7.5, False),
        '{"State": "a", "index": 1e2}': (None, 100.0, False),
        '{"index": 1, "index": 2}': (None, 2.0, False),
        '{"state": 7, "index": 7}': (None, 7.0, True),
        '{"state": "a", "index": "NaN"}': ("a", None, True),
        '{"index": true}': (None, None, True),
        '"{\\"index\\": 1}"': (None, None, True),
        "null": (None, None, True),
    }
    parsed_df = records(
        spark.createDataFrame([(f"[{','.join(cases)}]",)], "body STRING")
    )
    assert [
        row[1:] for row in tuples(parsed_df, "position", "state", "index", "malformed")
    ] == list(cases.values())


def test_body_over_128_mib_lands_and_loads_without_truncation(spark, out_dir):
    record = json.dumps({"state": "x" * 10_000, "index": 100})
    count = 13_500
    body = concat(
        lit("["), repeat(concat("body", lit(",")), count), lit('{"index": 7}]')
    )
    responses_df = make_responses(spark, (1, 1, "cpi_state", record)).withColumn(
        "body", body
    )
    original_conf = spark.conf.getAll
    assert len(record) * count > 128 * 2**20
    assert tuples(land_responses(responses_df, out_dir), "status", "n_records") == [
        ("refreshed", count + 1)
    ]
    totals_df = read_raw_feeds(spark, out_dir)["cpi_state"].agg(
        F.count("*"), F.sum("index"), F.sum(length("state"))
    )
    assert totals_df.first() == (count + 1, 100 * count + 7, 10_000 * count)
    assert spark.conf.getAll == original_conf


def test_ingest_fails_only_feeds_without_snapshot_and_lands_the_rest(spark, out_dir):
    first_batch_df = make_responses(
        spark, (1, 1, "fuelprice", "[1]"), (2, 1, "cpi_state", "oops")
    )
    report = ingest(first_batch_df, first_batch_df, out_dir)
    assert tuples(report.by_market()) == [
        (1, 1, 0, 2, ["cpi_headline", "cpi_state"], True)
    ]
    assert find_snapshot(spark, out_dir, 1, "fuelprice") == "[1]"
    second_batch_df = make_responses(
        spark,
        (3, 1, "fuelprice", "[]"),
        (4, 1, "cpi_state", "[4]"),
        (5, 1, "cpi_headline", "[5]"),
    )
    assert tuples(ingest(second_batch_df, second_batch_df, out_dir).by_market()) == [
        (1, 2, 1, 0, [], False)
    ]


def test_snapshots_are_gzipped_json_with_the_body_unchanged(spark, out_dir):
    body = ' [\r\n  {"state": "É\\u00c9 😀", "index": 1.10}\n]\n'
    land_responses(
        make_responses(spark, (1, 7, "cpi_state", body), (2, 8, "cpi_state", "[2]")),
        out_dir,
    )
    assert find_snapshot(spark, out_dir, 7, "cpi_state") == body
    assert find_snapshot(spark, out_dir, 7, "fuelprice") is None
    lines = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(out_dir).rglob("part-*.json.gz")
    ).splitlines()
    assert {json.loads(line)["body"] for line in lines} == {body, "[2]"}


def test_invalid_and_stale_responses_keep_previous_snapshot(spark, out_dir):
    land_responses(
        make_responses(spark, (4, 1, "fuelprice", "[4]"), (5, 2, "fuelprice", "[5]")),
        out_dir,
    )
    second_batch_df = make_responses(
        spark,
        (6, 1, "fuelprice", "[]"),
        (1, 2, "fuelprice", "[1]"),
        (7, 3, "fuelprice", "oops"),
    )
    statuses = tuples(
        land_responses(second_batch_df, out_dir), "market_id", "status", "response_id"
    )
    assert statuses == [
        (1, "kept_previous", 4),
        (2, "kept_previous", 5),
        (3, "failed", None),
    ]
    assert find_snapshot(spark, out_dir, 2, "fuelprice") == "[5]"


def test_landing_is_idempotent(spark, out_dir):
    responses_df = make_responses(
        spark,
        (1, 1, "fuelprice", "[1]"),
        (2, 1, "fuelprice", ""),
        (3, 1, "cpi_state", "[3]"),
    )
    first_result = tuples(land_responses(responses_df, out_dir))
    version = TableStore(spark, out_dir).latest()
    assert tuples(land_responses(responses_df, out_dir)) == first_result
    assert TableStore(spark, out_dir).latest() == version


def test_landing_one_dataset_leaves_others_unchanged(spark, out_dir):
    land_responses(
        make_responses(spark, (1, 1, "fuelprice", "[1]"), (2, 1, "cpi_state", "[2]")),
        out_dir,
    )
    land_responses(
        make_responses(spark, (3, 1, "fuelprice", "[3]"), (4, 1, "cpi_state", "[4]")),
        out_dir,
        "fuelprice",
    )
    assert [
        find_snapshot(spark, out_dir, 1, dataset)
        for dataset in ("fuelprice", "cpi_state")
    ] == ["[3]", "[2]"]


def test_unknown_dataset_name_is_rejected(spark, out_dir):
    with pytest.raises(ValueError, match="not a dataset"):
        land_responses(make_responses(spark), out_dir, "FuelPrice")


def test_interrupt_before_publish_keeps_previous_snapshot(spark, out_dir, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    land_responses(make_responses(spark, (1, 1, "fuelprice", "[1]")), out_dir)
    monkeypatch.setattr(files, "create_text", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        land_responses(make_responses(spark, (2, 1, "fuelprice", "[2]")), out_dir)
    assert find_snapshot(spark, out_dir, 1, "fuelprice") == "[1]"


def test_catalog_snapshot_paths_remain_valid_after_compaction(spark, out_dir):
    last_id = MAX_PARTS + 2
    for response_id in range(1, last_id + 1):
        land_responses(
            make_responses(
                spark,
                (
                    response_id,
                    min(response_id, 2),
                    "fuelprice",
                    f'[{{"ron95": {response_id}}}]',
                ),
            ),
            out_dir,
        )
    version = TableStore(spark, out_dir).latest()
    active_folders = {Path(folder).name for folder in version.folders("snapshots")}
    assert {
        file.split("/")[0] for (file,) in tuples(version.read("catalog"), "file")
    } <= active_folders
    assert find_snapshot(spark, out_dir, 1, "fuelprice") == '[{"ron95": 1}]'
    assert tuples(
        read_raw_feeds(spark, out_dir)["fuelprice"], "market_id", "ron95"
    ) == [(1, 1.0), (2, last_id)]
