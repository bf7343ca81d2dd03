"""Tests for writing feed responses to the raw zone and reading them back. Malformed inputs are synthetic."""

import json

from funnelmill.quality.arrivals import find_malformed_lines
from funnelmill.schema import BATCH_COLUMNS
from funnelmill.sources import raw_zone
from tests.support import line, payloads, values, write_lines


def read_raw_zone_lines(root):
    return sorted(
        text
        for path in root.rglob("part-*")
        for text in path.read_text(encoding="utf-8").splitlines()
    )


def test_write_preserves_null_and_extra_fields(spark, tmp_path):
    record = {
        "ad_id": 7,
        "brand": None,
        "city": "two\nlines",
        "extra": {"tags": [1, None]},
    }
    raw_zone.write_raw_payloads(
        payloads(spark, json.dumps([record, None], indent=2)), str(tmp_path)
    )
    assert [json.loads(text) for text in read_raw_zone_lines(tmp_path)] == [
        None,
        record,
    ]


def test_write_skips_empty_malformed_and_non_array_payloads(spark, tmp_path):
    raw_zone.write_raw_payloads(
        payloads(
            spark, None, "", "[]", line(), f"[{line()}", f"[{line()}] x", "<html>"
        ),
        str(tmp_path),
    )
    assert read_raw_zone_lines(tmp_path) == []


def test_second_write_in_same_minute_preserves_existing_files(spark, tmp_path):
    raw_zone.write_raw_payloads(payloads(spark, f"[{line()}]"), str(tmp_path))
    existing_files = set(tmp_path.rglob("part-*"))
    raw_zone.write_raw_payloads(payloads(spark, f"[{line()}]"), str(tmp_path))
    assert existing_files < set(tmp_path.rglob("part-*"))
    assert (
        values(raw_zone.read_raw(spark, str(tmp_path)), *BATCH_COLUMNS)
        == [("2026-03-02", "10-00")] * 2
    )


def test_reads_only_requested_batches(spark, tmp_path):
    for fetched_at in (
        "2026-03-02 10:00:59",
        "2026-03-02 10:01:00",
        "2026-03-03 10:00:00",
    ):
        raw_zone.write_raw_payloads(
            payloads(spark, f"[{line()}]", fetched_at=fetched_at), str(tmp_path)
        )
    requested_batches = [("2026-03-02", "10-01")]
    assert (
        values(
            raw_zone.read_batch_lines(spark, str(tmp_path), requested_batches),
            *BATCH_COLUMNS,
        )
        == requested_batches
    )
    assert raw_zone.read_batch_lines(
        spark, str(tmp_path), [("2026-03-09", "10-00")]
    ).isEmpty()


def test_reads_nested_paths_and_special_file_names(spark, tmp_path):
    write_lines(tmp_path / "2026-03-02/10-00/a b+c 100%.json", line(ad_id="plain"))
    write_lines(
        tmp_path / "partner/east/2026-03-02/11-00/run=1.json", line(ad_id="deep")
    )
    actual = values(raw_zone.read_raw(spark, str(tmp_path)), "ad_id", *BATCH_COLUMNS)
    assert actual == [("deep", "2026-03-02", "11-00"), ("plain", "2026-03-02", "10-00")]


def test_malformed_lines_are_skipped_and_reported(spark, tmp_path):
    write_lines(
        tmp_path / "raw/2026-03-02/10-00/a.json",
        line(),
        line()[:40],
        "",
        "[1]",
        line() + "\r",
    )
    assert raw_zone.read_raw(spark, f"{tmp_path}/raw").count() == 2
    malformed_df = find_malformed_lines(raw_zone.read_files(spark, f"{tmp_path}/raw"))
    assert values(malformed_df, "object_key", "line_number", "reason") == [
        ("raw/2026-03-02/10-00/a.json", 2, "malformed"),
        ("raw/2026-03-02/10-00/a.json", 4, "not_object"),
    ]
