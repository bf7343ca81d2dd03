import base64
import gzip
import hashlib
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from funnelmill.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from funnelmill.llm.warc_format import build_record
from tests.llm.corpus import EDGE_CASE_TEXTS

PAGES_SCHEMA = "page_id long, url string, html string, key int, payload int"

# Synthetic WARC records. The second has a payload that looks like a record header.
RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Folded: a\r\n b\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n",
    build_record(
        1,
        "http://a.example/",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        None,
        "2026-01-01T00:00:00Z",
    ),
    build_record(
        2, "http://b.example/", bytes(range(256)) * 9000, None, "2026-01-01T00:00:00Z"
    ),
]


def round_trip(spark, rows, base_dir, **options):
    pages_df = spark.createDataFrame([(*row, 0, 0) for row in rows], PAGES_SCHEMA)
    normalised_df = normalise_archives(
        write_archives(pages_df, f"{base_dir}/streams", **options),
        f"{base_dir}/members",
    )
    return read_records(read_index(normalised_df), split_bytes=1000).collect()


def run_normalisation(spark, base_dir, contents):
    for name, content in contents.items():
        (base_dir / name).write_bytes(content)
    paths_df = spark.createDataFrame(
        [(str(base_dir / name),) for name in [*contents, *contents, "gone"]],
        "path string",
    )
    return normalise_archives(paths_df, f"{base_dir}/out")


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE"]
    urls = [None, "http://a.example/é\r\nWARC-Type: x"]
    records = round_trip(
        spark,
        [(page_id, urls[page_id % 2], html) for page_id, html in enumerate(htmls)],
        tmp_path,
    )
    payloads = [(html or "").encode() for html in htmls]
    assert sorted(record.page_id for record in records) == list(range(len(htmls)))
    for record in records:
        payload = payloads[record.page_id]
        first_page_id = payloads.index(payload)
        assert record.payload_bytes == len(payload)
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        expected = (
            ("response", None, payload)
            if first_page_id == record.page_id
            else ("revisit", first_page_id, None)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected


def test_handles_small_payloads_duplicate_rows_null_ids_and_empty_input(
    spark, tmp_path
):
    rows = [
        (1, "", "ab"),
        (2, "", "ab"),
        (3, "", "abc"),
        (3, "", "abc"),
        (None, "", "abc"),
        (None, "", "own"),
    ]
    actual = Counter(
        (row.page_id, row.refers_to)
        for row in round_trip(spark, rows, tmp_path, min_revisit_bytes=3)
    )
    assert actual == Counter(
        [(1, None), (2, None), (3, None), (3, None), (None, 3), (None, None)]
    )
    assert round_trip(spark, [], tmp_path) == []


def test_writes_each_record_as_an_indexed_gzip_member(spark, tmp_path):
    uncompressed = b"".join(RECORDS)
    contents = {
        "one.gz": gzip.compress(uncompressed),
        "two.gz": gzip.compress(uncompressed[:99]) + gzip.compress(uncompressed[99:]),
    }
    archives = (
        run_normalisation(spark, tmp_path, contents | {"plain.warc": uncompressed})
        .filter("error IS NULL")
        .collect()
    )
    assert [archive.records for archive in archives] == [3, 3, 3]
    for archive in archives:
        data, index_entries = Path(archive.path).read_bytes(), map(
            json.loads, Path(archive.index_path).open()
        )
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index_entries
        ] == RECORDS
        assert gzip.decompress(data) == uncompressed


def test_corrupt_archives_are_reported_and_leave_no_output_files(spark, tmp_path):
    # Deliberately corrupted files.
    compressed = gzip.compress(b"".join(RECORDS))
    archives_df = run_normalisation(
        spark,
        tmp_path,
        {"cut.gz": compressed[:-500], "short": RECORDS[1][:-20], "junk": b"hello"},
    )
    assert archives_df.filter("error IS NOT NULL").count() == 4
    assert not list((tmp_path / "out").iterdir())
    with pytest.raises(PythonException, match="BrokenArchive"):
        read_index(archives_df).collect()
