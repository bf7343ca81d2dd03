"""Check that salting skewed duplicate groups, components, buckets and hosts does not change results."""

import pytest

from funnelmill.llm.html_extraction import extract_main_text
from funnelmill.llm.simhash import find_near_duplicates
from funnelmill.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from funnelmill.operators import skew
from funnelmill.workspace import new_temp_path
from tests.llm.corpus import documents, prose


@pytest.fixture
def assert_same_when_salted(monkeypatch):
    def check(job):
        unsalted_rows = sorted(job().collect())
        monkeypatch.setattr(
            skew, "limits_for", lambda *_: skew.SkewLimits(group_rows=5, slice_rows=2)
        )
        assert sorted(job().collect()) == unsalted_rows

    return check


@pytest.fixture(scope="module")
def pages(spark):
    """Synthetic pages, of which a third have no host and a third have duplicate content."""
    url_templates = [None, "//large.example", "//small-{}.example"]
    rows = [
        (
            n,
            url_templates[n % 3] and url_templates[n % 3].format(n),
            f"<h4>Hello</h4><p>{prose(max(n, 30))}",
        )
        for n in range(90)
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_salting_preserves_near_duplicates(spark, assert_same_when_salted):
    near_duplicates = [f"{prose(1, 400)} {prose(seed, 4)}" for seed in range(30)]
    docs_df = documents(
        spark,
        [prose(0)] * 30 + near_duplicates + [prose(seed) for seed in range(2, 32)],
    )
    assert_same_when_salted(lambda: find_near_duplicates(docs_df, tile_size=4))


def test_salting_preserves_main_text(pages, assert_same_when_salted):
    assert_same_when_salted(lambda: extract_main_text(pages, group_pages=10))


def test_salting_preserves_warc_revisit_records(spark, pages, assert_same_when_salted):
    def round_trip():
        archives = write_archives(pages, new_temp_path(spark, "streams"))
        return read_records(
            read_index(normalise_archives(archives, new_temp_path(spark, "members")))
        )

    assert_same_when_salted(round_trip)
