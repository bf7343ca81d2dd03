"""Main text extraction from web pages, using wrapper induction over pages from the same host.

Each host's pages are hashed into groups of bounded size, and a wrapper is induced from all pages in each group.
Every page is therefore parsed once and used for induction, and large hosts are distributed across the cluster.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.page_tree import parse_page
from funnelmill.llm.tasks import MEGABYTE, BatchIterator, rebatch_by_size, map_groups
from funnelmill.llm.wrapper import extract_site_texts
from funnelmill.operators.skew import look_up
from funnelmill.workspace import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
)


def extract_main_text(pages: DataFrame, group_pages: int = 100) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by
    a blank line. Null html and pages without an article give empty text. A page with no host, or the only page on
    its host, is extracted using only its own markup. Null ids and duplicate rows are passed through, other columns
    are ignored, and empty input gives empty output. Each wrapper is induced from about ``group_pages`` pages.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    page_id = F.col("page_id").cast("long").alias("page_id")
    html = F.coalesce("html", F.lit("")).alias("html")
    pages_with_host = pages.select(page_id, "url", html, host.alias("host"))
    group_counts = (
        pages_with_host.dropna(subset="host")
        .groupBy("host")
        .agg(F.ceil(F.count("*") / group_pages).alias("groups"))
    )
    large_hosts = materialize(group_counts.filter("groups > 1"), "large-hosts")

    page_hash = F.xxhash64("page_id", "url")
    salt = F.when(F.col("host").isNull(), F.xxhash64(page_hash, "html")).otherwise(
        F.pmod(page_hash, F.col("groups"))
    )
    grouped = look_up(pages_with_host, large_hosts, ["host"]).select(
        "page_id", "url", "html", F.xxhash64("host", salt).alias("group")
    )
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "page_id long, url string, text string"
    return map_groups(
        grouped,
        "group",
        _extract_text_batches,
        schema,
        tasks=num_partitions,
        order=["page_id", "url"],
    )


def _extract_text_batches(_: int, batches: BatchIterator) -> BatchIterator:
    for batch in rebatch_by_size(batches, "html", 16 * MEGABYTE, row_bytes=4096):
        texts = extract_site_texts(
            [parse_page(html) for html in batch["html"].to_pylist()]
        )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
