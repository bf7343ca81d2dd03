"""Write pages to WARC archives, normalise archives for random access, and read records through an index.

An archive compressed as a single gzip stream is not splittable. Normalisation decompresses it once, writes each
record as a separate gzip member, and stores the member offsets in a sidecar index file. Any record can then be
fetched independently, and multiple tasks can read one archive in parallel.

Files are written atomically, and jobs rely on the tables returned by successful tasks rather than on directory
listings, so failed or retried tasks never drop or duplicate records.
"""

import gzip
import io
import itertools
import json
import uuid
import zlib
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.llm import files, warc_format
from funnelmill.llm.tasks import MEGABYTE, BatchIterator, rebatch_by_size, map_batches
from funnelmill.llm.warc_format import END, BrokenArchive
from funnelmill.operators.skew import look_up
from funnelmill.workspace import materialize

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "inflated": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    level: int = 1,
) -> DataFrame:
    """Write one record per row of ``pages`` to single-stream gzip archives, and return each archive's ``path``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` gets a response record and the others get revisit records. Duplicate rows
    each produce an identical record. A page with a null id is never a revisit target, and a missing ``url`` is
    written as ``about:blank``. Other columns are ignored, and empty input produces no archives.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload")
    )
    # Shuffle payloads by page rather than by digest to avoid skew when a page has millions of duplicates.
    keyed = pages.select(
        F.struct("page_id", F.xxhash64("payload").alias("hash")).alias("key"), "*"
    )
    digests = keyed.filter(F.length("payload") >= min_revisit_bytes).select(
        "key", "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    digests = materialize(digests, "payload-digests")
    canonical = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    matched = look_up(digests, canonical.filter("copies > 1"), ["digest"])
    duplicates = matched.filter(
        "refers_to IS NOT NULL AND page_id IS DISTINCT FROM refers_to"
    )
    revisits = duplicates.groupBy("key").agg(F.min("refers_to").alias("refers_to"))
    records = keyed.join(revisits, "key", "left").drop("key")

    def write_partition(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_size(batches, "payload", 64 * MEGABYTE):
            yield pa.record_batch(
                {"path": [_write_gzip_archive(batch, folder, date, level)]}
            )

    return materialize(map_batches(records, write_partition, "path string"), "archives")


def _write_gzip_archive(
    batch: pa.RecordBatch, folder: str, date: str, level: int
) -> str:
    path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
    with files.create(path) as stream:
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        columns = (
            batch[name].to_pylist()
            for name in ("page_id", "url", "payload", "refers_to")
        )
        for page in zip(*columns):
            stream.write(compressor.compress(warc_format.build_record(*page, date)))
        stream.write(compressor.flush())
    return path


def normalise_archives(archives: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder``, with one gzip member per record and a sidecar index.

    Returns each ``source`` with its new ``path``, its ``index_path`` and its number of ``records``. Sources may be
    single-member gzip, multi-member gzip or uncompressed, and memory use is independent of their size. For a missing
    or corrupt source, nothing is written and ``error`` holds the reason. Null paths are ignored, and duplicate paths
    are processed once.
    """
    sources = archives.select("path").dropna().distinct()
    num_partitions = max(
        min(
            sources.count(), 64 * archives.sparkSession.sparkContext.defaultParallelism
        ),
        1,
    )

    def normalise(batches: BatchIterator) -> BatchIterator:
        for source in (
            source for batch in batches for source in batch["path"].to_pylist()
        ):
            name = source.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".warc")
            path = (
                f"{folder}/{name}-{xxhash.xxh3_64_hexdigest(source.encode())}.warc.gz"
            )
            try:
                row = [
                    source,
                    path,
                    f"{path}.idx",
                    None,
                    _normalise_archive(source, path, f"{path}.idx", level),
                ]
            except (
                BrokenArchive,
                EOFError,
                FileNotFoundError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                row = [source, None, None, str(error), 0]
            columns = [
                *(pa.array([value], pa.string()) for value in row[:-1]),
                row[-1:],
            ]
            yield pa.record_batch(
                columns, ["source", "path", "index_path", "error", "records"]
            )

    schema = "source string, path string, index_path string, error string, records long"
    return materialize(
        map_batches(sources.repartition(num_partitions), normalise, schema),
        "normalised-archives",
    )


def _normalise_archive(source: str, path: str, index_path: str, level: int) -> int:
    record_count = 0
    with files.open_file(source) as raw, files.create(
        index_path
    ) as index, files.create(path) as target:
        stream = _open_decompressed(raw)
        while header := warc_format.read_header(stream):
            offset, size, compressor = (
                target.tell(),
                0,
                zlib.compressobj(level, wbits=_GZIP_WBITS),
            )
            for chunk in itertools.chain(
                [header.raw], warc_format.read_block(stream, header), [END]
            ):
                target.write(compressor.compress(chunk))
                size += len(chunk)
            target.write(compressor.flush())
            entry = {
                "offset": offset,
                "length": target.tell() - offset,
                "inflated": size,
            }
            metadata = {
                "record_id": header.fields.get("warc-record-id"),
                "url": header.fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry | metadata)}\n".encode())
            record_count += 1
    return record_count


def _open_decompressed(raw: pa.NativeFile) -> BinaryIO:
    stream = io.BufferedReader(raw, MEGABYTE)
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2)[:2] == b"\x1f\x8b"
        else stream
    )


def read_index(normalised: DataFrame) -> DataFrame:
    """Read the sidecar index entries: ``path``, ``offset``, ``length``, ``inflated``, ``record_id`` and ``url``.

    Fails if any archive could not be normalised. Filter out rows with an ``error`` to read the rest.
    """

    def read_entries(batches: BatchIterator) -> BatchIterator:
        schema = _INDEX_SCHEMA.append(pa.field("record_id", pa.string())).append(
            pa.field("url", pa.string())
        )
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            if archive["error"] is not None:
                raise BrokenArchive(f"{archive['source']}: {archive['error']}")
            with files.open_file(archive["index_path"]) as index:
                reader = io.BufferedReader(index)
                while lines := reader.readlines(MEGABYTE):
                    rows = [
                        json.loads(line) | {"path": archive["path"]} for line in lines
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = "path string, offset long, length long, inflated long, record_id string, url string"
    return map_batches(normalised, read_entries, schema)


def read_records(entries: DataFrame, split_bytes: int = 32 * MEGABYTE) -> DataFrame:
    """Read the records referenced by the index ``entries``, decompressing each one independently.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and
    ``payload``. Size and digest are computed from the bytes read. A revisit record has a null payload and reports the
    size and digest of the original. Archives are distributed across tasks in splits of ``split_bytes``.
    """
    locations = entries.select(*_INDEX_SCHEMA.names)
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = locations.repartition(
        num_partitions, "path", F.floor(F.col("offset") / split_bytes)
    )
    schema = (
        "page_id long, url string, record_type string, refers_to long, "
        "payload_bytes long, payload_digest string, payload binary"
    )
    return map_batches(
        splits.sortWithinPartitions("path", "offset"), _fetch_records, schema
    )


def _fetch_records(batches: BatchIterator) -> BatchIterator:
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    for path, members in itertools.groupby(entries, itemgetter(0)):
        with files.open_file(path) as archive:
            rows, buffered_bytes = [], 0
            for _, offset, length, uncompressed_bytes in members:
                rows.append(
                    _record_to_row(
                        zlib.decompress(archive.read_at(length, offset), _GZIP_WBITS)
                    )
                )
                if (
                    buffered_bytes := buffered_bytes + uncompressed_bytes
                ) > 8 * MEGABYTE:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: bytes) -> dict:
    header = warc_format.read_header(io.BytesIO(record))
    fields = header.fields
    payload = record[len(header.raw) : -len(END)]
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(END)
    if fields.get("warc-type") == "revisit":
        size = _parse_optional_int(
            warc_format.parse_fields(http_header).get("content-length")
        )
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = warc_format.compute_payload_digest(payload)
    ids = {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
    }
    content = {"payload_bytes": size, "payload_digest": digest, "payload": payload}
    return {
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        **ids,
        **content,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
