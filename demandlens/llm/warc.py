"""Write web pages to WARC archives (ISO 28500) and read large archives in parallel.

A reader starting mid-file cannot trust a ``WARC/1.x`` line, because a payload may contain that line
or even a whole archive. Each task therefore lists the *candidate* records in its byte range, along
with the next-record offset each one declares. Only candidates reachable from offset 0 are valid.
Chains are resolved by pointer jumping, first within each range and then across ranges using joins.
In a compressed archive each record is a gzip member, and the members are chained in the same way.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.rows import null_as_empty, stash
from demandlens.operators.joins import lookup_join, measure, salted_join

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 8 << 20
MAX_HEADER_BYTES = 1 << 20

# Record type reported for the remainder of a file once its record chain is broken.
DAMAGED_RECORD_TYPE = "damaged"

_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_WARC_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_INFLATE_BYTES = 1 << 14
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID, then the largest URL, is the ``response``, and the
    others are ``revisit`` records that refer to it. Duplicate rows produce duplicate records. The
    header for a null ID or URL is omitted. ``captured_at`` is an ISO 8601 UTC timestamp. Other
    columns are ignored, and an empty DataFrame produces no records.

    Each task writes one uncompressed archive through Spark's text writer, so a retried task leaves
    no partial file. File names come from that writer and end in ``.txt``.
    """
    escaped_url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    pages = pages.select(
        "page_id", escaped_url.alias("url"), null_as_empty("html").alias("payload")
    )
    pages = pages.withColumn("digest", F.sha1("payload"))
    original = F.max(F.struct("page_id", "url"))
    payload_groups = (
        pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            original.page_id.alias("original_id"),
            original.url.alias("original_url"),
        )
    )
    (payload_groups,) = measure(
        stash(payload_groups.filter("copies > 1"), "shared-payloads")
    )
    pages = lookup_join(pages, payload_groups, ["digest"], "left", count_keys_in=pages)
    pages.select(_format_record(captured_at)).write.text(output_dir, lineSep=2 * _CRLF)


def read_records(
    spark: SparkSession, path: str, range_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the archives at ``path``, in tasks of ``range_bytes`` each.

    Each row has ``path``, ``offset``, ``record_type``, ``headers`` (keyed by lowercase name) and
    ``payload`` (the content block without its HTTP header). Nothing after a truncated or malformed
    record can be verified, so a single ``damaged`` row reports the offset where parsing failed.
    A ``*.gz`` file must be compressed per record; whole-file compression is reported as ``damaged``.
    Tasks read their ranges through Arrow's file systems (local, HDFS, S3, GCS and Azure).
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter("length > 0")
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes)
    )
    ranges = files.withColumn("start", F.explode(starts))
    num_ranges, max_file_bytes = ranges.agg(F.count("*"), F.max("length")).first()

    def partition_ranges(df: DataFrame) -> DataFrame:
        end = F.least(
            F.col("start") - F.col("start") % range_bytes + range_bytes, "length"
        )
        return df.withColumn("end", end).repartition(
            max(num_ranges, 1), "path", "start"
        )

    schema = "path string, length bigint, offset bigint, target bigint"
    links = stash(
        partition_ranges(ranges).mapInArrow(_find_range_links, schema), "warc-links"
    )
    range_starts = _find_range_starts(
        files, links, hops=(max_file_bytes or 0) // range_bytes
    )
    schema = (
        "path string, offset bigint, record_type string, headers map<string, string>"
    )
    return partition_ranges(range_starts).mapInArrow(
        _read_range_records, f"{schema}, payload binary"
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the page, full payload size and payload SHA-1 for each response and revisit.

    A revisit takes its size and digest from the response it ``refers_to``, or null if that is missing.
    A damaged archive would silently drop pages, so it raises ``ValueError`` with the path and offset.
    """
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    response_id_header = F.when(is_response, "warc-record-id").otherwise(
        "warc-refers-to"
    )
    error_message = F.format_string("%s is damaged at offset %d", "path", "offset")
    pages = records.filter(
        F.col("record_type").isin("response", "revisit", "damaged")
    ).select(
        F.when(F.col("record_type") == "damaged", error_message).alias("damage"),
        headers["page-id"].try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        headers["warc-target-uri"].alias("url"),
        headers[response_id_header].alias("response"),
    )
    pages = stash(pages, "warc-pages")
    if error := pages.agg(F.min("damage")).first()[0]:
        raise ValueError(error)
    payload_cols = ("payload_bytes", "payload_digest")
    responses = pages.filter(is_response)
    targets = responses.select(
        "response", F.col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = pages.filter(~is_response).drop(*payload_cols)
    referenced_ids = revisits.select("response").distinct()
    targets = targets.join(referenced_ids.hint("merge"), "response", "left_semi")
    revisits = salted_join(revisits, targets.distinct(), ["response"], "left")
    page_index = responses.unionByName(revisits, allowMissingColumns=True)
    return page_index.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _format_record(captured_at: str) -> Column:
    """Serialize a page as a WARC record, without the terminating blank line."""
    record_id = _record_id("page_id", "url")
    original_id = _record_id("original_id", "original_url")
    is_original = F.equal_null("page_id", "original_id") & F.equal_null(
        "url", "original_url"
    )
    is_revisit = F.col("copies").isNotNull() & ~is_original
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": captured_at,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, original_id),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original_url")),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header as the first line, one line per non-null field, and a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF))


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can derive its response's ID."""
    name_hash = F.md5(
        F.to_json(F.array(F.col(page_id_col).cast("string"), url_col, "digest"))
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_range_starts(files: DataFrame, links: DataFrame, hops: int) -> DataFrame:
    """Find the ``start`` offset of the first record in each range by pointer jumping."""
    join_keys = ["path", "length", "offset"]

    def select_targets(df: DataFrame) -> DataFrame:
        return df.select("path", "length", F.col("target").alias("offset"))

    reachable = files.withColumn("offset", F.lit(0).cast("bigint"))
    # Both sides of these joins grow with the archives, so neither is safe to broadcast.
    jumps = links.join(
        reachable.union(select_targets(links)).distinct().hint("merge"),
        join_keys,
        "left_semi",
    )
    for _ in range(hops.bit_length()):
        jumps = stash(jumps, "warc-jumps").hint("merge")
        reachable = stash(
            reachable.union(select_targets(jumps.join(reachable, join_keys))),
            "warc-entries",
        )
        jumps = jumps.toDF("path", "length", "source", "offset").join(jumps, join_keys)
        jumps = jumps.select(
            "path", "length", F.col("source").alias("offset"), "target"
        )
    return reachable.withColumnRenamed("offset", "start")


class _RecordFrame(NamedTuple):
    """A record's header size, the next record's offset, and the decompressed bytes if gzipped."""

    header_bytes: int
    successor: int
    inflated: bytes | None = None


class _ByteRange:
    """A byte range of an archive, with enough read-ahead for a header starting at its last byte."""

    magic = _WARC_MAGIC

    def __init__(
        self, file: pa.NativeFile, path: str, length: int, start: int, end: int
    ):
        self.file = file
        self.path = path
        self.length = length
        self.start = start
        self.end = end
        self.content = file.read_at(min(end + MAX_HEADER_BYTES, length) - start, start)

    def read(self, start: int, end: int) -> bytes:
        if end <= self.start + len(self.content):
            return self.content[start - self.start : end - self.start]
        return self.file.read_at(end - start, start)

    def frame(self, offset: int) -> _RecordFrame | None:
        """Parse the record frame at ``offset``, or return None if no valid record starts there."""
        if not (
            declared_sizes := _parse_record_sizes(self.content, offset - self.start)
        ):
            return None
        header_bytes, record_bytes = declared_sizes
        end = offset + record_bytes
        if end > self.length or self.read(end - len(_BLANK_LINE), end) != _BLANK_LINE:
            return None
        return _RecordFrame(header_bytes, end)


class _GzipByteRange(_ByteRange):
    """A byte range of a gzip-compressed archive."""

    magic = _GZIP_MAGIC

    def frame(self, offset: int) -> _RecordFrame | None:
        """Parse a single-record gzip member. Decompression stops once past the declared size."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        record = bytearray()
        declared_sizes, size = None, MAX_HEADER_BYTES
        while not decompressor.eof and offset < self.length and len(record) <= size:
            end = min(offset + _INFLATE_BYTES, self.length)
            try:
                record += decompressor.decompress(self.read(offset, end))
            except zlib.error:
                return None
            offset = end
            if not declared_sizes and (
                declared_sizes := _parse_record_sizes(record, 0)
            ):
                header_bytes, size = declared_sizes
        if not (
            declared_sizes
            and decompressor.eof
            and record[size - len(_BLANK_LINE) :] == _BLANK_LINE
        ):
            return None
        return _RecordFrame(
            header_bytes, offset - len(decompressor.unused_data), bytes(record)
        )


def _parse_record_sizes(
    content: bytes | bytearray, offset: int
) -> tuple[int, int] | None:
    """Return the header and total record sizes, or None if no valid header starts at ``offset``."""
    if not _WARC_MAGIC.match(content, offset):
        return None
    # A header field is never a bare version line, so the search can stop at the next one.
    next_version_pos = content.find(b"\nWARC/1.", offset, offset + MAX_HEADER_BYTES)
    blank_line_pos = content.find(
        _BLANK_LINE, offset, next_version_pos + 1 or offset + MAX_HEADER_BYTES
    )
    if blank_line_pos < 0 or not (
        length_match := _CONTENT_LENGTH_PATTERN.search(
            content, offset, blank_line_pos + 2
        )
    ):
        return None
    header_bytes = blank_line_pos - offset + len(_BLANK_LINE)
    return header_bytes, header_bytes + int(length_match[1]) + len(_BLANK_LINE)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[_ByteRange]:
    for batch in batches:
        for row in batch.to_pylist():
            uri = quote(re.sub("^s3[an]:", "s3:", row["path"]), safe=":/@")
            filesystem, file_path = FileSystem.from_uri(uri)
            with filesystem.open_input_file(file_path) as file:
                yield (_GzipByteRange if file_path.endswith(".gz") else _ByteRange)(
                    file, **row
                )


def _find_range_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate whose chain reaches a later range, yield the first offset in that range."""
    for split in _read_ranges(batches):
        candidate_offsets = (
            split.start + match.start() for match in split.magic.finditer(split.content)
        )
        frames = (
            (offset, split.frame(offset))
            for offset in candidate_offsets
            if offset < split.end
        )
        links = [(offset, frame.successor) for offset, frame in frames if frame]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        tails = np.arange(len(offsets))
        has_local_successor = np.isin(successors, offsets)
        tails[has_local_successor] = np.searchsorted(
            offsets, successors[has_local_successor]
        )
        for _ in range(len(offsets).bit_length()):
            tails = tails[tails]
        exits_range = (split.end <= successors[tails]) & (
            successors[tails] < split.length
        )
        yield pa.record_batch(
            {
                "path": pa.repeat(split.path, exits_range.sum()),
                "length": pa.repeat(split.length, exits_range.sum()),
                "offset": offsets[exits_range],
                "target": successors[tails][exits_range],
            }
        )


def _read_range_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records that start in each range, beginning at its first verified offset."""
    for split in _read_ranges(batches):
        offset, records = split.start, []
        while offset < split.end and (frame := split.frame(offset)):
            record = frame.inflated or split.read(offset, frame.successor)
            headers = _parse_header_fields(record[: frame.header_bytes])
            payload = record[frame.header_bytes : -len(_BLANK_LINE)]
            if headers.get("content-type", "").startswith("application/http"):
                payload = payload.partition(_BLANK_LINE)[2]
            records.append(
                (split.path, offset, headers.get("warc-type"), headers, payload)
            )
            offset = frame.successor
        if offset < split.end:
            records.append((split.path, offset, DAMAGED_RECORD_TYPE, {}, None))
        yield pa.record_batch(list(zip(*records)), _RECORD_SCHEMA)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split(_CRLF)[1:-2])
    return {name.lower(): value.strip() for name, _, value in lines}
