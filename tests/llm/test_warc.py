"""WARC round-trip tests. Payloads embed fake records to test record boundary detection."""

import gzip
import hashlib
import random
from collections import Counter

import pytest

from demandlens.llm import queries, statements
from demandlens.llm.warc import (
    DAMAGED_RECORD_TYPE,
    build_page_index,
    read_records,
    write_pages,
)
from tests.llm.corpus import assert_matches_duckdb, with_conflicting_columns

TIME = "2024-01-01T00:00:00Z"


def record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: %d\r\n\r\n" % len(
        block
    )
    return header + block + b"\r\n\r\n"


def round_trip(
    spark, rows: list, output_dir, range_bytes: int = 700
) -> tuple[list, list]:
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    write_pages(
        with_conflicting_columns(pages_df.coalesce(2)), f"{output_dir}/crawl 1", TIME
    )
    records_df = read_records(spark, f"{output_dir}/crawl 1", range_bytes)
    return records_df.collect(), build_page_index(records_df).collect()


def test_edge_case_pages_round_trip_byte_for_byte(either_spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    nested = (record(b"inner") * 40).decode()
    rows = [
        (1, "a", large),
        (3, "b", large),
        (2, "c\r\nPage-ID: 7", large),
        (None, None, large),
    ]
    rows += [
        (4, "d", small),
        (5, "e", small),
        (6, "f", None),
        (7, "g", ""),
        (8, "h", nested),
    ]
    rows += [(9, "i", "\r\n\r\n\0" * 400)] * 2
    records, index = round_trip(either_spark, rows, tmp_path)

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 3
        type_and_reference = ("revisit", 3) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    assert Counter(row[:5] for row in index) == Counter(
        make_expected_row(*row) for row in rows
    )
    assert [bytes(r.payload) for r in records if r.record_type == "revisit"] == [
        b""
    ] * 3


@pytest.mark.parametrize("range_bytes", [61, 1 << 20])
def test_reads_only_top_level_records(spark, tmp_path, range_bytes):
    unterminated_record = record(b"tail")[:-4]
    blocks = [
        b"a",
        record(b"one") * 5,
        unterminated_record,
        b"WARC/1.1\r\n" * 9,
        b"\xff\0",
        b"",
    ] * 2
    (tmp_path / "nested.warc").write_bytes(b"".join(map(record, blocks)))
    records = sorted(read_records(spark, str(tmp_path), range_bytes).collect())
    assert [bytes(row.payload) for row in records] == blocks


def test_reports_corrupt_records(spark, tmp_path):
    valid_record = record(b"x" * 3_000_000)
    (tmp_path / "cut.warc").write_bytes(
        valid_record + record(record(b"inner") * 2)[:-9]
    )
    (tmp_path / "other.warc").write_bytes(b"no archive")
    records = sorted(read_records(spark, str(tmp_path), 1 << 20).collect())
    assert [row[1:3] for row in records] == [
        (0, "resource"),
        (len(valid_record), DAMAGED_RECORD_TYPE),
        (0, DAMAGED_RECORD_TYPE),
    ]
    assert len(records[0].payload) == 3_000_000


def test_reads_one_record_per_gzip_member(spark, tmp_path):
    inner = gzip.compress(record(b"inner"))
    random_bytes = random.Random(0).randbytes(20_000)
    blocks = [b"a", inner * 300, random_bytes, b"\x1f\x8b\x08" * 9, b""]
    # At compression level 0, gzip members nested in a block appear verbatim in the file.
    members = [gzip.compress(record(block), 0) for block in blocks]
    members.append(gzip.compress(record(large := b"x" * 3_000_000)))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "cut.warc.gz").write_bytes(inner + inner[:-3])
    (tmp_path / "in-one-member.warc.gz").write_bytes(gzip.compress(record(b"a") * 2))
    (tmp_path / "plain.warc").write_bytes(record(inner))

    *valid_records, first, truncated, single_member, uncompressed = sorted(
        read_records(spark, str(tmp_path), 15_000).collect()
    )
    assert [bytes(row.payload) for row in valid_records] == [*blocks, large]
    assert (first.payload, uncompressed.payload) == (b"inner", inner)
    assert (truncated[1:3], single_member[1:3]) == (
        (len(inner), DAMAGED_RECORD_TYPE),
        (0, DAMAGED_RECORD_TYPE),
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert round_trip(spark, [], tmp_path) == ([], [])


def test_query_matches_duckdb_on_sample_pages(spark, sample_tables):
    actual = queries.warc_round_trip(spark, sample_tables).collect()
    assert_matches_duckdb(actual, statements.WARC_ROUND_TRIP, sample_tables)


def test_page_index_rejects_truncated_archive(spark, tmp_path):
    valid_record = record(b"first")
    (tmp_path / "cut.warc").write_bytes(valid_record + record(b"second")[:-9])
    with pytest.raises(
        ValueError, match=f"cut.warc is damaged at offset {len(valid_record)}"
    ):
        build_page_index(read_records(spark, str(tmp_path)))
