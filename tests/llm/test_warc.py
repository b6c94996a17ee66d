"""Tests for WARC round trips, predicate pushdown and payload skipping."""

import gzip
import io
import random
import zlib
from itertools import pairwise
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.corpus import TABLE_SCHEMAS
from skyledger.llm.warc import archive_pages, read_warc
from skyledger.llm.warc_records import encode_record, read_range, read_records
from skyledger.plans.definitions import load_report_sql
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

NESTED_RECORD_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    *[
        (page_id, f"http://example.org/{page_id}", "é" * 50)
        for page_id in (5, 3, 3, None, 9)
    ],
    *[(page_id, "http://example.net/", "x" * 99) for page_id in (10, 11, 11)],
    *[(None, None, "y" * 100)] * 2,
    (12, None, None),
    (13, "http://example.org/\r\nWARC-Type: forged", ""),
    (14, "http://example.org/nested", NESTED_RECORD_TEXT),
    (14, "http://example.org/long", generate_text(1, 200_000)),
]
BLOCKS = {
    "request": b"GET /",
    "metadata": generate_text(2, 20_000).encode(),
    "resource": NESTED_RECORD_TEXT.encode(),
}


def encode_sample_records(compress):
    return [
        encode_record({"WARC-Type": record_type}, block, compress)
        for record_type, block in BLOCKS.items()
    ]


LAYOUTS = {
    "plain": b"".join(encode_sample_records(False)),
    "skippable members": b"".join(encode_sample_records(True)),
    "ordinary members": b"".join(map(gzip.compress, encode_sample_records(False))),
    "one member": gzip.compress(b"".join(encode_sample_records(False))),
}


def read_blocks(data, *record_types):
    records = read_records(
        io.BytesIO(data), lambda headers: headers["warc-type"] in record_types
    )
    return {headers["warc-type"]: block for _, headers, block in records}


def in_ranges(data, split_offsets, read_payloads=True):
    splits = pairwise([0, *split_offsets, len(data)])
    return [
        record
        for split in splits
        for record in read_range(io.BytesIO(data), lambda _: read_payloads, *split)
    ]


def make_nested_archive(n_inner_records):
    """Build a three-record archive whose middle record embeds a gzipped WARC archive verbatim."""
    rng = random.Random(n_inner_records)
    blocks = (rng.randbytes(500) for _ in range(n_inner_records))
    inner = b"".join(
        encode_record({"WARC-Type": "inner"}, block, True) for block in blocks
    )
    outer = gzip.compress(
        encode_record({"WARC-Type": "resource"}, inner, False), compresslevel=0
    )
    assert inner[:1000] in outer
    return encode_sample_records(True)[0] + outer + encode_sample_records(True)[2]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "with space")
    pages_df = with_conflicting_columns(table(spark, PAGES, TABLE_SCHEMAS["pages"]))
    archive_pages(pages_df, archive_dir, compression="none", fileBytes=600)
    return archive_dir


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_only_blocks_matching_predicate(layout):
    assert read_blocks(LAYOUTS[layout], *BLOCKS) == BLOCKS
    resource_only = dict.fromkeys(BLOCKS) | {"resource": BLOCKS["resource"]}
    assert read_blocks(LAYOUTS[layout], "resource") == resource_only


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [[], BLOCKS])
@pytest.mark.parametrize("lost", [3, 2000])
def test_truncated_file_raises(layout, wanted, lost):
    with pytest.raises(ValueError, match="cut off"):
        read_blocks(LAYOUTS[layout][:-lost], *wanted)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [False, True])
def test_reads_each_record_once_regardless_of_split_offsets(layout, wanted):
    data = LAYOUTS[layout] * 2
    expected = list(read_records(io.BytesIO(data), lambda _: wanted))
    boundary_offsets = sorted(
        {offset + delta for offset, *_ in expected if offset for delta in range(-3, 4)}
    )
    assert in_ranges(data, boundary_offsets, wanted) == expected
    assert in_ranges(data, range(997, len(data), 997), wanted) == expected


@pytest.mark.parametrize("inner_records", [3, 400])
def test_nested_archive_is_not_parsed_as_records(inner_records):
    data = make_nested_archive(inner_records)
    records = in_ranges(data, range(100, len(data), len(data) // 7))
    assert [headers["warc-type"] for _, headers, _ in records] == [
        "request",
        "resource",
        "resource",
    ]


def test_misaligned_splits_raise(monkeypatch):
    monkeypatch.setattr("skyledger.llm.warc_records._opens_members", lambda *_: True)
    with pytest.raises(ValueError, match="inside a record"):
        in_ranges(make_nested_archive(3), [500])


def test_corrupt_record_at_split_boundary_raises():
    # Deliberately corrupt the second record.
    corrupted = bytearray(LAYOUTS["ordinary members"])
    corrupted[30_000:30_100] = bytes(100)
    with pytest.raises((ValueError, zlib.error)):
        in_ranges(bytes(corrupted), [10])


def test_parses_folded_and_repeated_headers():
    record = b"WARC/1.0\r\nA: 1\r\n\tand 2\r\na: 3\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    ((_, headers, _),) = read_records(io.BytesIO(record), lambda _: True)
    assert headers == {"a": "1 and 2, 3", "content-length": "0"}


def test_skipped_payload_is_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the middle of the large record.
    corrupted = bytearray(LAYOUTS["skippable members"])
    corrupted[30_000:30_100] = bytes(100)
    (tmp_path / "damaged.warc.gz").write_bytes(corrupted)
    filtered_df = read_warc(spark, str(tmp_path), "record_type = 'resource'").select(
        "payload"
    )
    assert filtered_df.collect() == [(BLOCKS["resource"],)]
    assert len(read_warc(spark, str(tmp_path), payloads=False).collect()) == 3
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_header_column_predicate_skips_non_matching_payloads(spark, tmp_path):
    page = encode_record({"WARC-Identified-Payload-Type": "text/html"}, b"<p>", True)
    # Deliberately corrupt the large record, which lacks the header used in the predicate.
    corrupted = bytearray(encode_sample_records(True)[1] + page)
    corrupted[30_000:30_100] = bytes(100)
    (tmp_path / "damaged.warc.gz").write_bytes(corrupted)
    header_columns = {"media": "WARC-Identified-Payload-Type"}
    pages_df = read_warc(
        spark, str(tmp_path), "media LIKE 'text/%'", header_columns=header_columns
    )
    assert pages_df.select("media", "payload").collect() == [("text/html", b"<p>")]


def test_query_matches_sql_reference(spark, sample, tmp_path):
    corpus_dir = write_corpus(tmp_path, pages=[*PAGES, *sample("pages")])
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(load_report_sql(queries.archived_pages)).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, corpus_dir).toArrow(), expected)


def test_payloads_round_trip_byte_for_byte(spark, archives):
    records = read_warc(spark, archives).collect()
    payload_by_id = {record.record_id: record.payload for record in records}
    payloads = [
        payload_by_id[record.refers_to or record.record_id] for record in records
    ]
    assert sorted(payloads) == sorted((html or "").encode() for *_, html in PAGES)
    assert len(payload_by_id) == len(PAGES)
    assert "http://example.org/%0D%0AWARC-Type: forged" in [
        record.target_uri for record in records
    ]


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('revisit', 'request') AND target_uri LIKE 'http%'",
        "refers_to != 'x' AND NOT target_uri LIKE '%/9'",
        "refers_to IS NULL AND content_length BETWEEN 100 AND 500 AND target_uri LIKE '%.org%'",
        "NOT refers_to <=> 'x' AND length(payload) = 99",
    ],
)
def test_predicate_pushdown_matches_spark_semantics(spark, archives, condition):
    all_rows = (
        read_warc(spark, archives).select("record_id", F.expr(condition)).collect()
    )
    expected = [(record_id,) for record_id, matches in all_rows if matches]
    actual = read_warc(spark, archives, condition).select("record_id").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected) and 0 < len(
        actual
    ) < len(PAGES)


def test_filters_do_not_leak_between_queries(spark, archives):
    records_df = read_warc(spark, archives)
    assert records_df.filter("record_type = 'revisit'").count() == 5
    assert records_df.count() == len(PAGES)


def test_files_are_packed_into_partitions(spark, archives):
    def count_partitions(**options):
        records_df = read_warc(spark, archives, payloads=False, **options)
        return records_df.select(F.spark_partition_id()).distinct().count()

    assert count_partitions(minPartitions=1) == 1
    assert count_partitions(partitionBytes=1) == len(list(Path(archives).iterdir())) > 4


def test_large_file_is_split_across_partitions(spark, tmp_path):
    blocks = [generate_text(seed, 300).encode() for seed in range(400)]
    members = (
        encode_record({"WARC-Type": "resource"}, block, False) for block in blocks
    )
    (tmp_path / "large.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "empty.warc.gz").touch()
    records = read_warc(
        spark, str(tmp_path), "record_type = 'resource'", partitionBytes=50_000
    )
    records = sorted(
        records.select("offset", "payload", F.spark_partition_id()).collect()
    )
    assert [payload for _, payload, _ in records] == blocks
    assert len({partition_id for *_, partition_id in records}) >= 8


def test_ignores_uncommitted_files_from_failed_tasks(spark, tmp_path):
    (tmp_path / "lost.warc.open").write_bytes(LAYOUTS["plain"])
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.archived_pages(spark, empty_corpus).collect() == []
