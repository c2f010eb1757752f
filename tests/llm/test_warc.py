"""Test WARC round trips and record recovery from deliberately corrupted archives."""

import gzip
import random
import tracemalloc
from itertools import chain, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from needscope.llm.warc import read_archives, write_archives
from needscope.llm.warc_format import (
    CorruptRange,
    Record,
    serialize_record,
    recover_records,
)
from needscope.runtime import session_settings, create_small_dataframe
from tests.llm.corpora import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    generate_text(random.Random(n), 30).encode()
    + b"WARC/1.1\r\n\r\n\x1f\x8b\x08" * (n % 2)
    for n in range(5)
]
RECORDS = [
    serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:test:{n}>",
            "WARC-Date": "2020",
        },
        block,
    )
    for n, block in enumerate(BLOCKS)
]
GZIP_MEMBERS = list(map(gzip.compress, RECORDS))


def recover_blocks_and_gaps(data, **options) -> tuple[list[bytes], list[CorruptRange]]:
    items = list(recover_records(data, **options))
    return [item.block for item in items if isinstance(item, Record)], [
        item for item in items if isinstance(item, CorruptRange)
    ]


@pytest.mark.parametrize(
    "data",
    [b"".join(RECORDS), b"".join(GZIP_MEMBERS), gzip.compress(b"".join(RECORDS))],
    ids=len,
)
def test_valid_archive_has_no_corrupt_ranges(data):
    assert recover_blocks_and_gaps(data) == (BLOCKS, [])


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.1", b"WARX/1.1", "no version line"),
        (b"WARC-Date:", b"WARC Date", "malformed header"),
        (b"WARC-Type", b"WARC-Kind", "missing or repeated field"),
        (b"Length: ", b"Length: -", "malformed length"),
        (b"Length: ", b"Length: 9", "wrong length"),
        (BLOCKS[2], BLOCKS[2][::-1], "wrong block digest"),
    ],
)
def test_validation_failure_quarantines_only_invalid_record(old, new, reason):
    prefix = b"".join(RECORDS[:2])
    corrupted = RECORDS[2].replace(old, new)
    corrupt_range = CorruptRange(len(prefix), len(prefix + corrupted), reason)
    assert recover_blocks_and_gaps(b"".join([prefix, corrupted, *RECORDS[3:]])) == (
        BLOCKS[:2] + BLOCKS[3:],
        [corrupt_range],
    )


@settings(deadline=None)
@given(
    st.sampled_from([RECORDS, GZIP_MEMBERS]),
    st.integers(0, 4),
    st.integers(0, 500),
    st.integers(0, 500),
    st.binary(),
)
def test_corrupt_record_does_not_affect_other_records(
    parts, index, start, num_deleted, noise
):
    corrupted = parts[index][:start] + noise + parts[index][start + num_deleted :]
    data = b"".join([*parts[:index], corrupted, *parts[index + 1 :]])
    assert [
        block for block in recover_blocks_and_gaps(data)[0] if block != BLOCKS[index]
    ] == BLOCKS[:index] + BLOCKS[index + 1 :]
    assert {
        offset
        for item in recover_records(data)
        for offset in range(item.start, item.end)
    } == set(range(len(data)))


def test_recovers_valid_records_from_truncated_or_oversized_gzip_member():
    compressed = gzip.compress(b"".join(RECORDS))
    assert recover_blocks_and_gaps(compressed[:-40]) == (
        BLOCKS[:4],
        [CorruptRange(0, len(compressed) - 40, "truncated member")],
    )
    gzip_bomb = gzip.compress(RECORDS[0] + bytes(30_000_000))
    assert recover_blocks_and_gaps(
        gzip_bomb + GZIP_MEMBERS[1], max_member_bytes=10_000
    ) == (BLOCKS[:2], [CorruptRange(0, len(gzip_bomb), "oversized member")])


def test_quarantines_oversized_uncompressed_record():
    oversized = serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": "<urn:test:9>",
            "WARC-Date": "2020",
        },
        bytes(9000),
    )
    expected = (BLOCKS[:1], [CorruptRange(0, len(oversized), "oversized record")])
    assert (
        recover_blocks_and_gaps(oversized + RECORDS[0], max_member_bytes=8999)
        == expected
    )


@settings(deadline=None)
@given(
    st.sampled_from([RECORDS, GZIP_MEMBERS]),
    st.integers(8170, 8220),
    st.integers(1, 9000),
)
def test_resumes_after_long_corrupt_range_regardless_of_chunk_size(
    parts, gap_size, chunk_size
):
    data = b"".join([parts[0], bytes(gap_size), *parts[1:]])
    chunks = (
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )
    assert recover_blocks_and_gaps(chunks) == (
        BLOCKS,
        [CorruptRange(len(parts[0]), len(parts[0]) + gap_size, "no version line")],
    )


def test_memory_is_bounded_for_large_archives_and_corrupt_ranges():
    chunks = chain(
        repeat(RECORDS[0], 3000),
        repeat(bytes(10_000), 3000),
        repeat(GZIP_MEMBERS[0], 3000),
    )
    tracemalloc.start()
    record_count = sum(isinstance(item, Record) for item in recover_records(chunks))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_count == 6000
    assert peak < 500_000


def test_pages_round_trip_with_duplicates_as_revisits_of_smallest_id(spark, tmp_path):
    large_html = "é" * 9_000_000
    rows = [
        (7, "http://a.test/ x\r\nWARC-Type: y", "copy"),
        (3, None, "copy"),
        *[(9, "", "copy")] * 2,
    ]
    rows += [
        (None, "http://b.test/", "copy"),
        (4, None, None),
        (5, None, ""),
        (6, None, large_html),
    ]
    pages_df = create_small_dataframe(spark, rows, PAGES_SCHEMA).withColumn(
        "digest", F.lit("mine")
    )
    write_archives(pages_df, str(tmp_path / "crawl"), min_revisit_bytes=1)

    archives = sorted((tmp_path / "crawl").glob("part-*.warc.gz"))
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") for path in archives
    ) == len(rows)
    result_df = read_archives(spark, str(tmp_path / "crawl")).selectExpr(
        "coalesce(headers['warc-page-id'], '')",
        "headers['warc-refers-to-page-id']",
        "headers['warc-target-uri']",
        "record_type",
        "payload_bytes",
        "length(payload)",
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("", None, "http://b.test/", "response", 4, 4),
        ("3", None, "about:blank", "response", 4, 4),
        ("4", None, "about:blank", "response", 0, 0),
        ("5", None, "about:blank", "response", 0, 0),
        ("6", None, "about:blank", "response", 18_000_000, 18_000_000),
        ("7", "3", "http://a.test/%20x%0D%0AWARC-Type:%20y", "revisit", 4, 0),
        *[("9", "3", "about:blank", "revisit", 4, 0)] * 2,
    ]


def test_returns_corrupt_ranges_as_rows_with_recovered_records(spark, tmp_path):
    (tmp_path / "broken.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + b"junk" + GZIP_MEMBERS[1]
    )
    result_df = read_archives(spark, str(tmp_path)).select("start", "damage", "payload")
    member_size = len(GZIP_MEMBERS[0])
    expected = [
        (0, None, BLOCKS[0]),
        (member_size, "no version line", None),
        (member_size + 4, None, BLOCKS[1]),
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_reads_archives_larger_than_input_split_losslessly(spark, tmp_path):
    noise = random.Random(0).randbytes(300_000) + b"\r\r\n\r\n\r\r\n\r\n\r\n" * 9000
    plain = b"".join([*RECORDS, noise, *RECORDS])
    gzipped = b"".join([*GZIP_MEMBERS, noise, *GZIP_MEMBERS])
    archives = {
        "a.warc": plain,
        "b.warc": plain[:-2],
        "c.warc.gz": gzipped,
        "d.warc.gz": gzipped + b"\r\n",
    }
    archives |= {"e.warc.gz": gzipped + b"\r", "f.warc.gz.open": gzipped, "g.warc": b""}
    expected = []
    for name, data in archives.items():
        (tmp_path / name).write_bytes(data)
        expected += [
            (name, item.start, item.end, getattr(item, "block", None))
            for item in recover_records(data)
        ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        actual = read_archives(spark, str(tmp_path)).collect()
    assert (
        sorted(
            (row.archive.rpartition("/")[2], row.start, row.end, row.payload)
            for row in actual
        )
        == expected
    )


def test_empty_input_produces_no_records(spark, output_dir):
    write_archives(create_small_dataframe(spark, [], PAGES_SCHEMA), output_dir)
    assert read_archives(spark, output_dir).collect() == []
