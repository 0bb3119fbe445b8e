"""Tests for WARC format validity, payload deduplication and read/write round trips. All pages are synthetic."""

import gzip
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.helpers import assert_same_rows, create_df
from tests.llm.brute_force import sha256
from tests.llm.corpora import with_conflicting_columns
from themeloom.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from themeloom.llm.warc_records import parse_records

DATE = "2025-03-01T10:00:00Z"
PAGE = "é" * 50
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 9

# (page ID, URL, payload, expected refers_to page ID)
CAPTURES = [
    (9, "https://example.com/a", PAGE, 2),
    (2, "https://example.com/b", PAGE, None),
    (None, "https://example.com/c", PAGE, 2),
    (9, "https://example.com/a", PAGE, 2),
    (3, None, "x" * 99, None),
    (4, "https://example.com/ü\r\nWARC-Type: revisit", "x" * 99, None),
    (5, "https://example.com/d", None, None),
    (6, "https://example.com/e", "", None),
    *[(7, "https://example.com/f", WARC_LIKE_PAYLOAD, None)] * 2,
    (8, "https://example.com/g", WARC_LIKE_PAYLOAD, 7),
]


def write(spark, output_dir: Path, captures) -> str:
    captures_df = create_df(
        spark,
        [(*row[:3], DATE) for row in captures],
        "page_id long, url string, payload string, date string",
    )
    write_archives(
        with_conflicting_columns(captures_df).repartition(3), str(output_dir)
    )
    return str(output_dir)


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    return members


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_round_trip_preserves_all_pages(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    records_df = resolve_revisits(
        read_archives(spark, write(spark, tmp_path / "crawl [1]", CAPTURES))
    )
    expected = [
        (
            page_id,
            html or "",
            len((html or "").encode()),
            sha256(html or ""),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, _, html, refers_to in CAPTURES
    ]
    columns = [
        "page_id",
        "string(payload)",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert_same_rows(records_df.selectExpr(*columns), expected)


def test_each_gzip_member_is_a_valid_warc_record(spark, tmp_path):
    write(spark, tmp_path / "crawl", CAPTURES[:2])
    records = sorted(
        member
        for file in tmp_path.glob("crawl/*.warc.gz")
        for member in split_gzip_members(file.read_bytes())
    )
    response, revisit = (
        dict(re.findall(r"(\S+): (.*)\r", record.decode().split("\n\r\n")[0]))
        for record in records
    )
    for record, headers in zip(records, (response, revisit), strict=True):
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert (
            len(record.partition(b"\r\n\r\n")[2]) == int(headers["Content-Length"]) + 4
        )
        assert (headers["WARC-Date"], headers["WARC-Payload-Digest"]) == (
            DATE,
            f"sha256:{sha256(PAGE)}",
        )
    assert [PAGE.encode() in record for record in records] == [True, False]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "https://example.com/b"


def test_reads_payload_spanning_multiple_gzip_members(spark, tmp_path):
    large_payload = "0123456789" * 1_800_000
    records_df = read_archives(
        spark,
        write(spark, tmp_path / "crawl", [(1, None, large_payload)]),
        payloads=False,
    )
    assert_same_rows(
        records_df.select("url", "payload_digest"),
        [("about:blank", sha256(large_payload))],
    )


def test_deduplicates_payloads_across_crawls(spark, tmp_path):
    (tmp_path / "both").mkdir()
    for name, page_ids in {"first": (5, 6), "second": (3, 8)}.items():
        files = Path(
            write(
                spark, tmp_path / name, [(page_id, None, PAGE) for page_id in page_ids]
            )
        ).glob("*.warc.gz")
        (tmp_path / "both" / f"{name}.warc").write_bytes(
            b"".join(gzip.decompress(file.read_bytes()) for file in files)
        )
    deduplicate_archives(spark, str(tmp_path / "both"), str(tmp_path / "merged"))
    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "merged"), payloads=False)
    )
    expected = [(3, None, DATE), (5, 3, DATE), (6, 3, DATE), (8, 3, DATE)]
    assert_same_rows(records_df.select("page_id", "refers_to", "date"), expected)


def test_orphaned_revisit_resolves_to_null_and_fails_deduplication(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    revisit = b"WARC/1.0\r\nwarc-type:\r\n revisit\r\nWARC-Refers-To: <urn:gone>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(warcinfo + revisit)
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert_same_rows(
        records_df.select("record_type", "refers_to", "payload_bytes"),
        [("revisit", None, None)],
    )
    with pytest.raises(ValueError, match="lacks the response"):
        deduplicate_archives(spark, str(tmp_path), str(tmp_path / "target"))


def test_rejects_corrupt_records_and_truncated_archives(spark, tmp_path):
    archive_dir = write(spark, tmp_path / "crawl", CAPTURES[:1])
    file = max(
        Path(archive_dir).glob("*.warc.gz"), key=lambda path: path.stat().st_size
    )
    record = gzip.decompress(file.read_bytes())
    # The records are corrupted on purpose.
    for corrupt_record in (
        record[:-9],
        record.replace("é".encode(), b"ee", 1),
        b"junk\r\n" + record,
    ):
        with pytest.raises(ValueError):
            list(parse_records(corrupt_record))
    (tmp_path / "cut.warc.gz").write_bytes(file.read_bytes()[:-20])
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        resolve_revisits(
            read_archives(spark, write(spark, tmp_path / "crawl", []))
        ).collect()
        == []
    )
