"""Tests for the WARC file format and lossless round trips."""

import hashlib
import io
import struct

import pytest
import zstandard

from askmill.llm.warc import (
    ArchiveSettings,
    read_archives,
    resolve_revisits,
    write_archives,
)
from askmill.llm.warc_format import compress_records, encode_record, read_records
from tests.llm.corpus import generate_text, table
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_html_page(seed):
    return f"<!DOCTYPE html><html><head><meta charset=utf-8></head><body><p>{generate_text(seed, 40)}</p></body></html>"


def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, as_if_large
):
    html_by_id = {n: make_html_page(n) for n in range(200)} | {
        n: make_html_page(7) for n in range(200, 300)
    }
    html_by_id |= {
        300: None,
        301: "",
        302: "a" * 99,
        303: "a" * 99,
        305: "é" * 50,
        304: "é" * 50,
        None: make_html_page(9),
    }
    html_by_id |= {
        306: "\r\n\r\nWARC/1.1\r\n\r\n\x00",
        307: generate_text("long", 200_000),
    }
    rows = [
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [
        rows[7],
        rows[250],
        (308, None, "a"),
        (309, "https://example.com/a b\r\nWARC-Type: x", "b"),
    ]
    original_ids = dict.fromkeys(range(200, 300), 7) | {305: 304, None: 9}
    sanitized_urls = {
        308: "about:blank",
        309: "https://example.com/a%20b%0D%0AWARC-Type:%20x",
    }

    folder = str(tmp_path / "my archives")
    index_df = write_archives(
        table(spark, rows, PAGE_SCHEMA), folder, ArchiveSettings(file_bytes=40_000)
    )
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                original_ids.get(page_id),
                sanitized_urls.get(page_id, url),
                payload,
            )
        )
    (tmp_path / "my archives" / "left by a lost task.warc.zst").write_bytes(b"cut sh")
    assert_rows(resolve_revisits(read_archives(index_df, folder)), expected)

    entries = {entry.page_id: entry for entry in index_df.collect()}
    assert len({entry.file for entry in entries.values()}) > 4
    for page_id, payload in ((150, make_html_page(150).encode()), (299, b"")):
        with open(f"{folder}/{entries[page_id].file}", "rb") as file:
            assert next(read_records(file, entries[page_id].offset)).payload == payload


def test_dictionary_is_written_first_and_improves_per_record_compression():
    records = [
        encode_record({"WARC-Type": "resource"}, make_html_page(n).encode())
        for n in range(500)
    ]
    dictionary_frame, *frames = compress_records(records, 20_000, level=3)
    assert struct.unpack("<II", dictionary_frame[:8]) == (
        0x184D2A5D,
        len(dictionary_frame) - 8,
    )
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(dictionary_frame[8:]))
    )
    assert [decompressor.decompress(frame) for frame in frames] == records
    assert len(dictionary_frame) + sum(map(len, frames)) < 0.8 * sum(
        len(zstandard.compress(record)) for record in records
    )


@pytest.mark.parametrize(
    "blocks", [[b""], [b"a"] * 2, [b"a" * 1_000_000], [b""] * 5000]
)
def test_dictionary_training_handles_degenerate_input(blocks):
    frames = compress_records(
        [encode_record({"WARC-Type": "resource"}, block) for block in blocks],
        112_640,
        level=3,
    )
    assert [
        record.payload for record in read_records(io.BytesIO(b"".join(frames)))
    ] == blocks


def test_detects_corruption():
    content = bytearray(
        b"".join(
            compress_records(
                [encode_record({}, make_html_page(1).encode())], 1024, level=3
            )
        )
    )
    # Flip one checksum bit to simulate corruption.
    content[-1] ^= 1
    with pytest.raises(zstandard.ZstdError):
        list(read_records(io.BytesIO(content)))


def test_empty_input_produces_no_records(spark, tmp_path):
    index_df = write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert resolve_revisits(read_archives(index_df, str(tmp_path))).isEmpty()
