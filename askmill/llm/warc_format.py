"""Encode and decode WARC 1.1 files with one Zstandard frame per record and one shared dictionary per file."""

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for the skippable frame that holds a WARC file's dictionary and for a regular Zstandard frame.
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_ZSTANDARD_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_BLANK_LINE = b"\r\n\r\n"
_SAMPLE_BYTES = 4096
_MIN_SAMPLES = 8
_MAX_SAMPLES = 1024


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def train_dictionary(
    records: Sequence[bytes], max_bytes: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary of at most ``max_bytes`` on chunks sampled evenly across the records."""
    chunks = [
        (record, start)
        for record in records
        for start in range(0, len(record), _SAMPLE_BYTES)
    ]
    samples = [
        record[start : start + _SAMPLE_BYTES]
        for record, start in chunks[:: 1 + len(chunks) // _MAX_SAMPLES]
    ]
    max_bytes = min(max_bytes, max(1024, sum(map(len, samples)) // 16))
    # Repeat the samples if needed: a file with only one or two records has too few for the trainer.
    samples *= 1 + _MIN_SAMPLES // len(samples)
    return zstandard.train_dictionary(max_bytes, samples, k=200, d=8, split_point=1.0)


def compress_records(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> list[bytes]:
    """Return a file's frames: a skippable frame with the compressed dictionary, then one frame per record."""
    dictionary = train_dictionary(records, dictionary_bytes)
    zdict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return [
        _DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(zdict)) + zdict,
        *map(compressor.compress, records),
    ]


def read_records(file: BinaryIO, offset: int | None = None) -> Iterator[WarcRecord]:
    """Stream records from the start of a file or from the frame at ``offset``. Raises on a corrupt record."""
    header, dictionary = file.read(8), None
    if header.startswith(_DICTIONARY_FRAME_MAGIC):
        content = file.read(struct.unpack("<I", header[4:])[0])
        is_compressed = content.startswith(_ZSTANDARD_FRAME_MAGIC)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content) if is_compressed else content
        )
    if offset is not None or dictionary is None:
        file.seek(offset or 0)
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        file, read_across_frames=True, closefd=False
    )
    stream = io.BufferedReader(reader, 1 << 16)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip(" \t")
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(4) != _BLANK_LINE:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut short"
            )
        yield WarcRecord(fields, block)
