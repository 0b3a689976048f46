"""Read and write web pages as dictionary-compressed ``.warc.zst`` archives.

Tasks access the files directly through pyarrow, so the directory must be accessible from every executor,
for example on a shared mount or HDFS.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from askmill.llm.steps import lookup_join, materialize
from askmill.llm.warc_format import compress_records, encode_record, read_records
from askmill.session import get_shuffle_partitions
from askmill.sources.files import resolve_hadoop_path
from askmill.sources.scratch import save

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_URI_CHAR_RE = re.compile(r"[\x00-\x20\x7f]")
_INDEX_SCHEMA = "page_id long, file string, offset long, length long"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "response_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive writer settings. ``file_bytes`` is the target uncompressed file size and bounds memory per task."""

    file_bytes: int = 64 << 20
    dictionary_bytes: int = 112_640
    level: int = 3
    min_revisit_bytes: int = 100


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id, url, html``, and return the index: ``page_id, file, offset, length``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with the smallest id is a ``response`` and the
    others are ``revisit`` records without a payload. Each file has a dictionary trained on its own records.

    Every attempt at a task writes files of its own. The index, in ``folder/index``, is committed by Spark and names
    only the files of the attempts that succeeded, so what a lost executor leaves behind is never read.

    Null html is an empty payload, and a payload of any length stays whole. A null address is written as
    ``about:blank``, and white space in an address is percent-encoded. A page without id is never revisited.
    Repeated rows give repeated records. No rows give an empty index and no files.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    revisits = _find_revisits(
        captures.where(length("payload") >= settings.min_revisit_bytes)
    )
    join_condition = [
        col("page_id").eqNullSafe(col("revisit_id")),
        col("digest") == col("revisit_digest"),
    ]
    with_originals = captures.join(revisits, join_condition, "left").select(
        *captures.columns, "original"
    )

    base_uri = _qualify_path(pages, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        encoded = ((row["page_id"], _encode_page(row, date)) for row in rows)
        for entries in _batch_by_size(
            encoded, lambda entry: len(entry[1]), settings.file_bytes
        ):
            yield _write_file(base_uri, *zip(*entries), settings)

    return save(
        with_originals.mapInArrow(write_partition, _INDEX_SCHEMA), f"{folder}/index"
    )


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of each distinct ``file`` in ``folder``, as listed in the :func:`write_archives` index.

    The columns are ``page_id, url, record_id, record_type, response_id, payload_bytes, payload_digest, payload``.
    ``response_id`` is the record that a revisit refers to. Size and SHA-256 are computed from the bytes read, so a
    revisit has an empty payload until :func:`resolve_revisits` runs. If ``payloads`` is false, ``payload`` is null.
    """
    base_uri = _qualify_path(files, folder)

    def read_file(file_name: str) -> Iterator[dict]:
        file_system, path = FileSystem.from_uri(base_uri)
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            for record in read_records(file):
                fields, payload = record.fields, record.payload
                yield {
                    "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                    "url": fields.get("warc-target-uri"),
                    "record_id": fields["warc-record-id"],
                    "record_type": fields["warc-type"],
                    "response_id": fields.get("warc-refers-to"),
                    "payload_bytes": len(payload),
                    "payload_digest": hashlib.sha256(payload).hexdigest(),
                    "payload": payload if payloads else None,
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file_name in batch["file"].to_pylist()
            for row in read_file(file_name)
        )
        for row_batch in _batch_by_size(
            rows, lambda row: 1024 + len(row["payload"] or b""), _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(row_batch, _RECORD_SCHEMA)

    file_names = (
        files.select("file")
        .distinct()
        .repartition(get_shuffle_partitions(files.sparkSession))
    )
    return file_names.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload, size and digest from the response it refers to.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload`` for every record.
    ``refers_to`` is the response's page id. The resolved columns are null if the response is not in ``records``.
    """
    records = materialize(records)
    data_cols = ["payload_bytes", "payload_digest", "payload"]
    is_revisit = col("record_type") == "revisit"
    revisits = records.where(is_revisit).drop(*data_cols)
    responses = records.where(~is_revisit)
    lookup = responses.select(
        col("record_id").alias("response_id"),
        col("page_id").alias("refers_to"),
        *data_cols,
    )
    resolved = lookup_join(
        revisits, lookup.dropDuplicates(["response_id"]), "response_id", how="left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "payload",
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return ``revisit_id, revisit_digest, original`` for each page with a duplicate payload.

    Only digests are compared, which avoids shuffling identical payloads into a single task.
    """
    digests = materialize(captures.select("page_id", "url", "digest"))
    first_page = min_by(struct("page_id", "url"), "page_id").alias("original")
    originals = (
        digests.groupBy("digest")
        .agg(first_page, count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = lookup_join(digests, materialize(originals), "digest").where(
        "NOT page_id <=> original.page_id"
    )
    return materialize(
        revisits.selectExpr(
            "page_id AS revisit_id", "digest AS revisit_digest", "original"
        ).distinct()
    )


def _encode_page(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    if not original:
        return encode_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, http_header)


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    name = f"{_encode_uri(page['url'])} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_uri(url: str | None) -> str:
    return _UNSAFE_URI_CHAR_RE.sub(lambda match: quote(match[0]), url or "about:blank")


def _batch_by_size(
    items: Iterator, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _write_file(
    base_uri: str, page_ids: tuple, records: tuple, settings: ArchiveSettings
) -> pa.RecordBatch:
    frames = compress_records(records, settings.dictionary_bytes, settings.level)
    file_name = f"{uuid.uuid4().hex}.warc.zst"
    file_system, path = FileSystem.from_uri(base_uri)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=1 << 20
    ) as file:
        file.writelines(frames)
    end_offsets = np.cumsum([len(frame) for frame in frames])
    return pa.record_batch(
        {
            "page_id": pa.array(page_ids, pa.int64()),
            "file": pa.repeat(file_name, len(records)),
            "offset": end_offsets[:-1],
            "length": np.diff(end_offsets),
        }
    )


def _qualify_path(df: DataFrame, folder: str) -> str:
    """Return the fully qualified URI that Spark resolves ``folder`` to, with a pyarrow-compatible scheme."""
    file_system, path = resolve_hadoop_path(df.sparkSession, folder)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )
