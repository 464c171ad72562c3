"""Convert a directory of legacy ARC files into deduplicated WARC files.

Tasks stream the files one record at a time through PyArrow file systems. The first pass builds an
index of payload digests, Spark finds the duplicates in that index, and the second pass writes one
WARC file per ARC file. Payloads are never shuffled.
"""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendmill.folders import qualify_path, make_folder, path_exists
from trendmill.kernels.files import open_binary, writing
from trendmill.llm.archive_records import (
    ArcRecord,
    read_arc_records,
    digest,
    split_http,
    serialize_warc_record,
    read_warc_records,
)
from trendmill.llm.spread import salted_join
from trendmill.runtime import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ROWS_PER_BATCH = 256
_MAX_TASKS = 100_000
_PAYLOAD_FIELDS = "http_head string, payload_bytes bigint, payload_digest string"


class ConversionResult(NamedTuple):
    """The result of an ARC to WARC conversion.

    ``files`` has one row per file, with ``source``, ``target``, ``n_records`` and ``n_revisits``.
    ``damage`` has one row per corrupt section, with ``source``, ``offset`` and ``error``.
    """

    files: DataFrame
    damage: DataFrame


def convert_arc_folder(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> ConversionResult:
    """Convert all ``.arc`` and ``.arc.gz`` files under ``arc_dir`` into a new ``warc_dir``.

    Responses with identical payloads of at least ``min_revisit_bytes``, including empty ones, are
    deduplicated: the first stays a response and the rest become revisit records. They are ordered
    by ``precedence``, an expression over ``url``, ``date`` and ``http_head``, then by date, file
    and offset, so exact duplicate records also become revisits. Missing IP addresses and content
    types are omitted. Record size is limited only by task memory. IDs are derived from the content,
    so task retries are idempotent. A directory with no archives returns empty DataFrames.
    """
    if path_exists(spark, warc_dir):
        raise FileExistsError(f"{warc_dir} exists already.")
    sources_df = _list_files(spark, arc_dir, "arc")
    root = qualify_path(spark, arc_dir)
    schema_ddl = (
        "source string, offset bigint, error string, record_id string, record_type string,"
        f" url string, date string, {_PAYLOAD_FIELDS}"
    )
    index_df = materialize(
        _flat_map_rows(sources_df, partial(_index_arc_file, root), schema_ddl)
    )
    order_by = [
        lit(0) if precedence is None else precedence,
        "date",
        "source",
        "offset",
    ]
    revisits_df = _find_revisits(index_df, min_revisit_bytes, order_by)

    make_folder(spark, warc_dir)
    n_partitions = min(max(sources_df.count(), 1), _MAX_TASKS)
    tasks_df = sources_df.join(revisits_df, "source", "left").repartition(n_partitions)
    convert_file = partial(_convert_arc_file, root, qualify_path(spark, warc_dir))
    schema_ddl = "source string, target string, n_records bigint, n_revisits bigint"
    errors_df = index_df.where(isnotnull("error")).select("source", "offset", "error")
    return ConversionResult(
        materialize(_flat_map_rows(tasks_df, convert_file, schema_ddl)), errors_df
    )


def read_warc_folder(
    spark: SparkSession, warc_dir: str, payloads: bool = True
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``warc_dir``, one row per record.

    A revisit record has no payload, only the ``payload_digest`` of the record it ``refers_to``.
    ``payload`` is null when ``payloads`` is false. A length or SHA-1 mismatch raises an error.
    """
    schema_ddl = (
        "source string, record_id string, record_type string, url string, date string, ip string,"
        f" content_type string, refers_to string, {_PAYLOAD_FIELDS}, payload binary"
    )
    return _flat_map_rows(
        _list_files(spark, warc_dir, "warc"), partial(_read_warc, payloads), schema_ddl
    )


def _list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*.{{{suffix},{suffix}.gz}}",
    }
    return spark.read.load(folder, "binaryFile", **options).select(
        col("path").alias("source")
    )


def _find_revisits(index_df: DataFrame, min_bytes: int, order_by: list) -> DataFrame:
    """Collect the offset and original record of each duplicate payload, grouped by ``source``."""
    responses_df = index_df.where(
        (col("record_type") == "response") & (col("payload_bytes") >= min_bytes)
    )
    originals_df = responses_df.groupBy("payload_digest").agg(
        min_by(struct("record_id", "url", "date"), struct(*order_by)).alias("original"),
        count("*").alias("copies"),
    )
    originals_df = materialize(originals_df.where(col("copies") > 1))
    locations_df = responses_df.select(
        "payload_digest", "source", "offset", "record_id"
    )
    return (
        salted_join(locations_df, originals_df, ["payload_digest"], left_rows="copies")
        .where(col("record_id") != col("original.record_id"))
        .groupBy("source")
        .agg(collect_list(struct("offset", "original")).alias("revisits"))
    )


def _flat_map_rows(
    rows: DataFrame, row_fn: Callable[..., Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Call ``row_fn`` with each row's columns as keyword arguments and flatten the results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in row_fn(**row)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.mapInArrow(map_batches, schema_ddl)


@contextmanager
def _open_decompressed(location: str) -> Iterator[BinaryIO]:
    with open_binary(location) as raw:
        stream = io.BufferedReader(raw, 1 << 20)
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if location.endswith(".gz")
            else stream
        )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _extract_record_metadata(relative_path: str, record: ArcRecord) -> dict:
    http_head, payload = split_http(record.block)
    payload_digest = digest(payload)
    return {
        "record_id": _make_record_id(
            record.url, record.date, payload_digest, relative_path, record.offset
        ),
        "record_type": record.warc_type,
        "url": record.url,
        "date": record.date,
        "http_head": http_head.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": payload_digest,
    }


def _index_arc_file(root: str, source: str) -> Iterator[dict]:
    with _open_decompressed(source) as stream:
        for record in read_arc_records(stream):
            entry = {"source": source, "offset": record.offset, "error": record.error}
            yield (
                entry
                if record.error
                else entry | _extract_record_metadata(source.removeprefix(root), record)
            )


def _arc_to_warc_record(
    relative_path: str, warcinfo_id: str, record: ArcRecord, original: dict | None
) -> bytes:
    metadata = _extract_record_metadata(relative_path, record)
    block = record.block
    content_type = record.content_type if "/" in record.content_type else None
    if record.warc_type == "response":
        content_type = "application/http; msgtype=response"
    headers = {
        "WARC-Type": record.warc_type,
        "WARC-Record-ID": metadata["record_id"],
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip if record.ip.strip("0.-") else None,
        "WARC-Payload-Digest": metadata["payload_digest"],
        "Content-Type": content_type,
    }
    if original:
        block = metadata["http_head"].encode("latin-1")
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return serialize_warc_record(headers, block)


def _build_warcinfo_record(
    relative_path: str, warcinfo_id: str, file_name: str, date: str
) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warcinfo_id,
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    body = f"software: trendmill\r\nformat: WARC File Format 1.1\r\nsource: {quote(relative_path)}\r\n"
    return serialize_warc_record(headers, body.encode())


def _convert_arc_file(
    root: str, folder: str, source: str, revisits: list[dict] | None
) -> Iterator[dict]:
    relative_path = source.removeprefix(root)
    stem = re.sub(
        r"[^\w.-]",
        "_",
        relative_path.rpartition("/")[2].rpartition(".arc")[0],
        flags=re.ASCII,
    )
    file_name = (
        f"{hashlib.sha1(relative_path.encode()).hexdigest()[:16]}-{stem[:160]}.warc.gz"
    )
    originals_by_offset = {
        revisit["offset"]: revisit["original"] for revisit in revisits or ()
    }
    target, n_records = f"{folder}/{file_name}", 0
    with _open_decompressed(source) as stream, writing(target) as out:
        for record in read_arc_records(stream):
            if record.error:
                continue
            if not n_records:
                warcinfo_id = _make_record_id(file_name, record.url, record.date)
                out.write(
                    _build_warcinfo_record(
                        relative_path, warcinfo_id, file_name, record.date
                    )
                )
            out.write(
                _arc_to_warc_record(
                    relative_path,
                    warcinfo_id,
                    record,
                    originals_by_offset.get(record.offset),
                )
            )
            n_records += 1
    yield {
        "source": source,
        "target": target,
        "n_records": n_records,
        "n_revisits": len(originals_by_offset),
    }


def _read_warc(payloads: bool, source: str) -> Iterator[dict]:
    with _open_decompressed(source) as stream:
        for headers, block in read_warc_records(stream):
            expected_digest = headers.get("warc-block-digest", "")
            if re.fullmatch(
                "sha1:[A-Z2-7]{32}", expected_digest
            ) and expected_digest != digest(block):
                raise ValueError(
                    f"{headers['warc-record-id']} in {source} fails its digest."
                )
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, payload = split_http(block) if is_http else (b"", block)
            is_revisit = headers["warc-type"] == "revisit"
            yield {
                "source": source,
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "url": headers.get("warc-target-uri"),
                "date": headers["warc-date"],
                "ip": headers.get("warc-ip-address"),
                "content_type": headers.get("content-type"),
                "refers_to": headers.get("warc-refers-to"),
                "http_head": http_head.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_digest": (
                    headers.get("warc-payload-digest")
                    if is_revisit
                    else digest(payload)
                ),
                "payload": payload if payloads else None,
            }
