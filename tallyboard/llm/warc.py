"""Read and write WARC 1.1 archives as a DataFrame of payload chunks.

A record consists of the rows that share a ``record_id``, ordered by ``chunk_no``. Tasks stream these rows to and from
the files and hash them incrementally, so no task that writes or reads an archive holds a whole payload in memory.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyboard.llm.batches import TARGET_BATCH_SIZE, column, split_by_size, value_sizes
from tallyboard.llm.skew import salted_left_join, with_salt
from tallyboard.schemas import InputError
from tallyboard.sources import files
from tallyboard.sources.scratch import stage

CHUNK_BYTES = 64 << 10
CHUNK_SCHEMA = (
    "archive string, record_no bigint, record_id string, record_type string, page_id bigint, url string, "
    "refers_to_record string, declared_digest string, chunk_no int, is_last boolean, data binary, "
    "bytes_so_far bigint, digest_so_far string, head binary"
)

# From the WARC 1.1 standard: the version line, the record terminator, and the revisit profile URI.
_VERSION = "WARC/1.1"
_RECORD_END = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_DEFAULT_URL = "about:blank"
_GZIP_MAGIC = b"\x1f\x8b"
_ROW_OVERHEAD = 1024


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _build_header_block(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _build_record_headers(row: dict, date: str) -> bytes:
    """Build the WARC and HTTP headers that precede the payload."""
    is_revisit = row["refers_to_record"] is not None
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": row["size"]},
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            row["url"] or _DEFAULT_URL,
        ),
        "WARC-Payload-Digest": f"sha1:{_base32(row['sha1'])}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": row["refers_to_record"],
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else row["size"]),
    }
    return _build_header_block(_VERSION, fields) + http_header


def _add_record_metadata(row: dict, date: str) -> dict:
    """Add the record headers to a page's first chunk and the expected digest to its last chunk."""
    digest = row["sha1"] if row["refers_to_record"] is None else hashlib.sha1().digest()
    headers = _build_record_headers(row, date) if row["chunk_no"] == 0 else None
    return row | {
        "head": headers,
        "digest_so_far": _base32(digest) if row["is_last"] else None,
    }


def _write_record(
    stream: BinaryIO, first_chunk: dict, remaining_chunks: Iterator[dict], level: int
) -> None:
    """Stream one record's chunks into a single gzip member, validating their order and digest."""
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    digest = hashlib.sha1()
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if chunk["chunk_no"] != chunk_no or not first_chunk["head"]:
            break
        data = chunk["data"] or b""
        digest.update(data)
        stream.write(
            compressor.compress(data if chunk_no else first_chunk["head"] + data)
        )
        if chunk["is_last"] and chunk["digest_so_far"] == _base32(digest.digest()):
            stream.write(compressor.compress(_RECORD_END) + compressor.flush())
            return
    raise ValueError(
        f"the chunks of record {first_chunk['record_id']} are incomplete or altered"
    )


def _write_archive(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    complete: Callable[[dict], dict],
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's chunks into a single staging file."""
    slices = (
        batch[span]
        for batch in batches
        for span in split_by_size(value_sizes(batch["data"]), TARGET_BATCH_SIZE)
    )
    chunks = (
        complete(row) for batch_slice in slices for row in batch_slice.to_pylist()
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    path = f"{folder}/part-{TaskContext.get().partitionId():06}.warc.gz"
    record_count = 0
    staging_path = files.new_staging_path(path)
    with files.writing(staging_path) as stream:
        for start_chunk in chain([first_chunk], chunks):
            _write_record(stream, start_chunk, chunks, level)
            record_count += 1
    yield pa.record_batch(
        {"path": [path], "records": [record_count], "draft": [staging_path]}
    )


def _commit_archive(archive: Row) -> None:
    """Move a staging file to its final path, unless an earlier attempt already committed it."""
    if not files.exists(archive.path):
        files.put_in_place(archive.draft, archive.path)


def _require_new_folder(spark: SparkSession, folder: str) -> str:
    folder = files.qualify_path(spark, folder)
    if files.exists(folder):
        raise InputError(
            f"{folder} exists; its archives could not be told from the new ones"
        )
    return folder


def _write_and_commit(
    chunks: DataFrame, folder: str, complete: Callable[[dict], dict], level: int
) -> DataFrame:
    write_partition = partial(
        _write_archive, folder=folder, complete=complete, level=level
    )
    # Commit only the staging files of task attempts that Spark accepted, never those of lost or superseded attempts.
    staged_files = stage(
        chunks.mapInArrow(write_partition, "path string, records bigint, draft string")
    )
    staged_files.foreach(_commit_archive)
    return staged_files.drop("draft")


def _with_revisit_references(records: DataFrame, revisit_from: int) -> DataFrame:
    """Add ``refers_to_record`` to every record whose payload duplicates that of a page with a larger id.

    The aggregation and the join are both salted, so a heavily duplicated payload does not skew a single task.
    """
    payload_key = ["sha1", "second_hash"]
    salted = with_salt(records, "page_id", "url")
    partial_aggregates = (
        salted.where(F.col("size") >= revisit_from)
        .groupBy(*payload_key, "salt")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    payload_window = Window.partitionBy(*payload_key)
    originals = partial_aggregates.withColumns(
        {
            "original": F.max("original").over(payload_window),
            "copies": F.sum("copies").over(payload_window),
        }
    )
    return salted.join(
        stage(originals.where("copies > 1")), [*payload_key, "salt"], "left"
    ).withColumn(
        "refers_to_record",
        F.expr("if(original.page_id <=> page_id, NULL, original.record_id)"),
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    revisit_from: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row to ``.warc.gz`` files in a new folder, and return their ``path`` and ``records``.

    Payloads of at least ``revisit_from`` bytes are deduplicated: the row with the largest id becomes a response and
    the others become revisits of it, without a payload. Rows that tie for the largest id are all responses, and null
    ids sort lowest. Record ids are derived from the row, so a duplicate row writes the same record twice. A null
    payload is written as empty, a missing URL defaults to ``about:blank``, and whitespace in a URL is percent-encoded.
    Other columns are ignored, and empty input produces no files.
    """
    folder = _require_new_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    row_hash = F.md5(F.to_json(F.struct("page_id", "url", "sha1", "second_hash")))
    uuid = F.regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = (
        pages.select(
            column(id_column).cast("bigint").alias("page_id"),
            column(url_column).alias("url"),
            F.coalesce(column(payload_column).cast("binary"), F.lit(b"")).alias(
                "payload"
            ),
        )
        # SHA-1 is vulnerable to collision attacks, so payloads are duplicates only if a second hash also matches.
        .selectExpr(
            "*",
            "length(payload) AS size",
            "unhex(sha1(payload)) AS sha1",
            "xxhash64(payload) AS second_hash",
        ).withColumn("record_id", uuid)
    )
    chunks = (
        _with_revisit_references(records, revisit_from)
        .selectExpr(
            "*",
            f"if(refers_to_record IS NULL, greatest(size - 1, 0) DIV {chunk_bytes}, 0) AS last_chunk",
        )
        .selectExpr("*", "explode(sequence(0, int(last_chunk))) AS chunk_no")
        .selectExpr(
            *(
                "record_id",
                "page_id",
                "url",
                "size",
                "sha1",
                "refers_to_record",
                "chunk_no",
            ),
            "chunk_no = last_chunk AS is_last",
            f"substring(payload, chunk_no * {chunk_bytes} + 1, if(refers_to_record IS NULL, {chunk_bytes}, 0)) AS data",
        )
    )
    return _write_and_commit(
        chunks, folder, partial(_add_record_metadata, date=date), compression_level
    )


def write_chunks(
    chunks: DataFrame, folder: str, *, compression_level: int = 3
) -> DataFrame:
    """Write records from ``read_chunks``, byte for byte, to a new folder, and return ``path`` and ``records``.

    Use this to filter or repartition archives whose records may not fit in a task's memory. Rows may arrive in any
    order and are deduplicated. A record with a missing or altered chunk raises an error, in which case no archive is
    committed. Other columns are ignored, and empty input produces no files.
    """
    record_key = ["archive", "record_no"]
    chunk_key = ["archive", "record_no", "chunk_no"]
    projected = chunks.select(
        *chunk_key, "record_id", "is_last", "head", "data", "digest_so_far"
    )
    sorted_chunks = (
        projected.repartition(*record_key)
        .dropDuplicates(chunk_key)
        .sortWithinPartitions(*chunk_key)
    )
    return _write_and_commit(
        sorted_chunks,
        _require_new_folder(chunks.sparkSession, folder),
        dict,
        compression_level,
    )


def _read_header_fields(
    stream: BinaryIO, max_bytes: int
) -> tuple[dict[str, str], bytes]:
    """Read headers up to a blank line or ``max_bytes``. Return the fields by lowercase name and the raw bytes."""
    fields, name, raw_header = {}, "", bytearray()
    while line := stream.readline(max_bytes - len(raw_header)):
        raw_header += line
        if not line.strip():
            break
        if line[0] in b" \t" and fields:
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".lstrip()
            )
        else:
            raw_name, _, value = line.partition(b":")
            name = raw_name.decode(errors="replace").lower()
            fields[name] = value.strip().decode(errors="replace")
    return fields, bytes(raw_header)


def iter_record_chunks(
    stream: BinaryIO, archive: str, chunk_bytes: int
) -> Iterator[tuple]:
    """Yield ``CHUNK_SCHEMA`` rows from an uncompressed archive stream."""
    version_lines = (
        line
        for line in iter(partial(stream.readline, TARGET_BATCH_SIZE), b"")
        if line.strip()
    )
    for record_no, version_line in enumerate(version_lines):
        fields, warc_header = _read_header_fields(stream, TARGET_BATCH_SIZE)
        if (
            not version_line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(
                f"record {record_no} of {archive} has no valid WARC header"
            )
        remaining = int(fields["content-length"])
        headers = version_line + warc_header
        if fields.get("content-type", "").startswith("application/http"):
            _, http_header = _read_header_fields(
                stream, min(remaining, TARGET_BATCH_SIZE)
            )
            remaining = remaining - len(http_header)
            headers = headers + http_header
        record_metadata = (
            *(
                archive,
                record_no,
                fields.get("warc-record-id"),
                fields.get("warc-type"),
            ),
            int(fields["page-id"]) if "page-id" in fields else None,
            *map(
                fields.get, ("warc-target-uri", "warc-refers-to", "warc-payload-digest")
            ),
        )
        digest, payload_size = hashlib.sha1(), remaining
        for chunk_no in count():
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise ValueError(f"record {record_no} of {archive} is cut off")
            digest.update(data)
            remaining -= len(data)
            running_stats = payload_size - remaining, _base32(digest.digest())
            yield *record_metadata, chunk_no, not remaining, data, *running_stats, (
                None if chunk_no else headers
            )
            if not remaining:
                break


def _read_archives(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    data_index, head_index = map(schema.get_field_index, ("data", "head"))
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(
            files.open_input_stream(path), CHUNK_BYTES
        ) as raw_stream:
            stream = (
                gzip.GzipFile(fileobj=raw_stream)
                if raw_stream.peek(2).startswith(_GZIP_MAGIC)
                else raw_stream
            )
            rows, buffered_bytes = [], 0
            for row in iter_record_chunks(stream, path, chunk_bytes):
                if buffered_bytes >= TARGET_BATCH_SIZE:
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
                    rows, buffered_bytes = [], 0
                rows.append(row)
                buffered_bytes += (
                    len(row[data_index]) + len(row[head_index] or b"") + _ROW_OVERHEAD
                )
            if rows:
                yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder, without opening any."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    return reader.load(folder).select("path")


def read_chunks(archives: DataFrame, *, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the plain or gzipped archives listed in ``path`` into ``CHUNK_SCHEMA`` rows, one per payload chunk.

    Every chunk carries the cumulative size and base32 SHA-1 of the payload, so the last chunk has those of the full
    payload. The first chunk carries the raw headers in ``head``. An empty payload produces one empty chunk. A corrupt
    archive raises an error rather than silently dropping records.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    paths = archives.select("path").repartition(
        files.get_io_task_count(archives.sparkSession)
    )
    return paths.mapInArrow(
        partial(
            _read_archives, schema=to_arrow_schema(schema), chunk_bytes=chunk_bytes
        ),
        schema,
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the ``payload_bytes`` and ``payload_digest`` computed on read.

    A revisit takes these values from the record it references, along with that record's page id as ``refers_to``.
    They are null if that record is not in ``chunks``. ``intact`` is whether the computed and declared digests match.
    """
    records = stage(chunks.where("is_last").drop("data", "head"))
    originals = (
        records.where("record_type != 'revisit'")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max(F.struct("page_id", "bytes_so_far", "digest_so_far")).alias(
                "original"
            )
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = salted_left_join(
        records.where(is_revisit),
        originals,
        "refers_to_record",
        spread_by=["archive", "record_no"],
    )
    digest = F.when(is_revisit, F.col("original.digest_so_far")).otherwise(
        F.col("digest_so_far")
    )
    return revisits.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        F.when(is_revisit, F.col("original.bytes_so_far"))
        .otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        (F.col("declared_digest") == F.concat(F.lit("sha1:"), digest)).alias("intact"),
        *("url", "record_id", "archive"),
    )
