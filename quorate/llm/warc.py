"""Read and write web archives compressed with a Zstandard dictionary (``.warc.zst``).

Each file begins with a skippable frame containing the dictionary, and each record is a separate frame, so any
record can be decoded from its offset alone.

Files are written by Spark's built-in text sink, so its commit protocol and credentials apply and a retried task
leaves no partial output. The sink appends a separator to each row; here it is an empty skippable frame, which the
format allows between records and every decoder ignores.
"""

from __future__ import annotations

import io
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    substring,
    substring_index,
    when,
    xxhash64,
)

from quorate import filesystem
from quorate.llm.frames import CHUNK_BYTES, sample_by_hash, null_to_empty, steps
from quorate.operators.skew import join_skewed

# A skippable frame starts with a magic number and the size of its content.
FRAME_HEADER_FORMAT = "<II"
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_SKIPPABLE_FRAME = struct.pack(FRAME_HEADER_FORMAT, 0x184D2A50, 0).decode("ascii")
EXTENSION = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE_END = "\r\n"
HEADER_TERMINATOR = b"\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)
ROW_BYTES = 1024 * 1024
# Zstandard trains on the start of each sample, so longer records are truncated to this size.
SAMPLE_BYTES = 16 * 1024
# Zstandard dictionary training fails with fewer samples.
MIN_SAMPLES = 7


def _hash_payloads(
    pages: DataFrame, id_column: str, url_column: str, html_column: str
) -> DataFrame:
    payload = null_to_empty(html_column).cast("binary")
    target_uri = coalesce(nullif(col(url_column), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    return pages.select(
        col(id_column).cast("long").alias("page_id"),
        target_uri.alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response and a retried task writes the same record."""
    name_hash = md5(concat_ws(" ", page_id, url, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END)).cast("binary")


def _record(original: Column, date: str) -> Column:
    """Build a page's WARC record: a revisit if ``original`` is a different page, otherwise a response."""
    page_id, url = col("page_id"), col("url")
    is_revisit = original["page_id"].isNotNull() & ~original["page_id"].eqNullSafe(
        page_id
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
        "WARC-Truncated": "length",
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return concat(
        _format_header("WARC/1.1", fields), http_header, body, lit(HEADER_TERMINATOR)
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary on the samples, or return empty bytes if there are too few."""
    if len(samples) < MIN_SAMPLES:
        return b""
    return zstandard.train_dictionary(
        size, samples, k=1024, d=8, level=level
    ).as_bytes()


def _compress(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, level: int, rows_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Compress records into rows of complete frames, prepending the dictionary to each output file's first row."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=zstd_dict, write_checksum=True
    )
    dictionary_frame = (
        struct.pack(FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )

    def iter_rows() -> Iterator[bytearray]:
        frames = bytearray()
        for batch in batches:
            for record in batch[0]:
                frames += compressor.compress(record.as_buffer())
                if len(frames) >= ROW_BYTES:
                    yield frames
                    frames = bytearray()
        if frames:
            yield frames

    for row_index, frames in enumerate(iter_rows()):
        yield pa.record_batch(
            {
                "frames": [
                    (b"" if row_index % rows_per_file else dictionary_frame) + frames
                ]
            }
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: datetime | None = None,
    revisit_bytes: int = 1000,
    dictionary_bytes: int = 112_640,
    sample_rows: int = 2000,
    level: int = 3,
    file_megabytes: int = 16,
) -> None:
    """Write one WARC record per page to ``folder``, which must not exist yet. Ids must be integers.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits of it. Rows that tie for the largest id are all responses, as are duplicates whose
    ids are all null. Null HTML is written as an empty payload. A null or empty URL is written as ``about:blank``,
    and whitespace in a URL is percent-encoded.

    The dictionary is trained on at most ``sample_rows`` records. With fewer than seven, as for an empty table, the
    files have no dictionary frame. Files roll over at about ``file_megabytes`` and keep their Spark-generated
    names; see ``rename_archives`` for tools that rely on the file extension.
    """
    spark = pages.sparkSession
    hashed = _hash_payloads(pages, id_column, url, html)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = F.struct("page_id", "url")
    record_prefixes = hashed.select(
        "page_id",
        "url",
        substring(_record(page, date), 1, SAMPLE_BYTES).alias("record"),
    )
    samples = (
        sample_by_hash(record_prefixes, xxhash64("page_id", "url"), sample_rows)
        .select("record")
        .toArrow()
    )
    dictionary = _train_dictionary(
        samples["record"].to_pylist(), dictionary_bytes, level
    )
    with steps(spark) as materialize:
        originals = materialize(
            hashed.filter(F.length("payload") >= revisit_bytes)
            .groupBy("digest")
            .agg(F.max(page).alias("original"), count("*").alias("copies"))
            .filter(col("copies") > 1)
            .drop("copies")
        )
        joined = join_skewed(
            hashed, originals, ["digest"], "left", spread_by=["page_id", "url"]
        )
        compress = partial(
            _compress, dictionary=dictionary, level=level, rows_per_file=file_megabytes
        )
        frames = joined.select(
            _record(col("original"), date).alias("record")
        ).mapInArrow(compress, "frames binary")
        writer = frames.select(col("frames").cast("string")).write.option(
            "maxRecordsPerFile", file_megabytes
        )
        writer.text(folder, compression="none", lineSep=EMPTY_SKIPPABLE_FRAME)


def rename_archives(spark: SparkSession, folder: str) -> None:
    """Change each written archive's extension to ``.warc.zst``, one file at a time. Rerun if interrupted."""
    for name in filesystem.children(spark, folder):
        if name.endswith(".txt"):
            filesystem.rename(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}{EXTENSION}",
            )


def _iter_records(archive: memoryview) -> Iterator[tuple[str, str, bytes]]:
    """Yield the WARC header, HTTP header and payload of each record in an archive file."""
    magic, size = struct.unpack_from(FRAME_HEADER_FORMAT, archive)
    zstd_dict = None
    if magic == DICTIONARY_MAGIC:
        dictionary = bytes(archive[struct.calcsize(FRAME_HEADER_FORMAT) :][:size])
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = (
                zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
            )
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    stream = io.BufferedReader(
        zstandard.ZstdDecompressor(zstd_dict).stream_reader(
            archive, read_across_frames=True
        )
    )
    while warc_header := stream.readline():
        while (line := stream.readline()).strip():
            warc_header += line
        length = (
            int(length_match[1])
            if (length_match := CONTENT_LENGTH.search(warc_header))
            else 0
        )
        block = stream.read(length)
        if stream.read(len(HEADER_TERMINATOR)) != HEADER_TERMINATOR:
            raise ValueError("A record of the archive is cut off.")
        http_header, _, payload = (
            block.partition(HEADER_TERMINATOR)
            if block.startswith(b"HTTP/")
            else (b"", b"", block)
        )
        yield warc_header.decode(errors="replace"), http_header.decode(
            errors="replace"
        ), payload


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(records: list[tuple[str, str, bytes]]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(column) for column in zip(*records)], ["head", "http", "payload"]
        )

    records, size = [], 0
    for archive in (archive.as_buffer() for batch in batches for archive in batch[0]):
        for record in _iter_records(memoryview(archive)):
            records.append(record)
            if (size := size + sum(map(len, record))) >= CHUNK_BYTES:
                yield to_record_batch(records)
                records, size = [], 0
    if records:
        yield to_record_batch(records)


def _extract_header_field(header_column: str, name: str) -> Column:
    return nullif(
        regexp_extract(header_column, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1), lit("")
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of archives as one row per record. Each file is read by one task, which fails on corrupt data.

    The columns are ``page_id``, ``url``, ``record_id``, ``record_type``, ``payload``, ``payload_bytes``,
    ``payload_digest`` (hexadecimal SHA-1) and ``refers_to``. For a response, size and digest are computed from the
    payload. A revisit has a null payload, the size and digest from its headers, and the page id of its response.
    """
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .filter(col("length") > 0)
        .select("content")
    )
    records = files.mapInArrow(_decompress, "head string, http string, payload binary")
    is_revisit = col("record_type") == "revisit"
    declared_size = _extract_header_field("http", "Content-Length").try_cast("long")
    declared_digest = substring_index(
        _extract_header_field("head", "WARC-Payload-Digest"), ":", -1
    )
    return records.withColumn(
        "record_type", _extract_header_field("head", "WARC-Type")
    ).select(
        _extract_header_field("head", "WARC-Page-ID").try_cast("long").alias("page_id"),
        _extract_header_field("head", "WARC-Target-URI").alias("url"),
        _extract_header_field("head", "WARC-Record-ID").alias("record_id"),
        "record_type",
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        when(
            is_revisit,
            _extract_header_field("head", "WARC-Refers-To-Page-ID").try_cast("long"),
        ).alias("refers_to"),
    )
