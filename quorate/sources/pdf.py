"""Extract text from sitting documents that are only available as PDF bytes.

The built-in decoder supports the PDF subset that vote printers emit: plain objects, one WinAnsi font and
uncompressed or Flate content streams. For other PDFs, pass a ``decoder`` backed by a full PDF library.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf, when

from quorate.sources.sheets import explode_pages

Decoder = Callable[[bytes], list[str]]

OBJECT_PATTERN = re.compile(
    rb"(?<!\d)(\d+)\s+\d+\s+obj\b(.*?)(?:endobj|(stream)\r?\n|\Z)", re.DOTALL
)
REFERENCE_PATTERN = re.compile(rb"(\d+)\s+\d+\s+R\b")
DIRECT_LENGTH_PATTERN = re.compile(rb"/Length\s+(\d++)(?!\s+\d+\s+R)")
CONTENT_TOKEN_PATTERN = re.compile(
    rb"""%[^\r\n]*|/[^\s/()<>\[\]]*|<<|<([0-9A-Fa-f\s]*)>|(\()|([A-Za-z'"][A-Za-z*]*)"""
)
STRING_SYNTAX_PATTERN = re.compile(rb"\\.|[()]", re.DOTALL)
ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)
ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
SHOW_TEXT_OPERATORS = (b"Tj", b"TJ", b"'", b'"')


def _parse_objects(data: bytes) -> dict[int, tuple[bytes, bytes]]:
    """Map each PDF object number to its dictionary and raw stream."""
    objects, position = {}, 0
    while match := OBJECT_PATTERN.search(data, position):
        position = match.end()
        if match[3]:
            length_match = DIRECT_LENGTH_PATTERN.search(match[2])
            position = (
                position + int(length_match[1])
                if length_match
                else data.index(b"endstream", position)
            )
            if position > len(data):
                raise ValueError("a stream is longer than the file")
        objects[int(match[1])] = match[2], data[match.end() : position]
    return objects


def _get_references(dictionary: bytes, key: bytes) -> list[int]:
    values = re.findall(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", dictionary)
    return (
        [int(number) for number in REFERENCE_PATTERN.findall(values[-1])]
        if values
        else []
    )


def _decompress_stream(dictionary: bytes, stream: bytes) -> bytes:
    for name in re.findall(rb"/(\w+Decode)\b", dictionary):
        if name != b"FlateDecode":
            raise ValueError(f"unsupported filter {name.decode()}")
        stream = zlib.decompress(stream)
    return stream


def _decode_escape(escape: re.Match) -> bytes:
    return (
        bytes([int(escape[1], 8) % 256])
        if escape[1]
        else ESCAPE_SEQUENCES.get(escape[2], escape[2])
    )


def _parse_literal_string(content: bytes, start: int) -> tuple[bytes, int]:
    """Return the unescaped string whose opening parenthesis ends at ``start``, and the offset after it."""
    depth = 1
    for token in STRING_SYNTAX_PATTERN.finditer(content, start):
        depth += (token[0] == b"(") - (token[0] == b")")
        if depth == 0:
            return (
                ESCAPE_PATTERN.sub(_decode_escape, content[start : token.start()]),
                token.end(),
            )
    raise ValueError("unclosed string")


def _extract_text_strings(content: bytes) -> Iterator[bytes]:
    operands, position = [], 0
    while token := CONTENT_TOKEN_PATTERN.search(content, position):
        position = token.end()
        hex_string, open_paren, operator = token.groups()
        if hex_string is not None:
            digits = "".join(hex_string.decode().split())
            operands.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif open_paren:
            literal, position = _parse_literal_string(content, position)
            operands.append(literal)
        elif operator:
            if operator in SHOW_TEXT_OPERATORS:
                yield b"".join(operands)
            operands = []


def decode_pdf(data: bytes) -> list[str]:
    """Return each page's text, one line per text-showing operator. Raise ``ValueError`` for an unreadable file."""
    if not data.startswith(b"%PDF-"):
        raise ValueError("not a PDF")
    if not data.rstrip(b"\0\t\n\f\r ").endswith(b"%%EOF"):
        raise ValueError("cut off")
    try:
        objects = _parse_objects(data)
        (catalog,) = _get_references(data, b"Root")
        (page_tree,) = _get_references(objects[catalog][0], b"Pages")
        stack, pages = [page_tree], []
        while stack:
            # Remove visited nodes so that a cycle in the page tree fails as a missing object.
            node, _ = objects.pop(stack.pop())
            if b"/Kids" in node:
                stack.extend(reversed(_get_references(node, b"Kids")))
            else:
                content = b"\n".join(
                    _decompress_stream(*objects[number])
                    for number in _get_references(node, b"Contents")
                )
                pages.append(
                    b"\n".join(_extract_text_strings(content)).decode(
                        "cp1252", errors="replace"
                    )
                )
    except (KeyError, zlib.error) as error:
        raise ValueError(f"damaged object or stream: {error}") from error
    return pages


def read_pdf_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the PDF files in a folder into ``path`` and ``pdf`` columns."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.[pP][dD][fF]", recursiveFileLookup=True
    )
    return files.select("path", col("content").alias("pdf"))


def decode_documents(documents: DataFrame, decoder: Decoder = decode_pdf) -> DataFrame:
    """Decode the ``pdf`` column into ``pages``, recording any decoder failure in ``reason`` and ``detail``."""

    def try_decode(data: bytes) -> tuple[list[str] | None, str | None]:
        try:
            return decoder(bytes(data)), None
        except Exception as error:
            return None, str(error) or type(error).__name__

    def decode_batch(files: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(try_decode, files), columns=["pages", "detail"])

    # Marked non-deterministic only to stop the optimizer from re-evaluating the UDF in filters.
    decode_udf = pandas_udf(
        decode_batch, "pages array<string>, detail string"
    ).asNondeterministic()
    passthrough_cols = [
        name for name in documents.columns if name not in ("text", "pdf")
    ]
    decoded = documents.where(col("pdf").isNotNull()).select(
        *passthrough_cols, decode_udf("pdf").alias("decoded")
    )
    reason = when(col("decoded.pages").isNull(), "unreadable")
    return decoded.select(*passthrough_cols, "decoded.*", reason.alias("reason"))


def explode_pdf_pages(decoded: DataFrame) -> DataFrame:
    """Return one row per page of each successfully decoded document."""
    return explode_pages(decoded.drop("detail", "reason"), col("pages"))
