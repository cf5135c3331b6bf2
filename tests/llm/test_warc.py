import hashlib
import re
import struct
from pathlib import Path

import pytest
import zstandard

from quorate.llm.warc import rename_archives, read_warc, write_warc
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import make_documents_df, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def decode_frames(archive):
    """Return the archive's zstd dictionary and (frame, record) pairs, decompressing each frame independently."""
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    remaining = archive[8 + size :]
    frames = []
    while remaining := remaining.removeprefix(struct.pack("<II", 0x184D2A50, 0)):
        decoder = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decoder.decompress(remaining)
        frames.append((remaining[: len(remaining) - len(decoder.unused_data)], record))
        remaining = decoder.unused_data
    return dictionary, frames


def test_writes_dictionary_per_file_and_frame_per_record(
    spark, rng, output, monkeypatch
):
    monkeypatch.setattr("quorate.llm.warc.ROW_BYTES", 3_000)
    boilerplate = generate_text(rng, 150)
    rows = [
        (
            n,
            f"http://site.example/{n}",
            f"<nav>{boilerplate}</nav><p>{generate_text(rng, 30)}</p>",
        )
        for n in range(300)
    ]
    write_warc(
        make_documents_df(spark, rows, PAGES_SCHEMA),
        output,
        dictionary_bytes=8_000,
        file_megabytes=2,
    )
    rename_archives(spark, output)
    files = [path for path in Path(output).glob("*.warc.zst")]
    n_records = 0
    assert len(files) > 4
    for path in files:
        dictionary, frames = decode_frames(path.read_bytes())
        for frame, record in frames:
            parameters = zstandard.get_frame_parameters(frame)
            assert (parameters.dict_id, parameters.content_size) == (
                dictionary.dict_id(),
                len(record),
            )
            assert (
                parameters.has_checksum
                and len(frame) < len(zstandard.compress(record)) / 2
            )
            header, block = record.split(b"\r\n\r\n", 1)
            assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            assert (
                int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
            )
            n_records += 1
    assert n_records == len(rows)
    restored = collect_sorted(
        read_warc(spark, output).selectExpr("page_id", "url", "cast(payload as string)")
    )
    assert restored == sort_rows(rows)


def test_large_duplicates_become_revisits_of_max_page_id_and_edge_cases_round_trip(
    spark, output, no_broadcast
):
    large = "é" * 500
    small = "x" * 999
    same_id_html = "t" * 2000
    null_id_html = "u" * 2000
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nP*M\x18\0\0\0\0"
    cases = [
        (1, large, 9),
        (9, large, None),
        (4, large, 9),
        (4, large, 9),
        (None, large, 9),
        (2, small, None),
    ]
    cases += [
        (3, small, None),
        (5, same_id_html, None),
        (5, same_id_html, None),
        (None, null_id_html, None),
        (None, null_id_html, None),
    ]
    cases += [
        (6, None, None),
        (7, "", None),
        (-8, framing, None),
        (10, "😀 long " * 400_000, None),
    ]
    urls = [None, "", "http://a.example/x y\r\nWARC-Type: revisit", "http://é.example/"]
    write_warc(
        make_documents_df(
            spark,
            [(i, urls[n % 4], html) for n, (i, html, _) in enumerate(cases)],
            PAGES_SCHEMA,
        ),
        output,
    )
    expected = []
    for page_id, html, refers_to in cases:
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        expected.append(
            (
                page_id,
                *type_and_payload,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                refers_to,
            )
        )
    assert collect_sorted(
        read_warc(spark, output).drop("url", "record_id")
    ) == sort_rows(expected)


def test_raises_when_dictionary_training_fails(spark, output):
    with pytest.raises(zstandard.ZstdError):
        write_warc(
            make_documents_df(spark, [(n, None, "x") for n in range(7)], PAGES_SCHEMA),
            output,
            dictionary_bytes=1,
        )


def test_empty_input_writes_empty_archive_and_overwrite_fails(spark, output):
    write_warc(make_documents_df(spark, [], PAGES_SCHEMA), output)
    assert read_warc(spark, output).count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_warc(make_documents_df(spark, [], PAGES_SCHEMA), output)
