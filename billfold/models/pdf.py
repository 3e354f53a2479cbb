"""PDF decoders: callables that take file bytes and return each page's text, or raise on failure."""

import importlib
import re
import zlib
from collections.abc import Callable, Iterator

Decoder = Callable[[bytes], list[str]]

_OBJECT_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R")
_STARTXREF = re.compile(rb"startxref\s+(\d+)\s+%%EOF")
_XREF_LINE = re.compile(rb"(\d+) (\d+)(?: ([fn]))?")
_STREAM_START = re.compile(rb"stream\r?\n")
_CONTENT_TOKEN = re.compile(rb"\(|<[0-9A-Fa-f\s]*>|%[^\r\n]*|(?<![\w/])T[jJ]\b")
_STRING_DELIMITER = re.compile(rb"\\.|[()]", re.DOTALL)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n?|\n)|(.))", re.DOTALL)
_NAMED_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}


def decode_plain(content: bytes) -> list[str]:
    """Extract text from the simple PDFs that billing systems generate, without a PDF library.

    Supports files with a single xref table, uncompressed or Flate streams and WinAnsi text
    drawn one line at a time. Use the 'pymupdf' decoder for anything else.
    """
    if not content:
        raise ValueError("the file is empty")
    if not content.startswith(b"%PDF-"):
        raise ValueError("the file is not a PDF")
    startxref = _STARTXREF.match(content, content.rfind(b"startxref"))
    if not startxref:
        raise ValueError("the file is cut off")
    objects, trailer = _parse_objects(content, int(startxref[1]))
    catalog = objects[_get_object_references(trailer, b"Root")[0]]
    return [
        _extract_stream_text(
            b"\n".join(
                _read_stream(objects, n)
                for n in _get_object_references(page, b"Contents")
            )
        )
        for page in _iter_pages(objects, _get_object_references(catalog, b"Pages")[0])
    ]


def decode_with_pymupdf(content: bytes) -> list[str]:
    """Extract text from arbitrary PDFs, including those with columns, tables or embedded fonts."""
    with importlib.import_module("pymupdf").open(
        stream=content, filetype="pdf"
    ) as document:
        return [page.get_text() for page in document]


def resolve_decoder(decoder: Decoder | str | None) -> Decoder:
    """Resolve 'plain' (the default), 'pymupdf' or a custom callable to a decoder.

    Fails fast on a missing library, rather than reporting every file as unreadable.
    """
    if callable(decoder):
        return decoder
    if decoder in (None, "plain"):
        return decode_plain
    if decoder == "pymupdf":
        importlib.import_module("pymupdf")
        return decode_with_pymupdf
    raise ValueError(
        f"Unknown PDF decoder {decoder!r}: use 'plain', 'pymupdf' or a function"
    )


def _parse_objects(content: bytes, xref_offset: int) -> tuple[dict[int, bytes], bytes]:
    """Parse the xref table and return object bytes keyed by object number, plus the trailer."""
    xref_table, _, trailer = content[xref_offset:].partition(b"trailer")
    numbers_by_offset, object_number = {}, 0
    for first_field, _, entry_type in _XREF_LINE.findall(xref_table):
        if entry_type == b"n":
            numbers_by_offset[int(first_field)] = object_number
        object_number = object_number + 1 if entry_type else int(first_field)
    starts = sorted(numbers_by_offset)
    spans = zip(starts, [*starts[1:], xref_offset])
    return {
        numbers_by_offset[start]: content[start:end] for start, end in spans
    }, trailer


def _get_object_references(dictionary: bytes, key: bytes) -> list[int]:
    """Return the object numbers referenced by the dictionary entry `key`."""
    entry = re.search(rb"/%s\s*(\[[^\]]*\]|\d+\s+\d+\s+R)" % key, dictionary)
    return (
        [int(number) for number in _OBJECT_REFERENCE.findall(entry[1])] if entry else []
    )


def _iter_pages(objects: dict[int, bytes], node: int) -> Iterator[bytes]:
    if b"/Kids" not in objects[node]:
        yield objects[node]
    for child in _get_object_references(objects[node], b"Kids"):
        yield from _iter_pages(objects, child)


def _read_stream(objects: dict[int, bytes], object_number: int) -> bytes:
    header, body = _STREAM_START.split(objects[object_number], maxsplit=1)
    if b"/FlateDecode" in header:
        return zlib.decompress(body)
    if b"/Filter" in header:
        raise ValueError("a page uses a filter other than Flate")
    return body[: body.rindex(b"endstream")]


def _extract_stream_text(stream: bytes) -> str:
    lines, line_parts, position = [], [], 0
    while token := _CONTENT_TOKEN.search(stream, position):
        position = token.end()
        if token[0] == b"(":
            end = _find_string_end(stream, position)
            line_parts.append(_ESCAPE.sub(_unescape, stream[position:end]))
            position = end + 1
        elif token[0].startswith(b"<"):
            hex_digits = "".join(token[0][1:-1].decode().split())
            line_parts.append(bytes.fromhex(hex_digits + "0" * (len(hex_digits) % 2)))
        elif token[0].startswith(b"T"):
            lines.append(b"".join(line_parts) + b"\n")
            line_parts = []
    return b"".join(lines).decode("cp1252", errors="replace")


def _find_string_end(stream: bytes, start: int) -> int:
    depth = 1
    for delimiter in _STRING_DELIMITER.finditer(stream, start):
        depth += (delimiter[0] == b"(") - (delimiter[0] == b")")
        if depth == 0:
            return delimiter.start()
    raise ValueError("a string on a page is not closed")


def _unescape(escape: re.Match) -> bytes:
    octal, line_break, character = escape.groups()
    if octal:
        return bytes([int(octal, 8) & 0xFF])
    return b"" if line_break else _NAMED_ESCAPES.get(character, character)
