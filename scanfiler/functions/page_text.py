"""The strings that a page's content draws."""

from __future__ import annotations

import re
import zlib

from scanfiler.functions import pdf

_TOKEN = re.compile(rb"%[^\r\n]*|/[^\s()<>\[\]{}/%]*|<<|<([0-9A-Fa-f\s]*)>|(\()|([A-Za-z'\"][A-Za-z0-9*]*)")
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|[\s\S]))|\r\n?")
_ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}
_IMAGE_END = re.compile(rb"\sEI(?=\s|\Z)")
# Operators that draw the strings before them.
_SHOW = (b"Tj", b"TJ", b"'", b'"')


def _unescaped(match: re.Match) -> bytes:
    octal, char = match.groups()
    if octal:
        return bytes([int(octal, 8) & 255])
    return _ESCAPED.get(char, char) if char else b"\n"


def _decoded(string: bytes) -> str:
    """The string in the usual Latin encoding; no two strings become equal."""
    try:
        return string.decode("cp1252")
    except UnicodeDecodeError:
        return string.decode("latin-1")


def drawn_strings(content: bytes) -> list[str]:
    """The strings that a content stream draws, in its order."""
    drawn, held, pos = [], [], 0
    while token := _TOKEN.search(content, pos):
        pos = token.end()
        digits, opened, operator = token.groups()
        if opened:
            pos = pdf.literal_string_end(content, token.start())
            held.append(_ESCAPE.sub(_unescaped, content[token.end() : pos - 1]))
        elif digits is not None:
            digits = b"".join(digits.split())
            held.append(bytes.fromhex((digits + b"0" * (len(digits) % 2)).decode()))
        elif operator:
            if operator in _SHOW:
                drawn += map(_decoded, held)
            held = []
            if operator == b"ID":  # the bytes of an inline image follow
                end = _IMAGE_END.search(content, pos)
                pos = end.end() if end else len(content)
    return drawn


def page_strings(data: bytes | None) -> list[list[str]] | None:
    """The drawn strings of every page of a file; None if it does not open, none for a page that can't be read."""
    document = pdf.open_document(data)
    try:
        pages = document.pages() if document else None
    except (pdf.PdfError, ValueError, RecursionError):
        pages = None
    if pages is None:
        return None
    found = []
    for page in pages:
        try:
            found.append(drawn_strings(pdf.decoded_content(page)))
        except (pdf.PdfError, ValueError, RecursionError, zlib.error):
            found.append([])
    return found
