"""Small PDF object helpers that run inside Spark tasks, one document at a time.

Only what the archive jobs need is covered: find the cross-reference table and
trailer, walk the page tree, read each page's ``/Rotate``, and write new files
made of whole pages copied from existing ones (one page, or several merged).
Content streams are copied as they are and never decoded, except by the
text-layer orientation detector at the end of this module.

Classic cross-reference tables (PDF 1.4 and earlier, and later files written
the same way) are supported, incremental updates included. A file without a
table and trailer at its end cannot reach its page tree and counts as
unreadable, as the archive's audit rules require.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

# Statuses of a document, in the order they are checked.
EMPTY = "empty"
NOT_PDF = "not_pdf"
UNREADABLE = "unreadable"
COUNT_MISMATCH = "count_mismatch"
OK = "ok"
OPENS = (OK, COUNT_MISMATCH)

# Page attributes a page may inherit from its ancestors in the page tree.
INHERITABLE = ("Resources", "MediaBox", "CropBox", "Rotate")

_WS = b" \t\r\n\f\x00"
_DELIMS = b"()<>[]{}/%"
_NUMBER = re.compile(rb"[+-]?(?:\d+\.?\d*|\.\d+)")
_REF_TAIL = re.compile(rb"\s+(\d+)\s+R(?=[\s()<>\[\]{}/%]|$)")
_OBJ_HEAD = re.compile(rb"\s*(\d+)\s+(\d+)\s+obj")
_XREF_ENTRY = re.compile(rb"(\d{10})\s(\d{5})\s([nf])")
_XREF_SUBSECTION = re.compile(rb"\s*(\d+)\s+(\d+)")
_STARTXREF = re.compile(rb"startxref\s+(\d+)\s+%%EOF", re.S)


class PdfError(Exception):
    """The bytes are not a PDF this module can read."""


class Name(str):
    """A PDF name, without its leading slash."""


class Raw(bytes):
    """A PDF string (literal or hex), kept exactly as written."""


@dataclass(frozen=True)
class Ref:
    num: int
    gen: int = 0


@dataclass
class Stream:
    info: dict
    data: bytes


# --------------------------------------------------------------------------- parsing


def _skip(data: bytes, pos: int) -> int:
    n = len(data)
    while pos < n:
        c = data[pos]
        if c in _WS:
            pos += 1
        elif c == 0x25:  # '%' starts a comment that runs to the end of the line
            while pos < n and data[pos] not in b"\r\n":
                pos += 1
        else:
            break
    return pos


def _regular_end(data: bytes, pos: int) -> int:
    n = len(data)
    while pos < n and data[pos] not in _WS and data[pos] not in _DELIMS:
        pos += 1
    return pos


def literal_string_end(data: bytes, pos: int) -> int:
    depth, n = 0, len(data)
    while pos < n:
        c = data[pos]
        if c == 0x5C:  # backslash escapes the next byte
            pos += 2
            continue
        if c == 0x28:
            depth += 1
        elif c == 0x29:
            depth -= 1
            if depth == 0:
                return pos + 1
        pos += 1
    raise PdfError("unterminated string")


def _value(data: bytes, pos: int):
    """Parse one PDF value at ``pos``; return ``(value, next_pos)``."""
    pos = _skip(data, pos)
    if pos >= len(data):
        raise PdfError("unexpected end of data")
    c = data[pos]
    if data.startswith(b"<<", pos):
        out: dict = {}
        pos += 2
        while True:
            pos = _skip(data, pos)
            if data.startswith(b">>", pos):
                return out, pos + 2
            if pos >= len(data) or data[pos] != 0x2F:
                raise PdfError("bad dictionary key")
            key, pos = _value(data, pos)
            val, pos = _value(data, pos)
            out[key] = val
    if c == 0x5B:  # '['
        items = []
        pos += 1
        while True:
            pos = _skip(data, pos)
            if pos >= len(data):
                raise PdfError("unterminated array")
            if data[pos] == 0x5D:
                return items, pos + 1
            item, pos = _value(data, pos)
            items.append(item)
    if c == 0x2F:  # '/'
        end = _regular_end(data, pos + 1)
        raw = data[pos + 1 : end]
        if b"#" in raw:
            raw = re.sub(rb"#([0-9A-Fa-f]{2})", lambda m: bytes([int(m.group(1), 16)]), raw)
        return Name(raw.decode("latin-1")), end
    if c == 0x28:  # '('
        end = literal_string_end(data, pos)
        return Raw(data[pos:end]), end
    if c == 0x3C:  # '<' hex string
        end = data.find(b">", pos)
        if end < 0:
            raise PdfError("unterminated hex string")
        return Raw(data[pos : end + 1]), end + 1
    m = _NUMBER.match(data, pos)
    if m:
        text = m.group(0)
        if b"." in text:
            return float(text), m.end()
        num = int(text)
        ref = _REF_TAIL.match(data, m.end())
        if ref and text[:1] not in b"+-":
            return Ref(num, int(ref.group(1))), ref.end()
        return num, m.end()
    end = _regular_end(data, pos)
    word = data[pos:end]
    if word == b"true":
        return True, end
    if word == b"false":
        return False, end
    if word == b"null":
        return None, end
    raise PdfError(f"unexpected token {word[:20]!r}")


class Document:
    """A parsed PDF: its objects by number, located through the xref table."""

    def __init__(self, data: bytes):
        self.data = data
        self.offsets: dict[int, int] = {}
        self.trailer: dict = {}
        self._cache: dict[int, object] = {}
        self._read_xref()

    def _read_xref(self) -> None:
        data = self.data
        tail_start = max(0, len(data) - 1024)
        m = None
        for m in _STARTXREF.finditer(data, tail_start):
            pass
        if m is None or data[m.end() :].strip(_WS):
            raise PdfError("no startxref and %%EOF at the end")
        pos, seen = int(m.group(1)), set()
        while pos is not None and pos not in seen:
            seen.add(pos)
            pos = self._read_section(pos)
        if "Root" not in self.trailer:
            raise PdfError("trailer has no /Root")

    def _read_section(self, pos: int):
        data = self.data
        pos = _skip(data, pos)
        if not data.startswith(b"xref", pos):
            raise PdfError("no cross-reference table")
        pos += 4
        while True:
            pos = _skip(data, pos)
            if data.startswith(b"trailer", pos):
                break
            sub = _XREF_SUBSECTION.match(data, pos)
            if not sub:
                raise PdfError("bad cross-reference subsection")
            first, count = int(sub.group(1)), int(sub.group(2))
            pos = sub.end()
            for i in range(count):
                entry = _XREF_ENTRY.match(data, _skip(data, pos))
                if not entry:
                    raise PdfError("bad cross-reference entry")
                pos = entry.end()
                if entry.group(3) == b"n":
                    self.offsets.setdefault(first + i, int(entry.group(1)))
        trailer, _ = _value(data, pos + len(b"trailer"))
        if not isinstance(trailer, dict):
            raise PdfError("bad trailer")
        for key, val in trailer.items():
            self.trailer.setdefault(key, val)
        prev = trailer.get("Prev")
        return prev if isinstance(prev, int) else None

    def get(self, ref):
        """Resolve a reference to its object; other values pass through."""
        if not isinstance(ref, Ref):
            return ref
        if ref.num in self._cache:
            return self._cache[ref.num]
        off = self.offsets.get(ref.num)
        if off is None:
            return None
        head = _OBJ_HEAD.match(self.data, off)
        if not head or int(head.group(1)) != ref.num:
            raise PdfError(f"object {ref.num} is not at its offset")
        obj, pos = _value(self.data, head.end())
        pos = _skip(self.data, pos)
        if isinstance(obj, dict) and self.data.startswith(b"stream", pos):
            obj = Stream(obj, self._stream_bytes(obj, pos + len(b"stream")))
        self._cache[ref.num] = obj
        return obj

    def _stream_bytes(self, info: dict, pos: int) -> bytes:
        data = self.data
        if data.startswith(b"\r\n", pos):
            pos += 2
        elif data.startswith(b"\n", pos) or data.startswith(b"\r", pos):
            pos += 1
        length = info.get("Length")
        if isinstance(length, Ref):
            length = self.get(length)
        if isinstance(length, int) and 0 <= length <= len(data) - pos:
            end = pos + length
            if data.startswith(b"endstream", _skip(data, end)):
                return data[pos:end]
        end = data.find(b"endstream", pos)
        if end < 0:
            raise PdfError("stream without endstream")
        return data[pos:end].rstrip(b"\r\n")

    def page_tree_root(self) -> dict:
        catalog = self.get(self.trailer["Root"])
        if not isinstance(catalog, dict):
            raise PdfError("catalog is not a dictionary")
        root = self.get(catalog.get("Pages"))
        if not isinstance(root, dict):
            raise PdfError("no page tree")
        return root

    def declared_pages(self) -> int:
        count = self.get(self.page_tree_root().get("Count"))
        if not isinstance(count, int):
            raise PdfError("page tree has no /Count")
        if not 0 <= count < 1 << 31:
            raise PdfError("/Count is out of range")
        return count

    def pages(self) -> list["Page"]:
        """The page objects under the page-tree root, in page-tree order."""
        out: list[Page] = []
        root = self.page_tree_root()
        stack = [(root, {})]
        seen: set[int] = {id(root)}
        while stack:
            node, inherited = stack.pop()
            kids = self.get(node.get("Kids"))
            is_leaf = node.get("Type") == "Page" or (node.get("Type") != "Pages" and kids is None)
            if is_leaf:
                out.append(Page(self, node, inherited))
                continue
            here = dict(inherited)
            for key in INHERITABLE:
                if key in node:
                    here[key] = node[key]
            children = []
            for kid in kids if isinstance(kids, list) else []:
                child = self.get(kid)
                if isinstance(child, dict) and id(child) not in seen:
                    seen.add(id(child))
                    children.append((child, here))
            stack.extend(reversed(children))
        return out


@dataclass
class Page:
    doc: Document
    info: dict
    inherited: dict = field(default_factory=dict)

    def attribute(self, key: str):
        return self.doc.get(self.info[key] if key in self.info else self.inherited.get(key))

    @property
    def rotation(self) -> int:
        try:
            value = self.attribute("Rotate")
        except PdfError:  # a broken reference counts as no rotation
            return 0
        return int(value) % 360 if isinstance(value, (int, float)) else 0


def classify(data: bytes | None) -> str:
    """Status of a file's bytes: empty, not_pdf or unreadable, else one that opens."""
    if not data:
        return EMPTY
    if not data.startswith(b"%PDF-"):
        return NOT_PDF
    try:
        doc = Document(data)
        declared = doc.declared_pages()
        real = len(doc.pages())
    except (PdfError, ValueError, RecursionError):
        return UNREADABLE
    return OK if declared == real else COUNT_MISMATCH


def open_document(data: bytes | None) -> Document | None:
    """The parsed document when its page tree can be reached, else None."""
    if not data or not data.startswith(b"%PDF-"):
        return None
    try:
        doc = Document(data)
        doc.declared_pages()
        return doc
    except (PdfError, ValueError, RecursionError):
        return None


def describe(data: bytes | None, with_pages: bool = True) -> dict:
    """Status, declared ``/Count``, number of page objects and each page's ``/Rotate``."""
    out = {"status": None, "declared_pages": None, "real_pages": None, "rotations": None}
    if not data:
        out["status"] = EMPTY
        return out
    if not data.startswith(b"%PDF-"):
        out["status"] = NOT_PDF
        return out
    try:
        doc = Document(data)
        declared = doc.declared_pages()
        if not with_pages:
            out.update(status=OK, declared_pages=declared)
            return out
        pages = doc.pages()
    except (PdfError, ValueError, RecursionError):
        out["status"] = UNREADABLE
        return out
    out.update(
        status=OK if declared == len(pages) else COUNT_MISMATCH,
        declared_pages=declared,
        real_pages=len(pages),
        rotations=[p.rotation for p in pages],
    )
    return out


def facts(data: bytes | None) -> dict | None:
    """Like :func:`describe`, but nothing for no file."""
    return None if data is None else describe(data)


def declared_facts(data: bytes | None) -> dict | None:
    """Like :func:`facts`, reading only the trailer, catalog and page-tree root.

    ``real_pages`` and ``rotations`` stay null and a file that opens gets status
    ``ok``; use it where only the declared ``/Count`` matters.
    """
    return None if data is None else describe(data, with_pages=False)


# --------------------------------------------------------------------------- writing


def _name_bytes(name: str) -> bytes:
    out = bytearray(b"/")
    for b in name.encode("latin-1", "replace"):
        if b <= 0x20 or b >= 0x7F or b in _DELIMS or b == 0x23:
            out += b"#%02X" % b
        else:
            out.append(b)
    return bytes(out)


def _serialize(value, renumber) -> bytes:
    if isinstance(value, Name):
        return _name_bytes(value)
    if isinstance(value, Raw):
        return bytes(value)
    if isinstance(value, Ref):
        return b"%d 0 R" % renumber(value)
    if isinstance(value, dict):
        return b"<<" + b"".join(_name_bytes(k) + b" " + _serialize(v, renumber) for k, v in value.items()) + b">>"
    if isinstance(value, list):
        return b"[" + b" ".join(_serialize(v, renumber) for v in value) + b"]"
    if value is True:
        return b"true"
    if value is False:
        return b"false"
    if value is None:
        return b"null"
    if isinstance(value, int):
        return b"%d" % value
    if isinstance(value, float):
        return (b"%.6f" % value).rstrip(b"0").rstrip(b".") or b"0"
    raise PdfError(f"cannot write {type(value).__name__}")


class _Writer:
    """Copies pages, with everything they reference, into a new document."""

    def __init__(self, salvage: bool = False):
        self.salvage = salvage
        self.objects: list[bytes | None] = [None, None]  # 1: catalog, 2: page tree root
        self.kids: list[int] = []

    def _reserve(self) -> int:
        self.objects.append(None)
        return len(self.objects)

    def add_page(self, page: Page, rotation: int | None = None) -> None:
        doc = page.doc
        mapping: dict[int, int] = {}
        pending: list[tuple[int, object]] = []

        def renumber(ref: Ref) -> int:
            if ref.num not in mapping:
                mapping[ref.num] = self._reserve()
                try:
                    value = doc.get(ref)
                except PdfError:
                    if not self.salvage:
                        raise
                    value = None
                pending.append((mapping[ref.num], value))
            return mapping[ref.num]

        info = {k: v for k, v in page.info.items() if k not in ("Parent", "Rotate")}
        for key in INHERITABLE:
            if key != "Rotate" and key not in info and key in page.inherited:
                info[key] = page.inherited[key]
        info["Type"] = Name("Page")
        info["Rotate"] = page.rotation if rotation is None else int(rotation) % 360
        page_num = self._reserve()
        self.kids.append(page_num)
        body = _serialize(info, renumber)
        self.objects[page_num - 1] = body[:-2] + b"/Parent 2 0 R>>"
        while pending:
            num, obj = pending.pop()
            if isinstance(obj, Stream):
                head = dict(obj.info)
                head["Length"] = len(obj.data)
                self.objects[num - 1] = _serialize(head, renumber) + b"\nstream\n" + obj.data + b"\nendstream"
            elif isinstance(obj, dict) and obj.get("Type") in ("Page", "Pages"):
                # A reference to another page (for example from an annotation) is dropped.
                self.objects[num - 1] = b"null"
            else:
                self.objects[num - 1] = _serialize(obj, renumber)

    def tobytes(self) -> bytes:
        self.objects[0] = b"<</Type/Catalog/Pages 2 0 R>>"
        kids = b" ".join(b"%d 0 R" % k for k in self.kids)
        self.objects[1] = b"<</Type/Pages/Kids[" + kids + b"]/Count %d>>" % len(self.kids)
        out = bytearray(b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n")
        offsets = []
        for num, body in enumerate(self.objects, start=1):
            offsets.append(len(out))
            out += b"%d 0 obj\n" % num + (body if body is not None else b"null") + b"\nendobj\n"
        xref_at = len(out)
        out += b"xref\n0 %d\n0000000000 65535 f \n" % (len(self.objects) + 1)
        for off in offsets:
            out += b"%010d 00000 n \n" % off
        out += b"trailer\n<</Size %d/Root 1 0 R>>\nstartxref\n%d\n%%%%EOF\n" % (len(self.objects) + 1, xref_at)
        return bytes(out)


def write_pages(pages: list[tuple[Page, int | None]], salvage: bool = False) -> bytes:
    """A new PDF made of the given pages in order, each with an optional new ``/Rotate``.

    With ``salvage``, objects that cannot be read become null instead of an error.
    """
    writer = _Writer(salvage)
    for page, rotation in pages:
        writer.add_page(page, rotation)
    return writer.tobytes()


def split(data: bytes):
    """Yield ``(page_no, page_count, rotation, one_page_pdf)`` for each page object."""
    doc = Document(data)
    pages = doc.pages()
    for i, page in enumerate(pages, start=1):
        yield i, len(pages), page.rotation, write_pages([(page, None)])


def set_rotation(one_page_pdf: bytes, rotation: int) -> bytes:
    """The same one-page PDF with its page's ``/Rotate`` set to ``rotation``."""
    pages = Document(one_page_pdf).pages()
    return write_pages([(p, rotation) for p in pages])


def merge(documents: list[bytes], rotations: list[int | None] | None = None) -> bytes:
    """Join the pages of several PDFs, in order, into one; optionally set each page's rotation."""
    items: list[tuple[Page, int | None]] = []
    for i, data in enumerate(documents):
        rotation = rotations[i] if rotations is not None else None
        items.extend((p, rotation) for p in Document(data).pages())
    return write_pages(items)


# --------------------------------------------------------------------------- text layer

_TM = re.compile(rb"([+-]?[\d.]+)\s+([+-]?[\d.]+)\s+([+-]?[\d.]+)\s+([+-]?[\d.]+)\s+[+-]?[\d.]+\s+[+-]?[\d.]+\s+Tm\b")
_TEXT_SHOW = re.compile(rb"\)\s*Tj|\]\s*TJ|\)\s*'|\)\s*\"")


def decoded_content(page: Page) -> bytes:
    contents = page.attribute("Contents")
    parts = contents if isinstance(contents, list) else [contents]
    out = bytearray()
    for part in parts:
        stream = page.doc.get(part)
        if not isinstance(stream, Stream):
            continue
        filters = stream.info.get("Filter")
        filters = filters if isinstance(filters, list) else ([filters] if filters else [])
        data = stream.data
        for f in filters:
            if f != "FlateDecode":
                raise PdfError(f"unsupported filter {f}")
            data = zlib.decompress(data)
        out += data + b"\n"
    return bytes(out)


def text_orientation(one_page_pdf: bytes) -> tuple[int, float]:
    """Clockwise correction that makes the page's text upright, with a confidence.

    The text layer is read instead of a rendered image: each text block's matrix
    gives its reading direction, counter-clockwise from upright, and the
    correction turns it back. Like an OCR orientation detector working on the
    page as drawn, it looks at the content, not at the page's ``/Rotate``.
    Confidence grows with the number of text-showing operators and with the
    share of them that agree; a page without text gives 0 at confidence 0.
    """
    page = Document(one_page_pdf).pages()[0]
    content = decoded_content(page)
    votes: dict[int, int] = {}
    for block in re.split(rb"\bBT\b", content)[1:]:
        m = _TM.search(block)
        a, b = (float(m.group(1)), float(m.group(2))) if m else (1.0, 0.0)
        if abs(a) >= abs(b):
            ccw = 0 if a > 0 else 180
        else:
            ccw = 90 if b > 0 else 270
        votes[ccw] = votes.get(ccw, 0) + (len(_TEXT_SHOW.findall(block)) or 1)
    if not votes:
        return 0, 0.0
    best = max(votes, key=lambda k: (votes[k], -k))
    share = votes[best] / sum(votes.values())
    conf = round(min(15.0, votes[best] * share / 2.0), 2)
    return (360 - best) % 360, conf
