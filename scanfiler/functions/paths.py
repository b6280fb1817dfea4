"""Path expressions for archive paths: relative to a tree's root, ``/``-separated.

In the inbox, the first segment of a file's path is its customer folder and the
segments between it and the file name are subfolders. A file directly under the
root has customer ``"."`` and no subfolders.

An extension starts at the last dot of a name, unless that dot is the name's
first character: ``"a.b.PDF"`` has base ``"a.b"``, ``".123.pdf"`` has base
``".123"`` and ``".pdf"`` has no extension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_CUSTOMER = "."
_HAS_EXT = r"(?s)^.+\.[^.]*\z"
_STEM = r"(?s)^(.+)\.[^.]*\z"
_EXT = r"(?s)^.+(\.[^.]*)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_pdf_name(path: Column | str) -> Column:
    """True when the path ends in ``.pdf``, compared without case."""
    return F.lower(_col(path)).endswith(".pdf")


def segments(path: Column | str) -> Column:
    return F.split(_col(path), "/", -1)


def depth(path: Column | str) -> Column:
    return F.size(segments(path))


def file_name(path: Column | str) -> Column:
    """The last segment."""
    return F.element_at(segments(path), -1)


def parent(path: Column | str) -> Column:
    """Everything before the last ``/``, or ``""`` at the top level."""
    p = _col(path)
    return F.when(p.contains("/"), F.regexp_extract(p, r"(?s)^(.*)/[^/]*\z", 1)).otherwise(F.lit(""))


def top_folder(path: Column | str) -> Column:
    """The first segment when there are at least two, else null (a root-level file)."""
    return F.when(depth(path) >= 2, F.element_at(segments(path), 1))


def customer(path: Column | str) -> Column:
    """The customer folder of an inbox file; ``"."`` for a file at the root."""
    return F.coalesce(top_folder(path), F.lit(ROOT_CUSTOMER))


def subfolders(path: Column | str) -> Column:
    """The segments between the customer folder and the file name, in order."""
    n = depth(path)
    return F.when(n >= 2, F.slice(segments(path), 2, n - 2)).otherwise(F.array().cast("array<string>"))


def stem(name: Column | str) -> Column:
    """The name without its extension."""
    n = _col(name)
    return F.when(n.rlike(_HAS_EXT), F.regexp_extract(n, _STEM, 1)).otherwise(n)


def suffix(name: Column | str) -> Column:
    """The extension with its dot, or ``""``."""
    return F.regexp_extract(_col(name), _EXT, 1)


def extension(name: Column | str) -> Column:
    """The extension without its dot, case kept, or ``""``."""
    return F.regexp_replace(suffix(name), r"^\.", "")


def ancestors(path: Column | str) -> Column:
    """The paths of all folders above ``path``, from the top level down; empty at the top level."""
    segs = segments(path)
    n = F.size(segs)
    return F.when(
        n >= 2, F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(segs, 1, i), "/"))
    ).otherwise(F.array().cast("array<string>"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
