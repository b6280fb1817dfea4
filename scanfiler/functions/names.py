"""The archive's file and folder name cleaning, as one Spark Column expression.

Nine rules run in order; each applies to files, folders ("dir") or both:

1. file: delete every ``"Documenti "`` (case-sensitive)
2. file: ``" - "`` becomes ``"_"``
3. both: trim Unicode white space, tabs and line breaks included, at both ends
4. both: each space becomes ``"_"``
5. both: lower-case
6. both: every character outside ``A-Z a-z 0-9 _`` becomes ``"_"``, applied
   separately to the text before and after the last dot when text follows it,
   else to the whole name
7. both: runs of ``"_"`` become one
8. both: strip ``"_"`` at both ends of the whole name
9. dir: ``"."`` becomes ``"_"``

Rule 9 runs after 7 and 8, so cleaning is not idempotent (``"v1 .2"`` gives
``"v1__2"``). Accented and non-Latin letters are replaced, not transliterated,
and the result may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The substrings of rules 1 and 2, and what rule 2 puts in place of its match.
REMOVED_SUBSTRING = "Documenti "
REPLACED_SUBSTRING = " - "
REPLACEMENT = "_"

# Python's notion of white space (str.isspace), as a Java regex character class.
UNICODE_SPACE = r"[\x09-\x0D\x1C-\x20\x85\p{Z}]"
_NOT_WORD = r"[^A-Za-z0-9_]"
_LAST_DOT = r"(?s)^(.*)\.([^.]+)\z"


def strip_unicode_space(c: Column) -> Column:
    """Trim white space at both ends, as Python's ``str.strip()`` does."""
    return F.regexp_replace(c, rf"(?s)^{UNICODE_SPACE}+|{UNICODE_SPACE}+\z", "")


def _file_rules(c: Column) -> Column:
    c = F.replace(c, F.lit(REMOVED_SUBSTRING), F.lit(""))
    return F.replace(c, F.lit(REPLACED_SUBSTRING), F.lit(REPLACEMENT))


def _shared_rules(c: Column) -> Column:
    c = strip_unicode_space(c)
    c = F.lower(F.replace(c, F.lit(" "), F.lit("_")))
    has_ext = c.rlike(_LAST_DOT)
    stem = F.regexp_replace(F.regexp_extract(c, _LAST_DOT, 1), _NOT_WORD, "_")
    ext = F.regexp_replace(F.regexp_extract(c, _LAST_DOT, 2), _NOT_WORD, "_")
    c = F.when(has_ext, F.concat(stem, F.lit("."), ext)).otherwise(F.regexp_replace(c, _NOT_WORD, "_"))
    c = F.regexp_replace(c, "_{2,}", "_")
    return F.regexp_replace(c, "^_+|_+$", "")


def _dir_rules(c: Column) -> Column:
    return F.replace(c, F.lit("."), F.lit("_"))


def clean_name(name: Column | str, kind: Column | str) -> Column:
    """Clean ``name`` by the nine rules; ``kind`` is ``"file"``, ``"dir"`` or a column of them."""
    c = F.col(name) if isinstance(name, str) else name
    if isinstance(kind, str):
        if kind == "file":
            return _shared_rules(_file_rules(c))
        if kind == "dir":
            return _dir_rules(_shared_rules(c))
        raise ValueError(f"kind must be 'file' or 'dir', not {kind!r}")
    return F.when(kind == "file", clean_name(c, "file")).otherwise(clean_name(c, "dir"))
