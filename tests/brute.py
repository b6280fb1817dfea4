"""Plain-Python versions of the jobs, written for clarity rather than speed."""

import os
import re

import pyarrow.parquet as pq

from scanfiler.functions import pdf
from tests.test_names import expected_name


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def is_pdf(path):
    return path.lower().endswith(".pdf")


def stem_and_suffix(name):
    """Split off the extension: it starts at the last dot unless that dot leads the name."""
    i = name.rfind(".")
    if i <= 0:
        return name, ""
    return name[:i], name[i:]


def parse(path):
    segs = path.split("/")
    if len(segs) >= 2:
        return segs[0], segs[1:-1], stem_and_suffix(segs[-1])[0]
    return ".", [], stem_and_suffix(segs[-1])[0]


def page_name(path, number):
    """The output folder and name of a page: all path parts below the customer, joined and cleaned as one name."""
    customer, *below = parse(path)
    folders, base = below
    return expected_name(customer, "dir"), expected_name("_".join([*folders, base, f"page_{number}.pdf"]), "file")


def facts(folder):
    out = {}
    for r in table(folder, "inbox_files"):
        if is_pdf(r["path"]):
            out[r["path"]] = pdf.describe(r["content"])
    return out


def resolve_collisions(named, occupied):
    """named: list of (path, page_no, out_dir, name); occupied: set of (out_dir, name)."""
    taken = set(occupied)
    groups = {}
    for row in sorted(named, key=lambda r: (r[0], r[1])):
        groups.setdefault((row[2], row[3]), []).append(row)
    out, losers = {}, []
    for (d, n), rows in groups.items():
        first = rows[0]
        if (d, n) not in occupied:
            out[(first[0], first[1])] = n
            taken.add((d, n))
            rest = rows[1:]
        else:
            rest = rows
        losers.extend(rest)
    for path, page_no, d, n in sorted(losers, key=lambda r: (r[0], r[1])):
        stem, suf = stem_and_suffix(n)
        i = 1
        while (d, f"{stem}_{i}{suf}") in taken:
            i += 1
        out[(path, page_no)] = f"{stem}_{i}{suf}"
        taken.add((d, f"{stem}_{i}{suf}"))
    return out


def plan_renames(entries):
    """entries: list of (path, parent, name, kind); returns {(path, kind): (new_path, status)}."""
    new_names, status = {}, {}
    by_parent = {}
    for path, parent, name, kind in entries:
        by_parent.setdefault(parent, []).append((path, name, kind))
    for parent, items in by_parent.items():
        taken = {name for _, name, _ in items}
        claims = []
        for path, name, kind in items:
            clean = expected_name(name, kind)
            if clean == "":
                status[(path, kind)] = "invalid"
            elif clean == name:
                status[(path, kind)] = "unchanged"
            else:
                status[(path, kind)] = "renamed"
                claims.append((0 if kind == "file" else 1, name, path, kind, clean))
            new_names[(path, kind)] = name
        for _, name, path, kind, clean in sorted(claims):
            new = clean
            if new in taken:
                stem, suf = stem_and_suffix(clean)
                i = 1
                while f"{stem}_{i}{suf}" in taken:
                    i += 1
                new = f"{stem}_{i}{suf}"
            taken.add(new)
            new_names[(path, kind)] = new
    dir_new = {p: n for (p, k), n in new_names.items() if k == "dir"}

    def new_path(path, kind):
        segs = path.split("/")
        parts = []
        for i in range(1, len(segs)):
            anc = "/".join(segs[:i])
            parts.append(dir_new.get(anc, segs[i - 1]))
        parts.append(new_names[(path, kind)])
        return "/".join(parts)

    return {(p, k): (new_path(p, k), status[(p, k)]) for (p, k) in new_names}


def filed_index_name(name):
    m = re.fullmatch(r"page_([0-9]+)_backup\.pdf", name)
    return m is not None
