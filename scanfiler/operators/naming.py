"""Output names for filed pages, collision suffixes and rename plans."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.functions import paths as P
from scanfiler.functions.names import clean_name
from scanfiler.operators.ordering import rank_within
from scanfiler.session import materialize

# Longest path that common file systems and tools accept.
MAX_PATH_CHARS = 260

# Rows of one (folder, name family) per generated chunk of candidate suffixes.
_SUFFIX_CHUNK = 4096


def page_name_prefix(path: str = "path") -> F.Column:
    """The part of every page's output name that comes before ``page_<n>.pdf``.

    A page's name is the file cleaning of ``<subfolders>_<base>_page_<n>.pdf``.
    The page part is already clean and sits after the last dot-free run, so
    cleaning the name for page 1 and dropping its ``page_1.pdf`` gives a
    prefix shared by all pages of the document; each page then only appends
    its number.
    """
    raw = F.concat_ws("_", P.subfolders(path), P.stem(P.file_name(path)), F.lit("page_1.pdf"))
    return F.regexp_replace(clean_name(raw, "file"), r"page_1\.pdf\z", "")


def page_name(prefix: F.Column | str, page_no: F.Column | str) -> F.Column:
    prefix = F.col(prefix) if isinstance(prefix, str) else prefix
    page_no = F.col(page_no) if isinstance(page_no, str) else page_no
    return F.concat(prefix, F.lit("page_"), page_no.cast("string"), F.lit(".pdf"))


def output_dir(path: str = "path") -> F.Column:
    """The customer folder cleaned as a folder name; ``""`` for root-level files."""
    return clean_name(P.customer(path), "dir")


def name_pages(facts: DataFrame) -> DataFrame:
    """Output folder and flattened clean name of every page of every PDF that opens.

    ``facts`` has one row per file with ``path``, ``opens`` and ``real_pages``.
    Names are cleaned once per document and expanded per page.
    """
    docs = facts.filter(F.col("opens") & (F.col("real_pages") > 0)).select(
        "path", "real_pages", output_dir().alias("out_dir"), page_name_prefix().alias("_prefix")
    )
    pages = docs.select("path", "out_dir", "_prefix", F.explode(F.sequence(F.lit(1), "real_pages")).alias("page_no"))
    return pages.select("path", F.col("page_no").cast("int"), "out_dir", page_name("_prefix", "page_no").alias("name"))


def colliding_names(named: DataFrame) -> DataFrame:
    """Output names requested by two or more pages, with the source paths asking for them."""
    return (
        named.groupBy("out_dir", "name")
        .agg(F.count("*").alias("requests"), F.sort_array(F.collect_set("path")).alias("sources"))
        .filter(F.col("requests") >= 2)
    )


def _split_suffixed(name: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """``stem_<i>.ext`` as ``(stem, ext, i)``; ``i`` is null for other names."""
    ext = P.suffix(name)
    body = P.stem(name)
    m = r"(?s)^(.*)_([1-9][0-9]{0,17})\z"
    i = F.when(body.rlike(m), F.regexp_extract(body, m, 2).cast("long"))
    return F.regexp_extract(body, m, 1), ext, i


def resolve_collisions(named: DataFrame, occupied: DataFrame, order: tuple[str, ...] = ("path", "page_no")) -> DataFrame:
    """Make names unique within each output folder with the first free ``_1``, ``_2``, ... suffix.

    ``named`` has ``out_dir, name`` and the ``order`` columns; ``occupied`` has
    ``out_dir, name`` of files already in the folders. In each ``(out_dir,
    name)`` group the first row by ``order`` keeps the name if it is free;
    winners then count as occupied. The other rows, in order, each take the
    smallest ``i >= 1`` for which ``stem_i.ext`` is neither occupied nor
    assigned. A suffixed name can only clash within its own group, so each
    group's k-th loser takes the group's k-th free suffix.

    The work is a fixed number of joins and ranks, with no per-group loop: the
    free suffixes of a group are found by generating ``1..n+m`` (``n`` losers,
    ``m`` occupied names of that form) in chunks, removing the occupied ones
    with an anti join, and ranking the rest.
    """
    keys = ["out_dir", "name"]
    # The names feed several branches below; compute them once.
    named = materialize(named)
    occupied = occupied.select(*keys).distinct()
    ranked = rank_within(named, keys, list(order), out="_rank")
    taken = occupied.withColumn("_taken", F.lit(True))
    ranked = ranked.join(taken, keys, "left").withColumn("_taken", F.coalesce("_taken", F.lit(False)))
    wins = (F.col("_rank") == 1) & ~F.col("_taken")
    ranked = ranked.withColumn("_k", F.when(~wins, F.col("_rank") - F.when(F.col("_taken"), 0).otherwise(1)))
    stem, ext = P.stem("name"), P.suffix("name")
    ranked = materialize(ranked.withColumn("_stem", stem).withColumn("_ext", ext))

    winners = ranked.filter(F.col("_k").isNull()).select(*keys)
    in_use = occupied.unionByName(winners)
    o_stem, o_ext, o_i = _split_suffixed(F.col("name"))
    in_use = in_use.select("out_dir", o_stem.alias("_stem"), o_ext.alias("_ext"), o_i.alias("_i")).filter(
        F.col("_i").isNotNull()
    ).distinct()

    family = ["out_dir", "_stem", "_ext"]
    losers = ranked.filter(F.col("_k").isNotNull())
    need = losers.groupBy(*family).agg(F.max("_k").alias("_n"))
    used = in_use.groupBy(*family).agg(F.count("*").alias("_m"))
    bounds = need.join(used, family, "left").select(*family, (F.col("_n") + F.coalesce("_m", F.lit(0))).alias("_top"))
    chunks = bounds.select(
        *family, "_top", F.explode(F.sequence(F.lit(0), F.floor((F.col("_top") - 1) / _SUFFIX_CHUNK))).alias("_chunk")
    ).repartition(*family, "_chunk")
    candidates = chunks.select(
        *family,
        F.explode(
            F.sequence(F.col("_chunk") * _SUFFIX_CHUNK + 1, F.least(F.col("_top"), (F.col("_chunk") + 1) * _SUFFIX_CHUNK))
        ).alias("_i"),
    )
    free = candidates.join(in_use, [*family, "_i"], "left_anti")
    free = rank_within(free, family, ["_i"], out="_k")
    suffixed = losers.join(free, [*family, "_k"], "inner").withColumn(
        "out_name", F.concat("_stem", F.lit("_"), F.col("_i").cast("string"), "_ext")
    )
    kept = ranked.filter(F.col("_k").isNull()).withColumn("out_name", F.col("name"))
    cols = [c for c in named.columns if c != "name"]
    return kept.select(*cols, "out_name").unionByName(suffixed.select(*cols, "out_name"))


def filed_names(filed_files: DataFrame) -> DataFrame:
    """``out_dir, name`` of every file in the filed tree."""
    return filed_files.select(P.parent("path").alias("out_dir"), P.file_name("path").alias("name"))


def long_paths(inbox_files: DataFrame, named: DataFrame, limit: int = MAX_PATH_CHARS) -> DataFrame:
    """Source paths and planned output paths longer than ``limit`` code points."""
    sources = inbox_files.select(
        F.lit("inbox").alias("side"),
        "path",
        F.lit(None).cast("int").alias("page_no"),
        F.col("path").alias("target"),
    )
    outputs = named.select(
        F.lit("output").alias("side"), "path", "page_no", F.concat("out_dir", F.lit("/"), "name").alias("target")
    )
    both = sources.unionByName(outputs).withColumn("chars", F.char_length("target").cast("int"))
    return both.filter(F.col("chars") > limit)


def shared_output_folders(customer_folders: DataFrame) -> DataFrame:
    """Cleaned folder names reached by two or more raw inbox customer folders."""
    return (
        customer_folders.select("name", clean_name("name", "dir").alias("out_dir"))
        .groupBy("out_dir")
        .agg(F.sort_array(F.collect_set("name")).alias("raw_names"))
        .withColumn("n", F.size("raw_names").cast("bigint"))
        .filter(F.col("n") >= 2)
    )


# --------------------------------------------------------------------------- rename plans

_CLAIM_SCHEMA = "parent string, path string, kind string, new_name string"


def _claim(frame: pd.DataFrame) -> pd.DataFrame:
    """Claims of one name family in one folder, made one at a time in order."""
    taken = set(frame.loc[frame["current"], "name"])
    claims = frame[frame["claims"]].sort_values(["kind_order", "name"], kind="stable")
    out, next_free = [], {}
    for row in claims.itertuples(index=False):
        new = row.clean
        if new in taken:
            # Names are only ever taken, so a search goes on where the last one for the name ended.
            i = next_free.get(new, 1)
            while f"{row.stem}_{i}{row.ext}" in taken:
                i += 1
            next_free[new] = i + 1
            new = f"{row.stem}_{i}{row.ext}"
        taken.add(new)
        out.append((row.parent, row.path, row.kind, new))
    return pd.DataFrame(out, columns=["parent", "path", "kind", "new_name"])


# A fallback name is ``stem_<i>.ext`` with ``i`` written without leading zeros.
_TRAILING = r"(?s)^(.*)_([1-9][0-9]{0,17})\z"


def _up(stem: F.Column) -> F.Column:
    """The stem a fallback name was made from, or null: ``a_1_2`` gives ``a_1``."""
    return F.when(stem.rlike(_TRAILING), F.regexp_extract(stem, _TRAILING, 1))


def _index(stem: F.Column) -> F.Column:
    """The ``i`` of a fallback stem ``s_<i>``, or null."""
    return F.when(stem.rlike(_TRAILING), F.regexp_extract(stem, _TRAILING, 2).cast("long"))


def _trailing_groups(stem: F.Column) -> F.Column:
    """How many ``_<digits>`` groups end the stem."""
    tail = F.regexp_extract(stem, r"((?:_[0-9]+)+)\z", 1)
    return F.when(tail == "", F.lit(0)).otherwise(F.size(F.split(tail, "_")) - 1)


def _as_fallback(name: F.Column) -> tuple[F.Column, F.Column]:
    """A name as ``(family, i)``: the clean name whose fallbacks include it, and its index."""
    stem, ext = P.stem(name), P.suffix(name)
    return F.concat(_up(stem), ext), _index(stem)


def _contested(claimants: DataFrame, current: DataFrame) -> DataFrame:
    """Claim groups whose outcome depends on claim order: ``parent, clean, root, reach``.

    A claim group is the claimants of one folder with one clean name. A group
    is contested when two or more claimants share the name or an entry has it
    now; only then can a claimant fall back to ``stem_<i>.ext``. A group of
    ``n`` claimants uses at most the first ``n`` indices that no entry or
    clean name holds, so its fallbacks reach ``i <= reach``, with ``reach = n
    + #{j : t_j - j < n}`` over the held indices ``t_1 < t_2 < ...``. A group
    whose clean name is such a reachable fallback is contested too, and so
    on down the chain. Each contested group gets the topmost contested group
    of its chain as ``root``; groups with different roots never take each
    other's names, and the chains stay short however large the folder.
    """
    groups = claimants.groupBy("parent", "clean", "stem", "ext").agg(F.count("*").alias("_n"))
    family, index = _as_fallback(F.col("clean"))
    groups = materialize(groups.withColumn("_family", family).withColumn("_i", index))

    # Held indices per family: current names and clean names of the form stem_<i>.ext.
    names = current.select("parent", "name").unionByName(groups.select("parent", F.col("clean").alias("name"))).distinct()
    held_family, held_index = _as_fallback(F.col("name"))
    held = names.select("parent", held_family.alias("clean"), held_index.alias("_t")).filter(F.col("clean").isNotNull())
    held = rank_within(held.distinct(), ["parent", "clean"], ["_t"], out="_j")
    below = held.join(groups.select("parent", "clean", "_n"), ["parent", "clean"]).filter(
        F.col("_t") - F.col("_j") < F.col("_n")
    )
    skipped = below.groupBy("parent", "clean").agg(F.count("*").alias("_skipped"))
    reach = groups.join(skipped, ["parent", "clean"], "left").select(
        "parent", "clean", (F.col("_n") + F.coalesce("_skipped", F.lit(0))).alias("reach")
    )

    taken_now = current.select("parent", F.col("name").alias("clean")).distinct()
    direct = groups.filter(F.col("_n") > 1).select("parent", "clean").unionByName(
        groups.join(taken_now, ["parent", "clean"], "left_semi").select("parent", "clean")
    )
    depth = groups.agg(F.max(_trailing_groups(F.col("stem")))).first()[0] or 0
    # Links from a group to the family its name is a fallback of, within that family's reach.
    links = (
        groups.filter(F.col("_family").isNotNull())
        .join(reach.select("parent", F.col("clean").alias("_family"), F.col("reach").alias("_reach")), ["parent", "_family"])
        .filter(F.col("_i") <= F.col("_reach"))
        .select("parent", "clean", "_family")
    )
    links = materialize(links)
    contested = direct.distinct()
    for _ in range(depth):
        reached = links.join(contested.select("parent", F.col("clean").alias("_family")), ["parent", "_family"], "left_semi")
        contested = materialize(contested.unionByName(reached.select("parent", "clean")).distinct())
    # Walk each chain up while the group above is contested too.
    up = links.join(contested, ["parent", "clean"], "left_semi").join(
        contested.select("parent", F.col("clean").alias("_family")), ["parent", "_family"], "left_semi"
    )
    roots = contested.withColumn("root", F.col("clean"))
    for _ in range(depth):
        stepped = roots.join(up, ["parent", "clean"], "left").join(
            roots.select("parent", F.col("clean").alias("_family"), F.col("root").alias("_up_root")),
            ["parent", "_family"],
            "left",
        )
        roots = materialize(stepped.select("parent", "clean", F.coalesce("_up_root", "root").alias("root")))
    return materialize(roots.join(reach, ["parent", "clean"]))


def _contested_claims(claimants: DataFrame, current: DataFrame, roots: DataFrame) -> DataFrame:
    """Claims of the contested groups, made one at a time within each chain."""
    mine = claimants.join(roots, ["parent", "clean"])
    # Current names that can block a chain: its clean names and the fallbacks within reach.
    by_name = roots.select("parent", F.col("clean").alias("name"), F.col("root").alias("_r1"))
    by_family = roots.select("parent", F.col("clean").alias("_family"), F.col("root").alias("_r2"), "reach")
    family, index = _as_fallback(F.col("name"))
    names = current.select("parent", "path", "kind", "name", family.alias("_family"), index.alias("_i"))
    blocking = (
        names.join(by_name, ["parent", "name"], "left")
        .join(by_family, ["parent", "_family"], "left")
        .select(
            "parent",
            "path",
            "kind",
            "name",
            F.coalesce("_r1", F.when(F.col("_i") <= F.col("reach"), F.col("_r2"))).alias("root"),
        )
        .filter(F.col("root").isNotNull())
    )
    rows = mine.select(
        "parent",
        "root",
        "path",
        "kind",
        "name",
        "clean",
        F.lit(False).alias("current"),
        F.lit(True).alias("claims"),
        F.when(F.col("kind") == "file", 0).otherwise(1).alias("kind_order"),
        "ext",
        "stem",
    ).unionByName(
        blocking.select(
            "parent",
            "root",
            "path",
            "kind",
            "name",
            F.col("name").alias("clean"),
            F.lit(True).alias("current"),
            F.lit(False).alias("claims"),
            F.lit(0).alias("kind_order"),
            P.suffix("name").alias("ext"),
            P.stem("name").alias("stem"),
        )
    )
    return rows.groupBy("parent", "root").applyInPandas(_claim, _CLAIM_SCHEMA)


def plan_renames(entries: DataFrame) -> DataFrame:
    """Map every file and folder to a clean, unique new path; children follow their parents.

    ``entries`` has ``path, parent, name, kind``. A name that cleans to
    nothing is ``invalid`` and kept; a clean name is ``unchanged``; the others
    are ``renamed`` and claim names one at a time within their folder, files
    before folders, each by old name. A claimant takes its clean name if free,
    else the first free ``stem_<i>.ext``; a name is taken if an entry of the
    folder has it now or an earlier claimant took it.

    Most claimants meet no other: their clean name is theirs alone and nobody
    has it now, so they take it directly. Only the contested chains of names
    (see :func:`_contested`) are claimed one at a time, each chain on its own,
    so a folder holding a large share of the tree is not one task.
    """
    cleaned = entries.withColumn("clean", clean_name("name", F.col("kind"))).withColumn(
        "status",
        F.when(F.col("clean") == "", "invalid").when(F.col("clean") == F.col("name"), "unchanged").otherwise("renamed"),
    )
    cleaned = materialize(cleaned)
    claimants = cleaned.filter(F.col("status") == "renamed").select(
        "parent", "path", "kind", "name", "clean", P.stem("clean").alias("stem"), P.suffix("clean").alias("ext")
    )
    current = cleaned.select("parent", "path", "kind", "name")
    roots = _contested(claimants, current)
    ordered = _contested_claims(claimants, current, roots)
    direct = claimants.join(roots, ["parent", "clean"], "left_anti").select(
        "parent", "path", "kind", F.col("clean").alias("new_name")
    )
    claims = ordered.unionByName(direct)
    named = cleaned.join(claims.select("path", "kind", "new_name"), ["path", "kind"], "left").withColumn(
        "new_name", F.coalesce("new_name", "name")
    )
    dirs = named.filter(F.col("kind") == "dir").select("path", "new_name")
    # New path of every folder: its ancestors' new names, then its own.
    steps = dirs.select(
        F.col("path").alias("_dir"),
        F.posexplode(F.concat(P.ancestors("path"), F.array("path"))).alias("_pos", "_step"),
    )
    step_names = dirs.select(F.col("path").alias("_step"), F.col("new_name").alias("_step_name"))
    dir_paths = (
        steps.join(step_names, "_step", "left")
        .withColumn("_step_name", F.coalesce("_step_name", P.file_name("_step")))
        .groupBy("_dir")
        .agg(F.sort_array(F.collect_list(F.struct("_pos", "_step_name"))).alias("_parts"))
        .select(F.col("_dir").alias("parent"), F.array_join(F.col("_parts._step_name"), "/").alias("_parent_new"))
    )
    with_parent = named.join(dir_paths, "parent", "left")
    new_path = F.when(F.col("parent") == "", F.col("new_name")).otherwise(
        F.concat(F.coalesce("_parent_new", "parent"), F.lit("/"), "new_name")
    )
    return with_parent.select(F.col("path").alias("old_path"), new_path.alias("new_path"), "kind", "status")
