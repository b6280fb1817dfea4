"""Rename plans in a folder that holds most of the tree, against one claim at a time."""

import os

import pytest
from pyspark.sql import functions as F

from scanfiler.operators import naming
from scanfiler.operators.inventory import folders_of, list_entries
from scanfiler.plans import renames
from scanfiler.sources.tables import Archive
from tests import brute


def _entries(bare_collision=True):
    # Made-up invoice names: one hot folder with thousands of distinct names,
    # a few that collide once cleaned, bare-stem repeats and suffixed names
    # that already exist, plus a small second folder.
    rows = []
    for i in range(3000):
        rows.append(f"Hot/Fattura - {i}.pdf")
    for i in range(0, 3000, 250):
        rows.append(f"Hot/FATTURA {i}.pdf")
        rows.append(f"Hot/_Fattura  {i}.PDF")
    if bare_collision:
        rows += ["Hot/Fattura.pdf", "Hot/FATTURA.pdf"]
    rows += ["Hot/fattura_1.pdf", "Hot/Fattura 1 .pdf", "Hot/fattura_1_1.pdf"]
    rows += ["Hot/Fattura_1 (2).pdf", "Hot/fattura_2.PDF", "Hot/Scan .pdf", "Hot/scan.pdf", "Small/A b.txt", "Small/a_b.txt"]
    entries = [(p, p.rpartition("/")[0], p.rpartition("/")[2], "file") for p in rows]
    entries += [("Hot", "", "Hot", "dir"), ("Small", "", "Small", "dir")]
    return entries


def test_hot_folder_matches_sequential_claims(spark):
    entries = _entries()
    df = spark.createDataFrame(entries, "path string, parent string, name string, kind string").repartition(8)
    got = {(r.old_path, r.kind): (r.new_path, r.status) for r in naming.plan_renames(df).collect()}
    assert got == brute.plan_renames(entries)


def test_hot_folder_without_bare_collision_matches_sequential_claims(spark):
    entries = _entries(bare_collision=False)
    df = spark.createDataFrame(entries, "path string, parent string, name string, kind string").repartition(8)
    got = {(r.old_path, r.kind): (r.new_path, r.status) for r in naming.plan_renames(df).collect()}
    assert got == brute.plan_renames(entries)


def test_only_contested_chains_are_claimed_in_order(spark):
    # Collisions on numbered names keep each ordered chain to a handful of names.
    # (A collision on the bare stem "fattura.pdf" would reach past every numbered
    # name that is claimed and so must take them all in order.)
    entries = _entries(bare_collision=False)
    df = spark.createDataFrame(entries, "path string, parent string, name string, kind string")
    cleaned = df.withColumn("clean", naming.clean_name("name", F.col("kind")))
    claimants = cleaned.filter((F.col("clean") != "") & (F.col("clean") != F.col("name"))).select(
        "parent", "path", "kind", "name", "clean", naming.P.stem("clean").alias("stem"), naming.P.suffix("clean").alias("ext")
    )
    roots = naming._contested(claimants, df.select("parent", "path", "kind", "name"))
    sizes = claimants.join(roots, ["parent", "clean"]).groupBy("parent", "root").count()
    # The hot folder's thousands of names do not form one ordered group.
    assert sizes.agg(F.max("count")).first()[0] < 50


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_applied_renames_move_everything_once(spark, data_root, tmp_path, part):
    archive, root = Archive(spark, os.path.join(data_root, part)), str(tmp_path)
    entries = list(map(tuple, list_entries(archive).select("path", "parent", "name", "kind").collect()))
    expected = {(old, kind, new) for (old, kind), (new, _) in brute.plan_renames(entries).items()}
    renames.apply_renames(archive, root)
    tree = renames.tree_entries(spark, root).collect()
    assert {(r.old_path, r.kind, r.path) for r in tree} == expected and len(tree) == len(entries)
    assert all(r.path == (f"{r.parent}/{r.name}" if r.parent else r.name) for r in tree)
    digest = lambda table, path: {(r[0], r[1], r[2]) for r in table.select(path, "modified", F.sha2("content", 256)).collect()}
    assert digest(renames.read_version(spark, root, "files"), "old_path") == digest(archive.inbox_files, "path")
    log = {(r.old_path, r.kind, r.new_path) for r in renames.read_version(spark, root, "log").collect()}
    assert log == {(old, kind, new) for old, kind, new in expected if old != new}


def test_a_stop_half_way_leaves_the_old_tree(spark, small, tmp_path, monkeypatch):
    archive, root = Archive(spark, small), str(tmp_path)
    renames.apply_renames(archive, root)
    before = renames.tree_entries(spark, root).count()
    monkeypatch.setattr(renames, "folders_of", lambda *_: folders_of(archive, "inbox").withColumn("modified", F.raise_error(F.lit("stopped")).cast("timestamp")))
    with pytest.raises(Exception, match="stopped"):
        renames.apply_renames(archive, root)
    assert (tmp_path / "files" / "batch_id=1").exists()
    assert renames.current_version(spark, root) == 0 and renames.tree_entries(spark, root).count() == before
    monkeypatch.undo()
    renames.apply_renames(archive, root)
    assert renames.current_version(spark, root) == 1 and renames.tree_entries(spark, root).count() == before
