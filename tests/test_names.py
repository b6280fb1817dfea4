import pytest
from pyspark.sql import functions as F

from scanfiler.functions.names import clean_name

# Worked cases of the nine cleaning rules: (input, kind, expected).
CASES = [
    ("Documenti Fattura - 2024.PDF", "file", "fattura_2024.pdf"),
    ("documenti x.pdf", "file", "documenti_x.pdf"),
    ("Documenti Rossi", "dir", "documenti_rossi"),
    ("Scan (1).pdf", "file", "scan_1_.pdf"),
    ("a.b.tar.gz", "file", "a_b_tar.gz"),
    ("Città.pdf", "file", "citt_.pdf"),
    ("報告.pdf", "file", ".pdf"),
    ("報告", "dir", ""),
    (".", "dir", ""),
    ("Acme S.r.l.", "dir", "acme_s_r_l"),
    ("Acme S.r.l", "dir", "acme_s_r_l"),
    ("v1 .2", "dir", "v1__2"),
    ("v1__2", "dir", "v1_2"),
    (".git", "dir", "_git"),
    ("a.!", "file", "a."),
    ("a.", "file", "a"),
    ("a.b.\t", "file", "a_b"),
    ("__A  B__", "dir", "a_b"),
    ("İx.pdf", "file", "i_x.pdf"),
    ("  Nbsp　name .pdf\n", "file", "nbsp_name_.pdf"),
    ("x ", "dir", "x"),
]


def expected_name(name, kind):
    """The nine naming rules, in plain Python."""
    if kind == "file":
        name = name.replace("Documenti ", "").replace(" - ", "_")
    text = name.strip().lower()
    dot = text.rfind(".") if not text.endswith(".") else -1
    kept = [c if (c.isascii() and c.isalnum()) or at == dot else " " for at, c in enumerate(text)]
    joined = "_".join("".join(kept).split())
    return joined if kind == "file" else joined.replace(".", "_")


def test_golden_cases(spark):
    df = spark.createDataFrame(CASES, "name string, kind string, expected string")
    got = df.select("name", "kind", "expected", clean_name("name", F.col("kind")).alias("clean")).collect()
    for row in got:
        assert row.clean == row.expected, row
        assert expected_name(row.name, row.kind) == row.expected, row


@pytest.mark.parametrize("kind", ["file", "dir"])
def test_literal_kind_matches_column_kind(spark, kind):
    df = spark.createDataFrame([(c[0],) for c in CASES], "name string")
    a = df.select(clean_name("name", kind).alias("c")).collect()
    b = df.select(clean_name("name", F.lit(kind)).alias("c")).collect()
    assert a == b


def test_against_python_on_inbox_names(spark, medium):
    from scanfiler.operators import inventory
    from scanfiler.sources.tables import Archive

    entries = inventory.list_entries(Archive(spark, medium)).select("name", "kind").distinct()
    rows = entries.select("name", "kind", clean_name("name", F.col("kind")).alias("clean")).collect()
    assert rows
    for r in rows:
        if "İ" in r.name:
            continue
        assert r.clean == expected_name(r.name, r.kind), r
