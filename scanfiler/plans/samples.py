"""A test PDF for the orientation detector: sampled pages, randomly turned and shuffled.

Documents are sampled, their pages shuffled and capped, and each kept page
gets a seeded random turn recorded as ground truth. The kept pages are then
merged, in position order, into one PDF with each page's ``/Rotate`` set to
its own plus the injected turn. The merge is the only step that gathers rows
in one place, and it holds at most ``page_cap`` pages (or the sampled
documents' pages when there is no cap).
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.functions import pdf
from scanfiler.operators import sampling
from scanfiler.operators.documents import page_rows, pdf_files, split_pages, with_facts
from scanfiler.session import materialize
from scanfiler.sources.pagefiles import write_files


def sampled_pages(inbox_files: DataFrame, seed: int, n: int = sampling.SAMPLE_SIZE) -> DataFrame:
    """``path, page_no, rotation`` of every page of the sampled documents.

    The whole inbox is read once, for the declared facts that decide which
    files open; the page objects are then read for the ``n`` sampled files
    only. The sample is stored once, as later steps use it more than once.
    """
    population = with_facts(pdf_files(inbox_files).select("path", "content"), pages=False).filter("opens")
    chosen = materialize(sampling.sample_documents(population, seed, n))
    docs = pdf_files(inbox_files).join(chosen, "path", "left_semi").select("path", "content")
    return materialize(page_rows(with_facts(docs)))


def sample_pages(
    inbox_files: DataFrame,
    seed: int,
    n: int = sampling.SAMPLE_SIZE,
    page_cap: int | None = sampling.PAGE_CAP,
    p: float = sampling.ROTATE_PROBABILITY,
) -> DataFrame:
    """The kept pages: ``position, path, page_no, injected_angle, rotation``."""
    pages = sampled_pages(inbox_files, seed, n)
    kept = sampling.shuffle_pages(pages, seed, page_cap)
    return kept.join(pages, ["path", "page_no"]).select(
        "position", "path", "page_no", sampling.injected_angle(seed, p).alias("injected_angle"), "rotation"
    )


def sample_test_document(
    inbox_files: DataFrame,
    seed: int,
    out_path: str,
    n: int = sampling.SAMPLE_SIZE,
    page_cap: int | None = sampling.PAGE_CAP,
    p: float = sampling.ROTATE_PROBABILITY,
) -> DataFrame:
    """Write the merged test PDF to ``out_path``; return ``position, path, page_no, injected_angle``."""
    kept = sample_pages(inbox_files, seed, n, page_cap, p)
    docs = pdf_files(inbox_files).join(kept.select("path").distinct(), "path", "left_semi")
    pages = split_pages(docs).select("path", "page_no", "content").join(kept, ["path", "page_no"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("position")
        rotations = [(int(r) + int(a)) % 360 for r, a in zip(frame["rotation"], frame["injected_angle"])]
        body = pdf.merge(list(frame["content"]), rotations)
        return pd.DataFrame({"out_dir": [""], "out_name": [os.path.basename(out_path)], "content": [body]})

    merged = pages.groupBy(F.lit(0).alias("_all")).applyInPandas(
        lambda f: merge(f), "out_dir string, out_name string, content binary"
    )
    write_files(merged, os.path.dirname(out_path))
    return kept.select(F.col("position").cast("int"), "path", "page_no", "injected_angle").orderBy("position")
