"""Texts rearranged so that a model learns to fill in their middle, and back again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.llm.tables import portions
from scanfiler.session import ship_package

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
WIDTH = 3  # bytes of a marker
PLAIN, PSM, SPM = "plain", "psm", "spm"


def shifted(sizes: np.ndarray, starts: np.ndarray, targets: np.ndarray, total: int) -> np.ndarray:
    """Where each of ``total`` bytes goes when the pieces starting at ``starts`` move to ``targets``.

    The pieces follow each other without a gap. Their displacements are entered
    as differences where each begins; the running sum gives every byte its own.
    """
    filled = sizes > 0
    moves = (targets - starts)[filled]
    change = np.zeros(total, np.int64)
    change[starts[filled]] = np.diff(moves, prepend=0)
    return np.cumsum(change) + np.arange(total)


def token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where tokens begin: runs of A-Z and a-z are one each, any other character is one."""
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


def cut_places(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each text has, and the bytes ``(texts, 2)`` where its two drawn cuts lie, the smaller first."""
    starts = token_starts(data, offsets)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    cuts = np.sort(draws % (count[:, None] + 1), axis=1)
    places = np.append(starts, len(data))[first[:-1, None] + cuts]
    return count, np.where(cuts == count[:, None], offsets[1:, None], places)


def rearrange(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, psm: np.ndarray, spm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of the texts with prefix, middle and suffix in the order of their form.

    ``psm`` and ``spm`` tell which texts are changed; the others stay as they are.
    """
    marked = psm | spm
    bounds = np.column_stack([offsets[:-1], cuts, offsets[1:]])
    prefix, middle, suffix = np.diff(bounds).T
    sizes = np.diff(offsets) + 3 * WIDTH * marked
    ends = np.concatenate([[0], np.cumsum(sizes)])
    begin = ends[:-1]
    at_prefix = begin + WIDTH * marked + np.where(spm, suffix + WIDTH, 0)
    at_suffix = np.where(marked, begin + WIDTH + np.where(psm, prefix + WIDTH, 0), begin + prefix + middle)
    at_middle = np.where(marked, ends[1:] - middle, begin + prefix)
    pieces = np.column_stack([prefix, middle, suffix]).ravel()
    targets = np.column_stack([at_prefix, at_middle, at_suffix]).ravel()
    out = np.empty(int(ends[-1]), np.uint8)
    out[shifted(pieces, bounds[:, :3].ravel(), targets, len(data))] = data
    for marker, at in zip(MARKERS, (at_prefix, at_suffix, at_middle), strict=True):
        for i, byte in enumerate(marker.encode()):
            out[at[marked] - WIDTH + i] = byte
    return out, ends


def put_back(data: np.ndarray, offsets: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of the original texts, read off the markers in the ``marked`` ones."""
    sizes = np.diff(offsets) - 3 * WIDTH * marked
    ends = np.concatenate([[0], np.cumsum(sizes)])
    found = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], [ord("P"), ord("S"), ord("M")]))
    owner = np.searchsorted(offsets, found, side="right") - 1
    found = found[marked[owner] & (found + WIDTH <= offsets[owner + 1])].reshape(-1, 3)
    kinds = data[found + 1]
    stops = np.column_stack([found[:, 1:], offsets[1:][marked]])
    order = np.argsort(np.select([kinds == ord("P"), kinds == ord("M")], [0, 1], 2), axis=1)
    begins, stops = (np.take_along_axis(x, order, axis=1) for x in (found + WIDTH, stops))
    # Every text is three pieces; an unmarked one has it all in the first.
    sources = np.repeat(offsets[:-1, None], 3, axis=1)
    lengths = np.column_stack([sizes, np.zeros((len(sizes), 2), np.int64)])
    sources[marked], lengths[marked] = begins, stops - begins
    starts = np.cumsum(lengths.ravel()) - lengths.ravel()
    return data[shifted(lengths.ravel(), starts, sources.ravel(), int(ends[-1]))], ends


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def fill_in_middle(docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)``: each text cut in three, its middle last.

    A text is cut at two places drawn from its tokens: runs of A-Z and a-z, and
    single other characters. ``rate`` per cent of the texts are rearranged, of
    these ``suffix_first`` per cent with the suffix first (``spm``), the others
    as prefix, suffix, middle (``psm``). Each part follows its marker. The rest
    stays ``plain``, and so do empty texts and those that contain a marker, so
    that :func:`restore_order` can always put the parts back.

    All draws come from the seed and the doc_id: rows with one doc_id are drawn
    alike, as are all null ones. Null text counts as empty. Long texts are
    worked on whole, several short ones at a time. Other columns are not read.
    An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    whole = (text == "") | F.greatest(*(F.contains(text, F.lit(m)) for m in MARKERS)) | (draw[2] % 100 >= rate)
    form = F.when(whole, PLAIN).when(draw[3] % 100 < suffix_first, SPM).otherwise(PSM)
    drawn = docs.select("doc_id", "text", digest.alias("digest")).select("doc_id", text.alias("text"), form.alias("form"), draw[0].alias("one"), draw[1].alias("two"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in portions(batches):
            forms = np.array(batch["form"].to_pylist(), dtype=object)
            plain = forms == PLAIN
            count, cuts = cut_places(data, offsets, np.column_stack([batch["one"].to_numpy(), batch["two"].to_numpy()]))
            out, ends = rearrange(data, offsets, cuts, forms == PSM, forms == SPM)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            prefix, middle = chars[cuts[:, 0]] - chars[offsets[:-1]], chars[cuts[:, 1]] - chars[cuts[:, 0]]
            columns = [pa.array(count), batch["form"], pa.array(prefix, mask=plain), pa.array(middle, mask=plain), _strings(out, ends)]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return drawn.mapInArrow(build, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_order(outputs: DataFrame) -> DataFrame:
    """``outputs`` with the original ``text``, rebuilt from ``output`` and ``form`` alone; neither may be null."""
    ship_package(outputs.sparkSession)
    columns = outputs.drop("text").columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in portions(batches, "output"):
            marked = np.array(batch["form"].to_pylist(), dtype=object) != PLAIN
            yield pa.record_batch([*(batch[c] for c in columns), _strings(*put_back(data, offsets, marked))], [*columns, "text"])

    schema = outputs.drop("text").schema.add("text", "string")
    return outputs.drop("text").mapInArrow(rebuild, schema)
