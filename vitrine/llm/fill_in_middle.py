"""Fill-in-the-middle training texts, made with a piece table.

A document is a list of descriptors over two buffers that never change: its text and the
sentinels. Cutting a document splits a descriptor, a form arranges descriptors in its own
order, and the inverse of that order gives the text back. Digests are taken descriptor by
descriptor, so they need no joined copy of the text.

A document is cut between units: a word with the white space before it, or the white space
at the end. Where it is cut and which form it takes follow from its id and a seed alone, so
a second attempt of a task gives the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import by_text_size

PLAIN, PSM, SPM = "plain", "psm", "spm"
SENTINELS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
# The order of the parts in each form; the text itself runs prefix, middle, suffix.
ORDERS = {PSM: ("prefix", "suffix", "middle"), SPM: ("suffix", "prefix", "middle")}
READING_ORDER = ("prefix", "middle", "suffix")


@dataclass(frozen=True)
class Rates:
    """Of 100 documents, how many are rearranged; and of 100 of those, how many start with the suffix."""

    rearranged: int = 50
    suffix_first: int = 80
    seed: int = 42


@dataclass(frozen=True)
class Piece:
    """Characters ``start`` to ``end`` of a buffer."""

    buffer: str
    start: int
    end: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        """The piece in two, the first ``at`` characters long."""
        return Piece(self.buffer, self.start, self.start + at), Piece(self.buffer, self.start + at, self.end)


def join(pieces: list[Piece]) -> str:
    return "".join(p.buffer[p.start:p.end] for p in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the joined pieces in UTF-8, in lower-case hex."""
    whole = hashlib.sha256()
    for p in pieces:
        whole.update(p.buffer[p.start:p.end].encode())
    return whole.hexdigest()


def unit_ends(text: str) -> np.ndarray:
    """The number of characters up to the end of each unit."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(codes)) if len(codes) and space[-1] else ends


def arrange(text: str, first: int, second: int, form: str) -> list[Piece]:
    """The text cut after ``first`` and ``second`` characters, in the order of ``form``."""
    whole = Piece(text, 0, len(text))
    if form == PLAIN:
        return [whole]
    prefix, rest = whole.split(first)
    parts = dict(zip(READING_ORDER, (prefix, *rest.split(second - first))))
    marks, out = "".join(SENTINELS.values()), []
    for name in ORDERS[form]:
        at = marks.index(SENTINELS[name])
        out += [Piece(marks, at, at + len(SENTINELS[name])), parts[name]]
    return out


def restore(output: str, form: str) -> list[Piece]:
    """The pieces of ``output`` that give the original text, in reading order."""
    rest = Piece(output, 0, len(output))
    if form == PLAIN:
        return [rest]
    parts = {}
    # From the end: each part runs from its sentinel to the part after it.
    for name in reversed(ORDERS[form]):
        mark = SENTINELS[name]
        rest, part = rest.split(output.rindex(mark, 0, rest.end))
        parts[name] = part.split(len(mark))[1]
    return [parts[name] for name in READING_ORDER]


def draw(doc_id: int | None, text: str, rates: Rates = Rates()) -> tuple[int, str, int, int]:
    """The number of units, the form, and the characters before either cut."""
    ends = unit_ends(text)
    name = f"{rates.seed}:{'' if doc_id is None else doc_id}"
    h1, h2, h3, h4 = np.frombuffer(hashlib.sha256(name.encode()).digest()[:16], ">u4").tolist()
    n = len(ends)
    if not text or h3 % 100 >= rates.rearranged or any(mark in text for mark in SENTINELS.values()):
        return n, PLAIN, 0, 0
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
    return n, SPM if h4 % 100 < rates.suffix_first else PSM, first, second


def rearrange(docs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output, output_sha256, restored_sha256`` of every row.

    ``n`` counts units. ``output`` is the training text; the last digest is that of the text
    restored from it. ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. A null text counts as empty. Empty texts, and texts that hold a sentinel, stay
    plain; plain rows have no prefix or middle. Rows that repeat an id are cut by the same
    numbers; a null id counts as an empty name. An empty table gives no rows.
    """
    kinds = {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(),
             "middle_chars": pa.int64(), "output": pa.string(), "output_sha256": pa.string(),
             "restored_sha256": pa.string()}

    def write(doc_id: int | None, text: str) -> tuple:
        n, form, first, second = draw(doc_id, text, rates)
        pieces = arrange(text, first, second, form)
        output = join(pieces)
        chars = (None, None) if form == PLAIN else (first, second - first)
        return doc_id, n, form, *chars, output, digest(pieces), digest(restore(output, form))

    def rearrange_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            rows = zip(*map(write, *(batch.column(c).to_pylist() for c in ("doc_id", "text"))))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(rows, kinds.values())], list(kinds))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(rearrange_texts, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                             "output string, output_sha256 string, restored_sha256 string")
