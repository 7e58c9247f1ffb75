"""Counts over whole texts that describe how natural they read.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import by_text_size

WINDOW = 5
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_LARGEST = 2 ** 62

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct", "n_top_word", "n_lines", "n_upper", "n_digits", "n_shouts", "n_bars", "n_stops"]


def repeated_words(codes: np.ndarray, distinct: int) -> int:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more."""
    if len(codes) <= WINDOW:
        return 0
    window, values = codes, distinct
    for i in range(1, WINDOW):
        if values * distinct >= _LARGEST:  # number the windows so far anew, to keep the codes exact
            window = np.unique(window, return_inverse=True)[1]
            values = len(codes)
        window, values = window[:-1] * distinct + codes[i:], values * distinct
    _, place, copies = np.unique(window, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(copies[place] > 1)
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def count_text(text: str) -> list[int]:
    """The counts named in ``COUNTS``, in that order."""
    data = text.encode()
    words = data.split()  # of bytes: ASCII white space only
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return [len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(codes, len(numbers)),
            len(numbers), int(np.bincount(codes).max()) if words else 0, len(lines),
            len(data) - len(data.translate(None, _UPPER)), len(data) - len(data.translate(None, _DIGITS)),
            text.count("!"), text.count("|"), text.count(".")]


def count_texts(docs: DataFrame, rate: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row; a null text counts as empty.

    With ``rate``, a function from ``FEATURES`` to scores, a ``score`` follows.
    """
    columns = ["doc_id", *COUNTS, *(["score"] if rate else [])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            rows = np.array([count_text(t) for t in batch.column("text").to_pylist()], np.int64)
            scores = [pa.array(rate(features(rows)))] if rate else []
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, rows.T), *scores], columns)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, ", ".join(f"{c} {'double' if c == 'score' else 'long'}" for c in columns))


FEATURES = ["log_words", "word_length", "symbols", "dup_lines", "repeats", "distinct", "top_word", "line_words",
            "upper", "digits", "shouts", "bars", "stops"]


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and means from rows of ``COUNTS``; all are finite, for empty texts too."""
    c = dict(zip(COUNTS, counts.astype(float).T))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words,
                     c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_distinct"] / words,
                     c["n_top_word"] / words, np.log1p(c["n_words"] / lines), c["n_upper"] / chars,
                     c["n_digits"] / chars, c["n_shouts"] / words, c["n_bars"] / words, c["n_stops"] / words], axis=1)
