"""Removal of passages that repeat across a corpus, by sliding spans of sentences.

Every run of ``SPAN`` consecutive sentences is hashed, and equal hashes meet in one global
aggregation that keeps a count and the first place. Sentences covered by any later place
of a repeated run go where they make up a passage; the first place keeps its text. Runs are
compared by their words, so white space doesn't matter.

Sentences of many words are cut where the hash of two words is the smallest nearby. The
words themselves decide, so a passage is cut alike wherever in a sentence it starts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import by_text_size
from vitrine.llm.row_keys import keyed_rows
from vitrine.session import run_dir

SPAN = 3
# A cut has the smallest hash among this many words on either side, all of its own sentence.
NEAR_WORDS = 3
# Pieces without such a cut (one word over and over) are cut after this many words.
PIECE_WORDS = 12
# Runs below this many words ("Yes. No. Yes.") repeat by chance and don't count.
SPAN_WORDS = 6
# Covered sentences in a row go if they hold so many words in all, or make up the whole text.
# Shorter ones are turns of phrase and notices, which separate authors write alike.
PASSAGE_WORDS = 30
_END = re.compile(r"(?<=[.!?])\s+|[。！？｡।॥؟۔።។။།]+[」』”’）]*\s*|\n\s*")
_LAST = 0x10000  # stands for all later characters
_SPACE = np.array([chr(c).isspace() for c in range(_LAST + 1)])
_MIX = np.random.default_rng(5).integers(0, 1 << 63, _LAST + 1, np.uint64)
_MIX[_SPACE] = 0
# Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = np.zeros(_LAST + 1, bool)
for _first, _end in ((0xE00, 0x10A0), (0x1780, 0x1800), (0x3001, 0x3130), (0x31F0, 0x3200), (0x3400, 0xA000),
                     (0xF900, 0xFB00), (0xFF66, 0xFFA0), (_LAST, _LAST + 1)):
    _UNSPACED[_first:_end] = True


def _pieces(text: str) -> tuple[list[str], list[int]]:
    """The text in pieces that join to the same text again, and the words in each."""
    ends = np.array([m.end() for m in _END.finditer(text)], np.int64)
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), _LAST)
    space = _SPACE[codes]
    # No word goes on after these characters. Without spaces, half of all characters end one.
    last = space | (_UNSPACED[codes] & (codes % 2 == 0))
    last[ends - 1] = True
    starts = np.flatnonzero(~space & np.append(True, last)[:-1])
    size = len(starts)
    if not size:
        return [text] if text else [], [0] if text else []
    sentence = np.searchsorted(ends, starts, "right")
    first = np.diff(sentence, prepend=-1) > 0
    words = np.add.reduceat(_MIX[codes], starts)
    pairs = words + np.where(first, 0, np.roll(words, 1)) * np.uint64(3)
    pairs = (pairs ^ (pairs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    if size > 2 * NEAR_WORDS:
        near, middle = NEAR_WORDS, slice(NEAR_WORDS, size - NEAR_WORDS)
        lowest = sentence[:size - 2 * near] == sentence[2 * near:]
        for k in range(1, near + 1):
            lowest &= pairs[middle] < pairs[near - k:size - near - k]
            lowest &= pairs[middle] <= pairs[near + k:size - near + k]
        first[near + 1:size - near + 1] |= lowest
    place = np.arange(size)
    first = np.flatnonzero((place - np.maximum.accumulate(np.where(first, place, 0))) % PIECE_WORDS == 0)
    cuts = [0, *starts[first[1:]].tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])], np.diff(first, append=size).tolist()


def sentences(text: str) -> list[str]:
    """The text in pieces that join to the same text again: sentences, long ones in parts."""
    return _pieces(text)[0]


def span_hashes(text: str) -> Iterator[tuple[int, bytes]]:
    """Place and 16-byte hash of every run of consecutive sentences."""
    pieces, words = _pieces(text)
    joined = [" ".join(s.split()) for s in pieces]
    for i in range(len(pieces) - SPAN + 1):
        if sum(words[i:i + SPAN]) >= SPAN_WORDS:
            yield i, xxhash.xxh3_128_digest("\n".join(joined[i:i + SPAN]))


def _spans(texts: DataFrame) -> DataFrame:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            ids, keys, places, high, low = [], [], [], [], []
            for doc_id, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row_key", "text"))):
                for place, digest in span_hashes(text):
                    ids.append(doc_id)
                    keys.append(key)
                    places.append(place)
                    high.append(int.from_bytes(digest[:8], "little", signed=True))
                    low.append(int.from_bytes(digest[8:12], "little", signed=True))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(places, pa.int32()),
                                   pa.array(high, pa.int64()), pa.array(low, pa.int32())],
                                  ["doc_id", "row_key", "place", "high", "low"])

    return texts.mapInArrow(hash_texts, "doc_id long, row_key long, place int, high long, low int")


def repeated_places(rows: DataFrame) -> DataFrame:
    """``row_key, places``: in each of the keyed rows, where the later copies of repeated runs start.

    Most runs occur once. A first count of half hashes finds them with little to shuffle;
    only what remains is compared in full. Each step is stored, so texts are split once and
    Spark joins by known sizes.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "substring_dedup")

    def stored(part: DataFrame, name: str) -> DataFrame:
        part.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = rows.select(F.col("row.doc_id").cast("long").alias("doc_id"), "row_key",
                        F.coalesce("row.text", F.lit("")).alias("text"))
    spans = stored(_spans(texts), "spans")
    common = stored(spans.groupBy("high").agg(F.count("*").alias("copies")).where("copies > 1").select("high"), "common")
    spans = stored(spans.join(common, "high"), "candidates")
    repeated = stored(spans.groupBy("high", "low")
                      .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "row_key", "place")).alias("first"))
                      .where("copies > 1").select("high", "low", "first"), "repeated")
    later = (spans.join(repeated, ["high", "low"])
             .where("row_key <> first.row_key OR place <> first.place"))
    return stored(later.groupBy("row_key").agg(F.collect_set("place").alias("places")), "places")


def _remaining(text: str, places: Iterable[int]) -> str:
    """The text without the passages that runs from ``places`` on cover."""
    pieces, words = _pieces(text)
    covered = {i + k for i in places for k in range(SPAN)}
    kept = []
    for gone, passage in groupby(range(len(pieces)), covered.__contains__):
        passage = list(passage)
        if not gone or len(passage) < len(pieces) and sum(words[i] for i in passage) < PASSAGE_WORDS:
            kept += [pieces[i] for i in passage]
    return "".join(kept)


def clean_texts(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """``row, text``: each row of ``docs`` as one value, and its text without repeats (see ``remove_repeats``)."""
    @F.pandas_udf("string")
    def without(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _remaining(t, p) for t, p in zip(texts, places)], dtype=object)

    rows = keyed_rows(docs, "substring_dedup_rows", in_files)
    marked = rows.join(repeated_places(rows), "row_key", "left")
    # Python computes the column for every row, so rows without repeats send it no text.
    touched = F.when(F.col("places").isNotNull(), F.col("row.text"))
    return marked.select("row", F.coalesce(without(touched, "places"), F.col("row.text")).alias("text"))


def remove_repeats(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """``docs`` with all its columns, its ``text`` without passages that repeat earlier ones.

    Places are ordered by ``doc_id``, then by position, so the document of smallest
    ``doc_id`` keeps a shared passage. Every row is returned: a text that holds nothing new
    becomes empty, one without repeats stays as it is, null included. A column ``n_chars``
    is kept in step with the text; all others pass unchanged. Rows that share a ``doc_id``
    are documents of their own, in any order; a null ``doc_id`` sorts first. ``in_files``:
    see ``keyed_rows``.
    """
    cleaned = clean_texts(docs, in_files)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(F.col("text").eqNullSafe(F.col("row.text")), F.col("row.n_chars")).otherwise(
            F.length("text").cast(kind))
    return cleaned.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
