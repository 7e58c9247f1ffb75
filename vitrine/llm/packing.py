"""Packing of tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces are placed from the longest to the shortest. Among the sequences
with room in every capacity, a piece goes to the one it leaves with the smallest weighted
residual norm, or to the one with the largest weighted dot product of demand and residual.

Pieces are dealt by hash into groups of about ``GROUP_BYTES`` of text, and each group is
packed in one task. A group holds thousands of pieces, so what it leaves open at its end
is a small share of it, and the number of groups follows the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import by_text_size
from vitrine.llm.words import ID_BYTES, word_encoder

GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class Capacities:
    """What a sequence holds, how much each capacity weighs, and the rule that picks a sequence.

    The defaults let tokens alone limit a sequence: it can't hold more documents than
    tokens, nor cost more than one document of full length.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    rule: str = "norm"  # or "dot"


def best_fit(lengths: np.ndarray, room: Capacities = Capacities()) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there.

    A piece that exceeds a capacity alone can't be placed and raises ``ValueError``.
    """
    limits = np.array([room.tokens, room.documents, room.attention], float)
    weights = np.array(room.weights)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    if (needs > limits).any():
        raise ValueError("a piece is larger than an empty sequence")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    smallest = needs[:, 0].min() if len(lengths) else 0
    left = np.empty((len(lengths), 3))  # of the open sequences, the first `count` rows
    names = np.empty(len(lengths), np.int64)
    count = made = 0
    for i in np.argsort(-lengths, kind="stable"):
        after = left[:count] - needs[i]
        fits = np.flatnonzero((after >= 0).all(axis=1))
        if len(fits):
            if room.rule == "dot":
                score = -(left[fits] / limits * (needs[i] / limits)) @ weights
            else:
                score = (after[fits] / limits) ** 2 @ weights
            at = fits[np.argmin(score)]
        else:
            at, count = count, count + 1
            left[at], names[at] = limits, made
            made += 1
        sequence[i], offset[i] = names[at], room.tokens - left[at, 0]
        left[at] -= needs[i]
        if left[at, 0] < smallest or left[at, 1] < 1:  # full: the last open one takes its row
            count -= 1
            left[at], names[at] = left[count], names[count]
    return sequence, offset


def cut(ids: bytes, tokens: int) -> Iterator[tuple[int, bytes]]:
    """Start and ids of each piece; only a text over ``tokens`` ids is cut, and its first piece takes the rest."""
    total = len(ids) // ID_BYTES
    first = (total - 1) % tokens + 1
    edges = [0, *range(first, total + 1, tokens)]
    for a, b in zip(edges, edges[1:]):
        yield a, ids[a * ID_BYTES:b * ID_BYTES]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, room: Capacities = Capacities(),
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset``: one row per piece.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. A null text
    counts as empty and gives a piece with the end id alone. ``ids`` are little-endian
    unsigned 32-bit integers, ``start`` counts the ids of the document before the piece.
    The pieces of a sequence follow each other from offset 0 without gaps. Repeated rows
    are packed each for itself; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups = max(1, round(total / group_bytes))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(ID_BYTES, "little")
        for batch in by_text_size(batches):
            encoded = word_encoder(tokenizer_file).encode(batch.column("text").to_pylist())
            rows = [(doc_id, piece, start, len(part) // ID_BYTES, part)
                    for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded)
                    for piece, (start, part) in enumerate(cut(ids + end, room.tokens))]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["doc_id", "piece", "start", "length", "ids"])

    pieces = (texts.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")
              .withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")))

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), room)
        sequence += table.column("group")[0].as_py() << 32
        return (table.drop_columns("group").append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    return pieces.groupBy("group").applyInArrow(
        pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
