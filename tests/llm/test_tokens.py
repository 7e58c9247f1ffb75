"""Tokenising, token files and packing against the tokenizers library."""

import os
import random
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import bpe, packing, token_files, words
from vitrine.session import run_dir

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts that are hard to cut: white space of all kinds, special tokens, odd letters.
PARTS = [" ", "  ", "\n", "\t", "a", "Bc", "é", "Σ", "İ", "1", "²", "'s", "'LL", "<|endoftext|>", "!", "\x1c",
         "\x85", "\xa0", "你好", "😀", "​", "ing", "the"]
TEXTS = ["", " ", "a b  c", "word " * 3000, "x" * 3000,
         *("".join(random.Random(i).choices(PARTS, k=i % 23)) for i in range(1500))]
SCHEMA = "text string, doc_id long, ids string, n_tokens int, `group` string"


def rows():
    """Texts with a null, a repeated row and columns named like the operators' own."""
    some = [(text, i, "x", 7, "y") for i, text in enumerate(TEXTS[:60])]
    return [*some, some[-1], (None, 900, None, None, None), (None, None, None, None, None)]


@pytest.mark.parametrize("file", [WORD, BYTE])
@pytest.mark.parametrize("cached", [50, 10_000])
def test_words_encode_like_whole_texts(file, cached):
    library = Tokenizer.from_file(file)
    expected = [array("I", library.encode(t, add_special_tokens=False).ids).tobytes() for t in TEXTS]
    assert words.WordEncoder(file, cached).encode(TEXTS) == expected


def test_segment_trees_merge_like_the_library():
    library, own = Tokenizer.from_file(WORD), bpe.WordBpe(WORD)
    for text, coded in zip(TEXTS, own.encode(TEXTS)):
        ids = library.encode(text, add_special_tokens=False).ids
        assert " ".join(e.ids for e in coded) == " ".join(map(str, ids))
        assert " ".join(e.decoded for e in coded) == library.decode(ids, skip_special_tokens=False) == own.decode(ids)


def test_merge_takes_the_leftmost_lowest_rank():
    # 0 0 -> 1 has the lowest rank, then 1 0 -> 2.
    trees = bpe.MergeTrees(np.array([[0, 0], [1, 0]]), np.array([1, 2]))
    assert trees.merge([[0, 0, 0], [0], [], [0] * 4, [3, 0, 0]]) == [[2], [0], [], [1, 1], [3, 1]]


def test_round_trip_job(spark):
    out = bpe.encode_and_decode(spark.createDataFrame(rows(), SCHEMA), WORD).collect()
    library = Tokenizer.from_file(WORD)
    expected = [(r[1], " ".join(map(str, library.encode(r[0] or "", add_special_tokens=False).ids))) for r in rows()]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.ids)) for r in out)
    assert bpe.encode_and_decode(spark.createDataFrame([], SCHEMA), WORD).count() == 0


def test_token_files_hold_all_ids_in_order(spark):
    library, folder = Tokenizer.from_file(WORD), run_dir(spark, "token_files_test")
    token_files.write_token_files(spark.createDataFrame(rows(), SCHEMA).repartition(4), folder, WORD, 2)
    out = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    key = lambda r: (r[1] is not None, r[1] or 0, r[0] or "")
    start = 0
    for row, (text, doc_id, *_) in zip(out, sorted(rows(), key=key), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert bytes(row.ids) == array("I", ids).tobytes()
        start += len(ids)


def test_one_document_is_read_alone_and_damage_is_noticed(spark):
    folder = run_dir(spark, "token_files_test")
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string").coalesce(1)
    token_files.write_token_files(docs, folder, WORD, 2)
    name = spark.read.parquet(f"{folder}/manifest").first().file
    stored = token_files.TokenFile(folder, name)
    place = stored.index.column("doc_id").to_pylist()[0]
    expected = [*Tokenizer.from_file(WORD).encode(f"text {place}", add_special_tokens=False).ids, 2]
    assert stored.ids(0) == array("I", expected).tobytes()
    from vitrine.llm import storage
    storage.write_bytes(folder, "part-short.ids", storage.read_bytes(f"{folder}/{name}")[:-3])
    with pytest.raises(ValueError):
        token_files.TokenFile(folder, "part-short.ids")


def test_empty_token_dataset(spark):
    folder = run_dir(spark, "token_files_test")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), folder, WORD, 2)
    assert token_files.read_token_files(spark, folder).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(3).integers(1, 101, 600)
    room = packing.Capacities(tokens=100, documents=4, attention=6_000, rule=rule)
    with pytest.raises(ValueError):
        packing.best_fit(lengths, room)
    lengths = np.minimum(lengths, 77)
    sequence, offset = packing.best_fit(lengths, room)
    for s in np.unique(sequence):
        held = np.flatnonzero(sequence == s)
        held = held[np.argsort(offset[held])]
        assert offset[held].tolist() == [0, *np.cumsum(lengths[held])[:-1].tolist()]
        assert lengths[held].sum() <= 100 and len(held) <= 4 and (lengths[held] ** 2).sum() <= 6_000


def test_best_fit_needs_few_sequences():
    assert len(set(packing.best_fit(np.array([6, 5, 5, 4, 7, 3]), packing.Capacities(tokens=10))[0])) == 3
    lengths = np.random.default_rng(5).integers(1, 2049, 5_000)
    assert len(set(packing.best_fit(lengths)[0].tolist())) <= 1.02 * np.ceil(lengths.sum() / 2048)


def test_packed_pieces_join_to_their_documents(spark):
    docs = [*rows(), ("long " * 5_000, 901, None, None, None)]
    out = packing.pack_documents(spark.createDataFrame(docs, SCHEMA), BYTE, 0, group_bytes=20_000).collect()
    library = Tokenizer.from_file(BYTE)
    wanted = {}
    for text, doc_id, *_ in docs:
        ids = array("I", [*library.encode(text or "", add_special_tokens=False).ids, 0]).tobytes()
        wanted[doc_id] = zlib.crc32(ids), len(ids) // 4
    for doc_id, (crc, size) in wanted.items():
        pieces = {r.piece: r for r in out if r.doc_id == doc_id}
        ordered = [pieces[i] for i in range(len(pieces))]
        assert zlib.crc32(b"".join(bytes(r.ids) for r in ordered)) == crc
        assert [r.start for r in ordered] == [0, *np.cumsum([r.length for r in ordered])[:-1].tolist()]
        assert len(ordered) == -(-size // 2048) and all(r.length == 2048 for r in ordered[1:])
    used = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), BYTE, 0).count() == 0
