"""Exact, near and substring deduplication against brute force."""

import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from compare import assert_same, data_dir

from vitrine.llm import exact_dedup, simhash, substring_dedup
from vitrine.llm.components import connected_components

SCHEMA = "text string, doc_id long, text_sha256 string, kept string, fingerprint string, n_chars long"


def table(spark, texts):
    """Documents with columns named like the operators' own."""
    return spark.createDataFrame([(t, i, "x", "y", "z", len(t or "")) for i, t in texts], SCHEMA)


def test_golomb_code_round_trip():
    random_values = np.random.default_rng(1).integers(0, 1 << 48, 5_000)
    for values in ([], [0], [7], [0, 1, 2, 3], [5, (1 << 48) - 1], np.unique(random_values)):
        coded = exact_dedup.golomb_encode(np.array(values, np.uint64))
        assert exact_dedup.golomb_decode(coded).tolist() == list(values)
    assert len(coded) < 5.2 * len(values)  # 6 bytes each before


def test_exact_copies_match_grouping_by_text(spark):
    texts = [(i, random.Random(i % 37).choice(["a b", "a  b", "a\tb ", "c", "", " ", None, "é" * 5]) if i % 3 else f"own {i}")
             for i in range(300)]
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    docs = table(spark, texts).repartition(5)
    found = exact_dedup.find_copies(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == expected and len(found) == 300
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))


def test_exact_copies_match_sql(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toArrow())
    assert_same(exact_dedup.find_copies(docs), con, exact_dedup.EXACT_DEDUP_SQL)


def test_exact_copies_without_ids_repeated_rows_and_no_rows(spark):
    found = exact_dedup.find_copies(table(spark, [(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b")])).collect()
    assert sorted((str(r.doc_id), r.group_size, r.kept) for r in found) == [
        ("3", 3, True), ("3", 3, True), ("None", 2, True), ("None", 2, True), ("None", 3, False)]
    assert exact_dedup.find_copies(table(spark, [])).count() == 0


def test_fingerprint_of_a_short_text_is_its_hash():
    assert simhash.simhash("One  TWO") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(" \n") == 0
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c d", "b c d é", "c d é a")]
    majority = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.simhash("A b c D é a") == majority


@pytest.mark.parametrize("radius", [1, 4])
def test_masks_cover_every_pair_within_the_radius(radius):
    masks, draw = simhash.covering_masks(radius), random.Random(2)
    for _ in range(3_000):
        difference = sum(1 << b for b in draw.sample(range(64), draw.randint(0, radius)))
        assert any(m & difference == 0 for m in masks)


def test_close_fingerprints_are_connected_as_by_comparing_all(spark):
    draw, values = random.Random(4), set()
    while len(values) < 700:  # clusters of neighbours, some larger than a block
        start = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 60])):
            start ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6)))
            values.add(start)
    values = np.array(sorted(values), np.uint64)
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ values[i]) <= 4):
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    prints = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.close_links(prints, 4, block_rows=16)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == root


def test_chains_and_stars_are_single_components(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1_000, 1_001 + i) for i in range(200)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (7, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(201)}, **{i: 1_000 for i in range(1_000, 1_201)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_keep_one_of_each(spark):
    draw = random.Random(6)
    base = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=900)) for _ in range(3)]
    texts = [(i * 3 + k, text + (" tail" if i % 2 else "")) for k, text in enumerate(base) for i in range(4)]
    docs = table(spark, [*texts, (100, None), (101, ""), (102, "\n"), (None, "x y"), (103, "x y")])
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs).where("doc_id IS NOT NULL").collect()) == [0, 1, 2, 100, 103]
    assert simhash.keep_one_of_each(docs).columns == docs.columns
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_sentences_join_to_the_text():
    for text in ("", "One. Two!  Three?\n\nFour", "w " * 50 + ". End.", "\n\nA.", "x" * 500):
        assert "".join(substring_dedup.sentences(text)) == text


def longest_shared_run(text, earlier):
    """The most words in a row that ``text`` shares with any earlier text, by comparing word by word."""
    best, words = 0, text.split()
    for other in earlier:
        runs = [0] * (len(words) + 1)
        for word in other.split():
            runs = [0] + [runs[i] + 1 if words[i] == word else 0 for i in range(len(words))]
            best = max(best, *runs)
    return best


def test_long_repeats_go_and_short_ones_stay(spark):
    """Against plain word-by-word comparison, which knows nothing of sentences or hashes."""
    draw = random.Random(21)
    word = lambda: "".join(draw.choices("aeioulnrst", k=draw.randint(3, 8)))
    prose = lambda n: " ".join(word() + draw.choice(["", "", "", "", ",", ".", ".\n"]) for _ in range(n))
    long, short = [prose(60) for _ in range(4)], [prose(12) for _ in range(4)]
    texts = [(i, " ".join([prose(draw.randint(0, 40)), draw.choice(long if i % 2 else short), prose(draw.randint(0, 40))]))
             for i in range(60)]
    texts.append((60, prose(30_000) + " " + long[0]))
    out = {r.doc_id: r.text for r in substring_dedup.remove_repeats(table(spark, texts)).collect()}
    for i, text in texts:
        shared = longest_shared_run(text, [t for _, t in texts[:i]]) if i < 60 else 60
        gone = len(text.split()) - len(out[i].split())
        if shared > 50:
            assert 30 <= gone <= shared + 1 and longest_shared_run(out[i], long) < 30
        else:
            assert out[i] == text


def brute_force(texts):
    """Each text without the sentences of any run that an earlier place holds."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts, key=lambda t: t[0]):
        gone = set()
        for place, digest in substring_dedup.span_hashes(text or ""):
            gone |= {place, place + 1, place + 2} if digest in seen else set()
            seen.add(digest)
        out[doc_id] = "".join(s for i, s in enumerate(substring_dedup.sentences(text or "")) if i not in gone)
    return out


def test_repeated_passages_go_and_their_first_place_stays(spark):
    draw = random.Random(8)
    sentence = lambda: " ".join(draw.choices(["red", "green", "blue", "grey", "pink", "teal"], k=draw.randint(4, 40))) + ". "
    passage = "".join(sentence() for _ in range(5))
    texts = [(i, "".join(sentence() for _ in range(4)) + "\n" + (passage if i % 2 else "") + "\nEnd.") for i in range(40)]
    docs = table(spark, texts)
    out = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    expected = brute_force(texts)
    assert {i: r.text for i, r in out.items()} == expected
    assert [i for i, r in out.items() if passage in r.text] == [1]
    assert all(r.n_chars == len(r.text) for r in out.values())
    assert out[0].text == texts[0][1]


def test_substring_dedup_of_odd_rows(spark):
    docs = table(spark, [(None, None), (1, None), (2, ""), (3, "No. Yes. No."), (4, "No. Yes. No.")])
    out = substring_dedup.remove_repeats(docs)
    assert out.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in out.collect() if r.text) == [("3", "No. Yes. No."), ("4", "No. Yes. No.")]
    assert out.where("text IS NULL").count() == 2
    assert substring_dedup.remove_repeats(table(spark, [])).count() == 0


def test_shared_passages_are_cut_alike_wherever_they_start():
    draw = random.Random(12)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(3_000)]
    missed = 0
    for _ in range(500):  # made-up passages without a sentence end, after different words
        passage = " ".join(draw.choices(words, k=51))
        one, other = ({digest for _, digest in substring_dedup.span_hashes(
            " ".join([*draw.choices(words, k=draw.randint(0, 30)), passage, *draw.choices(words, k=9)]))} for _ in range(2))
        missed += not one & other
    assert missed == 0


def test_passages_without_spaces_have_spans():
    draw = random.Random(13)
    for first in (0x4E00, 0x3042, 0x0E01):  # random characters, made up for the test
        before, passage, after = ("".join(chr(first + draw.randrange(40)) for _ in range(k)) for k in (18, 150, 9))
        one, other = ({d for _, d in substring_dedup.span_hashes(t + passage + after[:3])} for t in (before, after))
        assert one & other
    assert substring_dedup.sentences("你好。再见！“好。”") == ["你好。", "再见！", "“好。”"]


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark):
    docs = table(spark, [(None, "a b"), (None, "own text"), (1, "a b"), (1, "a b"), (1, "other"), (0, "other")]).repartition(3)
    for drop in (exact_dedup.drop_copies, simhash.keep_one_of_each):
        kept = sorted((str(r.doc_id), r.text) for r in drop(docs).collect())
        assert kept == [("0", "other"), ("1", "a b"), ("None", "own text")]
    passage = "One red fox runs. Two blue birds sing. Three grey cats sleep."
    left = substring_dedup.remove_repeats(table(spark, [(7, passage), (7, passage), (7, "Own words.")])).collect()
    assert sorted(r.text for r in left) == ["", "One red fox runs. Two blue birds sing. Three grey cats sleep.", "Own words."]
