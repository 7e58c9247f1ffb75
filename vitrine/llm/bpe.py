"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

The leaves of a word's tree hold the merge rank of each pair of neighbouring symbols,
and every inner node the smaller of its children. The root therefore names the leftmost
pair of lowest rank. Merging it changes three leaves, whose paths to the root are
renewed in logarithmic time, until no pair is left that the vocabulary merges.

NumPy runs the trees of many words side by side, one word per row. Each distinct word is
encoded once per worker; texts are then looked up word by word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import storage
from vitrine.llm.batches import by_text_size
from vitrine.llm.words import WordCache

CACHED_WORDS = 400_000
NONE = np.iinfo(np.int64).max
_BREAK = "\x0b"  # white space, so it never belongs to a word; it keeps joined texts apart


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves; the others take the letters from
    U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeTrees:
    """Merges the symbols of many words by the vocabulary's ranks."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        """``pairs``: left and right symbol of each merge in order of rank; ``merged``: its result."""
        keys = pairs[:, 0].astype(np.int64) << 32 | pairs[:, 1]
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.order], merged

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1; a symbol of -1 pairs with nothing."""
        if not len(self.keys):
            return np.full(left.shape, -1, np.int64)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.order[at], -1)

    def merge(self, words: list[list[int]]) -> list[list[int]]:
        """The symbols of each word after all merges; words of like length share a matrix."""
        out: list[list[int]] = [[]] * len(words)
        sizes: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            sizes.setdefault(max(1, (len(word) - 1).bit_length()), []).append(i)
        for depth, members in sizes.items():
            step = max(1, (1 << 20) >> depth)
            for first in range(0, len(members), step):
                part = members[first:first + step]
                for i, symbols in zip(part, self._merge_rows([words[i] for i in part], 1 << depth)):
                    out[i] = symbols
        return out

    def _merge_rows(self, words: list[list[int]], width: int) -> list[list[int]]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        filled = np.arange(width) < lengths[:, None]
        symbols = np.full((len(words), width + 1), -1, np.int64)  # the last column ends every word
        symbols[:, :width][filled] = [s for word in words for s in word]
        following = np.tile(np.minimum(np.arange(1, width + 2), width), (len(words), 1))
        before = np.tile(np.arange(-1, width), (len(words), 1))

        def leaf(ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
            return np.where(ranks >= 0, ranks << 32 | places, NONE)

        tree = np.full((len(words), 2 * width), NONE, np.int64)
        tree[:, width:] = leaf(self.ranks(symbols[:, :-1], symbols[:, 1:]), np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def renew(rows: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
            node = places + width
            tree[rows, node] = values
            while node[0] > 1:  # all leaves have the same depth
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.arange(len(words))
        while len(rows := rows[tree[rows, 1] != NONE]):
            best = tree[rows, 1]
            here = best & 0xFFFFFFFF
            gone = following[rows, here]
            after = following[rows, gone]
            symbols[rows, here] = self.merged[best >> 32]
            symbols[rows, gone] = -1
            following[rows, here] = after
            before[rows, after] = here
            renew(rows, gone, np.full(len(rows), NONE))
            renew(rows, here, leaf(self.ranks(symbols[rows, here], symbols[rows, after]), here))
            left = before[rows, here]
            some = left >= 0
            if some.any():
                r, p = rows[some], left[some]
                renew(r, p, leaf(self.ranks(symbols[r, p], symbols[r, here[some]]), p))
        kept = symbols[:, :width]
        flat, ends = kept[kept >= 0].tolist(), np.cumsum((kept >= 0).sum(axis=1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


def newer_letters(tokenizer_file: str) -> frozenset[str]:
    """Letters and digits to ``regex`` that the ``tokenizers`` library, with an older Unicode, takes for signs.

    Only characters that Python doesn't know either can be such; the library is asked for each.
    """
    every = "".join(chr(c) for c in range(0x80, 0x110000) if not 0xD800 <= c < 0xE000)
    unknown = [c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    split = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
    # A sign ends a word before it, as a digit does; but two signs stay together.
    parts = Counter(start // 6 for _, (start, _) in split(" ".join(f"a{c}{c}a " for c in unknown)))
    return frozenset(c for k, c in enumerate(unknown) if parts[k] == 3)


class Encoded(NamedTuple):
    """A word's decimal ids and their decoded text, each joined by single spaces."""

    ids: str
    decoded: str
    count: int


class WordBpe:
    """Encodes and decodes with a word-end BPE vocabulary in ``tokenizers`` JSON form.

    Serves vocabularies that normalise to NFC and lower case, drop white space, split by
    one pattern, map bytes to letters, and mark word ends with a suffix.
    """

    def __init__(self, tokenizer_file: str, cached_words: int = CACHED_WORDS):
        spec = json.loads(storage.read_bytes(tokenizer_file))
        model = spec["model"]
        vocabulary: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for name, i in [*vocabulary.items(), *self.special.items()]:
            self.names[i] = name
        end = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters])
        self.final = np.array([vocabulary[c + end] for c in letters])
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.trees = MergeTrees(np.array([[vocabulary[a], vocabulary[b]] for a, b in merges]),
                                np.array([vocabulary[a + b] for a, b in merges]))
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # Python's \s holds U+001C to U+001F, which the vocabulary's doesn't.
        pattern = split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.pattern = regex.compile(f"{_BREAK}|{pattern}")
        self.newer = newer_letters(tokenizer_file)
        self.plain_pattern = pattern
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces = WordCache(cached_words)
        self.words = WordCache(cached_words)

    @cached_property
    def older_pattern(self) -> regex.Pattern:
        """The pattern for texts that hold newer letters; few do."""
        listed = "".join(f"\\U{ord(c):08X}" for c in sorted(self.newer))
        older = re.sub(r"\\p\{[LN]\}", lambda kind: f"[{kind[0]}--[{listed}]]", self.plain_pattern)
        return regex.compile(f"(?V1){_BREAK}|{older}")

    def _split(self, texts: list[str]) -> list[list[str]]:
        """The lower-case words of each text, all texts at once; none holds a special token or ``_BREAK``."""
        joined = _BREAK.join(texts)
        if not joined.isascii():
            # Capital sigma becomes the plain small one everywhere, as in a letter-by-letter mapping.
            joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ")
        pattern = self.pattern if joined.isascii() or self.newer.isdisjoint(joined) else self.older_pattern
        found: list[list[str]] = [[]]
        for word in pattern.findall(joined.lower()):
            if word == _BREAK:
                found.append([])
            else:
                found[-1].append(word)
        return found

    def _encode_words(self, words: set[str]) -> None:
        new = self.words.missing(words)
        if not new:
            return
        data = [word.encode() for word in new]
        codes, ends = np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data])
        symbols = self.inner[codes]
        symbols[ends - 1] = self.final[codes[ends - 1]]
        symbols = symbols.tolist()
        for word, ids in zip(new, self.trees.merge([symbols[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())])):
            self.words.recent[word] = Encoded(" ".join(map(str, ids)), self.decode(ids), len(ids))

    def _learn(self, pieces: set[str]) -> None:
        new = self.pieces.missing(pieces)
        joined = _BREAK.join(new)
        odd = []
        if joined.count(_BREAK) >= len(new) or self.specials and self.specials.search(joined):
            odd = [p for p in new if _BREAK in p or self.specials and self.specials.search(p)]
        plain = list(set(new).difference(odd)) if odd else new
        split: list[list[str | int]] = self._split(plain) if plain else []
        for piece in odd:  # a special token is given by its id
            parts = self.specials.split(piece) if self.specials else [piece]
            split.append([w for part in parts for w in (
                [self.special[part]] if part in self.special else chain(*self._split(part.split(_BREAK))))])
        self._encode_words({word for words in split for word in words if isinstance(word, str)})
        for piece, words in zip([*plain, *odd], split):
            coded = [self.words.recent[w] if isinstance(w, str) else Encoded(str(w), self.names[w], 1) for w in words]
            self.pieces.recent[piece] = coded[0] if len(coded) == 1 else Encoded(
                " ".join([c.ids for c in coded]), " ".join([c.decoded for c in coded]), sum(c.count for c in coded))

    def encode(self, texts: list[str]) -> list[list[Encoded]]:
        """The encoded words of each text. White space never reaches a token, so any single space may cut."""
        split = [text.split(" ") for text in texts]
        self._learn({piece for pieces in split for piece in pieces})
        return [[e for e in map(self.pieces.recent.__getitem__, pieces) if e.count] for pieces in split]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by single spaces, special tokens included."""
        return " ".join(self.names[i] for i in ids)


@lru_cache(maxsize=2)
def word_bpe(tokenizer_file: str) -> WordBpe:
    """The worker's encoder for a vocabulary, kept from task to task."""
    return WordBpe(tokenizer_file)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every whole text.

    ``ids`` are decimal, joined by one space; ``decoded`` is their text. A null text counts
    as empty and has no tokens; equal rows give equal results; other columns are ignored.
    No row leaves its partition.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_bpe(tokenizer_file)
        for batch in by_text_size(batches):
            texts = coder.encode(batch.column("text").to_pylist())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([sum(e.count for e in words) for words in texts], pa.int64()),
                 pa.array([" ".join([e.ids for e in words]) for words in texts], pa.string()),
                 pa.array([" ".join([e.decoded for e in words]) for words in texts], pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded string")
