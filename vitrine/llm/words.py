"""Token ids of whole texts, with every distinct word encoded once per worker.

A BPE tokenizer never merges across the start of a word, so the ids of a text
are the ids of its words in order. Texts are cut at single spaces; the
``tokenizers`` library encodes each new piece and a bounded cache keeps the
result as little-endian unsigned 32-bit ids. Pieces that hold other white space,
punctuation or special tokens stay whole, so the library sees them as they are.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000
ID_BYTES = 4
# A cut needs a character before the space that is surely no white space:
# a run of white space is split by rules that look at the whole run.
_CUT = re.compile(r"(?<=\S) ")


class WordCache:
    """Values of up to ``limit`` words, from which words that don't come back drop out.

    ``recent`` holds the words seen lately. Once it has half of the limit, it starts anew
    and takes a word over from before when the word is seen again.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.recent: dict = {}
        self.before: dict = {}

    def missing(self, words: set[str]) -> list[str]:
        """Those of ``words`` that need a value; all others are in ``recent`` then."""
        new = words.difference(self.recent)
        if len(self.recent) + len(new) > self.limit // 2:
            self.recent, self.before = {}, self.recent
            new = words
        before = self.before
        self.recent.update([(w, before[w]) for w in new if w in before])
        return [w for w in new if w not in before]


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``cached_words`` bounds the memory.
    """

    def __init__(self, tokenizer_file: str, cached_words: int = CACHED_WORDS):
        # Spark runs one worker per core, so the library's own threads stay off.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = WordCache(cached_words)

    def _encode(self, pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        new = self.cache.missing(words)
        # A word stands for itself and the space before it. None marks a word that
        # is empty or ends in white space: there the text needs the careful cut.
        self.cache.recent.update(zip(new, self._encode([" " + w for w in new])))
        self.cache.recent.update((w, None) for w in new if not w or w[-1].isspace())

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.split(" ") for text in texts]
        self._learn({word for words in split for word in words[1:]})
        heads = self._encode([words[0] for words in split])
        out = []
        for text, words, head in zip(texts, split, heads):
            if not words[0] or words[0][-1].isspace():
                out.append(self._careful(text))
                continue
            try:
                out.append(head + b"".join(map(self.cache.recent.__getitem__, words[1:])))
            except TypeError:
                out.append(self._careful(text))
        return out

    def _careful(self, text: str) -> bytes:
        first, *rest = _CUT.split(text)
        missing = [w for w in dict.fromkeys(rest) if self.cache.recent.get(w) is None]
        own = dict(zip(missing, self._encode([" " + w for w in missing])))
        return self._encode([first])[0] + b"".join(own[w] if w in own else self.cache.recent[w] for w in rest)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(tokenizer_file)
