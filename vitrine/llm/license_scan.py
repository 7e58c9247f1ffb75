"""Finds licence notices in texts by likeness to licence templates.

Lines, sentences, clauses and paragraphs are normalised to lower-case words and compared with
the templates by the Dice coefficient of their word bigrams, 2 * shared / (a + b). For a
likeness t, a template of n bigrams can only match a passage of n * t / (2 - t) to
n * (2 - t) / t bigrams and shares n * t / (2 - t) of its own. Passages of other sizes are
never compared, nor are those without any of a template's longest bigrams, of which it can
miss only so many. SPDX tags name their licences outright. Notices that say "not" name none.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import by_text_size
from vitrine.llm.license_templates import TEMPLATES

MIN_LIKENESS = 0.8
_WORD = re.compile(r"[^\W_]+")
_BREAK = r"\n(?:[^\w\n]*\n)+"  # lines without a letter part paragraphs, in comments too
# Lines, sentences within lines, paragraphs, sentences over several lines, and their clauses.
_PASSAGES = tuple(map(re.compile, (r"\n", r"(?<=[.!?])\s+|\n", _BREAK, rf"{_BREAK}|(?<=[.!?])\s+",
                                   rf"{_BREAK}|(?<=[.!?;])\s+|\s[-\u2013\u2014]+\s|\s\(|\bunder(?: the terms of\b|(?= the\b))"
                                   r"|\W(?=(?:see|licensed|released)\b)")))

# SPDX-License-Identifier tags hold identifiers joined by operators.
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)")
_OPERATOR = re.compile(r"[ \t]+WITH[ \t]+[\w.+-]+|[ \t]+(?:AND|OR)[ \t]+|[()]+")
_NO_LICENSE = {"NONE", "NOASSERTION"}
# "not licensed under" and the like, up to the end of the sentence or paragraph.
_DENIAL = re.compile(r"(?:\b(?:not|never)|n['\u2019]t)\s+(?:\w+\s+){0,2}(?:licensed|released|distributed|available)\s+under\b"
                     r"(?:(?!\n\s*\n)[^.!?;])*", re.IGNORECASE)
_RANGE = re.compile(r"(-only|-or-later|\+)$")


def bigrams(text: str) -> Counter:
    """The word pairs of a text, letters and digits only, in lower case."""
    words = _WORD.findall(text.lower())
    return Counter(zip(words, words[1:]))


class Matcher:
    def __init__(self, templates: list[tuple[str, str]], likeness: float):
        """Templates without a word pair can't be compared and are left out."""
        self.likeness = likeness
        self.templates = [(name, pairs, pairs.total()) for name, text in templates if (pairs := bigrams(text))]
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, (_, pairs, size) in enumerate(self.templates):
            missed = size - max(1, math.ceil(size * likeness / (2 - likeness) - 1e-9))
            for pair in sorted(pairs, key=lambda p: (-len(p[0] + p[1]), p)):  # long words are rare in prose
                self.holders[pair].append(i)
                missed -= pairs[pair]
                if missed < 0:
                    break
        reach = (2 - likeness) / likeness
        sizes = [size for _, _, size in self.templates]
        self.shortest, self.longest = min(sizes, default=1) / reach, max(sizes, default=0) * reach

    def best(self, passage: str) -> tuple[str, float] | None:
        """The licence most like a passage, the first by name among equals."""
        # A bigram takes two characters at least.
        if len(passage) < 2 * self.shortest:
            return None
        words = _WORD.findall(passage.lower())
        size = len(words) - 1
        if not self.shortest <= size <= self.longest or self.holders.keys().isdisjoint(zip(words, words[1:])):
            return None
        pairs, found = Counter(zip(words, words[1:])), None
        for i in {i for pair in pairs if pair in self.holders for i in self.holders[pair]}:
            name, template, length = self.templates[i]
            if 2 * min(size, length) >= self.likeness * (size + length):
                score = 2 * (pairs & template).total() / (size + length)
                if score >= self.likeness and (found is None or (-score, name) < (-found[1], found[0])):
                    found = name, score
        return found

    def scan(self, text: str) -> dict[str, tuple[float, str]]:
        """For each licence in a text its likeness and the passage that is most like it."""
        found: dict[str, tuple[float, str]] = {}
        for tag in _TAG.finditer(text):
            for name in filter(None, _OPERATOR.split(tag[1])):
                if name not in _NO_LICENSE:
                    found.setdefault(_RANGE.sub("", name), (1.0, tag[0]))
        text = _DENIAL.sub("not", text)
        for passage in dict.fromkeys(p for cut in _PASSAGES for p in cut.split(text)):
            if (match := self.best(passage)) and match[1] > found.get(match[0], (0,))[0]:
                found[match[0]] = match[1], passage.strip()
        # The three clauses begin with the same sentence as the two.
        if "BSD-3-Clause" in found and "Redistribution and use" in found.get("BSD-2-Clause", (0, ""))[1]:
            del found["BSD-2-Clause"]
        # Parts of a GNU notice name the licence without its version.
        if any(name.startswith(("GPL-", "LGPL-", "AGPL-")) for name in found):
            found = {name: match for name, match in found.items() if name not in ("GPL", "LGPL", "AGPL")}
        return found


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  likeness: float = MIN_LIKENESS) -> DataFrame:
    """``doc_id, license, likeness, passage``: a row for each licence that a text names.

    ``templates`` are (identifier, notice) pairs; a licence may have several. Whole texts
    are read; a null or empty text names none. Repeated rows each give their own rows, other
    columns are ignored. No row leaves its partition.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates, likeness)
        for batch in by_text_size(batches):
            rows = [(doc_id, name, score, passage)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for name, (score, passage) in sorted(matcher.scan(text).items())]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.string()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                                  ["doc_id", "license", "likeness", "passage"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, "doc_id long, license string, likeness double, passage string")
