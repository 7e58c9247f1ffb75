"""Quality models and licence notices."""

import random
from collections import Counter
from functools import cache

import numpy as np

from vitrine.llm import boosted_rules, license_scan, preference, text_statistics
from vitrine.llm.labelled import labelled_features

SCHEMA = "text string, doc_id long, score string, quality string, license string"


def documents(spark, count=400):
    """Made-up prose, and made-up junk full of symbols or repeats, with their labels."""
    draw = random.Random(9)
    texts, labels = [], []
    for i in range(count):
        words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(80)]
        good = i % 4 != 0
        if not good:
            words = [w + "***" for w in words] if i % 8 else words[:4] * 20
        texts.append((" ".join(words) + ".", i, "x", "y", "z"))
        labels.append((i, int(good), 0))
    return (spark.createDataFrame(texts, SCHEMA),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: g for i, g, _ in labels})


def test_repeated_words_match_counting_windows():
    draw = random.Random(1)
    for size in (0, 4, 5, 6, 60, 3_000):
        for variety in (1, 3, 50, 10_000):
            codes = np.array([draw.randrange(variety) for _ in range(size)], np.int64)
            windows = Counter(tuple(codes[i:i + 5]) for i in range(size - 4))
            inside = {i + k for i in range(size - 4) if windows[tuple(codes[i:i + 5])] > 1 for k in range(5)}
            assert text_statistics.repeated_words(codes, variety) == len(inside)


def test_counts_of_a_text():
    counts = dict(zip(text_statistics.COUNTS, text_statistics.count_text("é# b\n\n \nc\nc\n\x0bé# b")))
    assert {k: counts[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")} == {
        "n_words": 6, "word_chars": 8, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 0}
    assert np.isfinite(text_statistics.features(np.array([text_statistics.count_text("")]))).all()


def test_both_models_learn_quality(spark):
    docs, labels, good = documents(spark)
    scored = preference.score_quality(docs, labels).collect()
    unseen = [r for r in scored if r.held_out]
    assert len(scored) == 400 and 40 < len(unseen) < 120
    assert np.mean([r.predicted == good[r.doc_id] for r in unseen]) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)
    judged = boosted_rules.judge(docs, labels).collect()
    assert np.mean([r.kept == bool(good[r.doc_id]) for r in judged]) > 0.97
    kept = preference.keep_good(docs, labels)
    assert kept.columns == docs.columns and 280 < kept.count() < 320


def test_preferences_are_learned_from_all_labels(spark):
    docs, labels, good = documents(spark, 60)
    counts = text_statistics.count_texts(docs).localCheckpoint()
    number = sum(good.values())
    rows = counts.join(labels, "doc_id")
    pairs = preference._preferences(rows, number, 60 - number).collect()
    assert len(pairs) == max(number, 60 - number)
    # Made-up documents differ in their letters, so all rows of counts with one label are found in the pairs.
    for side, quality in (("better", 1), ("worse", 0)):
        want = {tuple(r[c] for c in text_statistics.COUNTS) for r in rows.where(f"quality = {quality}").collect()}
        assert {tuple(r[f"{side}_{c}"] for c in text_statistics.COUNTS) for r in pairs} == want
    # Over 20,000 labels: the few bad documents among them count, wherever they stand.
    many = counts.where("doc_id = 1").crossJoin(spark.range(30_000).withColumnRenamed("id", "n"))
    many = many.withColumn("doc_id", many.n + 1_000).drop("n").unionByName(counts.where("doc_id = 4"))
    ranking = preference.learn(many, many.selectExpr("doc_id", "int(doc_id > 4) AS quality"))
    x = [text_statistics.features(np.array([counts.where(f"doc_id = {i}").first()[1:]])) for i in (1, 4)]
    assert ranking.scores(x[0])[0] > preference.CUT_SCORE > ranking.scores(x[1])[0]


def test_trees_are_monotonic_and_their_arrays_match_a_walk(spark):
    docs, labels, _ = documents(spark)
    x, good = labelled_features(docs, labels)
    good = np.where(np.random.default_rng(2).random(len(good)) < 0.2, 1 - good, good)  # noise that tempts the trees
    trees = boosted_rules.grow(x, good)
    for name in boosted_rules.FALLING:
        raised = np.repeat(x[:50], 30, axis=0)
        column = text_statistics.FEATURES.index(name)
        raised[:, column] = np.tile(np.linspace(0, 4, 30), 50)
        assert (np.diff(trees.scores(raised).reshape(50, 30), axis=1) <= 1e-12).all()
    total = trees.base
    for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
        node = 0
        while node < len(feature):
            node = 2 * node + 1 + int(x[7, feature[node]] > threshold[node])
        total += value[node - len(feature)]
    assert np.isclose(trees.scores(x)[7], 1 / (1 + np.exp(-total)))


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(None, 1, "x", "y", "z"), ("", None, "x", "y", "z"), ("a " * 20, 2, "x", "y", "z"),
                                  ("a " * 20, 2, "x", "y", "z")], SCHEMA)
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert [r.predicted for r in preference.score_quality(docs, none).collect()] == [1] * 4
    assert not any(r.kept for r in boosted_rules.judge(docs, none).collect())
    assert preference.keep_good(docs.limit(0), none).count() == 0
    assert boosted_rules.judge(docs.limit(0), none).count() == 0


def test_licence_notices_match_comparing_with_every_template(spark):
    texts = ["Some prose.\nReleased under the MIT license!\nMore.", "licensed under CC BY-NC 4.0", None, "", "the license",
             "Licensed under the Apache License, Version 2.0. And under CC BY 4.0.", "word " * 2_000,
             "This work is licensed under the GNU general public license, version 3."]
    docs = spark.createDataFrame([(t, i, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.license) for r in license_scan.find_licenses(docs).collect()}
    assert found == {(0, "MIT"), (1, "CC-BY-NC-4.0"), (5, "Apache-2.0"), (5, "CC-BY-4.0"), (7, "GPL-3.0")}

    bigrams = cache(license_scan.bigrams)

    def dice(a, b):
        a, b = bigrams(a), bigrams(b)
        return 2 * (a & b).total() / max(1, a.total() + b.total())

    matcher, draw = license_scan.Matcher(license_scan.TEMPLATES, 0.5), random.Random(3)
    for _, notice in license_scan.TEMPLATES * 10:
        words = notice.split()
        passage = " ".join(draw.choice([w, w, w, "other"]) for w in words)
        best = max(dice(passage, template) for _, template in license_scan.TEMPLATES)
        assert (matcher.best(passage) or ("", 0))[1] == (best if best >= 0.5 else 0)


def test_common_licence_notices_are_found():
    matcher = license_scan.Matcher(license_scan.TEMPLATES, license_scan.MIN_LIKENESS)
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
           "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n"
           "# (at your option) any later version.\n#\n# This program is distributed in the hope that it will be useful.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions\nare met:\n1. Redistributions of source code must retain the above copyright notice.\n")
    neither = ("3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote "
               "products derived from\nthis software without specific prior written permission.")
    for text, names in {
        "Licensed under the MIT License.": {"MIT"},
        "This project is licensed under the MIT License - see the LICENSE file for details.": {"MIT"},
        "This project is licensed under the Other License - see the LICENSE file for details.": set(),
        "This project is not licensed under the MIT License.": set(),
        "It isn't currently available under the\nMIT License. Released under the Apache License, Version 2.0.": {"Apache-2.0"},
        "SPDX-License-Identifier: NONE": set(), "SPDX-License-Identifier: NOASSERTION": set(),
        "This project is licensed under MIT.": {"MIT"}, "This project is licensed under Other.": set(),
        "This work is licensed under the GNU General Public License.": {"GPL"},
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */": {"GPL-2.0", "MIT"},
        gpl: {"GPL-3.0"}, bsd: {"BSD-2-Clause"}, bsd + neither: {"BSD-3-Clause"},
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
        "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": {"ISC"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "              GNU GENERAL PUBLIC LICENSE\n                Version 3, 29 June 2007\n\n Preamble": {"GPL-3.0"},
        "Some prose comes first. This work is licensed under the GNU\nGeneral Public License, version 3. More\nprose.": {"GPL-3.0"},
    }.items():
        assert set(matcher.scan(text)) == names, text
