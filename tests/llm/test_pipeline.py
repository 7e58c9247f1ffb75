"""The corpus pipeline as a whole, over a small table with null, repeated and missing ids."""

import os
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_what_is_clean(spark, tmp_path):
    draw = random.Random(31)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(4_000)]

    def prose(n):  # made-up sentences
        return " ".join(" ".join(draw.choices(words, k=draw.randint(6, 14))).capitalize() + "." for _ in range(n))

    good = [prose(draw.randint(6, 20)) for _ in range(60)]
    junk = [" ".join(["#### $$$ ||| 777!!"] * 30) for _ in range(20)]
    passage = prose(9)
    rows = [(i, t) for i, t in enumerate(good + junk)]
    rows += [(200, good[3]), (3, good[3]), (None, good[4]), (None, "Own words without a number. " + prose(8)),
             (201, good[5] + " tail"), (202, passage + " " + prose(7)), (203, prose(7) + " " + passage), (204, None), (205, "")]
    spark.createDataFrame([(i, t, "xx", "made up", len(t or "")) for i, t in rows], COLUMNS).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append(docs.collect())
    judged, single, apart, clean, packed = kept
    assert not {r.doc_id for r in judged} & set(range(60, 80)) and {r.doc_id for r in judged} >= set(range(60))
    texts = [r.text for r in single]
    assert len(texts) == len(set(t or "" for t in texts)) and 200 not in {r.doc_id for r in single}
    assert set(range(60)) <= {r.doc_id for r in apart} and 201 not in {r.doc_id for r in apart}
    left = {r.doc_id: r for r in clean}
    assert left[202].text.startswith(passage[:200]) and passage[100:300] not in left[203].text
    assert all(left[i].text == good[i] for i in range(60)) and left[203].n_chars == len(left[203].text)
    assert {r.doc_id for r in packed} == set(left) and None in left
    assert all(r.offset + r.length <= 2048 for r in packed)
    again = corpus_pipeline.run(spark, str(tmp_path))
    assert again.count() == len(packed) and os.path.exists(f"{tmp_path}/4")
