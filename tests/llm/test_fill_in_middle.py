"""Fill-in-the-middle texts: units and cuts against plain string code, exact restoring, odd rows."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from vitrine.llm.fill_in_middle import PLAIN, PSM, SPM, Rates, arrange, join, rearrange, restore, unit_ends

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    """The expected row, with string slices."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), PLAIN, None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), SPM, len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), PSM, len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(st.sampled_from(" \t\n\x0b\x1c ab\U0001f600<>PSM")), st.data())
def test_units_and_restoring(text, data):
    assert unit_ends(text).tolist() == [m.end() for m in UNIT.finditer(text)]
    a, b = sorted(data.draw(st.tuples(*[st.integers(0, len(text))] * 2)))
    if not any(s in text for s in ("<P>", "<S>", "<M>")):
        for form in (PLAIN, PSM, SPM):
            assert join(restore(join(arrange(text, a, b, form)), form)) == text


def test_rows_equal_plain_strings(spark):
    odd = ["", " ", "one", " two words ", "a<S>b c d", "x <P", "\U0001f600 é\n\n", "many words " * 200_000]
    rows = [(i, odd[i % len(odd)] if i < 64 else f"text {i} of some\twords", i, "x") for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:2] + [(7, None, 0, "y"), (None, "no id here", 0, "z")],
                                 "doc_id long, text string, n long, form string")
    got = sorted(map(tuple, rearrange(docs).collect()), key=str)
    want = []
    for doc_id, text, *_ in docs.collect():
        text = text or ""
        row = plainly("" if doc_id is None else doc_id, text)
        want.append((doc_id, *row, *(hashlib.sha256(t.encode()).hexdigest() for t in (row[-1], text))))
    assert got == sorted(want, key=str)
    assert {r[2] for r in got} == {PLAIN, PSM, SPM}


def test_rates_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "a b c") for i in range(50)], "doc_id long, text string")
    assert {r.form for r in rearrange(docs, Rates(100, 0)).collect()} == {PSM}
    assert {r.form for r in rearrange(docs, Rates(0)).collect()} == {PLAIN}
    assert rearrange(docs.where("false")).collect() == []
