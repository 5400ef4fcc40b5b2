"""The filter audit against plain loops over rows that the tests make up."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from lakeshore.llm import filter_audit

COLUMNS = "doc_id long, text string, lang string, failed string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def failures(rows):
    """The letters of the filters that each row fails."""
    out = []
    for doc_id, text, _, _ in rows:
        text = text or ""
        words = words_of(text)
        bad = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(doc_id is not None and i is not None and i < doc_id and (t or "") == text for i, t, _, _ in rows),
        }
        out.append({k for k, v in bad.items() if v})
    return out


def made_up_rows():
    rng = random.Random(8)
    texts = [None, "", " \n", "A", "x" * 5000, "é́ ★ A" * 50, "word " * 120, " ".join(map(str, range(150))), "|" + " ".join(map(str, range(150)))]
    texts += [" ".join(rng.choices(["ab", "Ab", "é" * 40, "x" * 70 + "y", "x" * 70 + "z", *map(str, range(300))], k=rng.choice([20, 140]))) for _ in range(60)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "kept out") for i in range(250)]
    return rows + rows[:3] + [(None, "word " * 120, "en", None)] * 2


def test_one_pass_counts_equal_plain_python():
    texts = [t for _, t, _, _ in made_up_rows()]
    counted = np.array([c.to_pylist() for c in filter_audit.text_counts(pa.array(texts))]).T.tolist()
    for text, found in zip(texts, counted, strict=True):
        text = text or ""
        words = words_of(text)
        assert found == [len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))]


def test_words_of_equal_hash_are_told_apart():
    data = np.frombuffer(b"aa ab aa abcdefghi abcdefghj", np.uint8)
    starts, ends = np.array([0, 3, 6, 9, 19]), np.array([2, 5, 8, 18, 28])
    text = np.zeros(5, np.int64)
    assert filter_audit.distinct_words(data, starts, ends, text, 1, hashes=np.zeros(5, np.uint64)).tolist() == [4]


def test_every_order_equals_filtering_step_by_step(spark):
    rows = made_up_rows()
    failed = filter_audit.failed_filters(spark.createDataFrame(rows, COLUMNS).repartition(5))
    assert failed.columns == ["doc_id", "lang", "failed"]
    marked = failed.selectExpr("coalesce(lang, '') part", "failed", "doc_id % 2 = 0 good", "doc_id % 3 = 0 toxic")
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit(marked).collect()}
    assert len(found) == 3 * 600
    bad = failures(rows)
    for part in ("", "en", "de"):
        own = [(i, b) for (i, _, lang, _), b in zip(rows, bad, strict=True) if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, b in left if name in b]
                left = [(i, b) for i, b in left if name not in b]
                removed_by[name] += len(gone)
                r = found[part, order, step]
                assert (r.kept, r.removed, r.redundant) == (len(left), len(gone), sum(name in b for _, b in own) - len(gone))
                assert r.unique_fails == sum(b == {name} for _, b in own)
                assert r.good_lost == sum(i is not None and i % 2 == 0 for i in gone)
                assert r.toxic_lost == sum(i is not None and i % 3 == 0 for i in gone)
        assert all(found[part, order, order.index(n) + 1].shapley == removed_by[n] for order in ("ABCDE", "EDCBA") for n in "ABCDE")


def test_no_documents_give_no_parts(spark):
    none = filter_audit.failed_filters(spark.createDataFrame([], COLUMNS))
    assert filter_audit.audit(none.selectExpr("lang part", "failed", "true good", "true toxic")).count() == 0
