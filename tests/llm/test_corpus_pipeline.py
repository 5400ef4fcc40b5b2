"""All stages of the corpus pipeline on made-up documents, with columns named like the operators' own."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from lakeshore.llm import toxicity

CLASHING = ["text_statistics", "toxicity", "first_id", "first_set", "shingle_set", "copies", "target", "source_size", "source_no", "total", "here", "due", "size", "salt", "place", "carried_columns", "time", "label", "score", "set_id"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sixty good documents, twenty toxic ones, twenty of low quality and a near copy of each good one."""
    rng, root = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    rows, labels = [], []
    for i in range(100):
        words = [f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(80)]
        if 60 <= i < 80:
            words[5::9] = ["zorkly"] * len(words[5::9])  # made up to stand for a toxic word
        text = "$$ ## !! " * 60 if i >= 80 else " ".join(words)
        rows.append((i, text, "en", "s" if i % 3 else None))
        labels.append((i, int(i < 80), int(60 <= i < 80)))
        if i < 60:
            rows.append((1000 + i, f"{text} more", "en", "t"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in CLASHING:
        documents = documents.selectExpr("*", f"doc_id * 2 as {name}")
    documents.repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_clean_documents_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        rows = docs.collect()
        assert all(r[c] == 2 * r.doc_id for r in rows for c in CLASHING)
        kept[name] = [r.doc_id for r in rows]
    clean = {*range(60), *range(1000, 1060)}
    assert len(clean - set(kept["quality"])) <= 2 and not set(kept["quality"]) & set(range(80, 100))
    assert len(clean - set(kept["toxicity"])) <= 6 and len(set(kept["toxicity"]) & set(range(60, 80))) <= 2
    assert len({i % 1000 for i in kept["near_duplicates"]}) == len(kept["near_duplicates"])
    assert {i % 1000 for i in kept["near_duplicates"]} == {i % 1000 for i in kept["toxicity"]}
    assert set(kept["mixing"]) <= set(kept["near_duplicates"]) and len(kept["mixing"]) > len(kept["near_duplicates"])


def test_the_whole_pipeline_packs_its_documents(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert len(packed) and packed.groupby("sequence_id").length.sum().max() <= 1024


def test_words_are_read_without_the_marks_around_them():
    texts = ['"zorkly" (zorkly)—zorkly, don\'t', "日本、語", "ไทย", None, "“é́x”"]
    words = toxicity.spoken(pa.array(texts))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    assert found == ["zorkly", "zorkly", "—", "zorkly", "don't", *"日本、語", *"ไทย", "“", "é́x", "”"]
    buckets, each, text = toxicity.features(pa.array(texts[:1]))
    assert len({tuple(buckets[each[i]]) for i in (0, 1, 3)}) == 1
