"""Corpus operators against brute force and the tokenizer libraries, odd rows included."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeshore.llm import inner_products, mixing, packing, piece_counts, piece_texts, quality, similar_texts, similar_vectors, token_files, toxicity, url_rules
from lakeshore.llm.tokens import TextEncoder, tokenizer_path

ODD_TEXTS = [None, "", " ", "a", "\n\n a  b\tc \n", "don't (stop) it's'LL 12,5", "é̀ Σ ΑΣ. ½²x", "a\xa0 b 　c", "\x1c a\x1fb\x85 c", "😀👍🏽 z", "x" * 3000, "ab " * 4000, "<|endoftext|> x<|endoftext|>", "▁ ▁▁a▁b ▁", "x;\r\n {\r\r\n"]
COLUMNS = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, repeated rows and a column that clashes with a result."""
    rows = [(i // 2, t, "s", "big") for i, t in enumerate(ODD_TEXTS * 2)] + [(None, "some text", None, None)] * 2
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(name):
    encoder = TextEncoder(tokenizer_path(name))
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choices(" \n\t\xa0 ab'sé.,12½İ", k=40)) for _ in range(300)]
    ids, at = encoder.encode(pa.array(texts))
    for i, t in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, t


def test_token_files_return_all_documents_in_order(spark, odd, none, scratch_dir):
    path = tokenizer_path("word_bpe_49k.json")
    encoder = TextEncoder(path).tokenizer
    token_files.write_token_files(odd, f"{scratch_dir}/odd", path, 1)
    rows = token_files.read_token_files(spark, f"{scratch_dir}/odd").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd.collect()), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    expected = Counter((r.doc_id, np.array([*encoder.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in odd.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == expected
    token_files.write_token_files(none, f"{scratch_dir}/none", path, 1)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_packing_keeps_every_id_once_without_gaps(spark, odd, none):
    path = tokenizer_path("byte_bpe_50k.json")
    encoder = TextEncoder(path).tokenizer
    single = odd.where("doc_id is not null").dropDuplicates(["text"]).selectExpr("xxhash64(text) doc_id", "text").coalesce(1)
    pieces = packing.pack(single, path, 0, 64).toPandas()
    for r in single.collect():
        own = pieces[pieces.doc_id == r.doc_id].sort_values("start")
        assert b"".join(own.ids) == np.array([*encoder.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
    fills = []
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        fills.append(sequence.length.sum())
    assert max(fills) <= 64 and sum(f < 64 for f in fills) <= 1
    assert packing.pack(none, path, 0).count() == 0


def test_packing_cuts_copies_that_fill_no_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "WAITING", 100)
    copies = spark.range(700).selectExpr("id doc_id", "repeat(' a', 39) text").coalesce(1)
    pieces = packing.pack(copies, tokenizer_path("byte_bpe_50k.json"), 0, 64).toPandas()
    fills = pieces.groupby("sequence_id").length.sum()
    assert fills.max() == 64 and (fills < 64).sum() <= 1 and fills.sum() == 700 * 40
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and len(b"".join(own.ids)) == 4 * 40


def test_fullest_window_equals_trying_all_subsets():
    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        taken, fill = packing.fullest(Counter(lengths), 40)
        reach = {max(lengths)}
        rest = sorted(lengths)[:-1]
        for x in rest:
            reach |= {y + x for y in reach if y + x <= 40}
        assert fill == max(reach) == sum(k * n for k, n in taken.items())
        assert all(n <= lengths.count(k) for k, n in taken.items())


def test_piece_counts_equal_the_library(odd, none):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices("  \nthearing▁é12½", k=60)) for _ in range(300)] + ["the" * 300 + " " * 500]
    assert piece_counts.PieceCounter(path).count(pa.array(texts)).tolist() == [len(model.encode(t or "")) for t in texts]
    rows = piece_counts.count_tokens(odd, path).collect()
    assert len(rows) == odd.count() and piece_counts.count_tokens(none, path).count() == 0


def test_prefix_table_equals_the_library_both_ways(spark, odd, none):
    path = tokenizer_path("piece_bpe_32k.model")
    own = piece_texts.PieceTexts(path)
    rng = random.Random(6)
    texts = ODD_TEXTS + ["".join(rng.choices("  \n\rthearing▁é12½;{}", k=60)) for _ in range(500)] + ["the" * 3000 + " " * 500]
    ids, at = own.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [own.model.encode(t or "") for t in texts]
    strange = [[rng.choice([0, 1, 2, 3, 198, 259, 300, 1318, 28705, rng.randrange(32000)]) for _ in range(rng.randrange(7))] for _ in range(500)]
    assert [own.decode(pa.array([x], pa.list_(pa.int32())))[0].as_py() for x in strange] == [own.model.decode(x) if x else "" for x in strange]
    encoded = piece_texts.encode_pieces(odd.withColumn("ids", odd.doc_id), path)
    for a, b in zip(odd.collect(), piece_texts.decode_pieces(encoded, path).collect(), strict=True):
        assert (b.doc_id, b.source, b.ids) == (a.doc_id, a.source, own.model.encode(a.text or "", add_eos=True))
        assert b.text == (a.text or "").replace("▁", " ")
    assert piece_texts.decode_pieces(piece_texts.encode_pieces(none, path), path).count() == 0


def test_mix_meets_targets_in_whole_copies(spark, odd, none):
    rng = random.Random(5)
    rows = [(i, "w " * (40 if i % 3 else rng.randint(0, 300)), f"s{min(i % 7, 3)}" if i % 11 else None, None) for i in range(900)]
    documents = spark.createDataFrame(rows, COLUMNS).repartition(5)
    mix = mixing.mix(documents).toPandas()
    assert mix.copies.between(0, 2).all() and len(mix) == 900
    taken = (mix.copies * mix["size"]).groupby(mix.source.fillna("~")).sum()
    goal = mix.groupby(mix.source.fillna("~")).target.first()
    assert ((taken - goal).abs() <= 41).all()
    assert abs(goal.sum() - 1.5 * mix["size"].sum()) < 1
    again = mixing.mix(documents.repartition(2)).toPandas()
    assert Counter(zip(mix.doc_id, mix.copies)) == Counter(zip(again.doc_id, again.copies))
    assert mixing.mix(odd, keep_text=True).count() == odd.count() and mixing.mix(none).count() == 0


def jaccard_components(rows, size, percent):
    """Component of each distinct word sequence by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = [w for w in (text or "").lower().split(" ") if w]
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and label[j] < label[i] and 100 * len(a & b) >= percent * len(a | b):
                    label[i], changed = label[j], True
    return {(i, len(s), c) for (i, _), s, c in zip(rows, sets, label)}


def test_similar_texts_equal_all_pairs(spark, odd, none, monkeypatch):
    monkeypatch.setattr(similar_texts, "TEXTS_PER_BLOCK", 16)  # so that a group of copies is cut into blocks
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=120)
    rows = []
    for i in range(160):
        text = [*base] if i < 90 else rng.choices(words, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3) if i < 90 else 0):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    rows += [(200 + i, rows[i][1]) for i in range(0, 160, 9)]
    found = similar_texts.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {tuple(r) for r in found} == jaccard_components(rows, 3, 90)
    kept = similar_texts.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(r.doc_id for r in kept) == sorted(i for i, n, c in jaccard_components(rows, 3, 90) if i == c)
    assert similar_texts.join_similar(odd).count() == odd.count() and similar_texts.join_similar(none).count() == 0
    assert similar_texts.one_of_each(odd).columns == odd.columns


def test_no_link_at_the_threshold_is_lost(spark):
    rng = random.Random(9)
    rows = []
    for i in range(0, 10_000, 2):
        n = rng.choice([4, 8, 9, 18, 27, 36])  # with n // 9 or no words replaced, and one added for 4 and 8, they share 80 % or more
        words = [f"w{i}x{k}" for k in range(n)]
        other = [*words, "more"] if n < 9 else [f"v{i}x{k}" if k < n // 9 else w for k, w in enumerate(words)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(other))]
    found = similar_texts.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_similar_sets_have_a_common_part():
    rng = np.random.default_rng(10)
    for percent in (50, 80, 90):
        for _ in range(3000):
            n = int(rng.integers(1, 300))
            a = rng.integers(0, 2**64, n, dtype=np.uint64)
            gone = int(rng.integers(0, n - -(-n * percent // 100) + 1))
            new = (100 * (n - gone) - percent * n) // percent
            b = np.append(a[gone:], rng.integers(0, 2**64, int(rng.integers(0, new + 1)), dtype=np.uint64))
            if gone or len(b) > n:
                assert np.intersect1d(*(similar_texts.common_parts(np.sort(x), percent) for x in (a, b))).size, (percent, n, gone, len(b))


def test_different_texts_with_one_id_all_stay(spark):
    rng = random.Random(7)
    rows = [(i // 40, " ".join(f"w{rng.randrange(500)}" for _ in range(30))) for i in range(80)]
    rows.append((0, rows[70][1]))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in similar_texts.one_of_each(documents).collect()) == sorted({text: (i, text) for i, text in rows}.values())
    assert Counter(r.component_id for r in similar_texts.join_similar(documents).collect()) == {0: 42, 1: 39}


def vectors(spark, rng, n=400, width=24):
    x = rng.normal(size=(n, width))
    for i in range(0, n, 4):
        x[i + 1] = x[i] + rng.normal(size=width) * rng.uniform(0, 0.6)
    x[5] = x[4]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(n, None), (n + 1, [0.0] * width), (n + 2, [None] * width), (n + 3, [float("nan")] * width), (n + 4, []), (n + 5, [1e200] * width)]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def smallest_linked(linked: np.ndarray) -> list[int]:
    """The smallest row that the links of a symmetric matrix reach from each row."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked | np.eye(len(linked), dtype=bool), label, len(linked)).min(1)
        if (new == label).all():
            return label.tolist()
        label = new


def test_near_vectors_equal_all_cosines(spark):
    x, frame = vectors(spark, np.random.default_rng(1))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    links, smallest = linked.sum(1) - 1, smallest_linked(linked)
    rows = {r.vec_id: r for r in similar_vectors.near_vectors(frame).collect()}
    assert len(rows) == 406 and all(rows[i].n_links == 0 and rows[i].kept for i in range(400, 406))
    assert [(rows[i].n_links, rows[i].component_id, rows[i].kept) for i in range(400)] == [(links[i], smallest[i], smallest[i] == i) for i in range(400)]
    assert similar_vectors.near_vectors(frame.limit(0)).count() == 0


def test_few_links_near_the_threshold_are_missed_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "ROWS_PER_CELL", 100)
    monkeypatch.setattr(similar_vectors, "ROWS_PER_BLOCK", 64)
    rng = np.random.default_rng(5)
    x, away = rng.normal(size=(2, 1000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = rng.uniform(0.88, 0.92, (1000, 1))
    y = cosine * x + np.sqrt(1 - cosine**2) * away
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([x, y]))], "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in similar_vectors.near_vectors(frame).collect()}
    found = [rows[i + 1000].component_id == i and rows[i].n_links == 1 for i in range(1000)]
    near = cosine[:, 0] >= 0.9
    assert not np.any(np.array(found) & ~near)
    assert np.mean(np.array(found)[near]) >= 0.99


@pytest.mark.parametrize("least", [1, 7, 8, 12, 20])
def test_collisions_equal_counting_every_pair(least):
    rng = np.random.default_rng(least)
    rows, others = rng.integers(0, 20, (70, 20)) / 4, rng.integers(0, 20, (130, 20)) / 4
    i, j = similar_vectors.colliding(rows, others, 1.0, least)
    expected = np.argwhere((np.abs(rows[:, None] - others) <= 1.0).sum(2) >= least)
    assert sorted(zip(i.tolist(), j.tolist(), strict=True)) == [tuple(p) for p in expected.tolist()]


def test_tree_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "PAGE", 16)
    monkeypatch.setattr(inner_products, "ROWS_PER_SHARD", 150)
    rng = np.random.default_rng(2)
    x = rng.integers(-9, 9, (500, 6))
    x[100:200] = x[7]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())] + [(900, None), (None, [1] * 6)], "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in inner_products.largest_products(frame, frame.where("vec_id % 20 = 0"), 5).collect()}
    assert len(found) == 25 * 5
    for q in range(0, 500, 20):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(500), -score)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, score[i]) for i in best]
    assert inner_products.largest_products(frame.limit(0), frame.limit(0), 5).count() == 0


def test_url_rules_equal_trying_every_rule(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    hosts = ["example.com", "www.Example.com", "a.www.example.com", "notexample.com", "x.net", "com", "net", "org", "com.org", ""]
    urls = [f"http://{h}{p}{q}" for h in hosts for p in ("", "/", "/en", "/en/", "/en/a/b", "/es/1") for q in ("", "?a=/en/", "#x")] + [None, "", "no scheme/en/", "://", "http://a\nb.com/en/"]
    rows = url_rules.judge(spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id int, url string, rule int"), rules).collect()
    assert len(rows) == len(urls)
    for r in rows:
        rest = r.url.split("://", 1)[1] if r.url and "://" in r.url else ""
        cut = min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])
        host, slash, path = rest[:cut].partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow"))), r.url


def test_quality_and_toxicity_learn_and_take_odd_rows(spark, odd, none):
    rng = random.Random(8)
    words = ["stone", "river", "cloud", "green", "walks", "under", "light", "paper"]
    rows = []
    for i in range(400):  # "zorkly" and its forms are made up to stand for toxic words
        text = rng.choices(words, k=60)
        if i % 4 == 0:
            text[rng.randrange(60)] = "zork" + rng.choice(["ly", "ing", "ed", "s"])
        if i % 5 == 0:
            text = [w + "$$$" for w in text]
        rows.append((i, " ".join(text), "s", None))
    documents = spark.createDataFrame(rows, COLUMNS)
    learnt = lambda label: spark.createDataFrame([(i, int(label(i))) for i in range(400) if zlib.crc32(str(i).encode()) % 5], "doc_id long, label int")
    unseen = {i for i in range(400) if not zlib.crc32(str(i).encode()) % 5}
    good = learnt(lambda i: i % 5 != 0)
    assert {r.doc_id for r in quality.score(documents, good).collect() if r.doc_id in unseen and r.score >= 0.5} == {i for i in unseen if i % 5}
    toxic = learnt(lambda i: i % 4 == 0)
    found = {r.doc_id for r in toxicity.score(documents, toxic).collect() if r.doc_id in unseen and r.toxicity >= 0.5}
    assert len(found ^ {i for i in unseen if i % 4 == 0}) <= 0.1 * len(unseen)
    for score in (quality.score, toxicity.score):
        assert score(odd, good).count() == odd.count()
        assert score(odd, good.limit(0)).count() == odd.count()
        assert score(none, good).count() == 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choice(words, 40)) for _ in range(6)]
    label = np.array([0, 1, 0, 1, 1, 0])
    buckets, each, text = toxicity.features(pa.array(texts))
    at, owner = toxicity.windows(text, 6)
    model, _ = toxicity.started(buckets, each, text, label, rng)
    model = {k: v.astype(np.float64) for k, v in model.items()}
    some, inside = buckets[each[at.T]], at.T >= 0
    slopes = toxicity.gradients(model, some, label[owner], inside)

    def loss() -> float:
        x = np.concatenate([model["words"][some[..., 0]], model["starts"][some[..., 1:]].sum(2)], 2) * inside[..., None]
        states = np.concatenate([toxicity.read(model, s, x @ model[f"{s}_in"] + model[f"{s}_bias"], False)[0] for s in ("ahead", "back")], 2).astype(np.float64)
        logit = toxicity.pooled(model, states, inside)[0]
        return float(np.mean(np.logaddexp(0, logit) - label[owner] * logit))

    for name in ("ahead_gates", "back_new", "ahead_in", "back_bias", "look", "out"):
        i = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        value = model[name][i]
        model[name][i] = value + 1e-2
        high = loss()
        model[name][i] = value - 1e-2
        assert (high - loss()) / 2e-2 == pytest.approx(slopes[name][i], rel=0.05, abs=1e-4), name
        model[name][i] = value


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_path("a.json", "/some/folder") == os.path.join("/some/folder", "a.json")
