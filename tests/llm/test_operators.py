"""Training-data operators against plain versions, on small made-up texts, vectors and URLs with odd rows among them."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinder.llm import class_model, decontamination, embeddings, lines, ngram_join, packing, private, quality, reputation, sharding

WORDS = [a + b for a in ("ka", "lo", "mi", "né", "tu") for b in ("ra", "sel", "dor", "vin", "pa", "qu")]
TEXTS = "doc_id long, text string, score string"


def sentence(seed: int, size: int) -> list[str]:
    return list(np.random.default_rng(seed).choice(WORDS, size))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, repeated rows and ids, nulls, blanks and one long text, with a column that clashes."""
    base = sentence(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [(1, " ".join(base), "x"), (2, " ".join(near), "x"), (3, " ".join(base).upper(), None), (3, " ".join(base), "x"),
            (4, None, None), (5, "", "x"), (6, " \n\t ", "x"), (None, "one two", "x"), (7, "one two", "x"), (7, "one two", "x"),
            (8, "\n".join(" ".join(sentence(s, 12)) for s in range(300)), "x")]
    return rows + [(20 + s, " ".join(sentence(50 + s, 40)), "x") for s in range(20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, TEXTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], TEXTS)


def components(size: int, linked) -> list[int]:
    root = list(range(size))
    for i in range(size):
        for j in range(i):
            if root[i] != root[j] and linked(i, j):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root


def test_similar_documents(docs, texts, nothing):
    def runs(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set()

    sets = [runs(t[1]) for t in texts]
    root = components(len(sets), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    least = {}
    for r, (doc_id, *_) in zip(root, texts, strict=True):
        least[r] = min(least.get(r, math.inf), math.inf if doc_id is None else doc_id)
    expected = [(t[0], len(s), least[r]) for t, s, r in zip(texts, sets, root, strict=True)]
    assert sorted(map(str, ngram_join.similar_documents(docs).toLocalIterator())) == sorted(
        f"Row(doc_id={a}, n_shingles={b}, component_id={c})" for a, b, c in expected)
    assert ngram_join.similar_documents(nothing).count() == 0


def test_benchmark_passages(spark, docs, texts):
    passage = texts[0][1].split()[30:45]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "ONE"), (3, None), (None, "two"), (1, "")], "item_id long, text string")
    marked = {(r.doc_id, r.text): r for r in decontamination.mark_contamination(docs, items).collect()}
    assert marked[1, texts[0][1]].n_hit == 15 and marked[1, texts[0][1]].hit_items == ["1"]
    assert (marked[7, "one two"].n_hit, marked[7, "one two"].hit_items) == (2, ["2"])
    assert (marked[4, None].n_words, marked[4, None].n_hit, marked[4, None].hit_items) == (0, 0, [])
    assert {r.n_hit for r in decontamination.mark_contamination(docs, items.limit(0)).collect()} == {0}
    shuffled = spark.createDataFrame([(9, " ".join(["z"] * 5 + passage[:10][::-1] + ["z"] * 5))], "doc_id long, text string")
    found = decontamination.find_matches(shuffled, items).collect()
    assert {(r.kind, r.item_id) for r in found} == {("near", "1")}


def test_lines_stay_once(docs, texts, nothing):
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == ["doc_id", "text", "score", "n_lines", "n_dropped"]
    rows = {(r.doc_id, r.n_lines): r for r in kept.collect() if r.doc_id in (1, 2, 4, 5, 8)}
    assert rows[1, 1].text == texts[0][1] and (rows[2, 1].text, rows[2, 1].n_dropped) == ("", 1)
    assert rows[4, 0].text is None and rows[5, 1].text == "" and rows[8, 300].text == texts[10][1]
    assert lines.drop_repeated_lines(nothing).count() == 0


def test_short_lines_stay_once(spark):
    docs = spark.createDataFrame([(1, "好的。\n\nyes\n \t"), (2, "no\n\n好的。\n \t")], "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_repeated_lines(docs).collect()} == {
        1: ("好的。\n\nyes\n \t", 0), 2: ("no\n\n \t", 1)}


def test_vectors(spark):
    random = np.random.default_rng(2)
    base = random.standard_normal((6, 16))
    near = [base[i % 6] + random.standard_normal(16) * random.choice([0.05, 0.1, 0.3]) for i in range(80)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(near)]
    rows += [(100 + i, rows[0][1], 0) for i in range(5)] + [(3, rows[3][1], 1), (201, rows[0][1], None), (202, None, 0), (203, [], 0),
                                                            (204, [0.0] * 16, 0), (205, [float("nan")] * 16, 0), (206, [None] * 16, 0)]
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) and label is not None for _, v, label in rows]

    def linked(i, j):
        if not (usable[i] and usable[j] and rows[i][2] == rows[j][2]):
            return False
        a, b = np.array(rows[i][1]), np.array(rows[j][1])
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93

    root = components(len(rows), linked)
    least = {r: min(row[0] for row, other in zip(rows, root, strict=True) if other == r) for r in root}
    expected = [(row[0], sum(linked(i, j) for j in range(len(rows)) if i != j), least[root[i]]) for i, row in enumerate(rows)]
    schema = "vec_id long, embedding array<double>, label int"
    found = embeddings.near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == sorted(expected)
    assert embeddings.near_vectors(spark.createDataFrame([], schema)).count() == 0


def test_vector_links_count_once_in_any_order(spark, monkeypatch):
    random = np.random.default_rng(4)
    rows = []
    for i in range(200):
        vector = random.standard_normal(64)
        rows += [(2 * i, vector.tolist(), 0), (2 * i + 1, (vector + 0.25 * random.standard_normal(64)).tolist(), 0)]
    # Rows of a group arrive in an order of their own in each group.
    monkeypatch.setattr(embeddings, "by_group", lambda df, group: df.repartition(group).sortWithinPartitions(group, F.xxhash64(group, "id")))
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5))
    assert {(r.vec_id, r.n_links, r.component_id) for r in found.collect()} == {(i, 1, i - i % 2) for i in range(400)}


def test_base_patterns_and_learned_identifiers(spark):
    # Invented contacts: known addresses teach the words before them, which then reveal a member number.
    known = [(i, f"é my contact: user{i}@mail.example.com and 10.0.0.{i}") for i in range(1, 40)]
    odd = [(50, "my contact: member-778 or +1 (555) 010-9999, card 4111 1111 1111 1111, not 4111111111111112 or 300.1.1.1"),
           (51, None), (51, ""), (52, "a@b.c_d@e.f")]
    found = private.personal_spans(spark.createDataFrame(known + odd, "doc_id long, text string")).collect()
    by_id = {i: {(r.kind, r.match, r.base) for r in found if r.doc_id == i} for i in (1, 50, 51, 52)}
    assert by_id[1] == {("email", "user1@mail.example.com", True), ("ip", "10.0.0.1", True)}
    assert by_id[50] == {("email", "member-778", False), ("phone", "+1 (555) 010-9999", True), ("card", "4111 1111 1111 1111", True)}
    assert by_id[51] == {(None, None, False)} and by_id[52] == {("email", "a@b.c", True), ("email", "_d@e.f", True)}
    assert all(r.text[r.start:r.end] == r.match for r in spark.createDataFrame(known, "doc_id long, text string").join(
        private.personal_spans(spark.createDataFrame(known, "doc_id long, text string")).drop("row"), "doc_id").collect())


def test_permutation_and_shards(spark, docs, texts):
    for size in (1, 2, 3, 24, 1000, 4097):
        assert sorted(sharding.permute(np.arange(size), size)) == list(range(size))
    sharded = sharding.shard_rows(docs.select("doc_id", "text"), ["doc_id", "text"], shards=4)
    slots = {}
    for row in sharded.collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and sum(map(len, slots.values())) == len(texts)
    again = sharding.shard_rows(docs.select("doc_id", "text").repartition(5), ["doc_id", "text"], shards=4)
    assert sorted(map(str, again.collect())) == sorted(map(str, sharded.collect()))


def test_ids_of_added_tokens_and_long_white_space(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    tokenizer = Tokenizer.from_file(path)
    end = "<|endoftext|>"
    # Made up for the test: the mark of an end inside texts, also parted by a border between two texts.
    texts = [end, f"a {end} b", f"{end}{end}", "", f"x {end}", end[:6], end[6:], f"<|{end}|> \n{end}\n", "a  b", "字　か\u2003な", "é\xa0é",
             "a" + " " * 3000 + "b", "a" + " \n" * 900 + "　b", " " * 2500, "\t" * 1500 + end, "　" * 1200 + "x", "zz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {}
    for piece in packing.pack(docs, path).orderBy("doc_id", "start").collect():
        found.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    for doc_id, text in enumerate(texts):
        assert found[doc_id] == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], repr(text[:40])
    long = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    assert packing.pack(long, path).groupBy().sum("length").first()[0] > 1


def test_packing_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=256).collect()
    fill, found = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert fill.get(p.sequence_id, 0) == p.offset
        fill[p.sequence_id] = p.offset + p.length
        found.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    assert max(fill.values()) <= 256
    for doc_id, text, _ in texts:
        if sum(t[0] == doc_id for t in texts) == 1:
            ids = [i for _, part in sorted(found[doc_id]) for i in part]
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack(nothing, path).count() == 0


def test_class_model(docs, texts, nothing):
    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    training = [t for _, text, _ in texts for t in tokens(text)]
    size, distinct = len(training), len(set(training))
    expected = sorted(sum(math.log10((training.count(t) + 1) / (size + distinct + 1)) for t in tokens(text)) for _, text, _ in texts)
    rows = class_model.score_texts(docs, docs).collect()
    assert np.allclose(sorted(r.base_score for r in rows), expected)
    assert {r.train_tokens for r in rows} == {size} and all(r.score < 0 and r.n_known == r.n_tokens for r in rows)
    untrained = class_model.score_texts(docs, nothing).collect()
    assert {r.n_known for r in untrained} == {0} and len(untrained) == len(texts)


def test_rare_words_get_the_class_of_their_neighbours(spark, monkeypatch):
    # Made-up words of two roles that take turns. Spelling tells nothing about the role, and 600 words are rare.
    random = np.random.default_rng(8)
    roles = [[f"w{i}" for i in part] for part in np.split(random.permutation(2400), 2)]
    common, rare = [part[:900] for part in roles], [part[900:] for part in roles]
    turns = [list(random.permutation(common[k] * 9 + rare[k] * 3)) for k in range(2)]
    mixed = [word for pair in zip(*turns, strict=True) for word in pair]
    training = spark.createDataFrame([(i, " ".join(mixed[i:i + 20])) for i in range(0, len(mixed), 20)], "doc_id long, text string")
    pairs = [(f"{common[0][i]} {rare[1][i]}", f"{rare[1][i]} {common[0][i]}") for i in range(300)]
    pairs += [(f"{rare[0][i]} {rare[1][i]}", f"{rare[1][i]} {rare[0][i]}") for i in range(300)] + [("w1 new", "new w1")]
    docs = spark.createDataFrame([(i, text) for i, pair in enumerate(pairs) for text in pair], "doc_id long, text string")
    found = {r.words: r.score for r in class_model.score_texts(docs.withColumn("words", F.col("text")), training).collect()}
    assert np.mean([found[right] > found[wrong] for right, wrong in pairs[:-1]]) > 0.98
    monkeypatch.setattr(class_model, "FREQUENT", 1700)  # the classes of the others are joined
    joined = {r.words: r.score for r in class_model.score_texts(docs.withColumn("words", F.col("text")), training).collect()}
    assert found.keys() == joined.keys() and np.allclose([found[t] for t in found], [joined[t] for t in found])


@pytest.mark.parametrize("step", [
    lines.drop_repeated_lines,
    lambda docs: class_model.score_texts(docs, docs),
    lambda docs: corpus_pipeline.keep_one_of_similar(docs.sparkSession, docs, ""),
], ids=["lines", "scores", "similar"])
def test_rows_are_found_again_when_files_are_split_anew(spark, docs, tmp_path, step):
    docs.repartition(4).write.parquet(str(tmp_path / "docs"))
    splits, found = "spark.sql.files.minPartitionNum", []
    try:
        for later in ("1", "100"):
            spark.conf.set(splits, "1")
            made = step(spark.read.parquet(str(tmp_path / "docs")))
            spark.conf.set(splits, later)
            found.append(sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in made.collect()))
    finally:
        spark.conf.unset(splits)
    assert found[0] == found[1]


def test_pipeline_drops_a_copy_with_a_fifth_more_text(spark):
    text = [f"word{i}" for i in range(120)]
    docs = spark.createDataFrame([(1, " ".join(text[:100])), (2, " ".join(text)), (3, " ".join(text[60:]))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs.coalesce(1), "").collect()} == {1, 3}


def test_quality_network(spark, nothing):
    good = [(i, " ".join(sentence(i, 60)) + ".") for i in range(150)]
    bad = [(1000 + i, "!! ".join(sentence(i, 60)).upper()) for i in range(150)]
    docs = spark.createDataFrame([*good, *bad, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad if i % 3], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    held_out = [(i, scores[i]) for i, _ in good + bad if i % 3 == 0]
    assert np.mean([(score >= 0.5) == (i < 1000) for i, score in held_out]) > 0.95
    assert scores[5000] == scores[5001] and 0 <= scores[5000] <= 1
    assert quality.score_quality(nothing, quality.train(nothing, labels)).count() == 0


def test_url_verdicts(spark):
    urls = ["http://a.example.org/es/1", "https://Example.ORG/en/1?x", "http://b.org/x", "http://b.org", "http://notexample.net/de/",
            "ftp://x.com/de/1#y", None, "no scheme", "http://bad.net/1"]
    pages = spark.createDataFrame([*enumerate(urls), *[(100 + i, "http://bad.net/2") for i in range(60)]], "page_id long, url string")
    outcomes = spark.createDataFrame([*[(100 + i, 0) for i in range(60)], (4, 1), (4, 1), (None, 1), (7, None)], "page_id long, good int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in reputation.judge_urls(pages, outcomes).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/1", "example.org/en/1", "block")
    assert found[2] == ("b.org", "/x", "org/", "allow") and found[3][:3] == ("b.org", "", None)
    assert found[5] == ("x.com", "/de/1", "com/de/", "block") and found[6][:3] == found[7][:3] == ("", "", None)
    assert found[8] == ("bad.net", "/1", None, "block") and len(found) == len(urls) + 60
    assert reputation.judge_urls(pages, outcomes.limit(0)).count() == len(urls) + 60
