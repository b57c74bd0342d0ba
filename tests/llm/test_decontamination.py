"""Benchmark passages against a plain search of every window in every text."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinder.llm import decontamination
from cinder.sources.tables import load_table
from tests.conftest import data_folder

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def plain_hits(texts: list[str | None], items: list[tuple]) -> list[tuple[int, int, list[str]]]:
    """Words, hit words and items of every text, looking each window up in a dictionary."""
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        found = plain_words(text)
        length = min(10, len(found))
        for i in range(len(found) - length + 1 if length else 0):
            windows.setdefault(tuple(found[i:i + length]), set()).add(item_id)
    lengths, out = {len(w) for w in windows}, []
    for text in texts:
        found, hit, ids = plain_words(text), set(), set()
        for length in lengths:
            for i in range(len(found) - length + 1):
                owners = windows.get(tuple(found[i:i + length]))
                if owners:
                    hit.update(range(i, i + length))
                    ids |= owners
        out.append((len(found), len(hit), sorted(str(i) for i in ids if i is not None)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents_match_the_plain_search(spark, scale):
    folder = data_folder(scale)
    docs = [tuple(r) for r in load_table(spark, folder, "documents").select("doc_id", "text").toLocalIterator()]
    items = [tuple(r) for r in load_table(spark, folder, "benchmark").select("item_id", "text").toLocalIterator()]
    expected = [(doc_id, words, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
                for (doc_id, _), (words, hit, ids) in zip(docs, plain_hits([t for _, t in docs], items), strict=True)]
    found = [tuple(r) for r in decontamination.contaminated_documents(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert any(row[5] for row in found)


def test_few_words_many_repeats_and_several_blocks(spark, monkeypatch):
    """Texts over four words have long lists of positions; items come in blocks, and one text is longer than a segment."""
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(["a", "b", "É", "7"], size)) for size in (0, 1, 9, 10, 11, 400, 3000, 700_000)] + [None, " - ", "b"]
    items = [(i, " ".join(draw.choice(["A", "b", "É", "7"], size))) for i, size in enumerate((0, 3, 9, 10, 12, 30, 60))] + [(None, "b b"), (9, None)]
    monkeypatch.setattr(decontamination, "PHRASES_PER_PASS", 20)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, n_hit string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.mark_contamination(docs, table)
    assert found.columns == ["text", "n_words", "n_hit", "hit_items"]
    assert sorted(((r.text or "", r.n_words, r.n_hit, r.hit_items) for r in found.collect()), key=str) == sorted(
        ((t or "", *hits) for t, hits in zip(texts, plain_hits(texts, items), strict=True)), key=str)
    clean = decontamination.without_passages(docs, table)
    assert clean.columns == docs.columns
    assert clean.count() == sum(hit == 0 for _, hit, _ in plain_hits(texts, items))
    assert decontamination.without_passages(docs.limit(0), table).count() == 0


def test_phrases_and_near_words_with_their_places(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [(1, f"x {item} y"), (1, "z " + " ".join(item.split()[::-1])), (None, item), (2, item.replace("ten", "two"))]
    found = decontamination.find_matches(spark.createDataFrame(texts, "doc_id long, text string"),
                                         spark.createDataFrame([("i", item)], "item_id string, text string"))
    phrases = found.filter("kind = 'phrase'").select("doc_id", "item_id", "position")
    assert sorted(map(tuple, phrases.collect()), key=str) == [(1, "i", 1), (None, "i", 0)]
    near = found.filter("kind = 'near'").groupBy("doc_id").agg(F.count("*").alias("n"))
    assert {r.doc_id: r.n for r in near.collect()} == {1: 2, None: 1}
