"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from cinder.llm import repeats
from cinder.sources.tables import load_table
from tests.conftest import data_folder


def plain_runs(words):
    """Every run by trying each period at each place; a stretch with a smaller period is no run of its own."""
    found = {}
    size = len(words)
    for period in range(1, size // 4 + 1):
        place = 0
        while place + period < size:
            end = place
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end - place + period
            if length >= max(6, 4 * period) and not any(
                    start <= place and place + length <= start + own for (start, own), other in found.items() if other < period):
                found[place, length] = period
            place = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def summary(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs = plain_runs(words)
    kept = [True] * len(words)
    for start, length, period in runs:
        kept[start + period:start + length] = [False] * (length - period)
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    return (len(runs), *best, 1000 * best[1] // best[2] if runs else None, digest("".join("%d,%d,%d\n" % r for r in runs)),
            digest(" ".join(w for w, k in zip(words, kept, strict=True) if k)))


def longest_lyndon(codes, place):
    """Up to the next smaller suffix."""
    return next((end for end in range(place + 1, len(codes)) if codes[end:] < codes[place:]), len(codes)) - place


def test_lyndon_lengths():
    rng = random.Random(3)
    for _ in range(400):
        codes = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 24))]
        assert repeats.lyndon_lengths(codes) == [longest_lyndon(codes, i) for i in range(len(codes))], codes


def test_runs_of_random_words():
    rng = random.Random(4)
    for _ in range(600):
        codes = [rng.randrange(rng.randint(1, 3)) for _ in range(rng.randint(1, 50))]
        for _ in range(rng.randint(0, 3)):
            root = codes[-rng.randint(1, 5):]
            codes += root * rng.randint(1, 5)
        assert repeats.runs_of(np.array(codes)) == plain_runs(codes), codes


def random_texts():
    """Made up for the test: words of a small vocabulary with planted repeats, in every kind of white space."""
    rng = random.Random(5)
    texts = [None, "", " ", "\n\t", "a", "a a a a a", "a a a a a a", " a a a a a a ", "A a A a A a A a", "é é é é é é\x0bé",
             "a b a b a b a b", "a b " * 7, "x " * 3000, "a b c " * 900 + "a b"]
    for _ in range(300):
        words = []
        while len(words) < rng.randint(0, 80):
            words += [rng.choice(["a", "b", "ab", "ü", "字"]) for _ in range(rng.randint(1, 6))] * rng.choice([1, 1, 2, 4, 6])
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words))
    return texts


def test_texts_match_the_plain_search(spark):
    texts = random_texts()
    docs = spark.createDataFrame(list(enumerate([*texts, texts[-1]])), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in repeats.summarised_runs(docs).collect()}
    assert found == {i: summary(text) for i, text in enumerate([*texts, texts[-1]])}


@pytest.mark.parametrize("scale", ["odd"])
def test_stored_documents_match_the_plain_search(spark, scale):
    docs = load_table(spark, data_folder(scale), "documents").select("doc_id", "text").filter("length(text) < 2000 OR text IS NULL")
    found = {r.doc_id: tuple(r)[1:] for r in repeats.summarised_runs(docs).collect()}
    assert found == {r.doc_id: summary(r.text) for r in docs.collect()}


def test_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "b " * 8, "x", 2)], "doc_id long, text string, runs string, collapsed int")
    row = repeats.find_runs(docs).first()
    assert (row.collapsed, [tuple(r) for r in row.runs]) == ("b", [(0, 8, 1)])
    assert repeats.summarised_runs(docs.limit(0)).collect() == []


def test_time_grows_with_the_words():
    rng = np.random.default_rng(6)
    root = rng.integers(0, 5000, 50_000)
    began = time.monotonic()
    assert repeats.runs_of(np.tile(root, 4)) == [(0, 200_000, 50_000)]
    assert time.monotonic() - began < 20
