"""Line removal: recall against a plain comparison of all lines, and long texts. All lines are made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa

from cinder.llm import bytetext, lines
from cinder.llm.groups import sketch


def runs(line):
    return {line[i:i + 8] for i in range(len(line) - 7)}


def test_nearly_all_similar_lines_go(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(150):
        line = "".join(rng.choices("abcdefghij ", k=rng.randint(60, 160))).strip()
        for _ in range(3):
            changed = list(line)
            for _ in range(rng.randint(0, 2)):
                changed[rng.randrange(len(changed))] = "z"
            texts.append("".join(changed))
    rng.shuffle(texts)
    sets = [runs(text) for text in texts]
    root = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            if 100 * len(own & sets[j]) >= 80 * len(own | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    expected = {i for i in range(len(texts)) if root[i] == i}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in lines.drop_repeated_lines(docs).collect() if not r.n_dropped}
    assert expected <= found
    assert len(found - expected) <= 0.02 * (len(texts) - len(expected))


def test_a_long_text_of_repeated_lines_takes_seconds(spark):
    text = "\n".join(f"line number {i % 100} of the same few ones" if i % 2 else f"{i} only here {i * i}" for i in range(200_000))
    docs = spark.createDataFrame([(1, text), (2, "another text")], "doc_id long, text string")
    lines.drop_repeated_lines(docs.limit(1).selectExpr("doc_id", "left(text, 1000) AS text")).collect()
    began = time.monotonic()
    row = lines.drop_repeated_lines(docs).filter("doc_id = 1").first()
    assert time.monotonic() - began < 90
    assert row.n_lines == 200_000 and row.n_dropped >= 99_950 and len(row.text.split("\n")) == 200_000 - row.n_dropped


def test_sketches_of_many_lines_equal_those_of_one():
    texts = next(bytetext.pieces(pa.array(["a longer line of text", "", "short", "another line, longer still"])))
    hashes, borders = lines.character_runs(texts)
    assert lines.sketches(hashes, borders) == [sketch(hashes[a:b]) for a, b in zip(borders, borders[1:], strict=False)]


def test_mirrored_words_have_different_hashes():
    word = "a"
    while len(word) < 4096:
        word += word.translate(str.maketrans("ab", "ba"))
    texts = next(bytetext.pieces(pa.array([f"{word} {word.translate(str.maketrans('ab', 'ba'))} {word}"])))
    first, second, third = bytetext.words(texts).hashes
    assert first == third != second and np.uint64(first) >> np.uint64(32) != np.uint64(second) >> np.uint64(32)
