"""Identifiers learned from their context. All texts are made up for the tests."""

from __future__ import annotations

from cinder.llm import private


def test_identifiers_without_digits_and_after_long_words(spark):
    long = "x" * 200
    texts = [f"Please contact me: write to user{i}@mail{i}.example.org today" for i in range(12)]
    texts += [f"the {long} address name{i}@box{i}.example.org is new" for i in range(12)]
    texts += ["now write to jane@localhost today", "or write to jane(at)example.org today", f"a {long} address bob@home is old", "plain words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.match: (r.kind, r.base) for r in private.personal_spans(docs).filter("kind IS NOT NULL").collect()}
    assert {m for m, (_, base) in found.items() if base} == {w for t in texts for w in t.split() if "@" in w and ".example.org" in w}
    assert {m: kind for m, (kind, base) in found.items() if not base} == dict.fromkeys(["jane@localhost", "jane(at)example.org", "bob@home"], "email")
