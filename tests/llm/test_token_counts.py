"""Token counts equal those of the tokenizer library itself."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

from cinder.llm import token_counts
from cinder.sources.tables import load_table
from tests.conftest import data_folder

# Made up for the test: white space in every place, literal piece marks, strings of special tokens, unusual scripts.
ODD_TEXTS = ["", " ", "  ", "   ", "a", " a", "a ", "a  b", "a   ", "▁", "▁a ▁", "a▁b", "<s> </s> <unk>",
             "x<s>", "line\nline\n\n", "\t\ttab", "　wide", "漢字かな交じり文", "naïve café é", "🙂🙂 🙂", "\x00",
             "don't stop", "1234567890 " * 9, "zq" * 5000, " " * 5000, "a" + " " * 77 + "b"]


@pytest.fixture(scope="module")
def library():
    encoder = SentencePieceProcessor(model_file=token_counts.default_model())
    return lambda text: len(encoder.encode(text or ""))


def test_odd_texts_count_like_the_library(spark, library):
    rows = [(i, text, "x") for i, text in enumerate([*ODD_TEXTS, None, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = token_counts.count_tokens(docs, token_counts.default_model(), limit=100).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = library(row.text)
        assert (row.n_tokens, row.over_limit) == (expected, expected > 100), repr(row.text)
        assert row.n_bytes == len((row.text or "").encode())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents_count_like_the_library(spark, library, scale):
    folder = data_folder(scale)
    texts = {r.doc_id: r.text for r in load_table(spark, folder, "documents").select("doc_id", "text").collect()}
    found = {r.doc_id: r for r in token_counts.counted_documents(spark, folder).collect()}
    assert {i: library(text) for i, text in texts.items()} == {i: r.n_tokens for i, r in found.items()}
    assert all(r.over_limit == (r.n_tokens > 4096) for r in found.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, token_counts.default_model()).collect() == []


def test_only_strings_that_stay_whole_are_taken():
    with open(token_counts.default_model(), "rb") as file:
        model = file.read()
    encoder = SentencePieceProcessor(model_proto=model)
    whole = token_counts.whole_tokens(model)
    assert len(whole) > 10_000
    assert all(len(encoder.encode("so" + token + " so")) == 3 for token in sorted(whole)[::500])


def test_models_that_change_texts_are_refused():
    from sentencepiece import sentencepiece_model_pb2

    with open(token_counts.default_model(), "rb") as file:
        parsed = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    parsed.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        token_counts.whole_tokens(parsed.SerializeToString())
