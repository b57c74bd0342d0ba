"""Token counts of whole texts under a piece vocabulary, merging only what is no whole token."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cinder.llm.storage import in_small_batches
from cinder.sources.tables import load_table

MODEL_FILE = "piece_bpe_32k.model"
LIMIT = 4096
# Pieces write a space as this character, and texts that hold it mean a space by it too.
SPACE = "▁"
# A pre-token: the spaces before a word and the word. Only the last one of a text can lack the word.
PRE_TOKEN = re.compile(" +[^ ]*")
# Counts of merged pre-tokens that a task remembers before it starts anew.
REMEMBERED = 1 << 16


def whole_tokens(model: bytes) -> frozenset[str]:
    """All pre-tokens of one space and a word that the model gives as a single token.

    Being in the vocabulary is not enough: merges can take another way and
    never reach a piece. So each candidate is encoded on its own once. This
    holds inside any text if no piece goes on past a word into the next space,
    and if texts are taken as they are, with one space put before them; other
    models are refused.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = parsed.normalizer_spec
    pieces = [piece.piece for piece in parsed.pieces if piece.type == piece.NORMAL]
    own = [piece.piece for piece in parsed.pieces if piece.type == piece.USER_DEFINED]
    if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or own
            or any(SPACE in piece.lstrip(SPACE) for piece in pieces)):
        raise ValueError("the model changes texts or has pieces that span words")
    words = [piece[1:] for piece in pieces if piece[0] == SPACE and piece[1:].strip(SPACE)]
    found = SentencePieceProcessor(model_proto=model).encode(words, num_threads=1)
    return frozenset(" " + word for word, ids in zip(words, found, strict=True) if len(ids) == 1)


def token_counter(model: bytes):
    """A column function from texts to their number of tokens; a null counts as empty text."""
    whole = whole_tokens(model)

    @F.arrow_udf(LongType())
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model)
        merged = {" ": 1}  # a space at the end of a text; without its first space nothing would be left to encode
        for column in columns:
            counts = []
            for value in column:
                text = value.as_py()
                if not text:
                    counts.append(0)
                    continue
                found = PRE_TOKEN.findall(" " + text.replace(SPACE, " "))
                rest = [token for token in found if token not in whole]
                new = list({token for token in rest if token not in merged})
                # The encoder puts one space before each text itself.
                merged.update(zip(new, map(len, encoder.encode([token[1:] for token in new], num_threads=1)), strict=True))
                counts.append(len(found) - len(rest) + sum(map(merged.__getitem__, rest)))
                if len(merged) > REMEMBERED:
                    merged = {" ": 1}
            yield pa.array(counts, pa.int64())

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for the column ``text``.

    ``n_tokens`` equals the length of what the ``sentencepiece`` library
    returns for the whole text, without begin or end tokens and without
    truncation. A null text counts as empty, with 0 bytes and 0 tokens.
    Repeated rows are counted each, an empty table gives an empty table, and
    columns of ``docs`` named like the new ones are replaced. The model, whose
    size does not depend on the texts, is read once and sent with the tasks.
    """
    with open(model_path, "rb") as file:
        count = token_counter(file.read())
    kept = [c for c in docs.columns if c not in ("n_bytes", "n_tokens", "over_limit")]
    counted = in_small_batches(docs).select(
        *kept, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def counted_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for all stored documents."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, model_path or default_model()).drop("text")
