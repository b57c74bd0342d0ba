"""Word counting over text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.functions.tokens import starts_with_letter, whitespace_tokens, word_tokens
from cinder.operators.relational import with_running_offset


def explode_words(df: DataFrame, tokens: Column, name: str = "word") -> DataFrame:
    """One row per token; rows with a null text give none."""
    return df.select(F.explode(tokens).alias(name))


def count_words(words: DataFrame, word: str = "word", name: str = "n") -> DataFrame:
    """Occurrences per distinct word (partial counts are combined before the shuffle)."""
    return words.groupBy(word).agg(F.count(F.lit(1)).alias(name))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``word, n`` for whitespace-separated words, kept exactly as written."""
    return count_words(explode_words(lines, whitespace_tokens(col)))


def word_count_prefix(lines: DataFrame, letter: str = "a", col: str = "value") -> DataFrame:
    """``word, n`` for whitespace-separated words whose first character is ``letter``
    in ASCII lower or upper case; spellings are counted separately. The filter
    runs before the shuffle."""
    words = explode_words(lines, whitespace_tokens(col))
    return count_words(words.filter(starts_with_letter("word", letter)))


def word_count_sorted(lines: DataFrame, col: str = "value") -> DataFrame:
    """``pos, word, n`` for ASCII letter-and-digit words, in binary word order."""
    counts = count_words(explode_words(lines, word_tokens(col)))
    ranked = with_running_offset(counts, [F.col("word").asc()], name="pos")
    return ranked.select("pos", "word", "n")
