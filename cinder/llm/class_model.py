"""Perplexity under a class-based bigram model whose word classes are learned by exchange clustering."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cinder.llm.bytetext import PIECE_BYTES, Texts, mix, pieces, words
from cinder.llm.storage import in_small_batches, remainder_of_id, stored
from cinder.sources.tables import load_table

CLASSES = 64
# The clustering moves TYPES types: the end, the most frequent words, and ENDINGS groups of the other words by their last bytes.
# Each of these other words then moves to the class that its own neighbours make most likely, ROUNDS times.
TYPES, ENDINGS = 2048, 512
FREQUENT = 1 << 19  # at most so many words have counts and classes that every task holds, 24 bytes each; those of the others are joined
SWEEPS, ROUNDS = 6, 4
PARTS = 8
END = np.uint64(0)  # the token that ends a text


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending groups of all tokens, each text's end included, and where each text's tokens start."""
    found = words(texts)
    last = np.zeros(len(found.starts), np.uint64)
    for back in (1, 2, 3):
        at = found.ends - back
        last = last * np.uint64(257) + np.where(at >= found.starts, texts.data[np.maximum(at, 0)], 0).astype(np.uint64)
    places = found.offsets[1:]
    return (np.insert(found.hashes | np.uint64(1), places, END), np.insert((mix(last) % np.uint64(ENDINGS)).astype(np.int64), places, -1),
            found.offsets + np.arange(len(found.offsets)))


@dataclass
class Lexicon:
    """Frequent words in order of their hashes, with their counts and their types or classes (-1: none)."""

    words: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and kinds of tokens, 0 and -1 for those not held; the end is of kind 0."""
        at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        held = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        counts, kinds = np.zeros(len(hashes), np.int64), np.full(len(hashes), -1)
        counts[held], kinds[held] = self.counts[at[held]], self.kinds[at[held]]
        return counts, np.where(hashes == END, 0, kinds)

    def types(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Types of tokens: words without one of their own have that of their ending."""
        kinds = self.look_up(hashes)[1]
        return np.where(kinds >= 0, kinds, TYPES - ENDINGS + endings)


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, n`` of each piece of texts."""
    for batch in batches:
        for texts in pieces(batch.column(0), 4 * PIECE_BYTES):
            found, counts = np.unique(tokens(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])


def type_pairs(held: Broadcast):
    """A function from texts to counts of neighbouring types; every text begins after an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(0), 4 * PIECE_BYTES):
                hashes, endings, _ = tokens(texts)
                types = held.value.types(hashes, endings)
                pairs, counts = np.unique(np.append(0, types[:-1]) * TYPES + types, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return count


def neighbours(held: Broadcast, classes: np.ndarray):
    """A function from texts to ``word, around, n``: the classes around each word without a type of its own.

    ``around`` is the class before the word times CLASSES, plus the class after it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(0), 4 * PIECE_BYTES):
                hashes, endings, _ = tokens(texts)
                types = held.value.types(hashes, endings)
                own = np.append(0, classes[types])
                at = np.flatnonzero(types >= TYPES - ENDINGS)  # never the last token, which is an end
                found = pa.table({"word": hashes[at].view(np.int64), "around": own[at] * CLASSES + own[at + 2]})
                counted = found.group_by(["word", "around"], use_threads=False).aggregate([([], "count_all")])
                yield from counted.select(["word", "around", "count_all"]).rename_columns(["word", "around", "n"]).to_batches()

    return count


def best_classes(batches: Iterator[pa.RecordBatch], shares: np.ndarray, weights: np.ndarray) -> Iterator[tuple]:
    """For rows ``word, around`` the words, where each one's contexts start, the contexts, their counts, and the likeliest classes.

    ``shares`` has the log share of each class (the columns) after another (the
    rows), and ``weights`` what a class costs each of its words.
    """
    after = shares - weights
    after[:, 0] = -np.inf  # the end's own class
    both = (after[:, None] + shares.T).reshape(-1, CLASSES)
    for batch in batches:
        borders = np.append(0, np.cumsum(batch.column(1).value_lengths().to_numpy()))
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(borders, borders[row] + (1 << 14), "right")) - 1)
            part = batch.slice(row, stop - row)
            around, n = (column.to_numpy() for column in part.column(1).flatten().flatten())
            starts = borders[row:stop] - borders[row]
            value = np.add.reduceat(n[:, None] * both[around], starts)
            yield part.column(0), starts, around, n, np.argmax(value, axis=1)
            row = stop


def likeliest_classes(shares: np.ndarray, weights: np.ndarray):
    """A function from rows ``word, around`` to ``word, n, class``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, starts, _, n, best in best_classes(batches, shares, weights):
            yield pa.RecordBatch.from_arrays([names, pa.array(np.add.reduceat(n, starts)), pa.array(best)], ["word", "n", "class"])

    return choose


def moved_steps(shares: np.ndarray, weights: np.ndarray):
    """A function from rows ``word, around`` to how often each class follows another once all words are in their likeliest class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, CLASSES), np.int64)
        for _, starts, around, n, best in best_classes(batches, shares, weights):
            own = np.repeat(best, np.diff(np.append(starts, len(n))))
            np.add.at(total, (around // CLASSES, own), n)
            np.add.at(total, (own, around % CLASSES), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["step", "n"])

    return count


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of types that make the type pairs likely.

    ``pairs[i, j]`` counts type j right after type i. Each type in turn goes to the class
    where the likelihood of the class bigrams is largest, until none moves.
    Type 0, the end, keeps class 0 to itself.
    """
    size = len(pairs)
    order = np.argsort(-pairs.sum(axis=0)[1:], kind="stable") + 1
    own = np.zeros(size, np.int64)
    own[order] = 1 + np.arange(size - 1) % (classes - 1)
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # of each type with the classes that follow and precede it
    table = member.T @ after
    gain = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for kind in order:
            old, same = own[kind], pairs[kind, kind]
            follows, precedes = after[kind].copy(), before[kind].copy()
            follows[old] -= same
            precedes[old] -= same
            if not follows.any() and not precedes.any() and not same:
                continue
            table[old] -= follows
            table[:, old] -= precedes
            table[old, old] -= same
            rows, columns = gain(table + follows) - gain(table), gain(table + precedes[:, None]) - gain(table)
            diagonal = np.diag(table)
            both = gain(diagonal + follows + precedes + same) - gain(diagonal)
            value = rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns) + both
            starts, ends = table.sum(axis=1), table.sum(axis=0)
            value -= gain(starts + follows.sum() + same) - gain(starts) + gain(ends + precedes.sum() + same) - gain(ends)
            value[0] = -np.inf
            new = int(np.argmax(value))
            table[new] += follows
            table[:, new] += precedes
            table[new, new] += same
            if new != old:
                moved += 1
                own[kind] = new
                after[:, old] -= pairs[:, kind]
                after[:, new] += pairs[:, kind]
                before[:, old] -= pairs[kind]
                before[:, new] += pairs[kind]
        if not moved:
            break
    return own


def open_steps(hashes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, pa.StructArray]:
    """Which tokens' steps from the token before need a class that the task lacks, and these steps.

    A code is a class, or -1 minus the class of its ending for a word not held.
    The steps have the hashes of words not held, and 0 for others.
    """
    before, last = np.append(0, codes[:-1]), np.append(END, hashes[:-1])
    at = np.flatnonzero((codes < 0) | (before < 0))
    before, own, last, word = before[at], codes[at], last[at], hashes[at]
    return at, pa.StructArray.from_arrays([
        pa.array(np.where(before < 0, last, END).view(np.int64)), pa.array(np.where(own < 0, word, END).view(np.int64)),
        pa.array(before), pa.array(own)], ["a", "b", "before", "own"])


STEP = "a long, b long, before long, own long"


def closed_steps(steps: DataFrame, known: DataFrame) -> DataFrame:
    """``steps`` with the classes ``before`` and ``own``, and the count ``n`` of a second word that was not held.

    Only words not held are joined, so common ones gather no rows.
    """
    first = known.select(F.col("word").alias("a"), F.col("class").alias("_a"))
    second = known.select(F.col("word").alias("b"), F.col("class").alias("_b"), F.col("n"))
    left = steps.filter("before < 0").join(first, "a", "left").withColumn("before", F.coalesce("_a", -1 - F.col("before"))).drop("a", "_a")
    left = left.unionByName(steps.filter("before >= 0").drop("a"))
    right = left.filter("own < 0").join(second, "b", "left").withColumn("own", F.coalesce("_b", -1 - F.col("own"))).drop("b", "_b")
    return right.unionByName(left.filter("own >= 0").drop("b").withColumn("n", F.lit(None).cast("long")))


@dataclass
class ClassModel:
    """Classes of frequent words and of endings, log10 class transitions, and what a word's count is divided by in its class."""

    lexicon: Lexicon
    endings: np.ndarray
    transitions: np.ndarray
    totals: np.ndarray

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of tokens, 0 for those not held, and codes as ``open_steps`` takes them."""
        counts, classes = self.lexicon.look_up(hashes)
        return counts, np.where(classes >= 0, classes, -1 - self.endings[endings])


def class_steps(held: Broadcast):
    """A function from texts to counts of class steps, with null keys, and to each step that is open."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for texts in pieces(batch.column(0), 4 * PIECE_BYTES):
                hashes, endings, _ = tokens(texts)
                codes = held.value.look_up(hashes, endings)[1]
                at, steps = open_steps(hashes, codes)
                total += np.bincount(np.delete(np.append(0, codes[:-1]) * CLASSES + codes, at), minlength=len(total))
                yield pa.RecordBatch.from_arrays([*steps.flatten(), pa.array(np.ones(len(at), np.int64))], ["a", "b", "before", "own", "times"])
        pairs = np.flatnonzero(total)
        none = pa.nulls(len(pairs), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(pairs // CLASSES), pa.array(pairs % CLASSES), pa.array(total[pairs])],
                                         ["a", "b", "before", "own", "times"])

    return count


def log_shares(table: np.ndarray) -> np.ndarray:
    """log10 of each class's share among those that follow a class, none of them zero."""
    return np.log10((table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True))


def most_frequent(counts: DataFrame, words: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``words`` of them.

    They are cut off between steps of ``n`` by a factor of 2 ** (1 / 16). A few
    hundred sums settle where, so no task sorts or holds the vocabulary.
    """
    step = F.floor(16 * F.log2("n"))
    sizes = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect()
    beyond = int(np.searchsorted(np.cumsum([row.words for row in sizes]), words, "right"))
    return counts.filter(step > sizes[beyond].step) if beyond < len(sizes) else counts


def train(texts: DataFrame) -> tuple[DataFrame, ClassModel, int, int]:
    """``word, n, class`` of words without a type, the model, and how many tokens and distinct tokens ``text`` has.

    Every text counts in full, and every word has a class learned from its
    neighbours. The driver gets up to FREQUENT of the most frequent words and at most
    TYPES x TYPES counts of neighbouring types, however large the corpus.
    """
    spark = in_small_batches(texts).sparkSession
    counts = stored(texts.select("text").mapInArrow(word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # The end has type 0, and the most frequent words follow.
    top = counts.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(TYPES - ENDINGS).toPandas()
    hashes, numbers = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    types, typed = np.arange(len(top)), np.argsort(hashes)
    held = spark.sparkContext.broadcast(Lexicon(hashes[typed], numbers[typed], types[typed]))
    found = stored(texts.select("text").mapInArrow(type_pairs(held), "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")), "pairs")
    pairs = np.zeros(TYPES * TYPES)
    for part in range(PARTS):  # the driver holds one part of the rows besides the matrix
        rows = found.filter(F.col("pair") % PARTS == part).toArrow()
        pairs[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    pairs = pairs.reshape(TYPES, TYPES)
    classes = exchange(pairs)
    member = np.eye(CLASSES)[classes]
    table = member.T @ pairs @ member
    # Added up first, a word has no more rows than there are pairs of classes.
    around = texts.select("text").mapInArrow(neighbours(held, classes), "word long, around long, n long").groupBy("word", "around").agg(
        F.sum("n").alias("n"))
    contexts = stored(around.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("around", "n"))).alias("around")), "contexts")
    fixed = member[:TYPES - ENDINGS].T @ pairs[:TYPES - ENDINGS, :TYPES - ENDINGS] @ member[:TYPES - ENDINGS]
    for _ in range(ROUNDS - 1):
        moved = contexts.mapInArrow(moved_steps(log_shares(table), np.log10(table.sum(axis=0) + 1)), "step long, n long").groupBy("step").agg(
            F.sum("n").alias("n")).toPandas().to_numpy(np.int64)
        table = fixed.copy()
        table.reshape(-1)[moved[:, 0]] += moved[:, 1]
    shares = log_shares(table)
    known = stored(contexts.mapInArrow(likeliest_classes(shares, np.log10(table.sum(axis=0) + 1)), "word long, n long, class long"), "classes")
    others = most_frequent(known, FREQUENT).toPandas()
    words_ = np.append(hashes[typed], others["word"].to_numpy(np.int64).view(np.uint64))
    order = np.argsort(words_)
    lexicon = Lexicon(words_[order], np.append(numbers[typed], others["n"].to_numpy(np.int64))[order],
                      np.append(classes[types[typed]], others["class"].to_numpy(np.int64))[order])
    model = ClassModel(lexicon, classes[TYPES - ENDINGS:], shares, np.zeros(CLASSES))
    steps = stored(texts.select("text").mapInArrow(class_steps(spark.sparkContext.broadcast(model)), STEP + ", times long"), "steps")
    table = np.zeros((CLASSES, CLASSES))
    for part in (steps.filter("a IS NULL"), closed_steps(steps.filter("a IS NOT NULL"), known)):
        summed = part.groupBy("before", "own").agg(F.sum("times").alias("times")).toPandas().to_numpy(np.int64)
        table[summed[:, 0], summed[:, 1]] += summed[:, 2]
    sizes = np.bincount(classes[types[typed]], minlength=CLASSES)
    by_class = known.groupBy("class").agg(F.count(F.lit(1)).alias("size")).toPandas().to_numpy(np.int64)
    sizes[by_class[:, 0]] += by_class[:, 1]
    return known, ClassModel(lexicon, model.endings, log_shares(table), np.log10(table.sum(axis=0) + sizes + 1)), int(total), int(distinct)


PARTIAL = pa.struct({
    "n_tokens": pa.int64(), "n_known": pa.int64(), "counts": pa.float64(), "paths": pa.float64(),
    "steps": pa.list_(pa.struct(dict.fromkeys(["a", "b", "before", "own"], pa.int64())))})


def partial_scores(held: Broadcast):
    """A column function from texts to what a task can tell of each: see ``score_texts``."""

    @F.arrow_udf(from_arrow_type(PARTIAL))
    def score(column: pa.Array) -> pa.Array:
        model = held.value
        found = [pa.array([], PARTIAL)]
        for texts in pieces(column, 4 * PIECE_BYTES):
            hashes, endings, borders = tokens(texts)
            counts, codes = model.look_up(hashes, endings)
            paths = model.transitions[np.append(0, codes[:-1]), codes] - model.totals[codes]
            at, steps = open_steps(hashes, codes)
            paths[at] = 0
            add = lambda values, first=borders[:-1]: pa.array(np.add.reduceat(values, first))
            found.append(pa.StructArray.from_arrays([
                pa.array(np.diff(borders)), add((counts > 0).astype(np.int64)), add(np.log10(counts + 1)), add(paths),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(at, borders), pa.int32()), steps)],
                ["n_tokens", "n_known", "counts", "paths", "steps"]))
        return pa.concat_arrays(found)

    return score


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` without ``text``, plus ``n_tokens, n_known, train_tokens, base_score, score``, learning from the texts of ``training``.

    Tokens are runs without ASCII white space, with A to Z lower-cased, and
    one end for each text; null texts are empty. ``base_score`` adds up
    log10((c + 1) / (N + V + 1)) with a token's count c among the N training
    tokens, V of them distinct. ``score`` is the log10 probability under the
    class model: the chance of each token's class after the one before, times
    (c + 1) over the class's tokens, distinct words and one. Dividing it by
    the number of tokens gives the perplexity's logarithm.

    Counts and classes of frequent words are in every task. Those of the
    others are joined, so no task holds the vocabulary. A word that training
    lacks has the class that its last bytes suggest.
    """
    spark = docs.sparkSession
    known, model, total, distinct = train(training)
    columns = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    score = partial_scores(spark.sparkContext.broadcast(model))
    # Scored and numbered in one pass: the texts are not written again.
    rows = stored(docs.select(F.struct(*columns).alias("_doc"), score("text").alias("_found")).select(
        F.monotonically_increasing_id().alias("row"), "_doc", "_found.*"), "scores")
    partial = rows.drop("_doc")
    pairs = np.arange(CLASSES * CLASSES)
    paths = spark.createDataFrame([(int(p // CLASSES), int(p % CLASSES), float(model.transitions[p // CLASSES, p % CLASSES] - model.totals[p % CLASSES]))
                                   for p in pairs], "before long, own long, path double")
    steps = closed_steps(partial.select("row", F.explode("steps").alias("step")).select("row", "step.*"), known)
    rare = steps.join(F.broadcast(paths), ["before", "own"]).groupBy("row").agg(
        F.count("n").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_counts"), F.sum("path").alias("_paths"))
    summed = partial.drop("steps").join(rare, "row", "left").withColumns({
        "sum": F.col("counts") + F.coalesce("_counts", F.lit(0.0)), "paths": F.col("paths") + F.coalesce("_paths", F.lit(0.0))})
    scored = summed.select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("sum") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("sum") + F.col("paths")).alias("score"))
    return rows.select("row", "_doc").join(scored, "row").select("_doc.*", *scored.columns[1:])


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of those whose crc32(doc_id) modulo 7 isn't 2."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", (remainder_of_id("doc_id", 7) == 2).alias("held_out"))
    return score_texts(docs, docs.filter(~F.col("held_out")))
