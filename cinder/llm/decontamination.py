"""Benchmark passages in training text, found through a stored positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.bytetext import LETTERS_DIGITS, PIECE_BYTES, pieces, words
from cinder.llm.storage import in_small_batches, numbered, stored
from cinder.sources.tables import load_table

WINDOW = 10
SLOP = 20
# Phrases sent to the tasks at once; a larger benchmark takes several passes over the index.
PHRASES_PER_PASS = 1 << 18

# A row of the index holds the postings of about a megabyte of text, or of one longer text. ``terms`` are the sorted
# hashes of its words, ``counts`` how often each occurs, and ``gaps`` the steps from one position to the next, list
# after list. Positions number the words of the whole segment; ``sizes`` has the number of words of each text in ``ids``.
INDEX = pa.schema([("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64())),
                   ("counts", pa.list_(pa.int32())), ("gaps", pa.list_(pa.int32()))])
INDEX_COLUMNS = "ids array<long>, sizes array<long>, terms array<long>, counts array<int>, gaps array<int>"
MATCHES = pa.schema([("doc_id", pa.int64()), ("item_id", pa.string()), ("kind", pa.string()), ("position", pa.int64())])
HITS = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("words", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index segments of the rows ``id, text``."""
    for batch in batches:
        for texts in pieces(batch.column(1), 4 * PIECE_BYTES):
            found = words(texts, LETTERS_DIGITS)
            positions = np.argsort(found.hashes, kind="stable")
            terms, counts = np.unique(found.hashes, return_counts=True)
            lists = [batch.column(0).slice(texts.first, len(texts)), np.diff(found.offsets), terms.view(np.int64), counts,
                     np.diff(positions, prepend=0)]
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values).cast(field.type.value_type))
                for values, field in zip(lists, INDEX, strict=True)], schema=INDEX)


def word_index(docs: DataFrame, key: str) -> DataFrame:
    """The positional index of the column ``text``, with the long column ``key`` naming the texts, written once."""
    rows = in_small_batches(docs).select(F.col(key).cast("long"), "text")
    return stored(rows.mapInArrow(index_texts, INDEX_COLUMNS), "word-index")


class Segment:
    """The postings of one row of the index, and where the terms that are sought have theirs."""

    def __init__(self, row: dict[str, np.ndarray], sought: np.ndarray):
        terms, counts = row["terms"].view(np.uint64), row["counts"]
        self.offsets = np.append(0, np.cumsum(row["sizes"]))
        self.positions = np.cumsum(row["gaps"], dtype=np.int64)
        self.width = len(self.positions) + 1
        # One ascending key per posting: the number of its term, then the position.
        self.keys = np.repeat(np.arange(len(terms)), counts) * self.width + self.positions
        self.term = np.searchsorted(terms, sought)
        known = self.term < len(terms)
        known[known] = terms[self.term[known]] == sought[known]
        self.term[~known] = 0
        self.count = np.zeros(len(sought), np.int64)
        self.count[known] = counts[self.term[known]]
        self.begin = np.append(0, np.cumsum(counts))[self.term]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Which text of the segment each position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def rarest_first(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Phrases with all terms present, their terms from the rarest on, and the rarest one's postings with their phrase."""
        live = np.flatnonzero(self.count[phrases].min(axis=1) > 0)
        order = np.argsort(self.count[phrases[live]], axis=1, kind="stable")
        rarest = phrases[live, order[:, 0]]
        count = self.count[rarest]
        owner = np.repeat(np.arange(len(live)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        return live, order, self.positions[self.begin[rarest][owner] + place], owner

    def phrases(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact occurrences of equally long phrases: the phrase, and the position of its first word.

        The postings of each phrase's rarest term, shifted to the phrase's
        start, are intersected with those of the next rarest, and so on.
        """
        live, order, at, owner = self.rarest_first(phrases)
        start, length = at - order[owner, 0], phrases.shape[1]
        inside = (start >= 0) & (start + length < self.width)
        start, owner = start[inside], owner[inside]
        whole = self.text_of(start) == self.text_of(start + length - 1)
        start, owner = start[whole], owner[whole]
        for k in range(1, length):
            shift = order[owner, k]
            wanted = self.term[phrases[live[owner], shift]] * self.width + start + shift
            agrees = self.keys[np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)] == wanted
            start, owner = start[agrees], owner[agrees]
        return live[owner], start

    def near(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each phrase's rarest term with all its other terms within ``slop`` words of it."""
        live, order, at, owner = self.rarest_first(phrases)
        for k in range(1, phrases.shape[1]):
            base = self.term[phrases[live[owner], order[owner, k]]] * self.width
            text = self.text_of(at)
            low, high = np.maximum(at - slop, self.offsets[text]), np.minimum(at + slop, self.offsets[text + 1] - 1)
            agrees = np.searchsorted(self.keys, base + low, "left") < np.searchsorted(self.keys, base + high, "right")
            at, owner = at[agrees], owner[agrees]
        return live[owner], at


def item_phrases(texts: list[str | None], window: int = WINDOW) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """All terms of the items, and for each length of phrase the items' numbers and the phrases as numbers of terms.

    A phrase is a run of ``window`` words; an item with fewer words is one phrase.
    """
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    item = 0
    for part in pieces(pa.array(texts, pa.string())):
        every = words(part, LETTERS_DIGITS)
        for row in range(len(part)):
            own = every.hashes[every.offsets[row]:every.offsets[row + 1]]
            length = min(window, len(own))
            if length:
                views = np.unique(np.lib.stride_tricks.sliding_window_view(own, length), axis=0)
                found.setdefault(length, []).append((item, views))
            item += 1
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(views.ravel() for runs in found.values() for _, views in runs)]))
    return terms, [(np.repeat([i for i, _ in runs], [len(v) for _, v in runs]),
                    np.searchsorted(terms, np.concatenate([v for _, v in runs]))) for runs in found.values()]


def item_blocks(items: DataFrame) -> Iterator[pd.DataFrame]:
    """The benchmark in blocks of bounded size, read one partition at a time; an empty one is one empty block."""
    held, size, count = [], 0, 0
    for row in items.select(F.col("item_id").cast("string").alias("id"), "text").toLocalIterator():
        held.append((row["id"], row["text"]))
        size += len(row["text"] or "") // 2 + 1
        if size >= PHRASES_PER_PASS:
            yield pd.DataFrame(held, columns=["id", "text"])
            held, size, count = [], 0, count + 1
    if held or not count:
        yield pd.DataFrame(held, columns=["id", "text"])


def search(index: DataFrame, items: DataFrame, window: int, answer, schema: str) -> DataFrame:
    """Search every segment of the index for the phrases of all items, a block of items at a time.

    ``answer(ids, segment, item_ids, phrases)`` makes a batch of rows from
    one segment. Segments are searched where they are read, without a shuffle.
    """
    context, result = index.sparkSession.sparkContext, None
    for block in item_blocks(items):
        held = context.broadcast((block["id"].to_numpy(), *item_phrases(list(block["text"]), window)))

        def look_up(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            item_ids, terms, phrases = held.value
            for batch in batches:
                for row in range(len(batch)):
                    own = {name: batch.column(name)[row].values for name in INDEX.names}
                    numbers = {name: own[name].to_numpy() for name in INDEX.names if name != "ids"}
                    yield answer(own["ids"], Segment(numbers, terms), item_ids, phrases)

        found = index.mapInArrow(look_up, schema)
        result = found if result is None else result.unionByName(found)
    return result


def text_hits(ids: pa.Array, segment: Segment, item_ids: np.ndarray, phrases: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """For each text of a segment: its number of words, those inside an occurrence, and the items that occur."""
    edges = np.zeros(segment.width, np.int64)
    items: dict[int, set[str]] = {}
    for owners, runs in phrases:
        phrase, start = segment.phrases(runs)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + runs.shape[1], -1)
        for text, item in np.unique(np.stack([segment.text_of(start), owners[phrase]], axis=1), axis=0):
            items.setdefault(int(text), set()).add(item_ids[item])
    hit = np.flatnonzero(np.cumsum(edges))
    borders = np.searchsorted(hit, segment.offsets)
    own = hit - np.repeat(segment.offsets[:-1], np.diff(borders))
    return pa.RecordBatch.from_arrays([
        ids, pa.array(np.diff(segment.offsets)), pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(own, pa.int64())),
        pa.array([sorted(items.get(row, set()) - {None}) for row in range(len(ids))], HITS.field("items").type)], schema=HITS)


def find_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """``doc_id, item_id, kind, position``: every phrase and proximity match of benchmark items.

    A ``phrase`` is ``window`` consecutive words of an item (all words of a
    shorter one) found in the same order, at the word number of its first word.
    ``near`` is an occurrence of such a run's rarest word with all its other
    words at most ``slop`` words away, in any order. Words are runs of
    letters, digits and non-ASCII characters, without regard to the case of A
    to Z. Null and empty texts have no words and match nothing.
    """

    def matches(ids: pa.Array, segment: Segment, item_ids: np.ndarray, phrases: list) -> pa.RecordBatch:
        found = [np.zeros((0, 4), np.int64)]
        for owners, runs in phrases:
            for kind, (phrase, at) in enumerate((segment.phrases(runs), segment.near(runs, slop))):
                text = segment.text_of(at)
                found.append(np.stack([text, at - segment.offsets[text], owners[phrase], np.full(len(at), kind)], axis=1))
        text, at, item, kind = np.unique(np.concatenate(found), axis=0).T
        return pa.RecordBatch.from_arrays([
            ids.take(pa.array(text)), pa.array(item_ids[item], pa.string()),
            pa.array(np.array(["phrase", "near"], object)[kind], pa.string()), pa.array(at)], schema=MATCHES)

    return search(word_index(docs, "doc_id"), items, window, matches, "doc_id long, item_id string, kind string, position long")


def passages(rows: DataFrame, key: str, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key, n_words, n_hit, hit_items`` for every row; ``key`` must differ from row to row."""
    found = search(word_index(rows, key), items, window, text_hits, "id long, n_words long, words array<long>, items array<string>")
    every = lambda column: F.array_distinct(F.flatten(F.collect_list(column)))
    return found.groupBy(F.col("id").alias(key)).agg(
        F.max("n_words").alias("n_words"), F.size(every("words")).cast("long").alias("n_hit"),
        F.array_sort(every("items")).alias("hit_items"))


def mark_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """All columns of ``docs`` plus ``n_words``, ``n_hit`` and ``hit_items``.

    ``n_hit`` counts the words of a document that lie inside an exact
    occurrence of ``window`` consecutive words of any item. ``hit_items`` has
    the ids of the items that occur, as text in order; an item without an id
    counts for the words only. Each row is judged on its own, so repeated rows
    and ids are no matter. Columns of ``docs`` named like the new ones are
    replaced.

    The words of all texts are indexed once and the index is stored. The
    phrases of the benchmark reach the tasks in blocks of bounded size.
    """
    rows = numbered(docs.drop("n_words", "n_hit", "hit_items"))
    return rows.join(passages(rows, "_row", items, window), "_row").drop("_row")


def without_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no passage of any item."""
    rows = numbered(docs)
    return rows.join(passages(rows, "_row", items, window).filter("n_hit > 0"), "_row", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items they are from."""
    marked = mark_contamination(load_table(spark, folder, "documents").select("doc_id", "text"),
                                load_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))
