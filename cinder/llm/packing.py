"""Packing of tokenised documents into fixed windows by the sum-of-squares rule."""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.bytetext import PIECE_BYTES, Texts, pieces, span_hashes
from cinder.llm.storage import in_small_batches
from cinder.sources.tables import load_table

WINDOW = 2048
END_ID = 1
VOCABULARY_FILE = "byte_bpe_50k.json"
# Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as UTF-8 bytes: ASCII, Latin-1 and the others by their lead bytes.
WHITE = rb"[\t-\r ]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
# White space this long is taken out of a text before the split pattern, which can't take millions of it, comes to it.
LONG_WHITE = re.compile(b"(?:" + WHITE + b"){1000,}")
WIDE_WHITE = re.compile(b"(?:" + WHITE.partition(b"|")[2] + b")+")
LAST_WHITE = re.compile(b"(?:" + WHITE + b")\\Z")
# Documents held back by each task to fill the windows that are still open at its end.
RESERVE = 256

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids of a byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    Such files write each byte as a printable character: printable Latin-1
    characters stand for themselves, all other bytes follow from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"] for token in model.get("added_tokens", [])}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain}
    shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return {bytes(shown[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


class Encoder:
    """Ids of whole columns of texts, encoding each distinct word of a piece once.

    A single space between two characters that are no white space always
    begins a token. Texts are therefore cut there, and equal cuts share their
    ids. The first and the last cut of a text are encoded on their own,
    because white space may begin or end them.
    """

    def __init__(self, path: str):
        import tiktoken

        ranks = byte_ranks(path)
        with open(path, encoding="utf-8") as file:
            self.added = {token["content"].encode(): token["id"] for token in json.load(file).get("added_tokens", [])}
        # The longest first, as one may begin with another.
        self.special = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or b"(?!)")
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: bytes) -> np.ndarray:
        found, done = [], 0
        for run in LONG_WHITE.finditer(text) if len(text) >= 1000 else ():
            # All of a run is one word, but for a last character that something follows.
            end = run.end() if run.end() == len(text) else LAST_WHITE.search(text, run.start(), run.end()).start()
            found += self.encoding.encode_ordinary(text[done:run.start()].decode())
            found += self.encoding._encode_single_piece(text[run.start():end])
            done = end
        return np.asarray(found + self.encoding.encode_ordinary(text[done:].decode()), np.uint32)

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a piece, and where each text's ids start (one more entry than texts).

        An added token such as the end-of-text mark is one id wherever a text spells it.
        """
        found = [m for m in self.special.finditer(texts.data.tobytes())
                 if np.searchsorted(texts.offsets, m.start(), "right") == np.searchsorted(texts.offsets, m.end() - 1, "right")]
        if not found:
            return self.plain_ids(texts)
        starts, ends = (np.array([border(m) for m in found]) for border in (re.Match.start, re.Match.end))
        offsets = np.sort(np.concatenate([texts.offsets, starts, ends]))
        ids, borders = self.plain_ids(Texts(texts.first, texts.data, offsets))
        first, end = (borders[np.searchsorted(offsets, places)] for places in (starts, ends))
        ids[first] = [self.added[m.group()] for m in found]
        kept = np.ones(len(ids), bool)
        kept[ragged(first + 1, end - first - 1)] = False
        return ids[kept], np.append(0, np.cumsum(kept))[borders[np.searchsorted(offsets, texts.offsets)]]

    def plain_ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The same without added tokens."""
        data, offsets = texts.data, texts.offsets
        rows = offsets[:-1][np.diff(offsets) > 0]
        white = white_bytes(data)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 32) & ~white[:-2] & ~white[2:]
        cut[offsets[1:] - 1] = False
        cut[rows] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        cut[:] = False
        cut[rows] = cut[-1] = True
        alone = cut[starts] | cut[ends]
        _, first, same = np.unique(span_hashes(data, starts, ends)[~alone], return_index=True, return_inverse=True)
        lows, sizes = starts[~alone][first], (ends - starts)[~alone][first]
        shared = self.encode(data[ragged(lows, sizes)].tobytes())
        borders = np.append(0, np.searchsorted(np.cumsum(self.widths[shared]), np.cumsum(sizes)) + 1)
        own = [self.encode(data[a:b].tobytes()) for a, b in zip(starts[alone], ends[alone], strict=True)]
        sizes = np.array([len(ids) for ids in own], np.int64)
        begin, count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        begin[~alone], count[~alone] = borders[:-1][same], np.diff(borders)[same]
        begin[alone], count[alone] = len(shared) + np.cumsum(sizes) - sizes, sizes
        total = np.append(0, np.cumsum(count))
        ids = np.concatenate([shared, *own])[ragged(begin, count)]
        return ids.astype("<u4"), total[np.searchsorted(starts, offsets)]


def ragged(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indexes of spans laid end to end: each from ``begin`` on, ``count`` long."""
    before = np.cumsum(count) - count
    return np.repeat(begin - before, count) + np.arange(count.sum())


def white_bytes(data: np.ndarray) -> np.ndarray:
    """True at every byte of a white-space character of UTF-8 text."""
    white = (data == 32) | ((data >= 9) & (data <= 13))
    if (data >= 0xC2).any():
        for run in WIDE_WHITE.finditer(data.tobytes()):
            white[run.start():run.end()] = True
    return white


class Packer:
    """Open windows by fill level, and how many there are at each level.

    ``place`` puts a length into the level that minimises the sum of squared
    counts of partly filled windows, preferring the fullest among equals.
    """

    def __init__(self, window: int = WINDOW, first_sequence: int = 0):
        self.window, self.next = window, first_sequence
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[int]] = {}

    def fresh(self) -> int:
        self.next += 1
        return self.next - 1

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for ``length`` tokens (below a full window)."""
        room = self.window - length
        counts = self.counts
        # Twice the change of the sum of squares is saved: from level h to h + length.
        change = counts[length + 1:self.window + 1] - counts[1:room + 1]
        change[-1] = -counts[room] - 1  # a full window no longer counts
        change = np.where(counts[1:room + 1] > 0, change, self.counts.sum() + 1)
        best = room - int(np.argmin(change[::-1])) if room else 0
        if not best or not counts[best] or counts[length] <= change[best - 1]:
            sequence, level = self.fresh(), 0
        else:
            sequence, level = self.take(best), best
        self.put(sequence, level + length)
        return sequence, level

    def take(self, level: int) -> int:
        self.counts[level] -= 1
        return self.open[level].pop()

    def put(self, sequence: int, level: int) -> None:
        if level < self.window:
            self.counts[level] += 1
            self.open.setdefault(level, []).append(sequence)

    def fullest(self) -> int:
        """The highest level with an open window, 0 if there is none."""
        levels = np.flatnonzero(self.counts)
        return int(levels[-1]) if len(levels) else 0


def pack_lengths(lengths: Iterator[int], window: int = WINDOW, reserve: int = RESERVE, first_sequence: int = 0):
    """Yield ``(item, start, length, sequence, offset)`` for items of the given lengths, in any order of items.

    An item's full windows are sequences of their own and its rest is placed.
    The rests of the last ``reserve`` items are cut to fill open windows, so a
    task ends with few of them.
    """
    packer = Packer(window, first_sequence)
    waiting: deque[tuple[int, int, int]] = deque()
    for item, total in enumerate(lengths):
        full = total - total % window
        for start in range(0, full, window):
            yield item, start, window, packer.fresh(), 0
        if total > full:
            waiting.append((item, full, total - full))
        if len(waiting) > reserve:
            item, start, length = waiting.popleft()
            yield item, start, length, *packer.place(length)
    while waiting:
        item, start, length = waiting.popleft()
        while length:
            level = packer.fullest()
            part = min(length, window - level)
            sequence = packer.take(level) if level else packer.fresh()
            packer.put(sequence, level + part)
            yield item, start, part, sequence, level
            start, length = start + part, length - part


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Pieces of documents and their places in sequences of ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is a byte-level BPE
    file that every executor can read. A document is its ids and one end id,
    so a null or empty text is the end id alone. Repeated rows are packed each.
    ``ids`` holds a piece's ids as little-endian 32-bit integers. Each task
    packs its own documents in one pass and keeps only the open windows and
    the reserve, and its sequence ids start at its partition number.
    """
    end = np.asarray([END_ID], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        held: dict[int, tuple[int | None, bytes]] = {}

        def lengths() -> Iterator[int]:
            item = 0
            for batch in batches:
                keys = batch.column(0).to_pylist()
                for texts in pieces(batch.column(1), 2 * PIECE_BYTES):
                    ids, borders = encoder.ids(texts)
                    for row in range(len(texts)):
                        own = ids[borders[row]:borders[row + 1]].tobytes() + end
                        held[item] = keys[texts.first + row], own
                        yield len(own) // 4
                        item += 1

        rows, size = [], 0
        placed: dict[int, int] = {}
        for item, start, length, sequence, offset in pack_lengths(
                lengths(), window, first_sequence=TaskContext.get().partitionId() << 36):
            doc_id, ids = held[item]
            rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence, offset))
            size += length
            placed[item] = placed.get(item, 0) + length
            if placed[item] == len(ids) // 4:
                del held[item], placed[item]
            if size > 1 << 19:
                yield table(rows)
                rows, size = [], 0
        if rows:
            yield table(rows)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in PIECES.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)


def default_vocabulary() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids instead of the ids."""
    return pack(load_table(spark, folder, "documents"), vocabulary or default_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
