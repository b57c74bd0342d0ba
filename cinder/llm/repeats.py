"""Runs of words that repeat with a period, found through Lyndon words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cinder.llm.bytetext import NOT_SPACE, Texts, Words, pieces, words
from cinder.llm.storage import in_small_batches

# A run holds at least REPEATS periods and LEAST words.
REPEATS, LEAST = 4, 6

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])


def word_codes(texts: Texts, found: Words) -> np.ndarray:
    """The words of ``texts`` as numbers, equal only for equal words."""
    letters = texts.data[NOT_SPACE[texts.data]]
    sizes = np.append(0, np.cumsum(found.ends - found.starts))
    column = pa.Array.from_buffers(pa.large_binary(), len(found.starts), [None, pa.py_buffer(sizes), pa.py_buffer(letters)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def stretches(codes: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Parts of the words outside of which no run can lie; ``text`` numbers the text of each word.

    Within a run, every three words in a row occur three times at least. So a
    place whose three words are rarer in its text starts no such three.
    """
    if len(codes) < LEAST:
        return []
    whole = text[:-2] == text[2:]
    _, pairs = np.unique(codes[:-1] * (codes.max() + 1) + codes[1:], return_inverse=True)
    _, triples = np.unique(pairs[:-1] * (codes.max() + 1) + codes[2:], return_inverse=True)
    _, same, count = np.unique(triples * (text[-1] + 1) + text[:-2], return_inverse=True, return_counts=True)
    common = np.zeros(len(whole) + 2, np.int8)
    common[1:-1] = whole & (count[same] >= 3)
    edges = np.diff(common)
    found = zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) + 2).tolist(), strict=True)
    return [(first, end) for first, end in found if end - first >= LEAST]


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place; ``codes`` are numbers from 0 on.

    This is the first phase of a suffix sorter that works by groups. At first a
    group holds the places of one code. Groups take turns from the highest to
    the lowest. The places of a group are appended to the nearest place before
    them that has not had its turn. Places that gained move into new groups
    directly above their old ones, those that gained more above the others.
    What a place has gathered by its turn is its longest Lyndon word.
    """
    size = len(codes)
    members: list[list[int]] = [[] for _ in range(max(codes, default=-1) + 1)]
    for place, code in enumerate(codes):
        members[code].append(place)
    group = list(codes)
    above, below = list(range(1, len(members) + 1)), list(range(-1, len(members) - 1))
    left, right = list(range(-1, size - 1)), list(range(1, size + 1))  # places that still await their turn
    lengths = [1] * size
    turn = len(members) - 1
    while turn >= 0:
        gains: dict[int, int] = {}
        length = 0
        for place in sorted(members[turn]):
            if group[place] == turn:
                length = lengths[place]
                before, after = left[place], right[place]
                if after < size:
                    left[after] = before
                if before >= 0:
                    right[before] = after
                    gains[before] = gains.get(before, 0) + 1
        members[turn] = []
        moves: dict[tuple[int, int], list[int]] = {}
        for place, times in gains.items():
            if group[place] != turn:
                lengths[place] += times * length
                moves.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moves, reverse=True):
            new = len(members)
            members.append(moves[times, old])
            for place in members[new]:
                group[place] = new
            above.append(above[old])
            below.append(old)
            below[above[old]] = new
            above[old] = new
        turn = below[turn]
    return lengths


def shared_length(codes: np.ndarray, first: int, second: int) -> int:
    """How many codes from ``first`` on equal those from ``second`` on, where ``first`` is the smaller."""
    done, step = 0, 16
    while second + done < len(codes):
        ahead = codes[second + done:second + done + step]
        differs = codes[first + done:first + done + len(ahead)] != ahead
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + len(ahead), 2 * step
    return done


def runs_of(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``start, length, period`` in order.

    Under the order of the codes or its reverse, the period of a run is the
    longest Lyndon word from some place in its first period on. So each of
    these words is tried as a period, and stretched both ways while words one
    period apart are equal.
    """
    _, ranks = np.unique(codes, return_inverse=True)
    back = ranks[::-1]
    found = set()
    for order in (ranks, ranks.max() - ranks):
        periods = np.array(lyndon_lengths(order.tolist()))
        places = np.flatnonzero(np.arange(len(codes)) + 3 * periods <= len(codes))
        for step, shift in ((0, 0), (1, -1), (2, -1)):  # a few words of the next periods, before comparing all
            own = periods[places]
            one = places + step * own + shift * (step > 0)
            places = places[ranks[one] == ranks[one + own]]
        ends: dict[int, int] = {}
        for place, period in zip(places.tolist(), periods[places].tolist(), strict=True):
            if place + period < ends.get(period, 0):
                continue
            end = place + period + shared_length(ranks, place, place + period)
            start = place - shared_length(back, len(codes) - place - period, len(codes) - place)
            ends[period] = end
            if end - start >= max(LEAST, REPEATS * period):
                found.add((start, end - start, period))
    return sorted(found)


def joined_words(texts: Texts, found: Words, kept: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words joined by single spaces."""
    sizes = (found.ends - found.starts)
    letters = texts.data[NOT_SPACE[texts.data]][np.repeat(kept, sizes)]
    sizes = sizes[kept]
    text = np.repeat(np.arange(len(texts)), np.diff(found.offsets))[kept]
    first = np.append(True, text[1:] != text[:-1])[:len(text)]
    spaces = np.arange(1, len(text) + 1) - np.cumsum(first)
    data = np.full(len(letters) + (int(spaces[-1]) if len(spaces) else 0), 32, np.uint8)
    data[np.arange(len(letters)) + np.repeat(spaces, sizes)] = letters
    ends = np.zeros(len(texts) + 1, np.int64)
    np.add.at(ends, text + 1, sizes + ~first)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(np.cumsum(ends)), pa.py_buffer(data)])


@F.arrow_udf(FOUND)
def repeats(column: pa.Array) -> pa.Array:
    """The runs of each text, and the text without their repeats."""
    parts = []
    for texts in pieces(column):
        found = words(texts)
        codes = word_codes(texts, found)
        text = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
        kept = np.ones(len(codes), bool)
        runs, counts = [], np.zeros(len(texts) + 1, np.int32)
        for low, end in stretches(codes, text):
            for start, length, period in runs_of(codes[low:end]):
                kept[low + start + period:low + start + length] = False
                runs.append((low + start - found.offsets[text[low]], length, period))
                counts[text[low] + 1] += 1
        columns = np.array(runs, np.int64).reshape(-1, 3).T
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pa.StructArray.from_arrays(
            [pa.array(np.ascontiguousarray(values)) for values in columns], ["start", "length", "period"]))
        parts.append(pa.StructArray.from_arrays([lists, joined_words(texts, found, kept).cast(pa.string())], ["runs", "collapsed"]))
    kind = pa.struct({"runs": pa.list_(pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))), "collapsed": pa.string()})
    return pa.concat_arrays([part.cast(kind) for part in parts]) if parts else pa.array([], kind)


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of the words in ``text``, and ``collapsed``, the text without repeats.

    Words are separated by ASCII white space and numbered from 0. A run is a
    stretch of at least four periods and six words in which words one smallest
    period apart are equal, and which no neighbouring word extends. Runs are
    sorted by start, then period. ``collapsed`` holds the words that no run
    repeats after its first period, joined by single spaces.

    A null or empty text has no runs and collapses to empty text. Repeated rows
    are handled each, and columns of ``docs`` named like the new ones are
    replaced. Each text is handled alone, in time that grows with its words.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    found = in_small_batches(docs).select(*kept, repeats("text").alias("_found"))
    return found.select(*kept, "_found.runs", "_found.collapsed")


def strongest(runs: str | Column) -> Column:
    """The run with the most periods; of equal ones the first in order; null without runs."""
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.reduce(runs, F.lit(None).cast(RUN), lambda best, run: F.when(better(best, run), run).otherwise(best))


def summarised_runs(docs: DataFrame) -> DataFrame:
    """For each ``doc_id`` the number of runs, the strongest one, and checksums of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = find_runs(docs.select("doc_id", "text")).withColumn("best", strongest("runs"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
