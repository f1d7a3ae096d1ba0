"""Periodic runs of words, found by internal pattern matching.

A run is a stretch of words that repeats a root three times or more and that
no neighbouring word extends.  Every run holds a block of words, of a length
m that is a power of two and at a multiple of m, which occurs again one period
later, less than 2 m words on.  So for each block, the next places where it
occurs are looked up: the block's range in the suffix array, and in that range
the smallest places behind the block, by a wavelet tree.

Places of one block that are close together form a progression.  Its
difference is a period itself; periods of longer runs around it are found with
the two patterns that just reach beyond the progression's ends, as those occur
at few places.  Each candidate period is then extended to both sides.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from aerolake.llm.text import SpanHash, add_columns, mixed, row_numbers, text_of, word_hashes, words_of

#: A run has so many words at least, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the smallest blocks.
BLOCK = 8
_RUN = StructType([StructField(n, LongType(), False) for n in ("start", "length", "period")])
RESULT = StructType([StructField("n_words", LongType(), False), StructField("runs", ArrayType(_RUN, False), False),
                     StructField("kept_text", StringType(), False)])


class Words:
    """Words of several texts laid end to end; the text of word i ends at end[i]."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        self.values, self.spans, self.first = hashes, SpanHash(hashes), first
        self.begin, self.end = (np.repeat(x, np.diff(first)) for x in (first[:-1], first[1:]))

    def same(self, a: np.ndarray, b: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return self.spans(a, a + length) == self.spans(b, b + length)

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """Words that the stretches from ``a`` and ``b`` > a on have in common
        (``step`` 1), or those that end before them (-1), within their text."""
        most = self.end[a] - b if step > 0 else a - self.begin[a]
        found = np.zeros(len(a), np.int64)
        for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            more = np.flatnonzero(found + (1 << bit) <= most)
            far = found[more] + (step < 0) * (1 << bit)
            equal = self.same(a[more] + step * far, b[more] + step * far, 1 << bit)
            found[more[equal]] += 1 << bit
        return found


def suffix_array(words: Words) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the words compared.  Words
    of different texts count as different, and nothing goes beyond a text."""
    n = len(words.values)
    rank = np.unique(mixed(words.values + words.begin.astype(np.uint64)), return_inverse=True)[1]
    order = np.argsort(rank, kind="stable")
    heads = np.concatenate([[True], rank[order[1:]] != rank[order[:-1]]])
    length = 1
    while True:
        # A suffix is known by the place of the first one that is equal so far.
        rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
        tied = np.flatnonzero(~heads | ~np.append(heads[1:], True))
        if not len(tied):
            return order
        suffix = order[tied]
        later = suffix + length
        key = np.where(later < words.end[suffix], rank[np.minimum(later, n - 1)] + 1, 0)
        by = np.lexsort((key, rank[suffix]))
        order[tied], key = suffix[by], key[by]
        own = rank[order[tied]]
        heads[tied] = np.concatenate([[True], (own[1:] != own[:-1]) | (key[1:] != key[:-1])])
        length *= 2


class WaveletTree:
    """Finds values of any range of a permutation by size."""

    def __init__(self, values: np.ndarray):
        self.depth = max(1, int(len(values) - 1).bit_length())
        self.levels = []
        for bit in range(self.depth - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            padded = np.zeros(len(values) // 64 * 64 + 64, bool)
            padded[:len(values)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(level: tuple, place: np.ndarray) -> np.ndarray:
        packed, before, _ = level
        part = packed[place >> 6] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1))
        return before[place >> 6] + np.bitwise_count(part)

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in each range are smaller than ``value``."""
        found = np.where(value >> self.depth > 0, high - low, 0)
        active = value >> self.depth == 0
        for bit, level in zip(range(self.depth - 1, -1, -1), self.levels):
            ones_low, ones_high = self._ones(level, low), self._ones(level, high)
            upper = (value >> bit & 1).astype(bool)
            found += np.where(active & upper, high - low - ones_high + ones_low, 0)
            low, high = (np.where(upper, level[2] + ones, place - ones) for ones, place in ((ones_low, low), (ones_high, high)))
        return found

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each range with ``rank`` smaller ones in it."""
        value = np.zeros(len(low), np.int64)
        for level in self.levels:
            ones_low, ones_high = self._ones(level, low), self._ones(level, high)
            zeros = high - low - ones_high + ones_low
            upper = rank >= zeros
            rank = np.where(upper, rank - zeros, rank)
            value = value * 2 + upper
            low, high = (np.where(upper, level[2] + ones, place - ones) for ones, place in ((ones_low, low), (ones_high, high)))
        return value


class Occurrences:
    """Where patterns of a text occur again in the words that follow them."""

    def __init__(self, words: Words):
        self.words, self.order = words, suffix_array(words)
        self.rank = np.empty(len(self.order), np.int64)
        self.rank[self.order] = np.arange(len(self.order))
        self.tree = WaveletTree(self.order)

    def _shares(self, place: np.ndarray, pattern: np.ndarray, length: int) -> np.ndarray:
        """Whether the suffixes at places of the order start with a pattern."""
        suffix = self.order[place]
        inside = (self.words.begin[suffix] == self.words.begin[pattern]) & (suffix + length <= self.words.end[suffix])
        inside[inside] = self.words.same(suffix[inside], pattern[inside], length)
        return inside

    def _edge(self, pattern: np.ndarray, length: int, step: int) -> np.ndarray:
        """The last place of the order, in one direction, that starts with a pattern."""
        place = self.rank[pattern]
        most = len(self.order) - 1 - place if step > 0 else place
        # Steps double as long as they stay within the range, then halve.
        reach, open_, width = np.zeros(len(pattern), np.int64), np.ones(len(pattern), bool), 1
        while open_.any():
            to = reach + width
            open_ &= to <= most
            open_[open_] = self._shares((place + step * to)[open_], pattern[open_], length)
            reach = np.where(open_, to, reach)
            width *= 2
        while width > 1:
            width //= 2
            to = reach + width
            fits = np.flatnonzero(to <= most)
            fits = fits[self._shares((place + step * to)[fits], pattern[fits], length)]
            reach[fits] += width
        return place + step * reach

    def next(self, pattern: np.ndarray, length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``count`` places behind each pattern, less than two lengths
        on, where it occurs again: pattern numbers and distances."""
        low, high = self._edge(pattern, length, -1), self._edge(pattern, length, 1) + 1
        again = np.flatnonzero(high - low > 1)
        low, high, pattern = low[again], high[again], pattern[again]
        before = self.tree.smaller(low, high, pattern + 1)
        numbers, distances = [], []
        for i in range(count):
            left = np.flatnonzero(before + i < high - low)
            distance = self.tree.ranked(low[left], high[left], before[left] + i) - pattern[left]
            near = distance < 2 * length
            numbers.append(again[left[near]])
            distances.append(distance[near])
        return np.concatenate(numbers), np.concatenate(distances)


def _candidates(words: Words, length: int, find: Occurrences) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods around blocks of ``length`` words; all runs with a
    period from ``length`` up to twice that are among them, and for the
    smallest blocks those with shorter ones."""
    count = np.diff(words.first) // length
    blocks = np.repeat(words.first[:-1] - (np.cumsum(count) - count) * length, count) + np.arange(count.sum()) * length
    number, distance = find.next(blocks, length, 3)
    dense = np.zeros(len(blocks), np.int64)
    close = 2 * distance <= length
    # The smallest difference comes first.
    dense[number[close][::-1]] = distance[close][::-1]
    start, step = blocks[dense > 0], dense[dense > 0]
    ends = start + step + words.common(start, start + step, 1)
    begins = start - words.common(start, start + step, -1)
    right, left = ends - length + 1, begins - 1
    beyond = np.unique(np.concatenate([right[ends < words.end[start]], left[begins > words.begin[start]]]))
    other, period = find.next(beyond, length, 3)
    sparse = dense[number] == 0
    return np.concatenate([blocks[number[sparse]], start, beyond[other]]), np.concatenate([distance[sparse], step, period])


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in texts laid end to end,
    the words of text i being those from first[i] to first[i + 1]."""
    none = np.zeros(0, np.int64)
    # A run holds the same words twice.
    grams = SpanHash(hashes).every(BLOCK)
    text = row_numbers(first)
    whole = np.flatnonzero(np.arange(len(grams)) + BLOCK <= first[1:][text[:len(grams)]])
    keys = mixed(grams[whole] + text[whole].astype(np.uint64))
    by = np.argsort(keys)
    chosen = np.zeros(len(first) - 1, bool)
    chosen[text[whole[by[1:][keys[by[1:]] == keys[by[:-1]]]]]] = True
    if not chosen.any():
        return none, none, none
    places = np.flatnonzero(chosen[text])
    words = Words(hashes[places], np.concatenate([[0], np.cumsum(np.diff(first)[chosen])]))
    find, found, length = Occurrences(words), [], BLOCK
    while length == BLOCK or LEAST_PERIODS * length <= np.diff(words.first).max():
        found.append(_candidates(words, length, find))
        length *= 2
    place, period = (np.concatenate(x) for x in zip(*found))
    start = place - words.common(place, place + period, -1)
    size = place + period + words.common(place, place + period, 1) - start
    runs = size >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, size, period = start[runs], size[runs], period[runs]
    by = np.lexsort((period, size, start))
    start, size, period = start[by], size[by], period[by]
    least = np.concatenate([[True], (start[1:] != start[:-1]) | (size[1:] != size[:-1])])[:len(start)]
    return places[start[least]], size[least], period[least]


def collapse_runs(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``kept_text``.

    ``runs`` are all stretches of 24 words or more that repeat their first
    ``period`` words, three times or more, by start, then period.
    ``kept_text`` has the words, joined by one space, without those in a run
    behind its first period.  Null and empty texts have no words.  Repeated
    rows are treated alike.  Columns of these names are replaced; ``drop``
    names columns to leave out.
    """

    def make(part: pa.RecordBatch) -> list[pa.Array]:
        text = text_of(part.column("text"))
        words = words_of(text)
        start, length, period = find_runs(word_hashes(text, words), words.first)
        by = np.lexsort((period, start))
        start, length, period = start[by], length[by], period[by]
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change[:-1]) == 0
        raw, first = text.data.tobytes(), words.first
        offsets = np.searchsorted(start, first)
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[np.searchsorted(first, start, "right") - 1], length, period)],
                                          names=_RUN.names)
        texts = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            left = np.flatnonzero(kept[a:b]) + a
            texts.append(b" ".join([raw[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist())]).decode())
        return [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), pa.array(texts, pa.string())]

    return add_columns(docs, RESULT, make, drop)


_SUMMARY = StructType([StructField("n_runs", LongType(), False), *(StructField(n, LongType()) for n in (
    "start", "length", "period", "exponent_milli")), StructField("runs_sha256", StringType(), False), StructField("collapsed_sha256", StringType(), False)])


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """``collapsed`` documents with the number of runs, the run with most
    periods (the first of equal ones), and digests of all runs and of the kept
    text, in place of both."""

    def make(part: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for runs, text in zip(part.column("runs").to_pylist(), part.column("kept_text").to_pylist()):
            told = "".join(f"{r['start']},{r['length']},{r['period']}\n" for r in runs)
            most = min(runs, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default=None)
            best = (most["start"], most["length"], most["period"], 1000 * most["length"] // most["period"]) if most else (None,) * 4
            out.append((len(runs), *best, hashlib.sha256(told.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
        kinds = [pa.string() if isinstance(f.dataType, StringType) else pa.int64() for f in _SUMMARY.fields]
        return [pa.array(c, k) for c, k in zip(zip(*out), kinds)]

    return add_columns(collapsed, _SUMMARY, make, ("runs", "kept_text", "n_words"), column="kept_text")
