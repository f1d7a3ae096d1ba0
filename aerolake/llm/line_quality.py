"""Document quality from lines: a linear-chain conditional random field.

Every line is good or bad.  Its features, and those of the lines before and
after it, speak for one or the other, and a line's label also depends on its
neighbours' labels.  Forward-backward passes give the chance that a line is
good; a document's mean over its lines, weighted by length, is mapped to a
score by a logistic curve.

The model is fitted on the driver from a bounded sample of labelled documents
(``SAMPLE`` for each label), of which only line features leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from aerolake.llm.text import SpanHash, add_columns, mixed, parts, row_numbers, text_of, word_hashes, words_of
from aerolake.sources.tables import read_table

#: Labelled documents for each label that the model is fitted on at most, and lines a document of the sample may have.
SAMPLE, SAMPLE_LINES = 1500, 64
#: Score from which a document counts as good.
GOOD = 0.7

#: Characters whose share of a line is a feature.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#*$%&|<>", b"/\\@^_`{}[]~+=", bytes(range(192, 256))]
_KIND = np.full(256, len(_KINDS))
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _i
OWN = len(_KINDS) + 6


class Lines(NamedTuple):
    """Features of the lines with a word, those of text i from first[i] on; ``size`` in bytes."""

    features: np.ndarray
    first: np.ndarray
    size: np.ndarray


def line_features(column: pa.Array) -> Lines:
    """Character shares, word length, repetition and length of each line, with
    the same of the lines before and after it."""
    text = text_of(column)
    words = words_of(text)
    breaks = np.flatnonzero(text.data == 10)
    edges = np.unique(np.concatenate([text.rows, breaks + 1]))
    starts, ends = edges[:-1], edges[1:]
    word = np.searchsorted(words.starts, edges)
    count = np.diff(word)
    held = count > 0
    starts, ends, count = starts[held], ends[held], count[held]
    n = len(starts)
    first = np.searchsorted(starts, text.rows)
    if not n:
        return Lines(np.zeros((0, 3 * OWN + 1)), first, np.zeros(0))
    line = np.repeat(np.arange(len(held)), np.diff(edges))
    number = np.cumsum(held) - 1
    inside = held[line]
    kinds = np.bincount(number[line[inside]] * (len(_KINDS) + 1) + _KIND[text.data[inside]], minlength=n * (len(_KINDS) + 1)).reshape(n, -1)
    size = (ends - starts).astype(float)
    hashes = word_hashes(text, words)
    of_word = np.repeat(np.arange(n), count)
    alike = np.zeros(n)
    np.add.at(alike, of_word[1:], (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1]))
    distinct = np.unique(mixed(hashes + of_word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    row = row_numbers(first)
    same = mixed(SpanHash(text.data)(starts, ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, place, times = np.unique(same, return_inverse=True, return_counts=True)
    letters = np.bincount(of_word, words.ends - words.starts, n)
    own = np.column_stack([
        kinds[:, :-1] / size[:, None], letters / count / 10, alike / count, np.bincount(of_word[distinct], minlength=n) / count,
        times[place] > 1, np.log1p(size) / 8, np.log1p(count) / 6])
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = row[1:] == row[:-1]
    before[1:][joined] = own[:-1][joined]
    after[:-1][joined] = own[1:][joined]
    return Lines(np.column_stack([own, before, after, np.ones(n)]), first, size)


class Model(NamedTuple):
    weights: np.ndarray
    moves: np.ndarray
    slope: float
    shift: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line the chances of bad and good, and the expected number of
    moves between labels.  ``scores`` speak for good, ``moves`` are the log
    weights of label pairs.  All chains advance together, a line at a time."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    factor = np.exp(moves)
    emit = np.column_stack([_sigmoid(-scores), _sigmoid(scores)])
    ahead, back = emit.copy(), np.ones_like(emit)
    pairs = np.zeros((2, 2))
    longest = int(length.max(initial=0))
    active = [int(np.searchsorted(-length, -t)) for t in range(longest + 1)]  # chains with more than t lines
    ahead[begin[:active[0]]] /= emit[begin[:active[0]]].sum(axis=1, keepdims=True)
    for t in range(1, longest):
        at = begin[:active[t]] + t
        value = (ahead[at - 1] @ factor) * emit[at]
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = begin[:active[t]] + t
        value = (emit[at] * back[at]) @ factor.T
        pair = ahead[at - 1][:, :, None] * factor * (emit[at] * back[at])[:, None, :]
        pairs += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), pairs


def _document_means(good: np.ndarray, lines: Lines) -> np.ndarray:
    """Chance of good by document, weighted by line length; a half without lines."""
    row, count = row_numbers(lines.first), len(lines.first) - 1
    size = np.bincount(row, lines.size, count)
    return np.where(size > 0, np.bincount(row, lines.size * good, count) / np.maximum(size, 1), 0.5)


def _ascend(value: np.ndarray, gradient: np.ndarray, state: list[np.ndarray], step: int, rate: float) -> np.ndarray:
    """One Adam step uphill."""
    state[0] = 0.9 * state[0] + 0.1 * gradient
    state[1] = 0.99 * state[1] + 0.01 * gradient ** 2
    return value + rate * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)


def fit(lines: Lines, labels: np.ndarray, steps: int = 150) -> Model:
    """Maximum likelihood with every line labelled like its document, then the
    logistic curve from a document's mean to its label."""
    row = row_numbers(lines.first)
    good = labels[row].astype(float)
    weights, moves = np.zeros(lines.features.shape[1]), np.zeros((2, 2))
    states = [[np.zeros_like(weights)] * 2, [np.zeros_like(moves)] * 2]
    n = max(1, len(row))
    # All pairs of neighbours have equal labels in the sample, so moves are held near zero, else one line would decide for all.
    joined = row[1:] == row[:-1]
    seen = np.diag([float((joined & (good[1:] == 0)).sum()), float((joined & (good[1:] == 1)).sum())])
    for step in range(1, steps + 1):
        chance, pairs = marginals(lines.features @ weights, moves, lines.first)
        weights = _ascend(weights, lines.features.T @ (good - chance[:, 1]) / n - 1e-4 * weights, states[0], step, 0.2)
        moves = _ascend(moves, (seen - pairs) / n - 0.1 * moves, states[1], step, 0.05)
    mean = _document_means(marginals(lines.features @ weights, moves, lines.first)[0][:, 1], lines)
    curve, state = np.array([4.0, -2.0]), [np.zeros(2), np.zeros(2)]
    inputs = np.column_stack([mean, np.ones_like(mean)])
    for step in range(1, 601):
        curve = _ascend(curve, inputs.T @ (labels - _sigmoid(inputs @ curve)) / max(1, len(labels)) - 1e-4 * curve, state, step, 0.1)
    return Model(weights, moves, float(curve[0]), float(curve[1]))


def score_texts(column: pa.Array, model: Model) -> np.ndarray:
    lines = line_features(column)
    chance, _ = marginals(lines.features @ model.weights, model.moves, lines.first)
    return _sigmoid(model.slope * _document_means(chance[:, 1], lines) + model.shift)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on texts of ``docs`` (doc_id, text) with labels (doc_id, quality 0 or 1)."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for q in (0, 1)]
    sample = docs.select("doc_id", "text").join(chosen[0].unionByName(chosen[1]), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            lines = line_features(part.column("text"))
            rows = [(int(q), lines.features[a:b].astype(np.float32).tobytes(), lines.size[a:b].tobytes()) for q, a, b in
                    zip(part.column("quality").to_pylist(), lines.first[:-1], lines.first[1:]) if a < b <= a + SAMPLE_LINES]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["quality", "features", "size"])

    rows = sample.mapInArrow(run, "quality long, features binary, size binary").collect()
    rows.sort(key=lambda r: (r.quality, bytes(r.features)))
    sizes = [np.frombuffer(r.size) for r in rows]
    features = np.frombuffer(b"".join(bytes(r.features) for r in rows), np.float32).reshape(-1, 3 * OWN + 1).astype(float)
    lines = Lines(features, np.cumsum([0, *map(len, sizes)]), np.concatenate(sizes) if sizes else np.zeros(0))
    return fit(lines, np.array([r.quality for r in rows], float))


SCORED = StructType([StructField("score", DoubleType(), False), StructField("predicted", IntegerType(), False)])


def score_documents(docs: DataFrame, model: Model, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (column text, any others) with ``score``, higher for better
    texts, and ``predicted``, 1 from ``GOOD`` on.  A null or wordless text gets
    the score of a text whose lines tell nothing.  Columns of these names are
    replaced; ``drop`` names columns to leave out."""

    def make(part: pa.RecordBatch) -> list[pa.Array]:
        scores = score_texts(part.column("text"), model)
        return [pa.array(scores), pa.array((scores >= GOOD).astype(np.int32))]

    return add_columns(docs, SCORED, make, drop)


def run_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fixed quarter of them is held out from fitting."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_documents(docs, model, drop=("text",)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
