"""Quality rules: documents whose character and word mix is unlike their language.

Two histograms describe a text: its characters by class, and the share of
each of its language's most common words.  Both are compared to a reference
histogram of the language, counted over its documents, by Jensen-Shannon
distance (0: same mix, 1: nothing in common).  Running text stays close to
the reference whatever it says, while tables, shouting, markup debris and
symbol noise do not.  A histogram of a short text says little, so each
distance counts only from a minimum length.

Plain counts (length, repeated words, repeated lines, symbols) come along as
columns, and two base rules on them reject texts before the distances do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from aerolake.llm.repeats import stored
from aerolake.llm.text import (
    SpanHash, Text, Words, add_columns, mixed, parts, row_numbers, text_of, word_hashes, words_of,
)
from aerolake.sources.tables import read_table

#: Bytes by character class; other bytes below 128 are controls and continuation bytes count as none.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "stop": b".,;:'\"()-",
    "loud": b"!?",
    "symbol": b"#*$%&|<>",
    "other": b"/\\@^_`{}[]~+=",
}
_CONTROL, _BEYOND_ASCII, _NONE = len(CLASSES), len(CLASSES) + 1, len(CLASSES) + 2
_CLASS = np.full(256, _NONE, np.int64)
_CLASS[:128], _CLASS[192:] = _CONTROL, _BEYOND_ASCII
for _number, _bytes in enumerate(CLASSES.values()):
    _CLASS[list(_bytes)] = _number

#: Different texts that a language needs for a reference of its own.
LEAST_TEXTS = 20
#: Most weight of one source in the references of a language, and texts of a source that count in full in any case.
SOURCE_SHARE, FULL_TEXTS = 0.25, 16
#: Steps in which a text's share of a class and of a word is counted, and the least characters for its classes to count.
STEPS, WORD_STEPS, LEAST_CHARS = 512, 16384, 200
#: Words kept in a reference, and the least share of each.
COMMON_WORDS, COMMON_SHARE = 48, 0.002
#: Groups of sources in which common words are counted, so that a large source doesn't hide those of the others.
SOURCE_GROUPS = 16


class Rules(NamedTuple):
    """Limits of the rules.  Distances apply from ``min_chars`` and ``min_common_words`` on."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.21
    min_chars: int = 100
    max_word_distance: float = 0.42
    min_common_words: int = 100


MEASURES = StructType([
    *(StructField(n, LongType(), False) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    StructField("base_failed", BooleanType(), False),
    StructField("class_distance", DoubleType(), False), StructField("word_distance", DoubleType(), False),
    StructField("kept", BooleanType(), False),
])


def _class_counts(text: Text) -> np.ndarray:
    """Characters by row and class."""
    keys = row_numbers(text.rows) * (_NONE + 1) + _CLASS[text.data]
    n = len(text.rows) - 1
    return np.bincount(keys, minlength=n * (_NONE + 1)).reshape(n, _NONE + 1)[:, :_NONE]


def _repeated_words(hashes: np.ndarray, words: Words, n: int = 3) -> np.ndarray:
    """By row, the words in windows of ``n`` words that the row holds twice or more."""
    row = row_numbers(words.first)
    count = len(words.first) - 1
    if len(hashes) < n:
        return np.zeros(count, np.int64)
    at = np.flatnonzero(row[n - 1:] == row[:len(row) - n + 1])
    window = mixed(SpanHash(hashes).every(n)[at] + row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for i in range(n):
        covered[at[twice] + i] = True
    return np.bincount(row[covered], minlength=count)


def _repeated_lines(text: Text, words: Words) -> np.ndarray:
    """By row, the lines with a word that equal an earlier line of the row."""
    breaks = np.flatnonzero(text.data == 10)
    edges = np.unique(np.concatenate([text.rows, breaks, breaks + 1]))
    starts, ends = edges[:-1], edges[1:]
    holds = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[holds], ends[holds]
    row = np.searchsorted(text.rows, starts, "right") - 1
    line = mixed(SpanHash(text.data)(starts, ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    count = len(text.rows) - 1
    _, first = np.unique(line, return_index=True)
    return np.bincount(row, minlength=count) - np.bincount(row[first], minlength=count)


def _lowered(text: Text) -> Text:
    """ASCII letters in lower case."""
    upper = (text.data >= 65) & (text.data <= 90)
    return Text(text.data + upper * np.uint8(32), text.rows)


def _base_failed(repeated: np.ndarray, n_words: np.ndarray, rules: Rules) -> np.ndarray:
    return (n_words < rules.min_words) | (100 * repeated > rules.max_repeated_percent * n_words)


def _languages(part: pa.RecordBatch) -> Iterator[tuple[str, int, np.ndarray]]:
    """Each language of a part, its first row and all its rows."""
    column = np.array(pc.fill_null(part.column("lang").cast(pa.string()), "").to_pylist(), object).astype(str)
    names, first, number = np.unique(column, return_index=True, return_inverse=True)
    for i, name in enumerate(map(str, names)):
        if name:
            yield name, int(first[i]), np.flatnonzero(number == i)


def _fit(part: pa.RecordBatch, rules: Rules) -> tuple[pa.RecordBatch, Text, Words]:
    """The rows of a part that pass the base rules."""
    text = text_of(part.column("text"))
    words = words_of(text)
    failed = _base_failed(_repeated_words(word_hashes(text, words), words), np.diff(words.first), rules)
    part = part.filter(pa.array(~failed))
    text = text_of(part.column("text"))
    return part, text, words_of(text)


class _Frequent:
    """Words with a fair share of the texts added so far.  A word that was
    dropped comes back with the most that it can have had, so none is missed."""

    def __init__(self) -> None:
        self.words, self.sums, self.texts, self.dropped = np.zeros(0, np.uint64), np.zeros(0), 0, 0.0

    def add(self, words: np.ndarray, shares: np.ndarray, texts: int) -> None:
        found, where = np.unique(np.concatenate([self.words, words]), return_inverse=True)
        sums = np.bincount(where, np.concatenate([self.sums, shares]), minlength=len(found))
        sums[~np.isin(found, self.words)] += self.dropped
        self.texts += texts
        least = self.texts * COMMON_SHARE / 16
        self.words, self.sums = found[sums >= least], sums[sums >= least]
        self.dropped = least


def _source_group() -> Column:
    return F.pmod(F.hash("source"), F.lit(SOURCE_GROUPS)).alias("source_group")


def _candidates(docs: DataFrame, rules: Rules) -> DataFrame:
    """By language, all words that can be common in it (columns lang, words)."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], _Frequent] = {}
        seen = np.zeros(0, np.uint64)
        for part in parts(batches):
            part, text, words = _fit(part, rules)
            whole = SpanHash(text.data)(text.rows[:-1], text.rows[1:])
            n_words = np.diff(words.first)
            new = np.zeros(len(whole), bool)
            new[np.unique(whole, return_index=True)[1]] = True
            new &= ~np.isin(whole, seen) & (n_words >= rules.min_common_words)
            seen = np.concatenate([seen, whole[new]])
            hashes, row = word_hashes(_lowered(text), words), row_numbers(words.first)
            group = part.column("source_group").to_numpy(zero_copy_only=False)
            for name, _, rows in _languages(part):
                for g in np.unique(group[rows]):
                    own = np.zeros(len(whole), bool)
                    own[rows] = new[rows] & (group[rows] == g)
                    if own.any():
                        at = own[row]
                        found.setdefault((name, int(g)), _Frequent()).add(hashes[at], 1 / n_words[row[at]], int(own.sum()))
        rows: list[tuple[str, int, int | None, float]] = []
        for (name, g), x in found.items():
            often = x.sums >= x.texts * COMMON_SHARE / 8
            rows += [(name, g, None, float(x.texts))]
            rows += [(name, g, int(w), float(n)) for w, n in zip(x.words[often].view(np.int64), x.sums[often])]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.int64(), pa.float64()))],
                names=["lang", "source_group", "word", "n"])

    grouped = docs.select("text", "lang", _source_group())
    sums = grouped.mapInArrow(tally, "lang string, source_group int, word long, n double")
    sums = stored(sums.groupBy("lang", "source_group", "word").agg(F.sum("n").alias("n")), "word-candidates")
    texts = sums.where("word IS NULL").select("lang", "source_group", F.col("n").alias("texts"))
    # The middle half of the groups can have twice the mean of all; tasks leave out an eighth of the least share.
    often = sums.where("word IS NOT NULL").join(texts, ["lang", "source_group"]).where(F.col("n") >= 3 / 8 * COMMON_SHARE * F.col("texts"))
    words = often.groupBy("lang").agg(F.array_sort(F.collect_set("word")).alias("words"))
    return texts.select("lang").distinct().join(words, "lang", "left")


def _by_language(docs: DataFrame, table: DataFrame, mark: str = "_") -> DataFrame:
    """``docs`` with the columns of the row of ``table`` for their language, named with ``mark`` before them."""
    named = table.select([F.col(c).alias(f"{mark}{c}") for c in table.columns])
    return docs.join(named, docs["lang"] == named[f"{mark}lang"], "left")


def _free_mark(docs: DataFrame) -> str:
    """Underscores that no column of ``docs`` starts with."""
    mark = "_"
    while any(c.startswith(mark) for c in docs.columns):
        mark += "_"
    return mark


def _place(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted ``words``; their number if it isn't there."""
    if not len(words):
        return np.zeros(len(hashes), np.int64)
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[place] == hashes, place, len(words))


def _text_shares(docs: DataFrame, candidates: DataFrame, rules: Rules) -> DataFrame:
    """Each different text that passes the base rules, once by language: its
    source and its steps for the classes, then for the candidate words."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            part, text, words = _fit(part, rules)
            whole = SpanHash(text.data)(text.rows[:-1], text.rows[1:]).view(np.int64)
            counts, n_words = _class_counts(text), np.diff(words.first)
            chars = counts.sum(axis=1)
            hashes, row = word_hashes(_lowered(text), words), row_numbers(words.first)
            classes = np.rint(STEPS * counts / np.maximum(1, chars)[:, None]).astype(np.int16)
            classes[chars < LEAST_CHARS] = -1
            for name, first, rows in _languages(part):
                common = np.array(part.column("_words")[first].as_py() or [], np.int64)
                own = np.full(len(whole), -1)
                own[rows] = np.arange(len(rows))
                at = own[row] >= 0
                bins = len(common) + 1
                place = _place(hashes[at].view(np.int64), common)
                table = np.bincount(own[row[at]] * bins + place, minlength=len(rows) * bins).reshape(-1, bins)[:, :-1]
                steps = np.rint(WORD_STEPS * table / np.maximum(1, n_words[rows])[:, None]).astype(np.int16)
                steps[n_words[rows] < rules.min_common_words] = -1
                steps = np.hstack([classes[rows], steps])
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * steps.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(rows), pa.string()), part.column("source").take(pa.array(rows)), pa.array(whole[rows]),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(steps.ravel()))], names=["lang", "source", "hash", "steps"])

    each = _by_language(docs, candidates).select("text", "lang", "source", "_words")
    each = each.mapInArrow(shares, "lang string, source string, hash long, steps array<short>")
    return each.groupBy("lang", "hash").agg(F.min("source").alias("source"), F.first("steps").alias("steps"))


def _source_weights(texts: DataFrame) -> DataFrame:
    """What a text counts, by language and source, in 2**24ths.  The texts of
    a large source count less, so that it has at most ``SOURCE_SHARE`` of its
    language, or as much as the others if these are few."""
    sources = texts.groupBy("lang", "source").agg(F.count("*").alias("n"))
    limits = sources.select("lang", "n", F.explode(F.array(*[F.lit(FULL_TEXTS << i) for i in range(40)])).alias("limit"))
    limits = limits.groupBy("lang", "limit").agg(F.max(F.least("n", "limit")).alias("most"), F.sum(F.least("n", "limit")).alias("all"))
    fair = F.max(F.when(F.col("most") <= SOURCE_SHARE * F.col("all"), F.col("limit")))
    limits = limits.groupBy("lang").agg(F.coalesce(fair, F.lit(FULL_TEXTS)).alias("limit"))
    weight = F.greatest(F.lit(1), F.round((1 << 24) * F.least(F.lit(1.0), F.col("limit") / F.col("n")))).cast("long")
    return sources.join(limits, "lang").select("lang", "source", weight.alias("weight"))


def language_references(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Reference histograms, a row for each language with enough texts
    (columns lang, classes, words, shares), from all of ``docs`` (columns
    text, lang and, if there is one, source).

    Texts that fail the base rules don't count, equal texts count once, and
    no source outweighs the others.  The share of a character class is the
    median over texts, that of a word the mean of the middle half of the
    groups of sources, so neither follows an odd source.
    """
    if "source" not in docs.columns:
        docs = docs.withColumn("source", F.lit(""))
    docs = docs.select("text", F.col("lang").cast("string"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    candidates = stored(_candidates(docs, rules), "candidates")
    texts = stored(_text_shares(docs, candidates, rules), "text-shares")
    weighted = texts.join(stored(_source_weights(texts), "source-weights"), ["lang", "source"])
    steps = weighted.select("lang", "weight", _source_group(), F.posexplode("steps").alias("item", "step")).where("step >= 0")
    # A short text lacks most of the common words, so their shares are means of groups of texts first.
    group = F.when(F.col("item") < _NONE, F.col("step").cast("int")).otherwise(F.col("source_group")).alias("group")
    steps = steps.groupBy("lang", "item", group).agg(
        (F.sum(F.col("weight").cast("double") * F.col("step")) / F.sum("weight")).alias("step"),
        F.sum("weight").alias("weight"), F.count("*").alias("texts"))
    middle = F.array(*[F.lit(x / 100) for x in range(25, 76)])
    items = steps.groupBy("lang", "item").agg(F.percentile("step", middle, F.col("weight")).alias("at"), F.sum("texts").alias("texts"))
    items = items.where(F.col("texts") >= LEAST_TEXTS)
    mean = F.aggregate("at", F.lit(0.0), lambda x, y: x + y) / F.size("at") / WORD_STEPS
    shares = items.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.when(F.col("item") < _NONE, F.struct("item", F.col("at")[25].alias("share"))))).alias("classes"),
        F.collect_list(F.when((F.col("item") >= _NONE) & (mean >= COMMON_SHARE), F.struct((-mean).alias("less"), "item"))).alias("common"))
    common = F.slice(F.array_sort("common"), 1, COMMON_WORDS)
    found = shares.join(candidates, "lang").select(
        "lang", F.col("classes.share").alias("classes"), F.array_sort(F.transform(
            common, lambda x: F.struct(F.col("words")[x["item"] - _NONE].alias("word"), (-x["less"]).alias("share")))).alias("common"))
    return stored(found.select("lang", "classes", F.col("common.word").alias("words"), F.col("common.share").alias("shares")), "references")


def _distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of counts to a reference."""
    p = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _measure(part: pa.RecordBatch, rules: Rules, mark: str) -> list[pa.Array]:
    names = ("classes", "words", "shares")
    part = part.select(["text", "lang", *(mark + n for n in names)]).rename_columns(["text", "lang", *(f"_{n}" for n in names)])
    text = text_of(part.column("text"))
    words = words_of(text)
    hashes = word_hashes(text, words)
    counts = _class_counts(text)
    n_words = np.diff(words.first)
    inside = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])
    by_word = np.concatenate([[0], np.cumsum(inside[words.ends] - inside[words.starts])])
    word_chars = np.diff(by_word[words.first])
    repeated = _repeated_words(hashes, words)
    failed = _base_failed(repeated, n_words, rules)

    lowered = word_hashes(_lowered(text), words)
    row = row_numbers(words.first)
    by_class, by_common = np.zeros(len(n_words)), np.zeros(len(n_words))
    for _, first, own in _languages(part):
        classes, common, shares = (np.array(part.column(c)[first].as_py() or []) for c in ("_classes", "_words", "_shares"))
        if len(classes):
            by_class[own] = _distance(counts[own], classes / max(1, classes.sum()))
        if len(common):
            bins = len(common) + 1
            table = np.bincount(row * bins + _place(lowered.view(np.int64), common), minlength=len(n_words) * bins).reshape(-1, bins)[own]
            by_common[own] = _distance(table, np.append(shares, max(0, 1 - shares.sum())))
    far = (by_class > rules.max_class_distance) & (counts.sum(axis=1) >= rules.min_chars)
    far |= (by_common > rules.max_word_distance) & (n_words >= rules.min_common_words)
    return [pa.array(x) for x in (
        n_words, word_chars, counts[:, list(CLASSES).index("symbol")], _repeated_lines(text, words), repeated,
        failed, by_class, by_common, ~failed & ~far,
    )]


def score_documents(docs: DataFrame, rules: Rules = Rules(), references: DataFrame | None = None,
                    drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (columns text and lang, any others) with the columns of
    ``MEASURES``, one row for each row.

    A null or empty text has no words and is not kept.  Texts without a
    language, or of one without a reference, have distance 0: only the base
    rules judge them.  Repeated rows are judged alike.  Columns of ``docs``
    named like a measure are replaced; ``drop`` names columns to leave out.
    References default to those of ``docs`` itself.
    """
    references = language_references(docs, rules) if references is None else references
    mark = _free_mark(docs)
    return add_columns(_by_language(docs, references, mark), MEASURES, lambda part: _measure(part, rules, mark),
                       (*drop, *(f"{mark}{c}" for c in references.columns)))


def keep_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, columns unchanged."""
    kept, columns, mark = list(MEASURES.names).index("kept"), docs.columns, _free_mark(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            yield part.filter(_measure(part, rules, mark)[kept]).select(columns)

    return _by_language(docs, language_references(docs, rules), mark).mapInArrow(run, docs.schema)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and counts of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return score_documents(docs, drop=("text", "lang", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")
