"""Similarity join of documents on word shingles with a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches
a limit.  Similar documents are put into one group, by a rare shingle that
they share, and compared there.  In a second turn, sets that have linked make
a group, and the others stay in theirs.  A row of the matrix is a group with its
token union, all shingles of its members.  It bounds how much any member can
have in common with a query from outside, which is a set of another group that
holds one of the shingles which it cannot all miss.  A query opens only groups
whose union holds enough of it; the members of all others stay closed.

Most documents resemble no other.  A count-min sketch over a fixed third of
all shingles rules them out in the scan: a set with too many shingles of its
own cannot reach the limit.  Equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerolake.llm.components import component_ids, connected_components
from aerolake.llm.repeats import stored
from aerolake.llm.sketch import item_counts, repeated_items
from aerolake.llm.text import SpanHash, Text, mixed, parts, text_of, word_hashes, words_of
from aerolake.sources.tables import read_table

#: Shingles below this hash are in the sketch, and all shingles of sets smaller than SMALL.
SKETCHED, SMALL = np.uint64((1 << 64) // 3), 100
#: Sets of a group that are compared in one task.
GROUP = 1000
_LONGS = pa.list_(pa.int64())


def shingle_sets(part: pa.RecordBatch, words_each: int) -> list[np.ndarray]:
    """The distinct hashes of each text's shingles, in order.  A text with
    fewer words has one shingle of all of them, one without words has none."""
    text = text_of(part.column("text"))
    upper = (text.data >= 65) & (text.data <= 90)
    text = Text(text.data + upper * np.uint8(32), text.rows)
    words = words_of(text)
    hashes = SpanHash(word_hashes(text, words))
    every = hashes.every(words_each)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= words_each:
            sets.append(np.unique(every[a:b - words_each + 1]))
        else:
            # Its length is part of the hash, so it equals no shingle of the usual length.
            sets.append(hashes(np.array([a]), np.array([b])) if b > a else every[:0])
    return sets


def _sketched(tokens: np.ndarray) -> np.ndarray:
    return tokens if len(tokens) < SMALL else tokens[:np.searchsorted(tokens, SKETCHED)]


def _links_in_group(sizes: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a group, another that stands for its component.

    A set needs a comparison with all others only as long as it is outside
    the largest component, so groups of many near copies take few.
    """
    n = len(sizes)
    root = np.arange(n)
    _, token, times = np.unique(tokens, return_inverse=True, return_counts=True)
    first = np.cumsum(sizes) - sizes
    in_union = np.add.reduceat((times[token] > 1).astype(np.int64), first)
    open_sets = 100 * in_union >= percent * sizes
    waiting = list(np.flatnonzero(open_sets)[::-1])
    held = np.zeros(len(times), bool)
    largest = -1
    while waiting:
        i = waiting.pop()
        if root[i] == largest:
            continue
        own = token[first[i]:first[i] + sizes[i]]
        held[own] = True
        common = np.add.reduceat(held[token].astype(np.int64), first)
        held[own] = False
        linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        merged = np.isin(root, root[linked])
        root[merged] = root[i]
        if merged.sum() * 2 > n:
            largest = root[i]
    return root


def _similar_sets(placed: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the sets of each group, a star for each component."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, bytes, list[int]]]]:
        held: list[tuple] = []
        for batch in batches:
            tokens = batch.column("tokens")
            for i, (group, key) in enumerate(zip(batch.column("group").to_pylist(), batch.column("set_key").to_pylist())):
                if held and held[-1][0] != group:
                    yield held
                    held = []
                held.append((group, key, tokens[i].values.to_numpy()))
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in groups(batches):
            if len(group) == 1:
                continue
            root = _links_in_group(np.array([len(g[2]) for g in group]), np.concatenate([g[2] for g in group]), percent)
            for i in np.flatnonzero(root != np.arange(len(group))):
                a.append(group[i][1])
                b.append(group[root[i]][1])
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])

    return placed.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a binary, b binary")


def _may_miss(size: int, percent: int) -> int:
    """Shingles of a set that a set linked to it may lack."""
    return size - -(-percent * size // 100)


def _probes(single: DataFrame, percent: int) -> DataFrame:
    """By set, the shingles that lead to others: of its rarest shingles, as
    many as a linked set may lack and one more, those that occur elsewhere.
    Of two linked sets these have one in common.  Sets without any are left out.

    ``home`` is the rarest of them that is about as frequent as the most
    frequent one.  A family of similar sets has few homes, also where some of
    its sets share edits with a few others."""
    size = single.agg(F.sum(F.size("tokens"))).first()[0] or 0
    shared = single.sparkSession.sparkContext.broadcast(item_counts(single, "tokens", size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, homes = [], []
            for row in batch.column("tokens"):
                tokens = row.values.to_numpy()
                times = shared.value(tokens.view(np.uint64)).astype(np.int64)
                rarest = np.lexsort((tokens, times))[:_may_miss(len(tokens), percent) + 1]
                rarest = rarest[times[rarest] > 1]
                probes.append(tokens[rarest])
                homes.append(tokens[rarest[np.argmax(2 * times[rarest] >= times[rarest[-1]])]] if len(rarest) else None)
            columns = [batch.column("set_key"), pa.array(homes, pa.int64()), pa.array(probes, _LONGS)]
            yield pa.RecordBatch.from_arrays(columns, names=["set_key", "home", "probes"]).filter(columns[1].is_valid())

    return single.mapInArrow(run, "set_key binary, home long, probes array<long>")


def _share(count: str) -> Column:
    """The one of ``count`` parts that a set belongs to."""
    return F.pmod(F.xxhash64("set_key"), count).cast("int")


def _every(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _dealt(homes: DataFrame) -> DataFrame:
    """Sets (set_key, home) by the ``group`` in which they are compared: their
    home, or a part of it of bounded size.  The smallest set of a home comes
    to all parts, as it joins near copies of it from each; there it is a guest."""
    sizes = stored(homes.groupBy("home").agg(
        F.ceil(F.count("*") / GROUP).cast("int").alias("parts"), F.min("set_key").alias("leader")), "home-sizes")
    members = homes.join(sizes, "home").select("set_key", "home", _share("parts").alias("part"), F.lit(False).alias("guest"))
    leaders = sizes.where("parts > 1").select(F.col("leader").alias("set_key"), "home", "parts", _every("parts").alias("part"))
    leaders = leaders.where(F.col("part") != _share("parts")).select("set_key", "home", "part", F.lit(True).alias("guest"))
    return stored(members.unionByName(leaders).select("set_key", F.xxhash64("home", "part").alias("group"), "guest"), "groups")


def _opened(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Sets by the ``group`` in which visitors (set_key, home) meet the members
    of a home.  Both sides are dealt into parts of bounded size, and each part
    of one meets each of the other."""
    parts_of = lambda frame, name: frame.groupBy("home").agg(F.ceil(F.count("*") / GROUP).cast("int").alias(name))
    sizes = stored(parts_of(members, "parts").join(parts_of(visits, "calls"), "home"), "home-sizes")
    hosts = members.join(sizes, "home").select("set_key", "home", _share("parts").alias("part"), _every("calls").alias("call"))
    guests = visits.join(sizes, "home").select("set_key", "home", _every("parts").alias("part"), _share("calls").alias("call"))
    return hosts.unionByName(guests).select("set_key", F.xxhash64("home", "part", "call").alias("group"))


def _qualifying(members: DataFrame, visits: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Those of the ``visits`` (set_key, home) whose set has enough shingles in
    the token union of the home's ``members`` to link with one of them."""
    union = members.join(visits.select("home").distinct(), "home", "left_semi").join(tokens, "set_key").select(
        "home", F.explode("tokens").alias("token")).distinct()
    # Two visits with one number would only raise the bound.
    visit = F.xxhash64("set_key", "home").alias("visit")
    overlap = visits.join(tokens, "set_key").select(visit, "home", F.explode("tokens").alias("token")).join(union, ["home", "token"]).groupBy("visit").count()
    sizes = visits.join(tokens, "set_key").select("set_key", "home", visit, F.size("tokens").alias("size"))
    return stored(sizes.join(overlap, "visit").where(F.col("count") * 100 >= F.col("size") * percent).select("set_key", "home"), "qualifying-visits")


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles`` (distinct ones)
    and ``component_id``, the smallest id that links lead to, its own included.

    Texts link when 100 * common >= ``percent`` * all shingles of both.  A null
    or wordless text links with nothing.  Rows without an id keep their links;
    a component of only such rows has no id.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sketch = repeated_items(texts.select("text"), lambda part: np.concatenate(
        [_sketched(s) for s in shingle_sets(part, words_each)]), size // 18)
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def may_link(tokens: np.ndarray) -> bool:
        """False if so many shingles occur nowhere else that no other set can link."""
        # All shingles are in the sketch if every set that could link is small, else those below SKETCHED.
        upto = len(tokens) if 100 * len(tokens) < percent * SMALL else int(np.searchsorted(tokens, SKETCHED))
        return upto - shared.value(tokens[:upto]).sum() <= _may_miss(len(tokens), percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            sets = shingle_sets(part, words_each)
            keys = [np.array([mixed(s).sum(), mixed(s + np.uint64(1)).sum(), len(s)], np.uint64).tobytes()[:20] if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                pa.array([s.view(np.int64) if len(s) and may_link(s) else None for s in sets], _LONGS)],
                names=["id", "n_shingles", "set_key", "tokens"])

    sets = stored(texts.mapInArrow(run, "id long, n_shingles long, set_key binary, tokens array<long>"), "shingle-sets")
    single = stored(sets.where("tokens IS NOT NULL").groupBy("set_key").agg(F.first("tokens").alias("tokens")), "distinct-sets")
    probing = stored(_probes(single, percent), "probes")
    groups = _dealt(probing.select("set_key", "home"))
    tokens = single.select("set_key", "tokens")
    # A set alone in its group has nothing to be compared with.
    shared_groups = groups.groupBy("group").count().where("count > 1").select("group")
    links = stored(_similar_sets(groups.join(shared_groups, "group", "left_semi").join(tokens, "set_key"), percent), "near-links")
    # Sets that have been joined need no more comparison, nor do the others of a group: these are the homes from here on.
    roots = stored(connected_components(links).select(F.col("node").alias("set_key"), "root"), "first-components")
    roots = roots.unionByName(roots.select(F.col("root").alias("set_key"), "root").distinct())
    group = F.col("group").cast("string").cast("binary")
    probes = stored(probing.drop("home").join(groups.where("NOT guest"), "set_key").join(roots, "set_key", "left").select(
        "set_key", "probes", F.coalesce("root", group).alias("home")), "rooted-probes")
    sizes = stored(probes.groupBy("home").agg(F.count("*").alias("size")), "home-sizes")
    probed = probes.join(sizes, "home").select("set_key", F.struct("size", "home").alias("own"), F.explode("probes").alias("token"))
    matrix = probed.select("token", F.col("own").alias("other")).distinct()
    visits = stored(probed.join(matrix, "token").where("own < other").select("set_key", F.col("other.home").alias("home")).distinct(), "visits")
    homes = probes.select("set_key", "home")
    more = _similar_sets(_opened(homes, _qualifying(homes, visits, tokens, percent)).join(tokens, "set_key"), percent)
    roots = connected_components(links.unionByName(more))
    members = sets.where("set_key IS NOT NULL").groupBy(F.col("set_key").alias("node")).agg(F.min("id").alias("least"))
    named = component_ids(members, roots).withColumnRenamed("node", "set_key")
    return sets.select("id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: shingles of 4 words, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words_each=4, percent=85)
