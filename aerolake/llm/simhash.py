"""Near copies by SimHash fingerprints, found with vantage-point trees.

Two fingerprints that differ in few bits differ in one bit at most in one of a
few segments.  Each segment has a vantage-point tree: a node parts fingerprints
by their distance, within the segment, to a vantage point.  By the triangle
inequality, close ones have nearly the same distance, so only fingerprints just
beyond the limit go to both sides.

The upper levels, built from a bounded sample, deal all fingerprints into
shards.  Each task carries the tree of its shard on, until so few are left that
all of them can be compared.  Every close pair ends in a common leaf.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerolake.llm.components import component_ids, connected_components
from aerolake.llm.repeats import stored
from aerolake.llm.text import parts
from aerolake.sources.tables import read_table

#: Fingerprints of a shard, about, and of a leaf; fingerprints that the upper levels are built from, and their number at most.
SHARD, LEAF, SAMPLE, LEVELS = 50_000, 512, 20_000, 16
#: Part of a node's fingerprints that either side holds, where few are near its limit.
_SIDE = 0.6
_CHUNK = 1 << 16


def fingerprint(text: str, words_each: int) -> int:
    """The SimHash of a text's shingles, repeated ones counted each time."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(words_each, len(words)) - 1:].tolist()
    starts = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(last), _CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + _CHUNK], last[at:at + _CHUNK])], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_each: int = 4, id_column: str = "doc_id") -> DataFrame:
    """``id`` and ``fingerprint`` (its 64 bits as a long) of each row; ASCII
    letters count as lower case.  A text with fewer words is one shingle, one
    without words, or null, has fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = np.array([fingerprint(t or "", words_each) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(run, "id long, fingerprint long")


def segments(bits: int) -> tuple[list[np.uint64], int]:
    """Masks of the segments for pairs that differ in ``bits``, and the bits in which one of them differs at most."""
    count = bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])], bits // count


def _split(values: np.ndarray, mask: np.uint64, slack: int, choice: np.random.Generator) -> tuple[np.uint64, int, int]:
    """The best of a few vantage points for ``values``: the point, the limit,
    and the size of the larger side."""
    best = (np.uint64(0), 64, len(values))
    for point in choice.choice(values, 4):
        upto = np.cumsum(np.bincount(np.bitwise_count((values ^ point) & mask), minlength=65 + slack))
        larger = np.maximum(upto[slack:slack + 65], len(values) - upto[:65])
        limit = int(larger.argmin())
        if larger[limit] < best[2]:
            best = (point, limit, int(larger[limit]))
    return best


def build_tree(sample: np.ndarray, mask: np.uint64, slack: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and limits of the upper levels; the sides of node i are nodes 2 i + 1 and 2 i + 2."""
    choice = np.random.default_rng(1)
    points, limits = np.zeros((1 << levels) - 1, np.uint64), np.full((1 << levels) - 1, 64)
    held = [sample]
    for node in range(len(points)):
        values = held[node]
        if len(values):
            points[node], limits[node], _ = _split(values, mask, slack, choice)
        distance = np.bitwise_count((values ^ points[node]) & mask)
        held += [values[distance <= limits[node] + slack], values[distance > limits[node]]]
        held[node] = values[:0]
    return points, limits


def shards_of(values: np.ndarray, tree: tuple[np.ndarray, np.ndarray], mask: np.uint64, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that each value belongs to: numbers of values, and of shards."""
    points, limits = tree
    place, node = np.arange(len(values)), np.zeros(len(values), np.int64)
    for _ in range(len(points).bit_length()):
        distance = np.bitwise_count((values[place] ^ points[node]) & mask)
        near, far = distance <= limits[node] + slack, distance > limits[node]
        place, node = np.concatenate([place[near], place[far]]), np.concatenate([2 * node[near] + 1, 2 * node[far] + 2])
    return place, node - len(points)


def stars(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest one of its component by links (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], least)
        np.minimum.at(after, root[b], least)
        while len(np.flatnonzero(after[after] != after)):
            after = after[after]
        if (after == root).all():
            return root
        root = after


def links_in_shard(values: np.ndarray, mask: np.uint64, slack: int, bits: int) -> np.ndarray:
    """For distinct fingerprints, the smallest number of one in the same component."""
    choice = np.random.default_rng(2)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def compare(numbers: np.ndarray) -> None:
        own = values[numbers]
        one, other = np.nonzero(np.bitwise_count(own[:, None] ^ own) <= bits)
        if len(one) > len(own):
            root = stars(len(own), one, other)
            linked = np.flatnonzero(root != np.arange(len(own)))
            a.append(numbers[linked])
            b.append(numbers[root[linked]])

    open_ = [np.arange(len(values))]
    while open_:
        numbers = open_.pop()
        if len(numbers) <= LEAF:
            compare(numbers)
            continue
        own = values[numbers]
        point, limit, larger = _split(own, mask, slack, choice)
        if larger < 0.9 * len(numbers):
            distance = np.bitwise_count((own ^ point) & mask)
            open_ += [numbers[distance <= limit + slack], numbers[distance > limit]]
            continue
        # These are too close to each other for the tree.
        pieces = np.array_split(numbers, -(-2 * len(numbers) // LEAF))
        for i, piece in enumerate(pieces):
            for other in pieces[i + 1:]:
                compare(np.concatenate([piece, other]))
    return stars(len(values), np.concatenate(a), np.concatenate(b))


def close_fingerprints(distinct: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between values of ``fingerprint`` that differ in ``bits`` or
    fewer: not all of them, but enough to join what they join."""
    size = distinct.count()
    masks, slack = segments(bits)
    levels = 0
    while levels < LEVELS and size * _SIDE ** levels > SHARD:
        levels += 1
    sample = distinct.sample(min(1.0, SAMPLE / max(1, size)), seed=1).limit(2 * SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    trees = distinct.sparkSession.sparkContext.broadcast([build_tree(sample, mask, slack, levels) for mask in masks])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for segment, (mask, tree) in enumerate(zip(masks, trees.value)):
                place, shard = shards_of(values, tree, mask, slack)
                yield pa.RecordBatch.from_arrays([pa.array((shard * len(masks) + segment).astype(np.int32)), pa.array(values[place].view(np.int64))],
                                                 names=["shard", "fingerprint"])

    placed = distinct.mapInArrow(deal, "shard int, fingerprint long")
    if levels:
        # Shards that the tree could not part are dealt into parts, and each pair of parts meets in a group.
        placed = stored(placed, "shards")
        sizes = placed.groupBy("shard").agg(F.ceil(F.count("*") / (4 * SHARD)).cast("int").alias("parts"))
        part, other = F.pmod(F.xxhash64("fingerprint"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        placed = placed.join(F.broadcast(sizes), "shard").select("shard", "fingerprint", part.alias("part"), other.alias("other")).select(
            "shard", "fingerprint", F.least("part", "other").alias("part"), F.greatest("part", "other").alias("other"))
    else:
        placed = placed.select("shard", "fingerprint", F.lit(0).alias("part"), F.lit(0).alias("other"))
    grouped = placed.groupBy("shard", "part", "other")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        values = np.concatenate([b.column("fingerprint").to_numpy() for b in held])
        root = links_in_shard(values.view(np.uint64), masks[held[0].column("shard")[0].as_py() % len(masks)], slack, bits)
        linked = np.flatnonzero(root != np.arange(len(values)))
        yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])], names=["a", "b"])

    return grouped.applyInArrow(search, "a long, b long")


def near_copies(docs: DataFrame, words_each: int = 4, bits: int = 4, id_column: str = "doc_id") -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` in 16
    hexadecimal digits, and ``component_id``, the smallest id that links lead
    to, its own included.

    Rows link when their fingerprints differ in ``bits`` or fewer; null and
    wordless texts have fingerprint zero and link like others.  Repeated rows
    have equal fingerprints.  Rows without an id keep their links; a component
    of only such rows has no id.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, words_each, id_column), "fingerprints")
    members = stored(prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("id").alias("least")), "distinct-fingerprints")
    links = close_fingerprints(members.select(F.col("node").alias("fingerprint")), bits)
    named = component_ids(members, connected_components(links))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, prints.fingerprint == named.node).select(F.col("id").alias(id_column), digits.alias("fingerprint"), "component_id")


def run_simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: shingles of 4 words, 4 bits or fewer apart."""
    return near_copies(read_table(spark, data_dir, "documents"))
