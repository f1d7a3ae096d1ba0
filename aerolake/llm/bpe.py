"""Byte-level BPE as a streaming transducer with bounded lookahead.

A tokenizer's merge list fixes how far ahead text can still change a token.
Take two texts that share a start, and apply the rules in order: the tokens
of both agree up to a frontier, at first the end of the shared start.  A rule
(a, b) moves the frontier only if it joins the token a before it to a token b
behind it, which then starts with the left part of the rule that moved the
frontier last.  The longest way along such rules, by bytes of their left
parts, is a sufficient lookahead: a token that ends so far before the end of
what has been read is final.  The encoder emits it, forgets it and reads on,
so a word of any length takes constant memory.

Decoding feeds the tokens' bytes to an incremental UTF-8 decoder, which holds
at most the bytes of one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from aerolake.llm.text import add_columns
from aerolake.sources.tables import read_table

#: Where byte-level tokenizers cut a text before merging: contractions, words, numbers, signs and white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of a text that are cut into pieces at a time, and pieces whose tokens a task remembers.
WINDOW, REMEMBERED = 1 << 16, 400_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files:
    the byte's own Latin-1 character if it is visible, else the next one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after which no later text changes a token (see the module's text)."""
    reach: dict[bytes, int] = {}
    for left, right in merges:
        before = max((reach.get(right[:i], 0) for i in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), len(left) + before)
    return max(reach.values(), default=0)


class Tokenizer:
    """Encoder and decoder of one tokenizer file of the byte-level BPE kind."""

    def __init__(self, model: str):
        file = json.loads(model)
        byte_of = byte_characters()

        def raw(token: str) -> bytes:
            return bytes(byte_of[c] for c in token)

        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        merges = [(raw(a), raw(b)) for a, b in pairs]
        number = {raw(t): i for t, i in file["model"]["vocab"].items()}
        made = {bytes([b]) for b in range(256)}
        for a, b in merges:
            if a not in made or b not in made or a + b in made:
                raise ValueError("the merge list uses a token before it is made, or makes one twice")
            made.add(a + b)
        self.first = [number[bytes([b])] for b in range(256)]
        self.rules = {(number[a], number[b]): (rank, number[a + b]) for rank, (a, b) in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.bytes_of = {i: t for t, i in number.items()}
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.remembered: dict[str, bytes] = {}

    def _merged(self, data: bytes) -> list[int]:
        """Tokens of bytes that are taken as a whole: the earliest rule first, from the left."""
        never = (len(self.rules), -1)
        tokens = [self.first[b] for b in data]
        rules = [self.rules.get(pair, never) for pair in zip(tokens, tokens[1:])]
        while rules and (rule := min(rules)) is not never and rule[1] >= 0:
            at = rules.index(rule)
            tokens[at:at + 2] = [rule[1]]
            del rules[at]
            if at:
                rules[at - 1] = self.rules.get((tokens[at - 1], tokens[at]), never)
            if at < len(rules):
                rules[at] = self.rules.get((tokens[at], tokens[at + 1]), never)
        return tokens

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one piece whose bytes come in chunks, each as soon as it is final."""
        held = b""
        for chunk in chunks:
            held += chunk
            if len(held) < 2 * self.lookahead + 2:
                continue
            final, done = len(held) - self.lookahead, 0
            for token in self._merged(held):
                done += len(self.bytes_of[token])
                if done > final:
                    done -= len(self.bytes_of[token])
                    break
                yield token
            held = held[done:]
        yield from self._merged(held)

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        step = 2 * self.lookahead + 2
        tokens = self._merged(data) if len(data) <= step else list(self.stream(data[i:i + step] for i in range(0, len(data), step)))
        return np.array(tokens, "<u4").tobytes()

    def _plain(self, text: str, out: Callable[[bytes], object]) -> None:
        """Encode text without special tokens.  It is cut into pieces a window
        at a time; the last two pieces of a window may go on behind its end,
        so the next window starts with them."""
        at, window, known = 0, WINDOW, self.remembered
        while at < len(text):
            pieces = PIECES.findall(text, at, at + window)
            if at + window < len(text):
                if len(pieces) < 3:
                    window *= 2
                    continue
                del pieces[-2:]
            if len(known) > REMEMBERED:
                known.clear()
            for piece in set(pieces).difference(known):
                known[piece] = self._piece(piece)
            out(b"".join(map(known.__getitem__, pieces)))
            at += sum(map(len, pieces))
            window = WINDOW

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        encoded: list[bytes] = []
        for i, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if i % 2:
                encoded.append(self.special[part].to_bytes(4, "little"))
            else:
                self._plain(part, encoded.append)
        return b"".join(encoded)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, special tokens included; bytes that are no
        UTF-8 become replacement characters."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        text = []
        for at in range(0, len(ids), 4 * WINDOW):
            tokens = np.frombuffer(ids[at:at + 4 * WINDOW], "<u4").tolist()
            text.append(decoder.decode(b"".join(map(self.bytes_of.__getitem__, tokens))))
        return "".join(text) + decoder.decode(b"", True)


@lru_cache(maxsize=2)
def tokenizer(model: str) -> Tokenizer:
    """The tokenizer of a file's content, built once in each Python worker."""
    return Tokenizer(model)


def read_model(path: str | None = None) -> str:
    """A tokenizer file's content, by default that of byte_bpe_50k.json in the
    folder that the environment variable TOKENIZER_DIR names.  The driver
    reads it and sends it along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


TOKENS = StructType([StructField("token_ids", BinaryType(), False), StructField("n_tokens", LongType(), False)])


def encode_documents(docs: DataFrame, model: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian unsigned 32-bit integers) and
    ``n_tokens`` for each text.  A null or empty text has no tokens; columns
    of these names are replaced; ``drop`` names columns to leave out."""

    def make(part: pa.RecordBatch) -> list[pa.Array]:
        encode = tokenizer(model).encode
        ids = pa.array([encode(t or "") for t in part.column("text").to_pylist()], pa.binary())
        return [ids, pc.divide(pc.binary_length(ids), 4).cast(pa.int64())]

    return add_columns(docs, TOKENS, make, drop)


def decode_documents(encoded: DataFrame, model: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its column ``token_ids``."""
    new = StructType([StructField("decoded", StringType(), False)])

    def make(part: pa.RecordBatch) -> list[pa.Array]:
        decode = tokenizer(model).decode
        return [pa.array([decode(x or b"") for x in part.column("token_ids").to_pylist()], pa.string())]

    return add_columns(encoded, new, make, drop, column="token_ids")


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token count and digests of ids and decoded text."""
    model = read_model()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_documents(encode_documents(docs, model, drop=("text",)), model)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
