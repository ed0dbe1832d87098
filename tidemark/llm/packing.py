"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing: documents longer than a sequence are first cut into full
windows; what is left of each goes, longest first, into the open sequence that
it fills most tightly, found in a segment tree over remaining room.

Every task packs the documents it reads, so nothing is shuffled.  Its last few
sequences may stay part empty, a cost per task that does not grow with it.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Cache
from tidemark.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Tokens that a task gathers before it packs and writes them; bounds its memory.
TOKENS_AT_ONCE = 32_000_000

#: Words whose tokens a worker remembers (some 80 MB); later ones are encoded again each time.
KNOWN_WORDS = 200_000

#: Split pattern of the byte-level vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A white-space run that cannot be cut before its last space.
_WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary file, as little-endian 32-bit bytes.

    Words with their leading space are encoded once and remembered.  Texts with
    special tokens or wide white space go to the vocabulary's own library whole.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec["added_tokens"]}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; others follow from 256 on
        rest = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.parts = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known = Cache(lambda part: np.asarray(self.parts.encode_ordinary(part), "<u4").tobytes(), KNOWN_WORDS)

    def encode(self, text: str) -> bytes:
        if _WIDE_SPACE.search(text) or self.special.search(text):
            return np.asarray(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        return self.known[first] + b"".join(map(self.known.__getitem__, map(" ".__add__, rest)))


_loaded: dict[str, ByteTokenizer] = {}


def tokenizer(path: str) -> ByteTokenizer:
    """The worker's tokenizer for a vocabulary file, loaded once."""
    if path not in _loaded:
        _loaded[path] = ByteTokenizer(path)
    return _loaded[path]


class RoomTree:
    """Open sequences by remaining room: the tightest with at least so much."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(room + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the smallest room >= least."""
        node = least + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def pack(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """(item, start, length, sequence, offset) of every piece; items have a length of at least 1."""
    pieces, rests, n = [], [], 0
    for item, length in enumerate(lengths):
        full = length - length % size
        for start in range(0, full, size):
            pieces.append((item, start, size, n, 0))
            n += 1
        if length > full:
            rests.append((length - full, item, full))
    tree = RoomTree(size)
    for length, item, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        if found := tree.take(length):
            room, sequence = found
        else:
            room, sequence, n = size, n, n + 1
        pieces.append((item, start, length, sequence, size - room))
        if room > length:
            tree.put(room - length, sequence)
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: id, ``start``, ``length``, ``ids`` (its
    tokens as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset``.

    Each document ends with END_ID, so a null or empty text is that one token.
    Repeated rows are packed each for itself; an empty table gives no rows.
    ``vocabulary`` must be readable at that path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer(vocabulary).encode, np.asarray([END_ID], "<u4").tobytes()
        first, ids, tokens, held = TaskContext.get().partitionId() << 40, [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first
            pieces = pack([len(t) // 4 for t in tokens], size)
            for at in range(0, len(pieces), 10_000):
                item, start, length, sequence, offset = map(np.array, zip(*pieces[at : at + 10_000]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[i] for i in item], id_type), pa.array(start), pa.array(length),
                    pa.array([tokens[i][4 * s : 4 * (s + n)] for i, s, n in zip(item, start, length)], pa.binary()),
                    pa.array([len(tokens[i]) // 4 for i in item], pa.int64()), pa.array(first + sequence), pa.array(offset)], names)
            first += 1 + max((p[3] for p in pieces), default=-1)
            ids.clear(), tokens.clear()

        id_type = None
        for b in batches:
            id_type = b.schema.field(0).type
            for i, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids.append(i)
                tokens.append(encode(t or "") + end)
                held += len(tokens[-1]) // 4
                if held >= TOKENS_AT_ONCE:
                    yield from flush()
                    held = 0
        if ids:
            yield from flush()

    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def byte_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of all documents, with a checksum in place of their ids."""
    return pack_documents(docs, byte_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return packed_pieces(spark.read.parquet(table_path(sf_dir, "documents")))
