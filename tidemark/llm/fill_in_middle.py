"""Turning texts into fill-in-the-middle examples.

A text is cut twice between tokens and its parts are put in another order, so that
a model learns to fill a gap.  To find a cut, a rolling hash divides the text into
chunks where its content says so; passages that many documents share fall into the
same chunks.  Each chunk's count of words is kept by its content, and only the
chunks that hold a cut are read word by word.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import Cache, mix
from tidemark.sources.tables import table_path

#: Bytes of a chunk: at least, at most, and about how many more than the least.
LEAST_CHUNK, MOST_CHUNK, USUAL_CHUNK = 128, 4096, 512
#: Chunks whose counts a worker keeps; later ones are counted each time.
KEPT_CHUNKS = 30_000
#: Bytes hashed at once, and the bytes that a hash depends on.
SEGMENT, WINDOW = 1 << 20, 32

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_BYTE_HASHES = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_MARK = re.compile(rb"<[PSM]>")
_SPACES = frozenset(b" \t\n\v\f\r")
_INSIDE_CHARACTER = bytes(range(0x80, 0xC0))


def chunks(data: bytes) -> list[bytes]:
    """``data`` in chunks that end where the last ``WINDOW`` bytes hash to a
    multiple of ``USUAL_CHUNK``."""
    ends: list[int] = []
    for at in range(0, len(data), SEGMENT):
        start = max(0, at - WINDOW + 1)
        h = _BYTE_HASHES[np.frombuffer(data, np.uint8, min(len(data), at + SEGMENT) - start, start)]
        for width in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers
            h[width:] += h[:-width] << np.uint32(width)
        ends.extend((np.flatnonzero(h[at - start :] >> np.uint32(16) & np.uint32(USUAL_CHUNK - 1) == 0) + at + 1).tolist())
    out, at = [], 0
    while at < len(data):
        i = bisect_left(ends, at + LEAST_CHUNK)
        end = min(ends[i] if i < len(ends) else len(data), at + MOST_CHUNK)
        out.append(data[at:end])
        at = end
    return out


def characters(data: bytes) -> int:
    """Code points of UTF-8 text; one that is cut counts where it starts."""
    return len(data.translate(None, _INSIDE_CHARACTER))


def summary(chunk: bytes) -> tuple[int, int, bool, bool]:
    """Runs of non-space, code points, and whether the chunk starts and ends with a space."""
    return len(chunk.split()), characters(chunk), chunk[0] in _SPACES, chunk[-1] in _SPACES


class TokenCuts:
    """Finds the ends of tokens in a text.  A token is a word with the spaces
    before it; spaces at the end of a text are one more."""

    def __init__(self, data: bytes, summaries: Cache):
        self.data, self.parts = data, chunks(data)
        ended, self.joined, open_word = [], [], False  # words that a space has ended; words that end right before a chunk
        for runs, _, starts, ends in (each := [summaries[c] for c in self.parts]):
            self.joined.append(open_word and starts)
            ended.append(runs - (not ends) + self.joined[-1])
            open_word = not ends
        self.ended, self.chars = [0, *accumulate(ended)], [0, *accumulate(s[1] for s in each)]
        self.starts = [0, *accumulate(map(len, self.parts))]
        self.n = self.ended[-1] + bool(data)

    def end(self, k: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the ``k``-th token."""
        if k in (0, self.n):
            return (self.starts[-1], self.chars[-1]) if k else (0, 0)
        at = bisect_left(self.ended, k) - 1
        nth = k - self.ended[at] - self.joined[at]
        stop = next(islice(_WORD.finditer(self.parts[at]), nth - 1, None)).end() if nth else 0
        return self.starts[at] + stop, self.chars[at] + characters(self.parts[at][:stop])


def example(data: bytes, doc_id, seed: int, rate: int, suffix_first: int, summaries: Cache) -> tuple[int, str, int | None, int | None, bytes]:
    """(tokens, form, code points of the prefix, of the middle, example) of a text."""
    cuts = TokenCuts(data, summaries)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not data or h[2] % 100 >= rate or _MARK.search(data):
        return cuts.n, "plain", None, None, data
    (a, chars_a), (b, chars_b) = map(cuts.end, sorted(x % (cuts.n + 1) for x in h[:2]))
    prefix, suffix = PREFIX + data[:a], SUFFIX + data[b:]
    first = h[3] % 100 < suffix_first
    return cuts.n, "spm" if first else "psm", chars_a, chars_b - chars_a, b"".join((suffix, prefix) if first else (prefix, suffix)) + MIDDLE + data[a:b]


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``example``.

    ``rate`` percent of the texts are cut; of these ``suffix_first`` percent have
    the suffix before the prefix (form ``spm``), the rest after it (``psm``).  The
    seed and the id alone decide where, so repeated ids are cut alike and null ids
    like each other.  Texts that are empty, null or hold one of the marks stay
    ``plain``, without lengths.  An empty table gives no rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Cache(summary, KEPT_CHUNKS)
        for b in batches:
            out = [example(text, i, seed, rate, suffix_first, summaries) for i, text in zip(*(c.to_pylist() for c in b.columns))]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array([r[k] for r in out], t) for k, t in enumerate(kinds))], ["id", "n", "form", "prefix_chars", "middle_chars", "example"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, middle_chars bigint, example binary")
    return out.select(F.col("id").alias(id_col), "n", "form", "prefix_chars", "middle_chars", F.col("example").cast("string").alias("example"))


def restored(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = lambda k: F.get(F.split(example, "<[PSM]>"), k)
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(example)


def middle_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document was cut, with digests of its example and of the text
    rebuilt from that."""
    made = fill_in_middle(spark.read.parquet(table_path(sf_dir, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("example"), F.col("form")), 256).alias("restored_sha256"))
