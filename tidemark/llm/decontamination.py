"""Benchmark passages in documents, also when their parts were reordered.

Greedy string tiling: runs of words that a document shares with a benchmark item
are marked longest first, never twice; the share of the item they cover decides.
Seeds (short runs of words) pick the pairs to compare; the longest match that is
left is found each time by Karp-Rabin hashes of all runs of a length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import mix, word_ids, words
from tidemark.sources.tables import table_path

#: Words of the shortest tile; shorter items must occur whole.
LEAST_TILE = 5
#: Items of fewer words ("yes", "in the morning") may stand in any text by chance:
#: they also have to make up the same share of the document.
LEAST_ITEM = 8
#: Share of an item's words that a document must hold.
LEAST_COVER = 0.6
#: Benchmark words that one pass over the documents compares; more take more passes.
WORDS_AT_ONCE = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Runs:
    """Karp-Rabin hashes of a text's runs of words, of any length, each from two sums."""

    def __init__(self, ids: np.ndarray):
        self.ids, n = ids, len(ids)
        power = lambda base: np.cumprod(np.full(n, base, np.uint64)) if n else np.zeros(0, np.uint64)
        self.sums, self.shift = np.append(np.uint64(0), np.cumsum(ids * power(_BASE), dtype=np.uint64)), power(_UNBASE)
        self.free = np.ones(n, bool)

    def hashes(self, width: int) -> np.ndarray:
        """The hash of each run of ``width`` words."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.shift[: len(self.ids) - width + 1]) if 0 < width <= len(self.ids) else self.ids[:0]

    def left(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the runs that no tile touches yet."""
        used = np.append(0, np.cumsum(~self.free))
        places = np.flatnonzero(used[width:] == used[:-width]) if width <= len(self.ids) else np.zeros(0, np.int64)
        return places, self.hashes(width)[places]


def run_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words."""
    return Runs(ids).hashes(width)


def tiles(item: np.ndarray, text: np.ndarray, least: int = LEAST_TILE) -> list[tuple[int, int, int]]:
    """(place in item, place in text, length) of greedy, non-overlapping matches
    of at least ``least`` words, longest first, then by place."""
    a, b, found, most = Runs(item), Runs(text), [], min(len(item), len(text))
    shared = lambda n: len(np.intersect1d(a.left(n)[1], b.left(n)[1])) > 0
    while most >= least and shared(least):
        low, high = least, most  # a shared run of some length holds one of every shorter length
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if shared(middle) else (low, middle - 1)
        most = low
        places, (at, hashes) = defaultdict(list), b.left(most)
        for j in np.flatnonzero(np.isin(hashes, a.left(most)[1]))[::-1].tolist():
            places[int(hashes[j])].append(int(at[j]))
        marked = len(found)
        for i, h in zip(*(x.tolist() for x in a.left(most))):
            while (there := places.get(h)) and a.free[i : i + most].all():
                j = there.pop()  # places in use stay in use, so each is looked at once
                if b.free[j : j + most].all() and (item[i : i + most] == text[j : j + most]).all():
                    a.free[i : i + most] = b.free[j : j + most] = False
                    found.append((i, j, most))
        if len(found) == marked:  # only hashes were equal
            most -= 1
    return found


class Items:
    """Benchmark items as word hashes, with the seeds that lead to them."""

    def __init__(self, rows: list[tuple[object, str]], least: int = LEAST_TILE):
        self.items = [(i, word_ids(w)) for i, t in rows if (w := words(t))]
        self.by_seed: dict[int, list[int]] = defaultdict(list)
        self.widths: dict[int, np.ndarray] = {}
        for width in {min(least, len(w)) for _, w in self.items}:
            seeds = set()
            for k, (_, w) in enumerate(self.items):
                if min(least, len(w)) == width:
                    for h in set(run_hashes(w, width).tolist()):
                        self.by_seed[h].append(k)
                        seeds.add(h)
            table = np.zeros(1 << 22, bool)  # by the hash's low bits; rules out nearly all runs at once
            table[np.fromiter(seeds, np.uint64) & np.uint64(len(table) - 1)] = True
            self.widths[width] = table

    def compare(self, text: str | None, least: int, cover: float) -> list[tuple[object, float, int]]:
        """(item, share covered, number of tiles) of the items that ``text`` holds."""
        ids, near = word_ids(words(text)), set()
        for width, table in self.widths.items():
            h = run_hashes(ids, width)
            for x in h[table[h & np.uint64(len(table) - 1)]].tolist():
                near.update(self.by_seed.get(x, ()))
        found = []
        for k in sorted(near):
            name, item = self.items[k]
            if len(item) < LEAST_ITEM and len(item) < cover * len(ids):
                continue
            matches = tiles(item, ids, min(least, len(item)))
            if (share := sum(n for *_, n in matches) / len(item)) >= cover:
                found.append((name, share, len(matches)))
        return found


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, words_at_once: int) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of a bounded number of words."""
    block, n = [], 0
    for i, t in benchmark.select(id_col, text_col).toLocalIterator():
        block.append((i, t))
        n += len(words(t))
        if n >= words_at_once:
            yield block
            block, n = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_TILE, cover: float = LEAST_COVER, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """One row per document and benchmark item that it holds: ids, ``coverage``, ``n_tiles``.

    Items below ``LEAST_ITEM`` words count only in documents that hold little else.
    Null and empty texts on either side match nothing; repeated rows are compared
    each for itself; without items or documents the result is empty.  A large
    benchmark is compared block by block, one pass over the documents each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item {item_type}, coverage double, n_tiles bigint"

    def search(block: list[tuple[object, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(block, least)
            for b in batches:
                ids = b.column(0).to_pylist()
                found = [(ids[k], *m) for k, t in enumerate(b.column(1).to_pylist()) for m in items.compare(t, least, cover)]
                if found:
                    d, i, c, n = zip(*found)
                    kind = pa.string() if item_type == "string" else None
                    yield pa.RecordBatch.from_arrays([pa.array(d, b.schema.field(0).type), pa.array(i, kind), pa.array(c), pa.array(n, pa.int64())], ["id", "item", "coverage", "n_tiles"])

        return rows.mapInArrow(run, schema)

    found = None
    for block in _blocks(benchmark, item_col, text_col, words_at_once):
        found = search(block) if found is None else found.unionAll(search(block))
    found = docs.sparkSession.createDataFrame([], schema) if found is None else found
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold at least three fifths of a benchmark item's words."""
    return find_leaks(*(spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "benchmark")))
