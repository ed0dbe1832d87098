"""Groups of documents with nearly the same text.

SuperMinHash signatures in bands propose documents whose word shingles overlap;
each link is then confirmed on the full shingle sets.  Equal sets count as one
from the start, and crowded buckets only link their members to one of them, so no
step lists all pairs of a group.

Large groups are first thinned: comparing them in blocks joins most of their near
copies.  What is then still apart is compared wherever two texts share one of their
rarest shingles, which no two texts over the threshold can avoid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import in_short_batches
from tidemark.llm.words import mix, shingles, word_ids, words
from tidemark.session import run_dir
from tidemark.sources.tables import table_path

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 6
SLOTS = BANDS * BAND_ROWS
#: Documents, and shingles of theirs, that are compared with each other at once;
#: larger groups are dealt into blocks that share up to HUBS of their documents,
#: ROUNDS times anew.
GROUP_DOCUMENTS, GROUP_SHINGLES, HUBS, ROUNDS = 1_000, 1_000_000, 64, 2
#: Documents of a large group, about, in which shingles are counted, and the most
#: frequent shingles whose counts are kept.  They only set the order of shingles.
COUNTED_DOCUMENTS, COMMON_SHINGLES = 4_000, 200_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def signature(x: np.ndarray) -> np.ndarray:
    """SuperMinHash: every element meets the slots in a random order of its own
    and offers its rank plus a random fraction; each slot keeps the least.  Ends
    once no rank to come can be less.  ``x`` holds distinct 64-bit hashes."""
    least = np.full(SLOTS, np.inf)
    for at in range(0, len(x), 1 << 16):
        part = x[at : at + (1 << 16)]
        order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(part), 1))
        rows, state = np.arange(len(part)), mix(part + _GOLDEN)
        for j in range(SLOTS):
            if j > least.max():
                break
            state = mix(state + _GOLDEN)
            k = j + (((state & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - j)) >> np.uint64(32)).astype(np.int64)
            slot = order[rows, k]
            order[rows, k] = order[:, j]
            np.minimum.at(least, slot, j + (state >> np.uint64(32)) * 2.0**-32)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.view(np.uint64).reshape(BANDS, BAND_ROWS).T:
        key = mix(key * _GOLDEN + column)
    return key


def set_key(x: np.ndarray) -> bytes:
    """128 bits that stand for a set of shingles."""
    return len(x).to_bytes(4, "big", signed=False)[-4:] + int(mix(x).sum()).to_bytes(8, "big") + int(np.bitwise_xor.reduce(mix(x ^ _GOLDEN))).to_bytes(8, "big")[:4]


def text_shingles(text: str | None) -> np.ndarray:
    return shingles(word_ids(words(text)), SHINGLE_WORDS)


def linked(sets: list[np.ndarray], least: float) -> list[int]:
    """For each set the number of the first set of its group, where sets with a
    similarity of ``least`` or more are in one group."""
    sizes, root = np.array([len(s) for s in sets]), list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    _, word = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_word = np.argsort(word, kind="stable")
    ends = np.cumsum(np.bincount(word))
    place = np.empty_like(by_word)
    place[by_word] = np.arange(len(word))
    owners, first = owner[by_word], np.concatenate([[0], ends])[word]
    start = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(1, len(sets)):
        own = slice(start[i], start[i + 1])
        n = place[own] - first[own]  # earlier sets with the same shingle
        at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(owners[at], minlength=i)
        for j in np.flatnonzero(100 * shared >= round(100 * least) * (sizes[:i] + sizes[i] - shared)).tolist():
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(sets))]


def rarest(x: np.ndarray, common: np.ndarray, times: np.ndarray, least: float) -> np.ndarray:
    """The first shingles of a set, rarest first, of which every set with a
    similarity of ``least`` has one among its own first.  ``common`` holds frequent
    shingles in ascending order, ``times`` their counts; any counts give right results."""
    count = np.zeros(len(x), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, x), len(common) - 1)
        count = np.where(common[at] == x, times[at], 0)
    return x[np.argsort(count, kind="stable")][: len(x) + 1 + -round(100 * least) * len(x) // 100]


def links_between(rows: DataFrame, members: DataFrame, least: float, folder: str) -> DataFrame:
    """All links (a, b) between ``members`` (node, id, size of their group, part) of
    different parts, from the texts in ``rows``.

    Two sets of n and m shingles with the similarity t share t(n + m)/(1 + t).  Those
    not among the first of both lie behind the first of one of them, so pairs that
    share too few of their first are left out without a look at the texts.
    """
    percent = round(100 * least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(text_shingles, b.column(0).to_pylist())]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])

    counted = members.where(F.pmod(F.xxhash64("node"), F.col("size")) < COUNTED_DOCUMENTS).select("id")
    often = rows.join(counted, "id").select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = often.where("n > 2").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas()
    common, times = often["shingle"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.int64)
    order = np.argsort(common)
    common, times = common[order], times[order]

    def take_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, node, part in zip(*(c.to_pylist() for c in b.columns)):
                if set_key(x := text_shingles(text)) == node:
                    first = rarest(x, common, times, least)
                    same = [pa.array([v] * len(first), t) for v, t in ((node, pa.binary()), (part, pa.binary()), (len(x), pa.int64()))]
                    yield pa.RecordBatch.from_arrays([pa.array(first.view(np.int64)), *same], ["shingle", "node", "part", "n"])

    parts = members.groupBy("part").agg(F.count("*").alias("held"))
    rows.join(members.select("id", "node", "part"), "id").select("text", "node", "part").mapInArrow(
        take_first, "shingle bigint, node binary, part binary, n bigint").distinct().join(parts, "part").select(
        "shingle", "node", "n", F.struct("held", "part").alias("part")).write.parquet(f"{folder}/first_shingles")
    entries = rows.sparkSession.read.parquet(f"{folder}/first_shingles")
    mixed = entries.groupBy("shingle").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most").select("shingle", "most")
    entries = entries.join(mixed, "shingle")
    a = entries.where("part < most").select("shingle", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("part").alias("part_a"))
    b = entries.select("shingle", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("part").alias("part_b"))
    sizes = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    behind = f"floor(({percent} * greatest(n_a, n_b) + 99) / 100) - 1"
    pairs = a.join(b, "shingle").where(f"part_a < part_b and {sizes}").groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("shared"))
    pairs = pairs.where(f"{100 + percent} * (shared + {behind}) >= {percent} * (n_a + n_b)").select("a", "b").checkpoint()

    def take_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = {node: s.tobytes() for text, node in zip(*(c.to_pylist() for c in b.columns)) if set_key(s := text_shingles(text)) == node}
            yield pa.RecordBatch.from_arrays([pa.array(out.keys(), pa.binary()), pa.array(out.values(), pa.binary())], ["node", "shingles"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = []
            for x, y in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                shared = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                near.append(100 * shared >= percent * ((len(x) + len(y)) // 8 - shared))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1)], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    asked = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct().join(members.select("id", "node"), "node")
    sets = rows.join(asked, "id").select("text", "node").mapInArrow(take_sets, "node binary, shingles binary").dropDuplicates(["node"])
    sets.write.parquet(f"{folder}/sets")
    sets = rows.sparkSession.read.parquet(f"{folder}/sets")
    # ``a`` lies in the smaller part.  Usually these are few texts: stored apart, their size lets Spark send them to the pairs instead of the reverse.
    sets.join(pairs.select(F.col("a").alias("node")).distinct(), "node", "left_semi").select(F.col("node").alias("a"), F.col("shingles").alias("x")).write.parquet(f"{folder}/smaller_sets")
    both = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").join(rows.sparkSession.read.parquet(f"{folder}/smaller_sets"), "a")
    return both.select("a", "b", "x", "y").mapInArrow(confirm, "a binary, b binary")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of all nodes of the links (a, b) but the roots themselves; a
    root is the least node of its component.

    Alternates large and small stars: each node's neighbours move to the least
    among them until nothing changes.  Each step is a checkpoint, so a lost
    executor costs that step alone.
    """

    def size(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    now, last = size(links), None
    while now != last:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
        links = small.distinct().checkpoint()
        now, last = size(links), now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


@in_short_batches
def group_near_duplicates(docs: DataFrame, folder: str, least: float = 0.85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked from a similarity (shared by all distinct shingles) of
    ``least``; the component is the smallest id that links lead to, and its
    document is the one to keep.  A null or empty text has no shingles and is
    linked with nothing.  Equal rows are in one component; so are rows without an
    id if another row with an id has the same shingles, else they are kept.  An
    empty table gives no rows.  Signatures are kept in ``folder``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = list(map(text_shingles, b.column(1).to_pylist()))
            keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.binary())
            bands = pa.array([band_keys(signature(s)).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([len(s) for s in sets], pa.int64()), keys, bands], ["id", "n", "node", "bands"])

    rows.mapInArrow(sign, f"id {kind}, n bigint, node binary, bands array<bigint>").write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    classes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.any_value("n").alias("n"), F.any_value("bands").alias("bands"))
    entries = classes.select("node", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub != other").select("band", "hub")
    near = connected(entries.join(buckets, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))

    members = near.unionAll(near.select(F.col("root").alias("node"), "root").distinct()).join(classes.select("node", "id", "n"), "node")
    sizes = members.groupBy("root").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("size") / GROUP_DOCUMENTS, F.col("shingles") / GROUP_SHINGLES)).cast("int")
    members = members.join(sizes.withColumn("blocks", blocks), "root").checkpoint()
    blocks = F.col("blocks")
    hubs = F.least(F.lit(float(HUBS)), F.col("size") / blocks / 4) / F.col("size")  # at most a quarter as many again in each block
    chance = lambda *c: F.pmod(F.xxhash64(*c), F.lit(1_000_000)) / 1_000_000
    dealt = members.withColumn("round", F.explode(F.when(blocks > 1, F.sequence(F.lit(1), F.lit(ROUNDS))).otherwise(F.array(F.lit(0))))).withColumn(
        "block", F.explode(F.when((blocks > 1) & (chance("round", "node") < hubs), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("node", "round"), blocks).cast("int")))))
    dealt = dealt.groupBy("node", "id").agg(F.collect_list(F.xxhash64("root", "round", "block")).alias("groups"))

    def take_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = [(g, node, s.tobytes()) for text, node, groups in zip(*(c.to_pylist() for c in b.columns)) if set_key(s := text_shingles(text)) == node for g in groups]
            for at in range(0, len(out), 2_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[at : at + 2_000]), (pa.int64(), pa.binary(), pa.binary()))], ["group", "node", "shingles"])

    def confirm(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, g in part.groupby("group"):
            g = g.drop_duplicates("node").sort_values("node")
            nodes = g["node"].tolist()
            if len(nodes) > 1:
                found.extend((nodes[i], nodes[r]) for i, r in enumerate(linked([np.frombuffer(s, np.uint64) for s in g["shingles"]], least)) if r != i)
        return pd.DataFrame(found, columns=["a", "b"])

    sets = rows.join(dealt, "id").select("text", "node", "groups").mapInArrow(take_sets, "group bigint, node binary, shingles binary")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (members.agg(F.sum("n")).first()[0] or 0) // GROUP_SHINGLES)
    links = sets.groupBy(F.pmod("group", F.lit(parts)).alias("part")).applyInPandas(confirm, "a binary, b binary")
    roots = connected(links)
    crowded = members.where("blocks > 1").select("node", "id", "size").join(roots, "node", "left").select(
        "node", "id", "size", F.coalesce("root", "node").alias("part")).checkpoint()
    if not crowded.isEmpty():
        more = links_between(rows, crowded, least, folder)
        roots = connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(more))
    own = classes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = own.join(own.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("node", "component_id")
    return signed.select("id", "n", "node").join(named, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies and whether it is the one to keep."""
    return group_near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "near_duplicates"))
