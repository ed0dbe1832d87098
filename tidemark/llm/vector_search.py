"""Nearest neighbours by inner product over an inverted multi-index.

Both halves of a vector are quantised on their own, so K centroids each give K*K
cells.  A query visits cells in order of the summed inner products of its halves
with the centroids, until they hold a set share of all vectors; those vectors are
ranked by their exact inner product.  Crowded cells are split over several tasks.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_path

#: Vectors that the centroids are fitted on, about.
SAMPLE_VECTORS = 20_000
CENTROIDS = 64
#: Share of all vectors that a query's cells must hold.  Vectors without clear
#: clusters need this much for a recall above nine tenths; clustered ones less.
VISITED = 0.6
#: Vectors, and queries, that one task compares at most.
BLOCK_ROWS = 50_000


def centroids(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """K-means by Lloyd's steps from evenly spread rows; k rows at most."""
    c = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(steps):
        near = nearest(x, c)
        n = np.bincount(near, minlength=len(c))
        sums = np.zeros_like(c)
        np.add.at(sums, near, x)
        c = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], c)
    return c


def nearest(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.argmin((c * c).sum(1) - 2 * x @ c.T, axis=1)


def visited_cells(left: np.ndarray, right: np.ndarray, held: np.ndarray, enough: float) -> dict[int, list[int]]:
    """Cells by descending ``left[u] + right[v]`` until they hold ``enough``
    vectors: the ``v`` of each ``u``.  Walks both sorted lists with a heap."""
    us, vs = np.argsort(-left, kind="stable").tolist(), np.argsort(-right, kind="stable").tolist()
    a, b, counts = left[us].tolist(), right[vs].tolist(), held[np.ix_(us, vs)].tolist()
    found, heap, n = defaultdict(list), [(-a[0] - b[0], 0, 0)], 0
    while heap and n < enough:
        _, i, j = heapq.heappop(heap)
        if counts[i][j]:
            found[us[i]].append(vs[j])
            n += counts[i][j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
    return found


def best_matches(q: np.ndarray, q_ids: np.ndarray, allowed: np.ndarray, x: np.ndarray, x_ids: np.ndarray, cell: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """Per query the k best (minus inner product, id) among the rows whose cell it visits."""
    found = []
    step = max(1, 4_000_000 // max(1, len(x)))
    for at in range(0, len(q), step):
        part = q[at : at + step]
        scores = np.round(part @ x.T, 12)  # equal vectors must tie, wherever they stand in the product
        scores[~allowed[at : at + step][:, cell] | (q_ids[at : at + step, None] == x_ids)] = -np.inf
        last = np.partition(scores, max(0, len(x) - k), axis=1)[:, max(0, len(x) - k)]
        for row, (s, least) in enumerate(zip(scores, last)):
            i = np.flatnonzero((s >= least) & (s > -np.inf))
            i = i[np.lexsort((x_ids[i], -s[i]))[:k]]
            found.append(list(zip((-(x[i] * part[row]).sum(1)).tolist(), x_ids[i].tolist())))
    return found


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", visited: float = VISITED, sample: int = SAMPLE_VECTORS) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank`` from 1,
    the vector's id and ``score``, ties to the smaller id.

    Null vectors and ids, zero vectors and vectors with null or non-finite parts
    take no part, nor do those with another length than most.  A query never
    finds its own id; equal rows count once.  Without queries or vectors the
    result is empty.  Centroids are fitted on a bounded sample, all rows are indexed.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
        rows = df.select(F.col(id_col).cast("bigint").alias("id"), v.alias("vector")).where("id is not null and vector is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        return rows.where(finite & F.exists("vector", lambda x: x != 0))

    x, q = usable(vectors), usable(queries)
    sizes = x.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("count"), F.count_distinct("id").alias("ids")).orderBy(F.desc("count"), "d").limit(1).collect()
    empty = vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    if not sizes:
        return empty
    d, total = sizes[0]["d"], sizes[0]["count"]
    enough = max(visited * total, k + 1 + total - sizes[0]["ids"])  # k others at least, even if all repeated rows are among them
    x, q = x.where(F.size("vector") == d), q.where(F.size("vector") == d)
    n_queries = q.count()
    share = int(1_000_000 * min(1.0, sample / total)) + 1
    fitted = np.array([r[0] for r in x.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("vector").collect()]).reshape(-1, d)
    if not n_queries or not len(fitted):
        return empty
    half, size = d // 2, min(CENTROIDS, max(1, math.isqrt(total)))
    left, right = centroids(fitted[:, :half], size), centroids(fitted[:, half:], size)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(nearest(v[:, :half], left), pa.int32()), pa.array(nearest(v[:, half:], right), pa.int32())], ["id", "vector", "u", "v"])

    x = x.mapInArrow(to_cells, "id bigint, vector array<double>, u int, v int")
    held = np.zeros((len(left), len(right)), np.int64)
    for r in x.groupBy("u", "v").count().collect():  # at most one row per cell
        held[r["u"], r["v"]] = r["count"]
    rows = min(BLOCK_ROWS, max(500, 2 * total // len(left)))
    blocks = [max(1, -(-int(n) // rows)) for n in held.sum(1)]
    parts = -(-n_queries // BLOCK_ROWS)

    def to_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "vector", "cells", "u", "block", "part"]
        for b in batches:
            out = []
            for i, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                a = np.array(v)
                for u, vs in visited_cells(left @ a[:half], right @ a[half:], held, enough).items():
                    out.extend((i, v, vs, u, block, i % parts) for block in range(blocks[u]))
            kinds = [pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.int32()]
            for at in range(0, len(out), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[at : at + 10_000]), kinds)], names)

    def compare(asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or near.empty:
            return pd.DataFrame({"query_id": [], "hits": []})
        near = near[~pd.Series([(i, v.tobytes()) for i, v in zip(near["id"], near["vector"])]).duplicated().to_numpy()]
        allowed = np.zeros((len(asked), len(right)), bool)
        for row, vs in enumerate(asked["cells"]):
            allowed[row, vs] = True
        hits = best_matches(np.stack(asked["vector"]), asked["id"].to_numpy(), allowed, np.stack(near["vector"]), near["id"].to_numpy(), near["v"].to_numpy(), k)
        return pd.DataFrame({"query_id": asked["id"].to_numpy(), "hits": [[{"minus": s, "id": i} for s, i in h] for h in hits]})

    split = F.element_at(F.array(*map(F.lit, blocks)), F.col("u") + 1)
    x = x.withColumns({"block": F.pmod(F.xxhash64("id"), split).cast("int"), "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    asked = q.repartition(min(n_queries, 4 * vectors.sparkSession.sparkContext.defaultParallelism), "id").mapInArrow(to_visits, "id bigint, vector array<double>, cells array<int>, u int, block int, part int")
    keys = ["u", "block", "part"]
    hits = asked.groupBy(*keys).cogroup(x.groupBy(*keys)).applyInPandas(compare, "query_id bigint, hits array<struct<minus:double,id:bigint>>")
    best = hits.groupBy("query_id").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))), 1, k).alias("hits"))
    return best.select("query_id", F.posexplode("hits").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.minus")).alias("score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return search(vectors, vectors.where("vec_id % 20 = 0"))
