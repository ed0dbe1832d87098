"""Scoring texts with a hierarchical Pitman-Yor model of word pairs.

Every word is a restaurant of the Chinese-restaurant process: its customers are the
words that follow it in the training texts, and a table serves one word.  All these
restaurants share one parent, the corpus, whose customers are their tables; its own
parent is uniform over the vocabulary.  Gibbs sweeps re-seat both levels, and a word's
probability is averaged over the seatings that the sweeps leave.

A pair met once sits at one table whatever happens, so sweeps move only repeated
pairs.  Texts are kept in blocks that number their own words.  A block sends each of its
distinct pairs once, in arrays, and gets its numbers back in the same order, without
keys; so a very common word costs one entry per distinct pair, not one per occurrence.
Pairs are counted and answered in slices, so that only one slice is shuffled at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import in_short_batches
from tidemark.llm.labels import in_fold
from tidemark.llm.words import mix
from tidemark.session import run_dir
from tidemark.sources.tables import table_path

#: Strength of a word's restaurant and of the corpus: how readily they ask their parent.
STRENGTH, CORPUS_STRENGTH = 1.0, 1.0
#: Gibbs sweeps; each leaves a seating that probabilities are averaged over.
SWEEPS = 2
#: Spark's setting for deleting a query's shuffle files as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Tokens in a block of texts, and tokens whose pairs are counted by one task.
BLOCK, RANGE = 1 << 21, 1 << 20
#: Parts in which pairs are counted and blocks are scored, one after the other.
SLICES = 4
ANSWERED = "block bigint, range int, numbers array<double>"


def seat(customers: np.ndarray, parent: np.ndarray, others: np.ndarray, discount: float, strength: float, seeds: np.ndarray) -> np.ndarray:
    """Tables that each word's customers open when they stand up and are seated
    again one after the other.

    ``parent`` is the parent's probability of each word, ``others`` the tables that
    other words hold in the same restaurant, and ``seeds`` decide the draws.  From a
    word's 64th customer on, a sixteenth more are seated at once, at the same odds.
    """
    tables, live, r = np.minimum(customers, 1), np.flatnonzero(customers > 1), 1
    while len(live):
        new = (strength + discount * (others[live] + tables[live])) * parent[live]
        n = np.minimum(1 if r < 64 else r // 16, customers[live] - r)
        draw = (mix(seeds[live] + np.uint64(r)) >> np.uint64(11)) * 2.0**-53
        tables[live] += np.floor(n * new / (new + r - discount * tables[live]) + draw).astype(np.int64)
        r += 1 if r < 64 else r // 16
        live = live[customers[live] > r]
    return tables


def _seated(customers: Column, parent: Column, others: Column, discount: float, strength: float, seed: Column) -> Column:
    """``seat`` for columns."""
    @F.pandas_udf("bigint")
    def tables(customers: pd.Series, parent: pd.Series, others: pd.Series, seed: pd.Series) -> pd.Series:
        return pd.Series(seat(customers.to_numpy(np.int64), parent.to_numpy(float), others.to_numpy(np.int64), discount, strength, seed.to_numpy(np.int64).view(np.uint64)))

    return tables(customers, parent, others, seed)


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many kinds were met once and twice."""
    return (once + 1) / (once + 2 * twice + 2)


@in_short_batches
def _stored(df: DataFrame, path: str, *by: str) -> DataFrame:
    """The table, written (in a folder for each value of ``by``) and read again; its
    shuffle files are of no more use."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").partitionBy(*by).parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The values between each bound and the next."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    """The values of a column of lists, one list after the other."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(column) else np.empty(0)


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of their words, in blocks of some BLOCK tokens.  The empty word,
    number 0, ends each text, and so stands before the next one too."""
    made, rows, tokens, number = 0, [], [], defaultdict()

    def block() -> pa.RecordBatch:
        ids, trains = (pa.concat_arrays([r.column(c) for r in rows]) for c in ("id", "trains"))
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in number), np.uint64, len(number)).view(np.int64)
        whole = [_lists(v, np.array([0, len(v)])) for v in (ids, trains, np.concatenate(tokens), hashes)]
        return pa.RecordBatch.from_arrays([pa.array([(made << 32) + TaskContext.get().partitionId()]), *whole], ["block", "ids", "trains", "words", "vocabulary"])

    for batch in batches:
        if not rows:
            number.default_factory = number.__len__
            number[b""]
        rows.append(batch)
        for text in batch.column("text").to_pylist():
            found = [*(text or b"").lower().split(), b""]
            tokens.append(np.fromiter(map(number.__getitem__, found), np.int32, len(found)))
        if sum(map(len, tokens)) >= BLOCK:
            yield block()
            made, rows, tokens, number = made + 1, [], [], defaultdict()
    if rows:
        yield block()


def _by_range(range_of: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The order by range, and where each range begins and the last one ends."""
    range_of = range_of.astype(np.min_scalar_type(ranges))
    return np.argsort(range_of, kind="stable"), np.append(0, np.cumsum(np.bincount(range_of, minlength=ranges)))


class _Block:
    """A block of texts, and the order in which it asks for its pairs."""

    def __init__(self, row: pa.RecordBatch | pa.Table, ranges: int):
        self.number, self.ranges = row.column("block")[0].as_py(), ranges
        self.words, self.vocabulary, self.trains = (row.column(c)[0].values.to_numpy(zero_copy_only=False) for c in ("words", "vocabulary", "trains"))
        self.before = np.append(np.int32(0), self.words[:-1])
        self.lengths = np.diff(np.flatnonzero(self.words == 0) + 1, prepend=0)

    def pairs(self, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of the pairs whose first word is in a slice: their tokens, each token's place
        among the distinct pairs, both words of these, by range, and the ranges' bounds."""
        size = len(self.vocabulary)
        mine = np.flatnonzero((self.vocabulary % SLICES == part)[self.before])
        place, codes = pd.factorize(self.before[mine] * np.int64(size) + self.words[mine])
        before, word = (self.vocabulary[x] for x in np.divmod(codes, size))
        order, bounds = _by_range((before ^ (word.view(np.uint64) >> np.uint64(7)).view(np.int64)) % self.ranges, self.ranges)
        to = np.empty(len(order), np.int32)
        to[order] = np.arange(len(order), dtype=np.int32)
        return mine, to[place], before[order], word[order], bounds


def _range_of_pair(ranges: int) -> Column:
    """As in ``_Block.pairs``."""
    return F.pmod(F.col("before").bitwiseXOR(F.shiftrightunsigned("word", 7)), F.lit(ranges)).cast("int")


def _asked_pairs(blocks: DataFrame, part: int, ranges: int) -> DataFrame:
    """Each block's distinct pairs of a slice, with their count in training texts."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1) for b in batches for i in range(len(b))):
            block = _Block(row, ranges)
            mine, place, before, word, bounds = block.pairs(part)
            n = np.bincount(place, np.repeat(block.trains, block.lengths)[mine], len(before)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(ranges, dtype=np.int32)), pa.array(np.full(ranges, block.number)), *(_lists(v, bounds) for v in (before, word, n))], ["range", "block", "before", "word", "n"])

    return blocks.select("block", "trains", "words", "vocabulary").mapInArrow(ask, "range int, block bigint, before array<bigint>, word array<bigint>, n array<int>").where(F.size("word") > 0)


def _asked_words(blocks: DataFrame, ranges: int) -> DataFrame:
    """Each block's vocabulary."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, words in ((n.as_py(), w.values.to_numpy()) for b in batches for n, w in zip(b.column("block"), b.column("vocabulary"))):
            order, bounds = _by_range(words % ranges, ranges)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(ranges, dtype=np.int32)), pa.array(np.full(ranges, number)), _lists(words[order], bounds)], ["range", "block", "word"])

    return blocks.select("block", "vocabulary").mapInArrow(ask, "range int, block bigint, word array<bigint>").where(F.size("word") > 0)


def _bounds(column: pa.ChunkedArray) -> np.ndarray:
    """Where each list of a column begins among all values, and the last one ends."""
    return np.append(0, np.cumsum(pc.list_value_length(column).to_numpy()))


def _counted(asked: pa.Table) -> pa.Table:
    """Three kinds of rows.  With ``before``: a pair met more than once in training texts.
    With ``word`` alone: how often it occurs, and how many distinct words come before it
    and after it.  With ``block``: for each pair asked for, its count if that is 0 or 1,
    or else 2 and its place among the range's repeated pairs by ``before`` and ``word``."""
    before, word, n = (_flat(asked[c]) for c in ("before", "word", "n"))
    place, keys = pd.factorize(before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64))
    total, first = np.bincount(place, n, len(keys)).astype(np.int64), np.empty(len(keys), np.int64)
    first[place] = np.arange(len(place))
    before, word = before[first], word[first]
    again = np.flatnonzero(total > 1)
    again = again[np.lexsort((word[again], before[again]))]
    found = total.astype(np.int32)
    found[again] = np.arange(2, 2 + len(again))
    seen = total > 0
    names, at = pd.factorize(np.concatenate((word[seen], before[seen])))[::-1]
    as_word, as_before = np.split(at, 2)
    columns = {
        "before": [before[again], None, None], "word": [word[again], names, None], "n": [total[again], np.bincount(as_word, total[seen], len(names)).astype(np.int64), None],
        "met": [None, np.bincount(as_word, minlength=len(names)), None], "led": [None, np.bincount(as_before, minlength=len(names)), None],
        "range": [None, None, asked["range"]], "block": [None, None, asked["block"]], "found": [None, None, _lists(found[place], _bounds(asked["word"]))]}
    lengths, kinds = (len(again), len(names), len(asked)), {"range": pa.int32(), "found": pa.list_(pa.int32())}
    parts = lambda c: [pa.nulls(k, kinds.get(c, pa.int64())) if v is None else v.combine_chunks() if isinstance(v, pa.ChunkedArray) else pa.array(v) if isinstance(v, np.ndarray) else v for v, k in zip(columns[c], lengths)]
    return pa.table({c: pa.concat_arrays(parts(c)) for c in columns})


class _Corpus:
    """The parent restaurant: its parameters, and per sweep its customers and tables."""

    def __init__(self, words: DataFrame, repeated: DataFrame):
        of_words = words.agg(F.count("*").alias("size"), F.sum("n").alias("n"), F.sum("met").alias("pairs"), F.count_if(F.col("met") == 1).alias("once"), F.count_if(F.col("met") == 2).alias("twice")).first()
        of_pairs = repeated.agg(F.count("*").alias("repeated"), F.count_if(F.col("n") == 2).alias("twice")).first()
        self.size, self.tokens = of_words["size"], of_words["n"] or 0
        self.discount, self.pair_discount = _discount(of_words["once"], of_words["twice"]), _discount((of_words["pairs"] or 0) - of_pairs["repeated"], of_pairs["twice"])
        self.customers, self.tables = 0, self.size

    def seat(self, words: DataFrame, sweep: int, path: str) -> DataFrame:
        """Re-seat the corpus's customers, ``met`` for each word."""
        seated = _seated(F.col("met"), F.lit(1 / (self.size + 1)), F.lit(self.tables), self.discount, CORPUS_STRENGTH, F.xxhash64("word", F.lit(sweep)))
        words = _stored(words.withColumn("tables", seated), path)
        total = words.agg(F.sum("met").alias("customers"), F.sum("tables").alias("tables")).first()
        self.customers, self.tables = total["customers"] or 0, total["tables"] or 0
        return words.select("word", "n", "met", "led", ((F.col("met") - self.discount * F.col("tables")) / (CORPUS_STRENGTH + self.customers) + self.unseen()).alias("parent"))

    def unseen(self) -> float:
        """The probability of a word that no training text holds."""
        return (CORPUS_STRENGTH + self.discount * self.tables) / (self.size + 1) / (CORPUS_STRENGTH + self.customers)


def _with_words(pairs: DataFrame, words: DataFrame, of_word: list[str], of_before: list[str]) -> DataFrame:
    """Pairs with columns of both their words; null for a word not trained on.
    The vocabulary is the smaller side by far, so it is hashed and no pair is sorted."""
    return pairs.join(words.select("word", *[F.col(c).alias(f"word_{c}") for c in of_word]).hint("shuffle_hash"), "word", "left").join(
        words.select(F.col("word").alias("before"), *[F.col(c).alias(f"before_{c}") for c in of_before]).hint("shuffle_hash"), "before", "left")


def _seatings(counts: DataFrame, folder: str) -> tuple[_Corpus, DataFrame, DataFrame, list[float]]:
    """The corpus; per word its count and, for each sweep, its ``led`` and ``parent``;
    per repeated pair its count and its tables; and the probability of unseen words."""
    start = _stored(counts.where("before is null and word is not null").groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "met", "led")]), f"{folder}/words")
    pairs = counts.where("before is not null").select("before", "word", "n")
    corpus = _Corpus(start, pairs)
    words = corpus.seat(start, 0, f"{folder}/corpus0")
    repeated, sampled, unseen = pairs.withColumn("tables", F.lit(1).cast("bigint")), [], []
    for sweep in range(1, SWEEPS + 1):
        seated = _seated(F.col("n"), F.col("word_parent"), F.col("before_led") - F.col("tables"), corpus.pair_discount, STRENGTH, F.xxhash64("before", "word", F.lit(sweep)))
        known = [f"tables{s}" for s in range(1, sweep)]
        repeated = _stored(_with_words(repeated, words, ["parent"], ["led"]).select("before", "word", "n", *known, seated.alias("tables")).withColumn(f"tables{sweep}", F.col("tables")), f"{folder}/pairs{sweep}")
        more = F.col("tables") - 1
        added = repeated.where("tables > 1").select(F.inline(F.array(F.struct("word", more.alias("met"), F.lit(0).cast("bigint").alias("led")), F.struct(F.col("before").alias("word"), F.lit(0).cast("bigint").alias("met"), more.alias("led")))))
        added = added.groupBy("word").agg(F.sum("met").alias("more_met"), F.sum("led").alias("more_led"))
        now = start.join(added, "word", "left").select("word", "n", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("met", "led")])
        words = corpus.seat(now, sweep, f"{folder}/corpus{sweep}")
        sampled.append(words.select("word", F.col("led").alias(f"led{sweep}"), F.col("parent").alias(f"parent{sweep}")))
        unseen.append(corpus.unseen())

    words = start.select("word", "n")
    for sample in sampled:
        words = words.join(sample, "word")
    return corpus, words, repeated, unseen


def _answered_pairs(counts: DataFrame, repeated: DataFrame, part: int, ranges: int, discount: float) -> DataFrame:
    """What the customers of each pair asked for weigh, less the discount of their tables."""
    def answer(asked: pa.Table, repeated: pa.Table) -> pa.Table:
        own = repeated["own"].to_numpy()[np.lexsort((repeated["word"].to_numpy(), repeated["before"].to_numpy()))]
        return _answers(asked, np.append([0, 1 - discount], own)[_flat(asked["found"]).astype(np.int64)], _bounds(asked["found"]))

    own = F.col("n") - discount * sum(F.col(f"tables{s}") for s in range(1, SWEEPS + 1)) / SWEEPS
    mine = repeated.where(F.pmod("before", F.lit(SLICES)) == part).select(_range_of_pair(ranges).alias("range"), "before", "word", own.alias("own"))
    asked = counts.where((F.col("slice") == part) & F.col("block").isNotNull()).select("range", "block", "found")
    return asked.groupBy("range").cogroup(mine.groupBy("range")).applyInArrow(answer, ANSWERED)


def _answers(asked: pa.Table, numbers: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """Numbers for each row that asked."""
    return pa.table({"block": asked["block"].cast(pa.int64()), "range": asked["range"].cast(pa.int32()), "numbers": _lists(numbers.astype(float), bounds)})


def _answered_words(asked: DataFrame, words: DataFrame, ranges: int, unseen: list[float]) -> DataFrame:
    """Each word's count and, for each sweep, ``led`` and ``parent``."""
    columns = ["n", *[f"{c}{s}" for s in range(1, SWEEPS + 1) for c in ("led", "parent")]]
    missing = [0.0, *[x for u in unseen for x in (0.0, u)]]

    def answer(asked: pa.Table, words: pa.Table) -> pa.Table:
        word, names = _flat(asked["word"]), words["word"].to_numpy()
        order = np.argsort(names)
        at = np.searchsorted(names, word, sorter=order)
        at = np.append(order, len(names))[at]
        at[np.append(names, 0)[at] != word] = len(names)
        numbers = np.stack([np.append(words[c].to_numpy().astype(float), m)[at] for c, m in zip(columns, missing)], 1)
        return _answers(asked, numbers.ravel(), _bounds(asked["word"]) * len(columns))

    known = words.select(F.pmod("word", F.lit(ranges)).cast("int").alias("range"), "word", *columns)
    return asked.groupBy("range").cogroup(known.groupBy("range")).applyInArrow(answer, ANSWERED)


def _scored(blocks: DataFrame, answers: DataFrame, ranges: int, corpus: _Corpus, id_type: str) -> DataFrame:
    """Scores of each text of the blocks from the answers that they got."""
    discount, tokens, size = corpus.pair_discount, corpus.tokens, corpus.size

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = _Block(rows, ranges), answers.sort_by([("slice", "ascending"), ("range", "ascending")])
        slices = answers["slice"].to_numpy()
        numbers = [_flat(answers.slice(a, b - a)["numbers"]) for a, b in zip(np.searchsorted(slices, range(SLICES + 1)), np.searchsorted(slices, range(SLICES + 1), "right"))]
        of_word = np.empty((len(block.vocabulary), 1 + 2 * SWEEPS))
        of_word[_by_range(block.vocabulary % ranges, ranges)[0]] = numbers[SLICES].reshape(of_word.shape)
        chance = np.empty(len(block.words))
        for part in range(SLICES):
            mine, place, *_ = block.pairs(part)
            chance[mine] = numbers[part][place]
        for s in range(SWEEPS):
            chance += (STRENGTH + discount * of_word[:, 1 + 2 * s])[block.before] * (of_word[:, 2 + 2 * s] / SWEEPS)[block.words]
        chance /= (STRENGTH + of_word[:, 0])[block.before]
        starts, times = np.cumsum(block.lengths) - block.lengths, of_word[:, 0]
        base = np.log10((times + 0.5) / (tokens + 0.5 * (size + 1)))
        # Whole billionths add up to the same sum in any order.
        return pa.table({
            "id": rows["ids"].combine_chunks().flatten(), "trains": block.trains, "n_tokens": block.lengths,
            "n_known": np.add.reduceat((times > 0)[block.words], starts, dtype=np.int64), "base_score": np.add.reduceat(base[block.words], starts),
            "score": np.add.reduceat(np.rint(np.log10(chance) * 1e9).astype(np.int64), starts) / 1e9})

    schema = f"id {id_type}, trains boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def score_texts(docs: DataFrame, trains: Column, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``trains``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and
    ``score``, both as log10 of the text's probability.

    ``trains`` is a condition that marks the documents to learn from; null is no.
    Every text ends with one more token, which is all that a null or empty one has.
    Repeated rows count each for itself, and equal texts score equal, however the
    rows are dealt.  Without training documents every word is as likely as any other;
    an empty table gives no rows.  Word hashes and counts are kept in ``folder``.
    """
    spark, id_type, part_of_block = docs.sparkSession, docs.schema[id_col].dataType.simpleString(), (F.col("block") % SLICES).cast("int")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"), F.col(text_col).cast("binary").alias("text"))
    blocks = rows.mapInArrow(_in_blocks, f"block bigint, ids array<{id_type}>, trains array<boolean>, words array<int>, vocabulary array<bigint>")
    blocks = _stored(blocks.withColumn("part", part_of_block), f"{folder}/blocks", "part")
    ranges = (blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // (RANGE * SLICES) + 1
    for part in range(SLICES):
        counted = _asked_pairs(blocks, part, ranges).groupBy("range").applyInArrow(_counted, "before bigint, word bigint, n bigint, met bigint, led bigint, range int, block bigint, found array<int>")
        _stored(counted, f"{folder}/counts/slice={part}")
    counts = spark.read.parquet(f"{folder}/counts")
    corpus, words, repeated, unseen = _seatings(counts, folder)
    for part in range(SLICES):
        _stored(_answered_pairs(counts, repeated, part, ranges, corpus.pair_discount).withColumn("part", part_of_block), f"{folder}/answers/slice={part}", "part")
    _stored(_answered_words(_asked_words(blocks, ranges), words, ranges, unseen).withColumn("part", part_of_block), f"{folder}/answers/slice={SLICES}", "part")
    answers = spark.read.schema(f"{ANSWERED}, slice int, part int").parquet(f"{folder}/answers")
    for part in range(SLICES):
        mine = F.col("part") == part
        _stored(_scored(blocks.where(mine), answers.where(mine).drop("part"), ranges, corpus, id_type), f"{folder}/scores/slice={part}")
    return spark.read.parquet(f"{folder}/scores").select(
        F.col("id").alias(id_col), "trains", "n_tokens", "n_known", F.lit(corpus.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability, learnt from four fifths of them;
    ``held_out`` marks the fifth that the model has not seen."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    scored = score_texts(docs, ~in_fold("doc_id", 5, 1), run_dir(spark, "language_model"))
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
