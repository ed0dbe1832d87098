"""Text operators on small rows made up for these tests, against brute force,
round trips and known answers.  Names, numbers and insults are invented."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import decontamination, frames, language_model, line_dedup, near_duplicates, packing, personal_data, quality, toxicity, vector_search, web_archive
from tidemark.llm.labels import labelled_texts

DOC = "doc_id bigint, text string, spans string, id int"  # the last two clash with names used inside


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOC)


def prose(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sun"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_personal_data_spans(spark):
    text = "é mail a.b@ex.org, ip 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111, bad 4111 1111 1111 1112; call +1 (555) 010-9999; iban DE89370400440532013000"
    found = personal_data.find_personal_data(docs(spark, [(1, text), (2, None), (3, ""), (3, ""), (4, "a" * 300_000 + "@b" + "1" * 300_000)]))
    rows = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]] for r in found.collect()}
    assert rows[1] == [("email", "a.b@ex.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("iban", "DE89370400440532013000")]
    assert rows[2] == rows[3] == rows[4] == []
    assert found.count() == 5


def test_account_numbers_end_where_their_country_says():
    # Well-known sample numbers, put together for the test.
    text = "DE89370400440532013000 BIC COBADEFFXXX, GB29 NWBK 6016 1331 9268 19 2024 DE89 3704 0044 0532 0130 00 NO9386011117947 X DE893704004405320130001"
    assert [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "iban"] == [
        "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "DE89 3704 0044 0532 0130 00", "NO9386011117947"]


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame([(3, "http://a/\r\nb", "é" * 99), (1, None, "é" * 99), (2, "u", None), (None, "u", "é" * 99), (7, "u", "x" * 3_000_000), (8, "u", "")], "page_id bigint, url string, html string")
    chunks = web_archive.read_archives(web_archive.write_archives(web_archive.plan_records(pages), scratch + "/a"), scratch + "/a").collect()
    last = {r["record_id"]: (r["record_type"], r["refers_to"], r["bytes"], r["digest"]) for r in chunks if r["last"]}
    same = hashlib.sha256(("é" * 99).encode()).hexdigest()
    assert last["1"] == ("response", None, 198, same)
    assert last["3"] == last[None] == ("revisit", "1", 198, same)
    assert last["2"] == last["8"] == ("response", None, 0, hashlib.sha256().hexdigest())
    long = sorted((r["chunk"], bytes(r["data"])) for r in chunks if r["record_id"] == "7")
    assert len(long) == 3 and b"".join(d for _, d in long) == b"x" * 3_000_000


def _kept_lines(rows):
    """Line by line against all earlier ones: equal, or one word apart."""
    earlier, out = [], {}
    for i, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            w = line.split(" ")
            repeated = len(w) >= 5 and any(w == e or min(len(w), len(e)) >= 10 and _one_apart(w, e) for e in earlier)
            kept += [] if repeated else [line]
            earlier.append(w)
        out[i] = "\n".join(kept)
    return out


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_line_dedup_equals_brute_force(spark, scratch):
    rng, lines = random.Random(5), []
    for _ in range(30):
        w = prose(rng, rng.choice([3, 6, 11, 12, 15])).split(" ")
        for _ in range(rng.randint(1, 4)):
            v, k = list(w), rng.randrange(len(w))
            change = rng.choice(["same", "swap", "drop", "add"])
            v[k:k + 1] = {"same": [v[k]], "swap": ["other"], "drop": [], "add": ["more", v[k]]}[change]
            lines.append(" ".join(v))
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i * 5:i * 5 + 5])) for i in range(len(lines) // 5)]
    got = line_dedup.drop_repeated_lines(docs(spark, [*rows, (None, None), (99, "")]), scratch + "/l")
    texts = {r["doc_id"]: r["text"] for r in got.collect()}
    assert got.columns[:4] == ["doc_id", "text", "spans", "id"]
    assert texts.pop(None) is None and texts.pop(99) == ""
    assert texts == _kept_lines(rows)


def test_line_dedup_tells_orders_apart(spark, scratch):
    """A line that holds the same words in another order does not hide a near copy."""
    words, lines = "c d e f g h i j k", []
    for x, first, second in (("1", "P", "Q"), ("2", "P", "P more"), ("3", "P more", "P")):
        lines += [f"b{x} a{x} {words} {first}", f"a{x} b{x} {words} {first}", f"a{x} b{x} {words} {second}"]
    rows = list(enumerate(lines))
    got = line_dedup.drop_repeated_lines(docs(spark, rows), scratch + "/orders").collect()
    assert {r["doc_id"]: r["text"] for r in got} == _kept_lines(rows)
    assert sum(not r["text"] for r in got) == 3


def test_near_duplicates_equal_brute_force(spark, scratch):
    rng, rows = random.Random(3), []
    for _ in range(12):
        w = prose(rng, 150).split(" ")
        for _ in range(rng.randint(1, 6)):
            v = list(w)
            for k in rng.sample(range(150), rng.randint(0, 4)):
                v[k] = "z"
            rows.append((len(rows), " ".join(v)))
    rows += [(900, None), (901, ""), (902, "one two"), (903, "One  two"), (903, "One  two")]
    sets = {i: near_duplicates.text_shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            n = len(np.intersect1d(sets[a], sets[b]))
            if n and 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = near_duplicates.group_near_duplicates(docs(spark, rows), scratch + "/n").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(got) == len(rows)


def test_near_copies_meet_in_a_large_group(spark, scratch):
    """Texts that share two thirds of their words chain into one group, but only
    the two copies of each are near each other."""
    rng, rows = random.Random(5), []
    shared = " ".join(f"s{k}" for k in range(120))
    for i in range(1_500):
        own = [f"w{rng.randrange(10**9)}" for _ in range(60)]
        rows += [(2 * i, f"{shared} {' '.join(own)}"), (2 * i + 1, f"{shared} {' '.join(own[:-1])} z")]
    got = near_duplicates.group_near_duplicates(docs(spark, rows), scratch + "/large").collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i, _ in rows}


def test_packing_is_gapless_and_tight(spark):
    path = packing.byte_vocabulary()
    rng = random.Random(1)
    texts = [(i, prose(rng, rng.choice([0, 3, 200, 2000]))) for i in range(60)] + [(60, None), (61, "a  b \n c <|endoftext|>"), (61, "x")]
    rows = packing.pack_documents(docs(spark, texts).coalesce(1), path).collect()
    whole, sequences = packing.tokenizer(path).whole, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        assert sum(n for _, n in parts) <= 1024
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:])) and min(parts)[0] == 0
    for i, t in texts[:61]:
        ids = b"".join(bytes(r["ids"]) for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(t or "", add_special_tokens=False).ids + [0]
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 1024 + 1


def test_vector_search_recall_and_odd_rows(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(800, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(801, None), (802, [0.0] * 16), (803, [float("nan")] * 16), (None, [1.0] * 16), (804, [1.0]), (5, x[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {}
    for r in vector_search.search(table, table.where("vec_id % 20 = 0"), k=10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = 0
    for q, found in got.items():
        s = x @ x[q]
        s[q] = -np.inf
        hits += len({i for i, _ in found.values()} & set(np.argsort(-s)[:10].tolist()))
        assert sorted(found) == list(range(1, 11)) and all(abs(s[i] - v) < 1e-9 for i, v in found.values())
    assert len(got) == 41 - 1 and hits >= 0.9 * 10 * len(got)


def test_vector_search_fills_its_ranks_on_small_tables(spark):
    x = np.random.default_rng(1).normal(size=(24, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    assert {r["count"] for r in vector_search.search(table, table, k=20).groupBy("query_id").count().collect()} == {20}


def test_language_model_prefers_what_it_has_seen(spark, scratch):
    rng = random.Random(2)
    texts = [(i, prose(rng, 80)) for i in range(60)] + [(60, None), (61, "qqq www"), (None, "ka lo")]
    table = docs(spark, texts)
    got = {r["doc_id"]: r for r in language_model.score_texts(table, F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True)), scratch + "/m").collect()}
    assert len(got) == len(texts) and all(r["score"] < 0 for r in got.values())
    assert got[60]["n_tokens"] == got[60]["n_known"] == 1
    assert got[61]["n_known"] == 1 and got[61]["score"] / 3 < got[1]["score"] / 81
    assert {r["train_tokens"] for r in got.values()} == {sum(len((t or "").split()) + 1 for i, t in texts if i is None or i % 5 != 1)}


def test_language_model_scores_equal_texts_equal(spark, scratch):
    rng = random.Random(6)
    texts = [(i, prose(rng, 300)) for i in range(30)]
    texts += [(100 + i, texts[i % 3][1]) for i in range(12)] + [(200, None), (201, "")]
    trains = F.col("doc_id") % 5 != 1
    table = docs(spark, texts)
    runs = [{r["doc_id"]: r["score"] for r in language_model.score_texts(table.repartition(n), trains, f"{scratch}/{n}").collect()} for n in (1, 4)]
    assert runs[0] == runs[1] and len(runs[0]) == len(texts)
    for i, t in texts:
        assert runs[0][i] == runs[0][next(j for j, other in texts if (other or "") == (t or ""))]


def test_language_model_prefers_words_in_their_order(spark, scratch):
    rng = random.Random(8)
    follows = {w: rng.sample(range(40), 3) for w in range(40)}

    def walk(n):
        at = [rng.randrange(40)]
        while len(at) < n:
            at.append(rng.choice(follows[at[-1]]))
        return [f"w{w}" for w in at]

    new = [walk(50) for _ in range(20)]
    texts = [(i, " ".join(walk(50))) for i in range(100)] + [(1000 + i, " ".join(t)) for i, t in enumerate(new)]
    texts += [(2000 + i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(new)]
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs(spark, texts), F.col("doc_id") < 1000, scratch + "/o").collect()}
    assert all(score[1000 + i] > score[2000 + i] + 10 for i in range(len(new)))


def test_language_model_equals_the_formula_where_nothing_is_drawn(spark, scratch):
    # Every pair and every word is met once, so each has one table and no draw decides anything.
    train, texts = ["", "a", "b", "c"], {1: "A b c", 2: "a c", 3: "b  x", 4: None, 5: "x x a b"}
    pairs = set(zip(train, train[1:] + [""]))
    strength, top, discount = language_model.STRENGTH, language_model.CORPUS_STRENGTH, 5 / 6
    unseen = (top + discount * 4) / 5 / (top + 4)
    parent = {w: (1 - discount) / (top + 4) + unseen for w in train}
    assert math.isclose(sum(parent.values()) + unseen, 1)
    for r in language_model.score_texts(docs(spark, texts.items()), F.col("doc_id") == 1, scratch + "/f").collect():
        words, want = ["", *(texts[r["doc_id"]] or "").lower().split(), ""], 0.0
        for u, w in zip(words, words[1:]):
            known = u in train
            own = (1 - discount) * ((u, w) in pairs)
            want += math.log10((own + (strength + discount * known) * parent.get(w, unseen)) / (strength + known))
        assert math.isclose(r["score"], want, abs_tol=1e-7), r


def test_seating_keeps_to_the_restaurants_odds():
    n = 4_000
    seeds = np.arange(n, dtype=np.uint64) * np.uint64(977)
    tables = language_model.seat(np.full(n, 5), np.full(n, 0.1), np.full(n, 3), 0.5, 2.0, seeds)
    chance = {1: 1.0}  # of so many tables, customer by customer
    for seated in range(1, 5):
        after = Counter()
        for t, p in chance.items():
            new = (2.0 + 0.5 * (3 + t)) * 0.1
            odds = new / (new + seated - 0.5 * t)
            after[t + 1] += p * odds
            after[t] += p * (1 - odds)
        chance = after
    expected = sum(t * p for t, p in chance.items())
    assert abs(tables.mean() - expected) < 0.05 and tables.min() == 1 and tables.max() <= 5
    assert language_model.seat(np.array([0, 10**9]), np.full(2, 0.5), np.zeros(2, np.int64), 0.5, 2.0, seeds[:2])[0] == 0


def test_language_model_base_equals_brute_force(spark, scratch):
    rng = random.Random(7)
    texts = [(i, rng.choice(["", "Ka  lo\tÉ É", "KA ka", "x\x0by"]) + " " + prose(rng, 9)) for i in range(40)] + [(50, None)]
    tokens = {i: ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t in texts}
    count = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    n, size = sum(count.values()), len(count)
    for r in language_model.score_texts(docs(spark, texts), F.col("doc_id") % 5 != 1, scratch + "/b").collect():
        ws = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in count for w in ws), n)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 0.5) / (n + 0.5 * (size + 1))) for w in ws), rel_tol=1e-12)


def test_language_model_stores_less_than_a_key_per_pair(spark, scratch):
    rng = random.Random(9)
    texts = [(i, " ".join(f"w{rng.randrange(20_000)}" for _ in range(2_000))) for i in range(150)]
    scored = language_model.score_texts(docs(spark, texts).coalesce(2), F.col("doc_id") % 5 != 1, scratch + "/d")
    assert scored.agg(F.sum("n_tokens")).first()[0] == 150 * 2_001
    stored = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(scratch + "/d") for f in files if f.endswith(".parquet"))
    assert stored < 12 * 150 * 2_001, stored / 150 / 2_001


def _plain_runs(scored, gap):
    """The best run of a stretch, then those of what is left and right of it."""
    if not scored:
        return []
    runs = []
    for a in range(len(scored)):
        total = 0.0
        for b in range(a, len(scored)):
            total += scored[b][1] - (gap * (scored[b][0] - scored[b - 1][0] - 1) if b > a else 0)
            runs.append((total, -(b - a), a, b))
    total, _, a, b = max(runs)
    return _plain_runs(scored[:a], gap) + [(scored[a][0], scored[b][0], total)] + _plain_runs(scored[b + 1:], gap)


def test_maximal_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        scored = [(p, rng.randint(1, 40) + rng.random()) for p in sorted(rng.sample(range(60), rng.randint(0, 12)))]
        got, want = toxicity.maximal_runs(scored, 3.7), _plain_runs(scored, 3.7)
        assert [r[:2] for r in got] == [r[:2] for r in want] and np.allclose([r[2] for r in got], [r[2] for r in want])


def test_labels_of_one_kind_find_nothing_toxic(spark):
    table = docs(spark, [(1, "grobnik you fleezer"), (2, None), (3, "")])
    for labels in ([], [("grobnik", 1)] * 9, [("fine", 0)] * 9):
        model = toxicity.fit_toxicity(spark.createDataFrame(labels, "text string, label int"))
        assert {(r["score"], len(r["passages"])) for r in toxicity.score_toxicity(table, model).collect()} == {(0.0, 0)}
    assert toxicity.score_toxicity(docs(spark, []), model).count() == 0


def test_toxic_runs_and_scores(spark):
    assert toxicity.maximal_runs([(0, 3.0), (2, 3.0), (90, 2.0)]) == [(0, 2, 5.5), (90, 90, 2.0)]
    rng = random.Random(4)
    bad = ["grobnik", "fleezer", "snorkwit"]
    rows = [(" ".join(rng.sample([*prose(rng, 40).split(" "), *(bad if i % 5 == 0 else [])], 40 if i % 5 else 43)), int(i % 5 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    table = docs(spark, [(1, prose(rng, 300) + " Grobnik, " + prose(rng, 30)), (2, prose(rng, 300)), (3, None), (4, "")])
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    assert score[1] > 0.5 > max(score[2], score[3], score[4])
    text = "Öde: " + prose(rng, 50) + " (GROBNIK fleezer!) " + prose(rng, 50) + " snorkwit grobnik"
    found = toxicity.score_toxicity(docs(spark, [(1, text)]), model).first()["passages"]
    assert [text[p["start"]:p["end"]] for p in found] == ["GROBNIK fleezer", "snorkwit grobnik"]
    assert all(0 < p["by_chance"] <= toxicity.MOST_BY_CHANCE for p in found)
    assert toxicity.fit_toxicity(spark.createDataFrame([], "text string, label int")).weights == {}


def test_quality_ranks_prose_above_junk(spark):
    rng = random.Random(6)
    make = lambda good: prose(rng, 60) + "." if good else " ".join(f"{w} | {w}" for w in prose(rng, 30).split(" "))
    model = quality.fit_quality(spark.createDataFrame([(make(i % 4), int(i % 4 > 0)) for i in range(200)], "text string, label int"))
    rows = docs(spark, [(i, make(i % 2)) for i in range(40)] + [(100, None), (101, "")])
    score = {r["doc_id"]: r["score"] for r in quality.score_quality(rows, model).collect()}
    assert all((score[i] >= quality.THRESHOLD) == bool(i % 2) for i in range(40)) and score[100] == score[101]


def test_quality_is_learnt_from_all_pairs(spark):
    rng = random.Random(8)
    texts = [(" ".join(rng.choice(["|", "stone", "of", "7", "river."]) for _ in range(rng.randint(5, 40))), int(rng.random() < 0.6)) for _ in range(150)]
    model = quality.fit_quality(spark.createDataFrame(texts, "text string, label int"))
    x = model.expanded(np.array([quality.features(t) for t, _ in texts]))
    y = np.array([label for _, label in texts], bool)
    pairs = (x[y][:, None] - x[~y]).reshape(-1, x.shape[1])
    slope = (pairs / (1 + np.exp(pairs @ model.weights))[:, None]).mean(0) - 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-3


def test_classifiers_learn_from_every_labelled_document(spark):
    table = spark.range(25_000).selectExpr("id as doc_id", "repeat('word ', int(id % 50) + 1) as text")
    labels = table.selectExpr("doc_id", "int(doc_id % 3 > 0) as quality", "int(doc_id % 3 > 0) as toxic")
    mean = table.where("crc32(string(doc_id)) % 5 != 0").selectExpr("avg(ln(doc_id % 50 + 1))").first()[0]
    assert abs(quality.quality_model(table, labels).mean[0] - mean) < 1e-8
    assert labelled_texts(table, labels, "toxic").count() == 25_000


def test_leaks_are_found_in_any_order(spark):
    rng = random.Random(7)
    items = [(i, prose(rng, 40)) for i in range(5)] + [(8, None), (9, "")]
    w = items[2][1].split(" ")
    texts = [(1, prose(rng, 100) + " " + items[0][1].upper() + " " + prose(rng, 100)), (2, " ".join([*w[20:], "and", *w[:20]])), (3, " ".join(w[:15])), (4, None), (5, "")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    for at_once in (10, 10_000):
        got = {(r["doc_id"], r["item_id"]): r["n_tiles"] for r in decontamination.find_leaks(docs(spark, texts), bench, words_at_once=at_once).collect()}
        assert set(got) == {(1, 0), (2, 2)} and got[1, 0] == 1 and got[2, 2] == 2
    assert decontamination.find_leaks(docs(spark, texts), bench.limit(0)).count() == 0


def _plain_tiles(item, text, least):
    """The longest match of unmarked words, the first of equals, again and again."""
    used_i, used_t, out = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used_i and j + n not in used_t:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return out
        used_i.update(range(i, i + n)), used_t.update(range(j, j + n))
        out.append((i, j, n))


def test_tiles_equal_brute_force():
    rng = random.Random(9)
    for _ in range(60):
        item, text = (np.array([rng.randrange(rng.choice([1, 2, 6])) for _ in range(rng.randrange(22))], np.uint64) for _ in range(2))
        assert decontamination.tiles(item, text, 3) == _plain_tiles(item.tolist(), text.tolist(), 3)
    same = np.ones(30_000, np.uint64)
    assert decontamination.tiles(same[:2_000], same) == [(0, 0, 2_000)]


def test_short_items_leave_longer_texts_alone(spark):
    bench = spark.createDataFrame([(1, "yes"), (2, "in the morning")], "item_id bigint, text string")
    texts = [(1, "Yes"), (2, "she said yes in the morning and left the house"), (3, "in the morning .")]
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs(spark, texts), bench).collect()} == {(1, 1), (3, 2)}


def test_line_dedup_takes_any_column_name_and_very_long_lines(spark, scratch):
    long = "same " * 50_000
    rows = [(1, f"{long}end", 1, 2, 3), (2, f"{long}same end", 4, 5, 6), (3, "a b c d e f", 7, 8, 9), (4, "a b c d e f", 1, 1, 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, marks int, _of int, id int").withColumnRenamed("_of", "a.b")
    got = line_dedup.drop_repeated_lines(table, scratch + "/n")
    assert got.columns == ["doc_id", "text", "marks", "a.b", "id", "n_dropped_lines"]
    assert sorted((r[0], len(r[1]), *r[2:]) for r in got.collect()) == [(1, 250_003, 1, 2, 3, 0), (2, 0, 4, 5, 6, 1), (3, 11, 7, 8, 9, 0), (4, 0, 1, 1, 1, 1)]


def test_long_near_copies_are_compared_in_small_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 20_000)
    rng = random.Random(2)
    base = [str(rng.randrange(10**6)) for _ in range(4_000)]
    rows = []
    for i in range(30):
        v = list(base)
        for k in rng.sample(range(4_000), 20):
            v[k] = "z"
        rows.append((i, " ".join(v)))
    got = near_duplicates.group_near_duplicates(docs(spark, rows + [(90, "alone here")]), scratch + "/long").collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {**{i: 0 for i, _ in rows}, 90: 90}


def test_python_workers_get_long_texts_in_short_batches(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.num_rows]), pa.array([b.nbytes])], ["n", "size"])

    @frames.in_short_batches
    def measured(table):
        return table.select("text").mapInArrow(sizes, "n bigint, size bigint").collect()

    before = spark.conf.get(frames.BATCH_SETTING)
    table = docs(spark, [(i, "ab " * 50_000) for i in range(60)]).coalesce(1)
    got = measured(table)
    assert sum(r["n"] for r in got) == 60 and max(r["size"] for r in got) < 2 * frames.BATCH_BYTES
    assert spark.conf.get(frames.BATCH_SETTING) == before


def test_empty_tables(spark, scratch):
    none = docs(spark, [])
    assert personal_data.find_personal_data(none).count() == 0
    assert near_duplicates.group_near_duplicates(none, scratch + "/a").count() == 0
    assert line_dedup.drop_repeated_lines(none, scratch + "/b").count() == 0
    assert packing.pack_documents(none, packing.byte_vocabulary()).count() == 0
    assert language_model.score_texts(none, F.lit(True), scratch + "/c").count() == 0


def test_pipeline_keeps_columns_and_removes_copies(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    source = documents = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, root)
        assert kept.columns == source.columns and 0 < kept.count() <= documents.count(), name
        documents = kept
