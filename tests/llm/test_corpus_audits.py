"""Exact copies, fill-in-the-middle examples and source audits on small rows made
up for these tests, against brute force and exact round trips."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, fill_in_middle, source_divergence

DOC = "doc_id bigint, text string, lang string, source string, id int, n string, digest string"  # the last three clash with names used inside


def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, 1, "x", "y") for i, t, lang, s in rows], DOC)


def some_texts(rng, n):
    words = ["ka", "Lo", "mí", "über", "x1y", "a.b", "東京", " ", "\n", "\t\t", " ", "<P>", "<"]
    return ["".join(rng.choice(words) + rng.choice(["", " ", "\n"]) for _ in range(rng.choice([0, 1, 3, 40, 900]))) for _ in range(n)]


def test_filters_return_what_they_hold():
    rng = np.random.default_rng(1)
    for bits, n in ((4, 3), (4, 16), (20, 1), (56, 1), (56, 5000), (63, 700)):
        values, counts = np.unique(rng.integers(0, 1 << bits, n, np.uint64), return_counts=True)
        counts[::3] += 2**40
        back = exact_dedup.from_filter(len(values), *exact_dedup.to_filter(values, counts, bits), bits)
        assert (back[0] == values).all() and (back[1] == counts).all()


def test_exact_copies_equal_brute_force(spark, scratch, monkeypatch):
    rng = random.Random(2)
    some = some_texts(rng, 60)
    rows = [(i, rng.choice(some), None, None) for i in range(300)] + [(400, None, "", ""), (401, "", "", ""), (401, "", "", ""), (None, some[0], "", ""), (None, "only here", "", ""), (402, "long " * 200_000, "", ""), (403, "long " * 200_000, "", "")]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    want = Counter()
    for i, t, *_ in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        want[i, keep, len(ids), i == keep, hashlib.sha256((t or "").encode()).hexdigest()] += 1
    for bits in (56, 4):  # with 4 bits nearly all texts share fingerprints by chance
        got = exact_dedup.group_exact_copies(docs(spark, rows).repartition(5), f"{scratch}/{bits}", bits=bits)
        assert Counter(map(tuple, got.collect())) == want
    monkeypatch.setattr(exact_dedup, "TASK_FINGERPRINTS", 20)  # many ranges, many filters
    got = exact_dedup.group_exact_copies(docs(spark, rows).repartition(5), f"{scratch}/small")
    assert Counter(map(tuple, got.collect())) == want
    assert exact_dedup.group_exact_copies(docs(spark, []), f"{scratch}/none").count() == 0


def test_cuts_lie_where_tokens_end():
    token = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    rng = random.Random(4)
    summaries = fill_in_middle.Cache(fill_in_middle.summary, 100)
    for text in [*some_texts(rng, 80), "x" * 30_000, " " * 9_000, "ab " * 5_000, "é" * 6_000 + " " + "é" * 6_000]:
        ends = [0, *(m.end() for m in token.finditer(text))]
        cuts = fill_in_middle.TokenCuts(text.encode(), summaries)
        assert b"".join(cuts.parts) == text.encode() and cuts.n == len(ends) - 1
        for k in {0, cuts.n, *(rng.randint(0, cuts.n) for _ in range(40))}:
            assert cuts.end(k) == (len(text[: ends[k]].encode()), ends[k])


def test_shared_passages_fall_into_the_same_chunks():
    rng = random.Random(6)
    passage = " ".join(str(rng.randrange(10**6)) for _ in range(2_000)).encode()
    a, b = (set(fill_in_middle.chunks(start * 50 + passage)) for start in (b"one ", b"another "))
    assert len(a & b) > 0.8 * len(a)


def test_middle_examples_round_trip(spark):
    rng = random.Random(3)
    texts = [*some_texts(rng, 200), None, "", "ends with <", "p>S>M>"]
    rows = docs(spark, [(i, t, "", "") for i, t in enumerate(texts)] + [(None, "no id", "", "")])
    made = fill_in_middle.fill_in_middle(rows)
    got = made.withColumn("text", fill_in_middle.restored(F.col("example"), F.col("form"))).collect()
    assert len(got) == len(texts) + 1
    forms = Counter(r["form"] for r in got)
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 5
    for r in got:
        text = (texts[r["doc_id"]] or "") if r["doc_id"] is not None else "no id"
        assert r["text"] == text
        if r["form"] == "plain":
            assert r["example"] == text and r["prefix_chars"] is r["middle_chars"] is None
            continue
        a, b = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
        first = ("<P>" + text[:a], "<S>" + text[b:])
        assert r["example"] == "".join(first if r["form"] == "psm" else first[::-1]) + "<M>" + text[a:b]
    assert fill_in_middle.fill_in_middle(docs(spark, [])).count() == 0


def audited(rows, least, listed):
    """The audit in plain Python, over every pair and term."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    held, count, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = [t.translate(lower) for t in term.findall(text or "")]
        groups[lang].add(source)
        held[lang].update(set(found))
        count[lang, source].update(found)
        count[lang, None].update(found)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        def shares(source):
            c = count[lang, source]
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        all_, each = shares(None), {s: shares(s) for s in sources}
        for s in sources:
            pairs = [(-sum(f(each[s][t], each[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            top = [(-f(each[s][t], all_[t]), t.encode(), t) for t in kept if count[lang, s][t] and each[s][t] > all_[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(top)[:listed])):
                out |= {(lang, s, part, item, -v, r) for r, (v, _, item) in enumerate(ranked, 1)}
    return out


def test_source_audit_equals_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 50)
    rng = random.Random(8)
    words = ["ka", "KA", "lo", "mi9mi", "ÉTÉ", "été", "a b", "東京", "𝒳", "", "ter", "sun", "x_y"]
    some = [" ".join(rng.choices(words, range(1, 14), k=rng.choice([0, 2, 30]))) for _ in range(40)]
    rows = [(i, rng.choice(some), rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "é", None, ""])) for i in range(400)]
    rows += [(900, None, "en", "silent"), (901, "rare words only", "xx", "a"), (902, "", "xx", "b"), (903, "alone", "yy", "c")] + [(904, "again ka ka", "en", "a")] * 30
    got = source_divergence.audit_sources(docs(spark, rows), f"{scratch}/a", 10, 4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, got.collect())) == Counter(audited(rows, 10, 4))
    assert source_divergence.audit_sources(docs(spark, []), f"{scratch}/none").count() == 0
