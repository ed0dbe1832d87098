"""Personal data in texts: patterns propose spans, checksums and ranges confirm
them, and words nearby raise or lower their score.

Every search is linear in the text, whatever it holds: patterns cannot restart
inside a run they have already read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_path

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
#: Kinds that are reported whenever their check passes, whatever their score.
CERTAIN = ("email", "ip", "card", "phone")
#: Score of a confirmed span without any word nearby that speaks for it.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
#: Words, within CONTEXT_CHARS before a span, that speak for a kind.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security"),
}
#: Words that speak against any kind: numbers that name goods or versions.
AGAINST = ("version", "isbn", "order", "invoice", "serial")
CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.3

_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
#: Letters and digits of an account number, by country.
IBAN_LENGTHS = {country: int(n) for n, countries in (line.split(":") for line in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST", "26:IS TR",
    "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
_IBAN_OF = {n: re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{n - 1}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[a-z]+")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others by the Luhn rule."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account number leaves 1 when divided by 97 (ISO 7064)."""
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for m in _AT.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose own check passes, by kind."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", m.start(), m.end()
    last = 0
    for head in _IBAN_HEAD.finditer(text):
        n = IBAN_LENGTHS.get(head[0][:2])
        m = (_IBAN_OF[n] if n else _IBAN).match(text, head.start())
        if m and m.start() >= last and mod97(m[0]):
            last = m.end()
            yield "iban", m.start(), last
    for m in _SSN.finditer(text):
        if m[0][:3] not in ("000", "666") and m[0][0] != "9" and m[0][4:6] != "00" and m[0][7:] != "0000":
            yield "ssn", m.start(), m.end()


def find_spans(text: str, least: float = 0.5) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start and kind; offsets count code points."""
    found = []
    for kind, start, end in _proposed(text):
        near = set(_WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower()))
        score = PRIOR[kind] + CONTEXT_WEIGHT * (not near.isdisjoint(CONTEXT[kind])) - CONTEXT_WEIGHT * (not near.isdisjoint(AGAINST))
        score = round(min(1.0, max(0.0, score)), 3)
        if kind in CERTAIN or score >= least:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, score).

    A null or empty text has no spans; repeated rows are searched each for
    itself; an empty table gives an empty result.  ``least`` is the score that
    account and social-security numbers need.
    """
    spans = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t or "", least)] for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, kinds)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, f"id {rows.schema['id'].dataType.simpleString()}, spans {spans}").withColumnRenamed("id", id_col)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many e-mail and IP addresses, card and phone numbers it
    holds, a digest of their places, and all spans as ``kind:start:end``."""
    found = find_personal_data(spark.read.parquet(table_path(sf_dir, "documents")))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in CERTAIN],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"))
