"""Personal data in texts, and the terms that give it away."""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_texts
from tidemark.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit before would have begun the match, so looking back only saves time on long numbers.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^ \t-\r]+")
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

CONTEXT_WORDS = 6
DISCLOSURE = 0.9
SMALL_ROWS = 100_000


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of e-mail and network addresses, payment cards and phone numbers.

    Of each kind, matches are the leftmost that do not overlap; those that fail the check of their
    numbers are dropped. Ordered by kind, then start.
    """
    spans = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]  # Python reads no number of thousands of digits
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _terms(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Words of three characters or more, without punctuation around them, that no span touches."""
    covered = sorted((a, b) for _, a, b in spans)
    out, k = [], 0
    for m in WORD.finditer(text):
        a, b = m.span()
        while k < len(covered) and covered[k][1] <= a:
            k += 1
        term = m[0].strip(PUNCTUATION)
        if len(term) >= 3 and (k == len(covered) or covered[k][0] >= b):
            a += m[0].index(term)
            out.append((term, a, a + len(term)))
    return out


def _owners(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The entity that each span names, and the words around it, by which copies of a passage are known."""
    terms = _terms(text, spans) if spans else []
    starts = [a for _, a, _ in terms]
    out = []
    for kind, start, end in spans:
        i = bisect_left(starts, start)
        context = " ".join(t for t, *_ in terms[max(0, i - CONTEXT_WORDS):i + CONTEXT_WORDS])
        out.append({"entity": f"{kind}:{text[start:end]}", "context": context})
    return out


SPAN = "struct<kind:string,start:int,end:int>"
OWNER = "struct<entity:string,context:string>"


def find_base(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``base`` spans and their ``owners`` of every row."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    owner_kinds = pa.list_(pa.struct([("entity", pa.string()), ("context", pa.string())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(2).to_pylist()]
        found = [personal_data(t) for t in texts]
        base = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], kinds)
        owners = pa.array([_owners(t, spans) for t, spans in zip(texts, found)], owner_kinds)
        return pa.record_batch([batch.column(0), batch.column(1), base, owners], names=["doc_id", "text_key", "base", "owners"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, "text", run, f"doc_id {kind}, text_key long, base array<{SPAN}>, owners array<{OWNER}>")


def _sized(df: DataFrame, most: int = SMALL_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it is small; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def _words(texts: DataFrame) -> DataFrame:
    """The different words of each text as ``term``, without punctuation around them; other columns stay."""
    edge, space = r"!-/:-@\[-`{-~", r" \t-\r"
    between = rf"(?:(?<![{edge}])[{edge}]++)?+[{space}][{edge}{space}]*+"
    words = F.array_distinct(F.split(F.concat(F.lit(" "), "text", F.lit(" ")), between))
    return texts.select(*[c for c in texts.columns if c != "text"], F.explode(words).alias("term")).where(F.length("term") >= 3)


def _terms_of(texts: DataFrame) -> DataFrame:
    """``(text_key, term)`` of all words outside personal data."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, terms = [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = {t for t, *_ in _terms(text, personal_data(text))}
            keys += [key] * len(own)
            terms += own
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(terms, pa.string())], names=["text_key", "term"])

    return map_texts(texts, "text", run, "text_key long, term string").distinct()


def revealing_terms(texts: DataFrame, found: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Each ``term`` that gives an entity away.

    Co-occurrence is counted in distinct texts of the whole corpus, anywhere in a text. A term discloses
    the share ``PMI(term, entity) / IC(entity)`` of what the entity's name itself would tell: 1 if it is
    found nowhere else, 0 if it is as common elsewhere. Copies of a passage count once: the entity must
    stand by the term in two different contexts, as a single one tells a name from no other rare word.

    A term in ``t`` of ``n`` texts cannot reach the threshold for an entity in ``e`` of them if
    ``t > n ** (1 - disclosure) * e ** disclosure``; such pairs are never made.
    """
    own = found.select("text_key", F.explode("owners").alias("o")).select("text_key", "o.entity", F.xxhash64("o.context").alias("context")) \
        .groupBy("text_key", "entity").agg(F.min("context").alias("low"), F.max("context").alias("high"))
    count = found.select("text_key").distinct().count()
    entities = own.groupBy("entity").agg(F.count("*").alias("with_entity"), F.min("low").alias("a"), F.max("high").alias("b")) \
        .where((F.col("a") != F.col("b")) & F.col("with_entity").between(2, count - 1)).select("entity", "with_entity").checkpoint()
    carriers = own.join(_sized(entities), "entity").withColumn("most", F.pow(F.lit(float(count)), F.lit(1 - disclosure)) * F.pow("with_entity", F.lit(disclosure)) + 1e-6).checkpoint()
    held = _terms_of(texts.join(_sized(carriers.select("text_key").distinct()), "text_key")).checkpoint()
    shared = held.groupBy("term").count().where("count > 1").select("term").checkpoint()
    copies = found.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1").checkpoint()
    # The copies of a text add up to one.
    words = _words(texts.join(_sized(copies), "text_key", "left").select("text", (1 / F.coalesce("copies", F.lit(1))).alias("part")))
    if shared.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS:
        words = words.join(F.broadcast(shared), "term")
    spread = words.groupBy("term").agg(F.round(F.sum("part")).alias("with_term")) \
        .where(F.col("with_term") <= F.lit(carriers.agg(F.max("most")).first()[0] or 0.0)).join(shared, "term", "left_semi").checkpoint()
    told = F.log(count * F.col("both") / (F.col("with_entity") * F.col("with_term"))) / F.log(count / F.col("with_entity"))
    return held.join(_sized(spread), "term").join(_sized(carriers), "text_key").where("with_term <= most") \
        .groupBy("entity", "term", "with_entity", "with_term").agg(F.count("*").alias("both"), F.min("low").alias("a"), F.max("high").alias("b")) \
        .where((F.col("a") != F.col("b")) & (F.col("both") > 1) & (told >= disclosure)).select("term").distinct().checkpoint()


def _mark(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``text_key`` and spans of every place where one of the terms stands, for texts that have any."""
    hits = _words(texts).join(_sized(terms), "term").groupBy("text_key").agg(F.collect_set("term").alias("own")).checkpoint()
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = []
        for text, own in zip(batch.column(1).to_pylist(), map(set, batch.column(2).to_pylist())):
            spans.append([{"kind": "term", "start": a, "end": b} for t, a, b in _terms(text, personal_data(text)) if t in own])
        return pa.record_batch([batch.column(0), pa.array(spans, kinds)], names=["text_key", "terms"])

    return map_texts(texts.join(_sized(hits), "text_key").select("text_key", "text", "own"), "text", run, f"text_key long, terms array<{SPAN}>") \
        .dropDuplicates(["text_key"]).checkpoint()


def find_spans(docs: DataFrame) -> DataFrame:
    """Everything in the texts that should be taken out.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``text_key`` (hash of the text), ``base`` (personal data) and ``spans`` (the same and, as kind
    ``term``, the words by which its owner could still be told), both ordered by kind and start; offsets
    count code points and the end is exclusive. NULL and empty texts have no spans. Rows may repeat and
    ids may be NULL or shared; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    found = find_base(docs).checkpoint()
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where("text is not null")
    terms = _sized(_mark(texts, revealing_terms(texts, found)))
    none = F.array().cast(f"array<{SPAN}>")
    return found.join(terms, "text_key", "left") \
        .select("doc_id", "text_key", "base", F.concat("base", F.coalesce("terms", none)).alias("spans"))


def redact(text: str, spans: list[dict]) -> str:
    """Replace personal data by its kind; of revealing terms, generalise names and numbers and remove the rest."""
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        start, end = max(s["start"], at), s["end"]
        if start < end:
            parts.append(text[at:start])
            if start == s["start"]:
                own = text[start:end]
                parts.append(f"<{s['kind'].upper()}>" if s["kind"] != "term" else
                             "<NUMBER>" if any(map(str.isdigit, own)) else "<NAME>" if own[:1].isupper() else "")
            at = end
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without personal data and the terms that reveal it."""
    found = find_spans(docs).where(F.size("spans") > 0).select(F.col("text_key").alias("__key"), F.col("spans").alias("__spans")) \
        .dropDuplicates(["__key"]).checkpoint()
    joined = docs.withColumn("__key", F.xxhash64("text")).join(_sized(found), "__key", "left").select(*docs.columns, "__spans")
    at, names = docs.columns.index("text"), docs.columns

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [redact(t, s) if s and t else t for t, s in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist())]
        columns = [pa.array(texts, pa.string()) if k == at else batch.column(k) for k in range(len(names))]
        return pa.record_batch(columns, names=names)

    return map_texts(joined, "text", run, docs.schema)
