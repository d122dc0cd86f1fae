"""Personal data, found by its shape and by the company it keeps.

Addresses, numbers and keys of known shape are the seeds. The words around a seed are
lexical patterns, such as ``token = "``. Patterns and the identifiers found in them make
a graph, which Spark scores in rounds: a pattern is as good as the share of its
identifiers that are known to be of one kind, an unknown identifier as good as its best
pattern. Identifiers with a high score in the end are spans of that kind as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.llm.corpus import read_table, stored
from repflow.llm.words import mixed

KINDS = ["email", "ip", "card", "phone", "secret"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
IDENTIFIER = re.compile(r"[A-Za-z0-9_./+=-]++")
SECRET = re.compile(r"(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,128}")
MIN_IDENTIFIER = 6
AROUND = re.compile(r"\w+|[^\w\s]")
MIN_SUPPORT = 5     # different identifiers of one kind that a pattern needs
CONFIDENCE = 0.8
ROUNDS = 3
SPAN = "array<struct<start:int,kind:int,end:int>>"


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def shaped_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of known shape, leftmost first within each kind.

    Emails are read outwards from each ``@``, which finds what a pattern would, in time
    proportional to the text.
    """
    out = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            out.append((start, 0, m.end()))
            free = m.end()
        at = text.find("@", m.end() if m else at + 1)
    if DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text)
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    out.append((m.start(), kind, m.end()))
    return sorted(out)


def _number(text: str) -> int:
    """A hash of a short text, the same in every process."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    return int(mixed(np.array([(mixed(raw + (np.arange(len(raw), dtype=np.uint64) << np.uint64(8)))
                                ).sum()], np.uint64)).view(np.int64)[0])


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """Identifiers with digits, their kind if known (else -1), and the patterns around them."""
    if not spans and not DIGIT.search(text):
        return []
    found = list(spans)
    taken = np.zeros(len(text) + 1, bool)
    for start, _, end in spans:
        taken[start:end] = True
    for m in IDENTIFIER.finditer(text):
        name = m[0].strip("_./+=-")
        if len(name) >= MIN_IDENTIFIER and DIGIT.search(name):
            start = m.start() + m[0].index(name)
            if not taken[start : start + len(name)].any():
                found.append((start, 4 if SECRET.fullmatch(name) else -1, start + len(name)))
    out = []
    for start, kind, end in found:
        left = AROUND.findall(text[max(start - 48, 0) : start].lower())[-3:]
        right = AROUND.findall(text[end : end + 24].lower())[:1]
        patterns = [" ".join([*left, "*"]), " ".join([*left[-2:], "*", *right])] if len(
            left) == 3 else []
        out.append((start, kind, end, _number(text[start:end]), patterns))
    return out


def discovered(found: DataFrame) -> DataFrame:
    """Unknown identifiers (``name``) that patterns give a ``kind`` with confidence."""
    edges = stored(
        found.select(F.explode("candidates").alias("c")).select(
            "c.name", "c.kind", F.explode("c.patterns").alias("pattern"))
        .groupBy("name", "pattern").agg(F.max("kind").alias("kind")), "patterns")
    seeds = edges.where("kind >= 0").select("name", "kind").distinct().withColumn(
        "score", F.lit(1.0))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size")).where(
        F.col("size") >= MIN_SUPPORT)
    open_edges = edges.where("kind < 0").select("name", "pattern")
    new = None
    for _ in range(ROUNDS):
        known = seeds if new is None else seeds.union(new)
        good = (edges.select("name", "pattern").join(known, "name")
                .groupBy("pattern", "kind").agg(F.sum("score").alias("sum"))
                .join(sizes, "pattern").where(F.col("sum") >= MIN_SUPPORT)
                .select("pattern", "kind", (F.col("sum") / (F.col("size") + 1)).alias("score"))
                .where(F.col("score") >= CONFIDENCE))
        new = stored(open_edges.join(good, "pattern").groupBy("name").agg(
            F.max(F.struct("score", "kind")).alias("best"))
            .select("name", "best.kind", "best.score"), "identifiers")
    return new.select("name", "kind")


def find_private_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``_text`` (a hash of the text), ``shaped`` and ``spans``: arrays of
    (start, kind, end) in code points, sorted, kinds by their place in ``KINDS``. ``spans``
    holds the shaped ones and those that patterns add. NULL and empty texts have none. Rows
    are told apart one by one; copies of a text count once in the graph.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            spans = [shaped_spans(text or "") for text in batch["text"]]
            yield pd.DataFrame({
                "row": np.arange(row, row + len(batch)), "doc_id": batch["doc_id"].astype("Int64"),
                "_text": batch["_text"],
                "shaped": [[dict(zip(("start", "kind", "end"), s)) for s in x] for x in spans],
                "candidates": [[dict(zip(("start", "kind", "end", "name", "patterns"), c))
                                for c in candidates(text or "", x)]
                               for text, x in zip(batch["text"], spans)]})
            row += len(batch)

    found = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("_text")).mapInPandas(
        scan, f"row bigint, doc_id bigint, _text bigint, shaped {SPAN}, candidates array<struct<"
        "start:int,kind:int,end:int,name:bigint,patterns:array<string>>>"), "private-data")
    each = found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    secrets = each.where("kind = 4").select("row", "start", "kind", "end")
    more = (each.where("kind < 0").drop("kind").join(discovered(found), "name")
            .select("row", "start", "kind", "end").union(secrets)
            .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")))
    return found.join(more, "row", "left").select(
        "doc_id", "_text", "shaped", F.array_sort(F.concat(
            "shaped", F.coalesce("more", F.array().cast(SPAN)))).alias("spans"))


def _count(kind: int) -> Column:
    """The shaped spans of one kind. ``F.filter`` takes a second parameter for the position."""
    return F.size(F.filter("shaped", lambda s: s["kind"] == kind)).cast("bigint")


def _written(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by ``[KIND]``.

    Overlapping spans are replaced together, under the kind of the first.
    """
    found = stored(find_private_data(docs).where(F.size("spans") > 0)
                   .select("doc_id", "_text", "spans").distinct(), "spans")

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            parts, done = [], 0
            for s in own if own is not None else ():
                if s["start"] >= done:
                    parts += [text[done : s["start"]], f"[{KINDS[s['kind']].upper()}]"]
                done = max(done, s["end"])
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pd.Series(out, dtype=object)

    rows = docs.withColumn("_text", F.xxhash64("text")).alias("d").join(
        found.alias("f"), F.expr("d._text = f._text and d.doc_id <=> f.doc_id"), "left")
    return rows.select(*[mask("d.text", "f.spans").alias("text") if c == "text" else F.col(f"d.{c}")
                         for c in docs.columns])


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts by shape, and all spans."""
    found = find_private_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[_count(k).alias(f"n_{KINDS[k]}") for k in range(4)],
                        F.sha2(_written("shaped"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))
