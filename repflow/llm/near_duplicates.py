"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set of five-word shingles. Darts fall at random, but equally
for all documents, on a strip above each element; a dart has a height within the
element's weight, a time and one of ``COORDINATES`` coordinates. The signature keeps the
earliest dart of each coordinate. Nearly all elements get no dart before the last
coordinate is hit, so a signature costs one hash for each shingle and a few hundred darts.

Documents whose signatures agree in a band of coordinates meet in a bucket. Each bucket
first compares its members with one of them, so there are no more pairs than members, and
each pair is checked on whole shingle sets. Classes are the connected components of the
links. Members of buckets that still hold several classes then meet by their rarest
shingles, which finds every link that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.llm.corpus import packed, read_table, stored, unpacked
from repflow.llm.words import mixed, run_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 24, 4
COORDINATES = BANDS * BAND_SIZE
SWEEPS = 2  # times that buckets elect a leader
RARE_SWEEPS = 2  # the same for buckets of rare shingles, before the rest is compared
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of a text.

    A shorter text with words has one shingle, all its words; one without words none.
    """
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None,
                   coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate, for hashed elements with weights (default: 1).

    Two signatures agree in each coordinate with the chance of the weighted Jaccard
    similarity. A set without weight has a signature of zeros.
    """
    signature = np.zeros(coordinates, np.uint64)
    if weights is not None:  # a strip for each started unit of weight
        weights = np.asarray(weights, np.float64)
        units = np.ceil(weights).astype(np.int64)
        level = np.arange(units.sum()) - np.repeat(units.cumsum() - units, units)
        room = np.repeat(weights, units) - level
        elements = mixed(np.repeat(elements, units) + level.astype(np.uint64) * _GOLDEN)
    if not len(elements):
        return signature
    until = coordinates * (np.log(coordinates) + 3) / len(elements)
    while True:
        # Times between a strip's darts are exponential, so darts before ``until`` are
        # the same for every document that holds the element.
        at, time, draw = np.arange(len(elements)), np.zeros(len(elements)), mixed(elements)
        darts = []
        while len(at):
            time = time - np.log(_uniform(draw))
            early = time < until
            at, time, draw = at[early], time[early], mixed(draw[early] + _GOLDEN)
            inside = slice(None) if weights is None else (
                _uniform(mixed(draw ^ _GOLDEN)) < room[at])
            darts.append((time[inside], draw[inside]))
        time, draw = (np.concatenate(x) for x in zip(*darts))
        coordinate = (draw % np.uint64(coordinates)).astype(np.int64)
        order = np.lexsort((time, coordinate))
        hit, first = np.unique(coordinate[order], return_index=True)
        if len(hit) == coordinates:
            signature[hit] = draw[order][first]
            return signature
        until *= 2


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature, different for equal values in other bands."""
    part = signature.reshape(BANDS, BAND_SIZE)
    h = np.arange(BANDS, dtype=np.uint64) * _GOLDEN
    for k in range(BAND_SIZE):
        h = mixed(h + part[:, k])
    return h.view(np.int64)


def connected(links: DataFrame) -> DataFrame:
    """Components of ``links`` (``a``, ``b``): each linked node with its least fellow.

    Nodes are joined to the least node around them, turn by turn with larger and smaller
    neighbours, until the links are stars. Each round is stored, which cuts the lineage.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"),
                                                           F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        edges = stored(
            smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("least"))
        before = state


def prefixes(sets: DataFrame, similarity: float) -> DataFrame:
    """The first shingles of each of ``sets`` (``content``, ``set``), the rarest first.

    With all shingles in one order, two sets that are alike share one of the first shingles of
    each: those that are left when the least common part, less one, is taken off the end. So
    they meet in the ``bucket`` of that shingle, while a passage that many texts share brings
    together only texts with little else. ``rest`` says how many shingles can be common if
    this is the first one that is.
    """
    sized = sets.withColumn("size", F.size("set"))
    held = sized.select("content", F.explode("set").alias("shingle"))
    often = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles of one text only come first in the order and meet nothing, so they're left out.
    ranked = held.join(often, "shingle").groupBy("content").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    return (
        ranked.join(sized.select("content", "size"), "content")
        .withColumn("alone", F.col("size") - F.size("common"))
        .withColumn("most", F.col("size") - F.ceil(F.col("size") * similarity - 1e-6) + 1)
        .where("most > alone")
        .select("content", "size", "alone", F.posexplode(
            F.expr("slice(common, 1, int(most - alone))")).alias("at", "first"))
        .select("content", "size", F.expr("size - alone - at").alias("rest"),
                F.col("first.shingle").cast("bigint").alias("bucket")))


def near_pairs(placed: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a`` < ``b``) of different ``class`` that can be as alike as ``similarity``,
    from their ``prefixes``."""
    return (
        placed.alias("x").join(placed.alias("y"), "bucket")
        .where("x.content < y.content and x.class != y.class")
        .where(F.expr("least(x.rest, y.rest)") + 1e-6
               >= (F.col("x.size") + F.col("y.size")) * (similarity / (1 + similarity)))
        .select(F.col("x.content").alias("a"), F.col("y.content").alias("b")).distinct())


def leader_pairs(placed: DataFrame, *order: Column) -> DataFrame:
    """Pairs (``a`` < ``b``) of each bucket's leader with its members of other classes.

    The leader is the first by a hash of the content and ``order``.
    """
    leaders = placed.groupBy("bucket").agg(F.min(F.struct(
        F.xxhash64("content", *order).alias("rank"), "content", "class")).alias("leader"))
    return (placed.join(leaders, "bucket").where("class != leader.class")
            .select(F.least("content", "leader.content").alias("a"),
                    F.greatest("content", "leader.content").alias("b")).distinct())


def link_members(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Classes (``node``, ``least``) of the contents that meet in ``members``' buckets.

    In each sweep, every bucket elects a leader, and members that aren't in its class yet
    are compared with it, once. At first the order of election holds for all buckets, so
    members that meet again mostly have the same leader; this joins large groups with few
    comparisons. Members of buckets that still hold several classes are swept again, in the
    buckets of their rarest shingles. There each bucket has its own order, so the few texts
    outside a large class meet many different members of it. What is left is compared with
    every member of another class that can be alike, so that no link is missing.
    """

    @F.pandas_udf("boolean")
    def alike(one: pd.Series, two: pd.Series) -> pd.Series:
        def jaccard(a, b):
            common = len(np.intersect1d(a, b, assume_unique=True))
            return common / (len(a) + len(b) - common)
        return pd.Series([jaccard(a, b) >= similarity for a, b in zip(one, two)], dtype=bool)

    classes = compared = None

    def placed() -> DataFrame:
        if classes is None:
            return members.withColumn("class", F.col("content"))
        return members.join(classes.toDF("content", "least"), "content", "left").withColumn(
            "class", F.coalesce("least", "content"))

    for sweep in range(SWEEPS + RARE_SWEEPS + 1):
        if sweep == SWEEPS:
            several = placed().groupBy("bucket").agg(
                F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
            unsettled = placed().join(several, "bucket").select("content").distinct()
            members = stored(prefixes(sets.join(unsettled, "content"), similarity), "prefixes")
        if sweep < SWEEPS:
            pairs = leader_pairs(placed(), F.lit(sweep))
        elif sweep < SWEEPS + RARE_SWEEPS:
            pairs = leader_pairs(placed(), F.lit(sweep), F.col("bucket"))
        else:
            pairs = near_pairs(placed(), similarity)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        links = stored(pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
                       .where(alike("one", "two")).select("a", "b"), "links")
        classes = connected(links if classes is None else links.union(classes))
        compared = pairs if compared is None else compared.union(pairs)
    return classes


def classify(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicates for every row of ``docs`` (``doc_id``, ``text``).

    Texts with the same words share a class, as do texts linked by a Jaccard similarity
    of at least ``similarity`` on five-word shingles, directly or through others. Texts
    without words (NULL, empty) form one class.

    Returns ``doc_id``, ``class_id`` (the least id in the class), ``keep`` (true for one
    text of the class, the one with the least id) and ``_text``, a hash of the text.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text)
                # The sum of the shingle hashes stands for the set.
                content = int(mixed(np.array([mixed(found).sum() + len(found)], np.uint64))
                              .view(np.int64)[0])
                rows.append((content, band_hashes(dart_signature(found)) if len(found) else None))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "_text": batch["_text"],
                                "content": [r[0] for r in rows], "bands": [r[1] for r in rows]})

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    signed = stored(keyed.mapInPandas(
        sign, "doc_id bigint, _text bigint, content bigint, bands array<bigint>"), "signatures")
    # The row that stands for each content, and its text.
    first = stored(signed.groupBy("content").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_text")).alias("first"))
        .select("content", "first.doc_id", "first._text"), "contents")

    banded = (
        signed.join(first, ["content", "_text"])
        .where(signed.doc_id.eqNullSafe(first.doc_id)).dropDuplicates(["content"])
        .select("content", F.posexplode("bands").alias("band", "bucket")))
    shared = banded.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(banded.join(shared, "bucket"), "buckets")

    @F.pandas_udf("array<int>")
    def whole(packs: pd.Series) -> pd.Series:
        # Half a hash tells the shingles of two texts apart.
        return pd.Series([np.unique(shingles(text).astype(np.uint32)).view(np.int32)
                          for text in unpacked(packs)], dtype=object)

    involved = stored(members.select("content").distinct().join(first, "content"), "involved")
    # All texts may cross the network here, so they do it well compressed.
    sent = keyed.select("doc_id", "_text", packed("text").alias("pack"))
    sets = stored(sent.join(involved, "_text").where(sent.doc_id.eqNullSafe(involved.doc_id))
                  .dropDuplicates(["content"]).select("content", whole("pack").alias("set")), "sets")
    classes = link_members(members, sets, similarity)

    named = first.join(classes, F.col("content") == F.col("node"), "left").select(
        "content", F.coalesce("least", "content").alias("class"), "doc_id", "_text")
    least = named.groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_text")).alias("first"))
    of = stored(named.select("content", "class").join(least, "class")
                .select("content", F.col("first.doc_id").alias("class_id"),
                        F.col("first._text").alias("kept_text")), "classes")
    return signed.join(of, "content").select(
        "doc_id", "class_id",
        (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("_text") == F.col("kept_text")))
        .alias("keep"), "_text")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class of near-duplicates, with all its columns."""
    kept = stored(classify(docs, similarity).where("keep").groupBy("doc_id", "_text").agg(
        F.count("*").alias("_rows")), "kept")
    rows = docs.withColumn("_text", F.xxhash64("text")).alias("d").join(
        kept.alias("k"), F.expr("d._text = k._text and d.doc_id <=> k.doc_id"))
    once = rows.where("_rows = 1").select("d.*").drop("_text")
    again = rows.where("_rows > 1").select("d.*").dropDuplicates(["doc_id", "_text"]).drop("_text")
    return once.union(again)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``."""
    return classify(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")
