"""Document fingerprints from closed syncmers.

A stretch of ``K`` characters is a closed syncmer if the least of its inner
``S``-character hashes is the first or the last one. That depends on the stretch
alone, so texts that share a passage share its anchors wherever it stands. A
fingerprint holds the anchors with the lowest hashes and their places; two
fingerprints are compared by the anchors that they have in common in one order.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.llm.corpus import read_table

K, S = 16, 8
ANCHORS = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _joined(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``2 * size`` characters from those of ``size``."""
    factor = np.uint64(pow(int(_BASE), size, 1 << 64))
    return h[:-size] * factor + h[size:]


def closed_syncmers(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the anchors of a text given as code points."""
    h = chars.astype(np.uint64) + np.uint64(1)
    for size in (1, 2, 4):
        h = _joined(h, size)
    inner = _mixed(h)
    width = K - S + 1
    low = np.minimum(inner[:-1], inner[1:])
    for size in (2, 4):
        low = np.minimum(low[:-size], low[size:])
    low = np.minimum(low[: len(inner) - width + 1], inner[width - 1 :])
    at = np.flatnonzero((inner[: len(low)] == low) | (inner[width - 1 :] == low))
    return _mixed(_joined(h, S)[at]) >> np.uint64(32), at


def fingerprint(text: str) -> str:
    """Base64 of the lowest anchor hashes, ascending, then their first positions.

    Texts without a closed syncmer, such as all shorter than ``K`` characters, have one
    anchor, all of the text; only the empty text has the empty fingerprint.
    """
    if not text:
        return ""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    hashes, at = closed_syncmers(chars) if len(chars) >= K else ((), ())
    if not len(hashes):
        whole = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=4).digest()
        return base64.b64encode(whole + bytes(4)).decode()
    if len(hashes) > 4 * ANCHORS:  # the lowest ones suffice unless many are repeats
        low = hashes <= np.partition(hashes, 3 * ANCHORS)[3 * ANCHORS]
        if len(np.unique(hashes[low])) > ANCHORS:
            hashes, at = hashes[low], at[low]
    hashes, first = np.unique(hashes, return_index=True)
    pair = np.concatenate([hashes[:ANCHORS], at[first[:ANCHORS]]]).astype("<u4")
    return base64.b64encode(pair.tobytes()).decode()


def likeness(a: str, b: str) -> float:
    """Share of common anchors in two fingerprints, 0 to 1 (1 for equal ones).

    Among the lowest anchors of both texts together, those in both count if their
    places rise in both. The resemblance so estimated is given as twice the common
    part over the sum of both texts' anchors.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, two = (np.frombuffer(base64.b64decode(x), "<u4").reshape(2, -1) for x in (a, b))
    union = np.union1d(one[0], two[0])
    union = union[: max(min(len(union), ANCHORS), 1)]
    common, i, j = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    inside = common <= union[-1]
    place = two[1][j[inside]][np.argsort(one[1][i[inside]], kind="stable")]
    rising: list[int] = []
    for p in place.tolist():
        k = bisect_left(rising, p)
        rising[k : k + 1] = [p]
    share = len(rising) / len(union)
    return 2 * share / (1 + share)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    tail = len(text) // 3
    return text[: len(text) - tail] + following[:tail]


def with_following(docs: DataFrame) -> DataFrame:
    """Deal rows out by descending id so that each meets its successor.

    The ids' quantiles cut the order into blocks. The first row of each block is also
    sent to the end of the block before it (that of the first block to the last one),
    so every text is shuffled once and no block needs another. Rows come sorted within
    their partition; ``_copy`` is 1 for the rows added at the end of a ``_block``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("_id"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cuts = rows.agg(F.percentile_approx("_id", [i / blocks for i in range(1, blocks)] or [0.5],
                                        10_000)).first()[0]
    edges = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def block(ids: pd.Series) -> pd.Series:
        return pd.Series(len(edges) - np.searchsorted(edges, ids.to_numpy(np.int64)))

    heads = dict(rows.groupBy(block("_id").alias("b")).agg(F.max("_id")).sort("b").collect())
    present = list(heads)
    before = {heads[b]: present[i - 1] for i, b in enumerate(present)}

    @F.pandas_udf("array<int>")
    def dealt(ids: pd.Series) -> pd.Series:
        own = len(edges) - np.searchsorted(edges, ids.to_numpy(np.int64))
        return pd.Series([[b, before[i]] if i in before else [b] for b, i in zip(own, ids)])

    return (rows.select("*", F.posexplode(dealt("_id")).alias("_copy", "_block"))
            .repartitionByRange(blocks, "_block")
            .sortWithinPartitions("_block", "_copy", F.desc("_id"), "text"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs`` (``doc_id``, ``text``) and an edited form of it.

    The edited text has its last third of code points replaced by the start of the next
    document in descending order of id (the last is followed by the first; rows of one
    id stand in order of their text, those without an id last). NULL texts count as
    empty. A table of one row follows itself; an empty table gives no rows.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the
    likeness of the text's fingerprint to the edited text's and to the next document's.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        held = None  # the last row, whose successor may open the next batch
        for batch in batches:
            out = []
            for doc, text, copy, block in zip(batch["doc_id"].astype(object), batch["text"],
                                              batch["_copy"], batch["_block"]):
                mark = fingerprint(text)
                if held and held[3] == block:
                    own, own_text, own_mark, _ = held
                    other = edited(own_text, text)
                    other_mark = fingerprint(other)
                    out.append((own, len(own_text),
                                hashlib.sha256(other.encode("utf-8", "replace")).hexdigest(),
                                own_mark, other_mark, likeness(own_mark, other_mark),
                                likeness(own_mark, mark)))
                held = None if copy else (doc, text, mark, block)
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    return with_following(docs).select("doc_id", "text", "_copy", "_block").mapInPandas(run, SCHEMA)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
