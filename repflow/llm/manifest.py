"""Merkle manifest of a dataset: a digest for every row, group and the whole table.

Rows are the leaves of one hash tree for each group; the groups' roots are the leaves of
a last tree. ``FANOUT`` successive nodes have one parent. A parent comes from a pivot:
conditional aggregates spread its children over ``FANOUT`` columns, one for each slot.
All columns joined and hashed are the parent's digest; the columns without a child's own
are that child's siblings. With the siblings on the way up, a row's place in the dataset
can be proven without the other rows.

A row's texts are hashed where they are read. Only digests and keys are shuffled, each
parent's children were sorted next to each other before, and a group of any size is
spread over all tasks, since parents are grouped by their place in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repflow.llm.corpus import stored

FANOUT = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, ``:`` and its value; NULL is ``-``."""
    def part(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_place``, counted from 0 in each group, and ``_among``, the group's size.

    All rows are sorted by range, so a large group lies in many partitions. A small table
    with a row for each group and partition tells how many rows lie before.
    """
    keys = [F.asc_nulls_first(name) for name in (group, *order)]
    laid = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")),
        "numbered")
    counts = laid.groupBy("_part", group).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col("_part").alias("_p"), F.col(group).alias("_g"), F.sum("_n").over(whole).alias("_among"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (laid.join(counts, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
            .withColumn("_place", F.col("_at") + F.col("_shift"))
            .drop("_part", "_at", "_p", "_g", "_shift"))


def pivoted(nodes: DataFrame, group: str, digest: str, carried: list[str]) -> DataFrame:
    """One row for each parent, with its children's columns in ``_slot0``, ``_slot1``, ...

    A group with one node is done: its node passes as its own parent.
    """
    slot = F.col("_place") % FANOUT
    child = F.struct(F.col(digest).alias("digest"), *carried)
    parents = nodes.groupBy(group, F.floor(F.col("_place") / FANOUT).alias("_parent")).agg(
        F.first("_among").alias("_among"),
        *(F.first(F.when(slot == k, child), ignorenulls=True).alias(f"_slot{k}")
          for k in range(FANOUT)))
    together = F.concat_ws("", *(F.col(f"_slot{k}.digest") for k in range(FANOUT)))
    return parents.withColumn(
        "_digest", F.when(F.col("_among") == 1, F.col("_slot0.digest")).otherwise(F.sha2(together, 256)))


def grow(leaves: DataFrame, group: str, order: list[str], digest: str) -> tuple[list, DataFrame]:
    """The pivoted levels of all groups' trees, from the leaves up, and each group's root."""
    carried = [name for name in leaves.columns if name not in (group, digest)]
    nodes = numbered(leaves, group, order)
    largest = nodes.agg(F.max("_among")).first()[0] or 0
    levels = []
    while not levels or largest > 1:
        levels.append(stored(pivoted(nodes, group, digest, carried), "levels"))
        nodes = levels[-1].select(
            group, F.col("_parent").alias("_place"), F.col("_digest").alias("digest"),
            F.ceil(F.col("_among") / FANOUT).alias("_among"))
        digest, carried, largest = "digest", [], -(-largest // FANOUT)
    return levels, nodes.select(group, "digest")


def descend(levels: list[DataFrame], group: str, roots: DataFrame) -> DataFrame:
    """Carry each root's ``_proof`` and ``_known`` down to the leaves (``_child``).

    Every level puts a node's siblings, to its left and to its right, in front of the
    proof of its parent.
    """
    def others(slots: range) -> Column:
        return F.concat_ws("", *(F.col(f"_slot{k}.digest") for k in slots))

    rows = F.array(*(
        F.struct((F.col("_parent") * FANOUT + k).alias("place"), F.col(f"_slot{k}").alias("child"),
                 F.struct(others(range(k)).alias("left"),
                          others(range(k + 1, FANOUT)).alias("right")).alias("siblings"))
        for k in range(FANOUT)))
    above = roots.withColumn("_place", F.lit(0).cast("bigint"))
    for level in reversed(levels):
        above = above.withColumnRenamed(group, "_group")
        met = level.join(above, (F.col("_parent") == F.col("_place"))
                         & F.col(group).eqNullSafe(F.col("_group")))
        above = (
            met.select(group, "_among", "_known", "_proof", F.explode(rows).alias("_row"))
            .where("_row.child is not null")
            .select(group, "_known", F.col("_row.place").alias("_place"),
                    F.col("_row.child").alias("_child"),
                    F.when(F.col("_among") == 1, F.col("_proof"))
                    .otherwise(F.concat(F.array("_row.siblings"), "_proof")).alias("_proof")))
    return above


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its siblings lead to."""
    return F.aggregate(
        proof, digest, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def prove_rows(docs: DataFrame, received: dict[str, str] | None = None,
               fields: list[str] = FIELDS, group: str = "lang", key: str = "doc_id") -> DataFrame:
    """The manifest of ``docs``, with each row's way to the root, and a check of received rows.

    A row's digest covers ``fields``. In each ``group`` (NULL is one, the first), rows
    stand in the order of ``key``; equal keys are ordered by digest, and repeated rows are
    leaves of their own. ``received`` names, for fields that may have changed on the way,
    the column with the value that arrived. Other columns have no influence. An empty
    table gives no rows.

    Returns the key, ``leaf`` (the row's digest), ``subroot`` (its group's), ``root`` (the
    table's), ``proof`` (the digests to the left and right, level by level), ``proof_sha256``
    (the digest of these in that order), ``folded_root`` (what the row as received leads to)
    and ``verified``, whether that is the root.
    """
    arrived = [(received or {}).get(name, name) for name in fields]
    leaves = stored(docs.select(
        F.col(group).alias("_group_of"), F.col(key).alias("_key"), row_digest(*fields).alias("_leaf"),
        row_digest(*arrived).alias("_arrived")), "leaves")
    levels, subroots = grow(leaves, "_group_of", ["_key", "_leaf"], "_leaf")
    top, root = grow(subroots.withColumn("_all", F.lit(0)), "_all", ["_group_of"], "digest")

    siblings = F.array().cast("array<struct<left:string,right:string>>")
    proven = descend(top, "_all", root.select("_all", F.struct(F.col("digest").alias("root"))
                                              .alias("_known"), siblings.alias("_proof")))
    proven = descend(levels, "_group_of", proven.select(
        F.col("_child._group_of").alias("_group_of"), "_proof",
        F.struct("_known.root", F.col("_child.digest").alias("subroot")).alias("_known")))
    listed = F.array_join(F.transform("_proof", lambda at: F.concat(at["left"], at["right"])), "")
    return proven.select(
        F.col("_child._key").alias(key), F.col("_child.digest").alias("leaf"), "_known.subroot",
        "_known.root", F.col("_proof").alias("proof"), F.sha2(listed, 256).alias("proof_sha256"),
        folded(F.col("_child._arrived"), F.col("_proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
