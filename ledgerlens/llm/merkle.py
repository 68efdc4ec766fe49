"""Merkle manifest of a dataset: one root digest, and a proof for every record.

Records are numbered within their group, and every run of three neighbouring digests is
hashed into their parent until one digest is left for the group; the groups' digests, in
order of the group, are joined to the root of the dataset in the same way. Only every
fourth level is stored. A proof is extracted from the top down: each aligned subtree of 81
stored nodes regenerates the levels in between, hands every node its siblings on the way
up, and drops them again. No task ever holds more than one such subtree, whatever the size
of a group.

Defined results: a null group comes first; records that repeat stand side by side; a group
of one record has that record's digest as its own; an empty table gives no rows. Columns to
keep travel with the record and may have any names but those of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stages import store

ARITY = 3
# Levels between two stored ones; a subtree between them has ARITY ** STEP nodes at its foot.
STEP = 4

PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' text, one after the other, as lower-case hexadecimal."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(columns: Sequence[Column]) -> Column:
    """Digest of a record's values, each with its length in bytes before it; a null is a dash."""
    values = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a record's digest leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the record up, left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def manifest(records: DataFrame, group: str, order: str, leaf: str = "leaf", keep: Sequence[str] = ()) -> DataFrame:
    """Every record with its digest ``leaf``, its group's digest ``subroot``, the ``root`` and its ``proof``.

    Records are ordered by ``order`` within their group. The columns ``keep`` are passed on.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # a null sorts before all others
    rows = store(records.select(tree.alias("tree"), F.col(leaf).alias("node"), F.struct(
        F.col(order).alias(order), *[c for c in keep if c != order]).alias("kept")), "leaves")
    levels = _climb(_numbered(rows, ["tree", f"kept.`{order}`", "node"]))

    groups = levels[-1].select(F.lit("").alias("tree"), "node", F.struct(F.col("tree").alias("group")).alias("kept"))
    upper = _climb(_numbered(groups, ["kept.group"]))
    top = upper[-1].withColumn("root", F.col("node")).withColumn("proof", F.array().cast(PROOF))
    subroots = _descend(upper, top, ["root"]).select(
        F.col("kept.group").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    found = _descend(levels, levels[-1].join(subroots, "tree"), ["subroot", "root"])
    return found.select("kept.*", F.col("node").alias("leaf"), "subroot", "root", "proof")


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Place of each row in its tree, from 0, and the number of levels above it (``left``).

    Rows are sorted over all partitions and written; the counts of each tree's rows per
    partition give the places, so a tree may spread over any number of partitions.
    """
    sort = rows.orderBy(*order)
    ordered = store(sort.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()),
                    "ordered")
    runs = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = F.array(*[F.lit(ARITY ** k) for k in range(39)])
    total = F.sum("n").over(tree)
    runs = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), total.alias("total"))
    return ordered.join(runs, ["tree", "part"]).select(
        "tree", (F.col("row") + F.col("shift")).alias("position"), "node",
        F.size(F.filter(sizes, lambda size: size < F.col("total"))).alias("left"), "kept")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Aligned subtrees between two stored levels, all their levels regenerated (``level0`` at the foot)."""
    columns = [c for c in ("position", "node", "kept") if c in nodes.columns]
    found = nodes.groupBy("tree", "left", F.expr(f"position div {ARITY ** STEP}").alias("subtree")).agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("members"))  # at most ARITY ** STEP of them
    found = found.withColumn("level0", F.col("members.node"))
    for k in range(STEP):
        below = F.col(f"level{k}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / ARITY).cast("int"))
        parents = F.transform(runs, lambda run: digest(F.array_join(F.slice(below, run * ARITY + 1, F.lit(ARITY)), "")))
        found = found.withColumn(f"level{k + 1}", F.when(F.col("left") > k, parents).otherwise(below))
    return found


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The stored levels, from the foot to the level at which every tree has one node."""
    levels = [store(nodes, "level")]
    height = levels[0].agg(F.max("left")).first()[0] or 0
    for _ in range(0, height, STEP):
        levels.append(store(_subtrees(levels[-1]).select(
            "tree", F.col("subtree").alias("position"), F.col(f"level{STEP}")[0].alias("node"),
            F.greatest(F.col("left") - STEP, F.lit(0)).alias("left")), "level"))
    return levels


def _descend(levels: list[DataFrame], top: DataFrame, passed: Sequence[str]) -> DataFrame:
    """The nodes at the foot with their proofs, given those of the top nodes; columns ``passed`` go down too."""
    above = top
    for nodes in reversed(levels[:-1]):
        above = above.select("tree", F.col("position").alias("subtree"), "proof", *passed)
        rows = _subtrees(nodes).join(above, ["tree", "subtree"]).select(
            "*", F.posexplode("members").alias("place", "member"))
        steps = []
        for k in range(STEP):
            at = F.floor(F.col("place") / ARITY ** k).cast("int")
            in_run = at % ARITY
            steps.append(F.struct(
                F.array_join(F.slice(f"level{k}", at - in_run + 1, in_run), "").alias("before"),
                F.array_join(F.slice(f"level{k}", at + 2, ARITY - 1 - in_run), "").alias("after")))
        inner = F.slice(F.array(*steps), F.lit(1), F.least(F.col("left"), F.lit(STEP)))
        above = rows.select("tree", "member.*", F.concat(inner, "proof").alias("proof"), *passed)
    return above
