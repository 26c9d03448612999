"""A Merkle manifest: one digest that stands for a whole table, and a proof for each of its rows.

Every row is a leaf of its language's tree, and the roots of those trees are
the leaves of one more tree. A parent is built by spreading its children over
slot columns with conditional aggregates: all columns together give its
digest, and all but a child's own column are that child's siblings. Siblings
are then handed down from the root, so a row's proof needs no search upwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.mixing import source_key
from vaxlake.llm.shared import checkpointed, documents
from vaxlake.operators.paging import ranked

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts put together, NULLs left out."""
    return F.sha2(F.concat_ws("", *texts).cast("binary"), 256)


def row_digest(values: list[Column]) -> Column:
    """Digest of a row's values, each with its length in front, so that no two rows share an input."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[framed(v) for v in values])


def tree_levels(nodes: DataFrame, fanout: int = FANOUT) -> list[DataFrame]:
    """The parents of every level above ``nodes``, up to the root of each tree.

    ``nodes`` holds ``tree``, ``place`` (from 0), ``nodes`` (how many the tree
    has on this level) and ``item``, a struct with the node's ``digest``. The
    levels, and with them the passes, grow with the logarithm of the largest tree.
    """
    levels = []
    while True:
        slots = [F.max(F.when(F.col("place") % fanout == i, F.col("item"))).alias(f"slot_{i}") for i in range(fanout)]
        level = checkpointed(
            nodes.where("nodes > 1").groupBy("tree", F.floor(F.col("place") / fanout).alias("parent"))
            .agg(F.ceil(F.max("nodes") / fanout).alias("nodes"), *slots).withColumnRenamed("parent", "place")
            .withColumn("digest", digest(*[F.col(f"slot_{i}.digest") for i in range(fanout)])))
        if level.isEmpty():
            return levels
        levels.append(level)
        nodes = level.select("tree", "place", "nodes", F.struct("digest").alias("item"))


def roots_of(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root``: the digest of the only node on each tree's highest level."""
    roots = nodes.where("nodes = 1").select("tree", F.col("item.digest").alias("root"))
    for level in levels:
        roots = roots.union(level.where("nodes = 1").select("tree", "digest"))
    return roots


def with_siblings(nodes: DataFrame, levels: list[DataFrame], above: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The fields of every item in ``nodes``, the columns of ``above``, and ``steps``.

    A step holds the digests before and after a node among its siblings; steps
    lead from the node to the root. ``above`` has one row per ``tree``, with the
    ``steps`` that follow after the tree's own root.
    """
    carried = [c for c in above.columns if c not in ("tree", "steps")]
    slots = [F.col(f"slot_{i}") for i in range(fanout)]
    digests = F.array(*[slot["digest"] for slot in slots])
    step = F.struct(F.array_join(F.slice(digests, 1, F.col("slot")), "").alias("before"),
                    F.array_join(F.slice(digests, F.col("slot") + 2, fanout), "").alias("after"))
    inner = None
    for level in reversed(levels):
        known = level.where("nodes = 1").join(above, "tree")
        if inner is not None:
            known = known.unionByName(level.where("nodes > 1").join(inner.drop("item"), ["tree", "place"]))
        children = known.select("*", F.posexplode(F.array(*slots)).alias("slot", "item")).where(F.col("item").isNotNull())
        inner = children.select("tree", (F.col("place") * fanout + F.col("slot")).alias("place"), "item", *carried,
                                F.concat(F.array(step), F.col("steps")).alias("steps"))
    alone = nodes.where("nodes = 1").join(above, "tree").select("item.*", *carried, "steps")
    return alone if inner is None else alone.unionByName(inner.select("item.*", *carried, "steps"))


def placed(rows: DataFrame, order: tuple[str, ...], item: list[str]) -> DataFrame:
    """Nodes of the lowest level: each row's place in its tree."""
    return ranked(rows, ["tree"], order, size="nodes").select("tree", F.col("rank").alias("place"), "nodes", F.struct(*item).alias("item"))


def merkle_proofs(leaves: DataFrame, order: tuple[str, ...], fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with the root of their tree (``subroot``), the ``root`` of all trees, and ``steps`` up to it.

    Needs ``tree`` (never NULL), ``digest`` and the columns in ``order``. Trees
    are ordered by name. Rows that tie in the order take neighbouring places;
    let it end in ``digest``, and the root doesn't depend on which comes first.
    """
    item = ["digest", *[c for c in leaves.columns if c not in ("tree", "digest")]]
    nodes = placed(leaves, order, item)
    levels = tree_levels(nodes, fanout)
    subroots = roots_of(nodes, levels).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    top = placed(subroots, ("name",), ["digest", "name"])
    top_levels = tree_levels(top, fanout)
    end = roots_of(top, top_levels).withColumn("steps", F.expr("cast(array() as array<struct<before:string,after:string>>)"))
    above = checkpointed(with_siblings(top, top_levels, end, fanout).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "steps"))
    return with_siblings(nodes, levels, above, fanout)


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings on the way to the root."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to, given its siblings."""
    return F.aggregate(steps, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def document_manifest(docs: DataFrame, suspect: Column) -> DataFrame:
    """Each document's leaf, roots and proof, and whether the proof still holds for the text at hand.

    Where ``suspect`` is true the text is checked in lower case (A-Z only), as
    a copy that was altered after the manifest was made; the proof then fails
    unless the text had no capitals or is NULL. NULL fields have a mark of
    their own; a NULL language comes first among the trees. Rows repeated as a
    whole are leaves side by side. An empty table has no root and gives no
    rows. Columns other than ``FIELDS`` are ignored.
    """
    values = {name: F.col(name) for name in FIELDS}
    altered = {**values, "text": F.translate("text", UPPER, LOWER)}
    leaf = row_digest(list(values.values()))
    leaves = docs.select("doc_id", source_key(F.col("lang")).alias("tree"), leaf.alias("digest"),
                         F.when(suspect, row_digest(list(altered.values()))).otherwise(leaf).alias("found"))
    folded = merkle_proofs(leaves, ("doc_id", "digest")).withColumn("folded_root", folded_root(F.col("found"), F.col("steps")))
    return folded.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against copies of which a third is altered."""
    suspect = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return document_manifest(documents(spark, base_dir), suspect)
