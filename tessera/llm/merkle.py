"""A hash tree over a table: one root that any change to any row would change.

Rows are leaves. In each group's tree, and then in the tree of the groups'
roots, every ``fanout`` nodes in a row hash into their parent. One aggregation
per level spreads the children of a parent over ``fanout`` slot columns:
all slots concatenated give the parent's digest, all but a node's own slot are
the siblings that prove it. Digests are SHA-256 in lower-case hex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import numbered_in_group
from tessera.session import cut_lineage

FANOUT = 16


def row_digest(*values: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; null as ``-``."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def _slots(fanout: int, name: str = "slot") -> list[str]:
    return [f"{name}{k}" for k in range(fanout)]


def _parents(nodes: DataFrame, fanout: int, carried: str | None = None) -> DataFrame:
    """One row per parent: its children's digests in slot columns, and its own digest.

    A tree that has one node left keeps it: its only slot is the digest itself.
    The column ``carried`` of each child gets slot columns of its own.
    """
    spread = nodes.groupBy("tree", F.floor(F.col("position") / fanout).alias("parent")).agg(
        F.max("group_size").alias("children"),
        *[F.expr(f"first(if(position % {fanout} = {k}, {column}, null), true) as {slot}")
          for column, name in [("digest", "slot"), (carried, carried)] if column
          for k, slot in enumerate(_slots(fanout, name))])
    joined = F.sha2(F.concat_ws("", *_slots(fanout)), 256)
    return spread.withColumn("digest", F.when(F.col("children") == 1, F.col("slot0")).otherwise(joined))


def _as_nodes(parents: DataFrame, fanout: int) -> DataFrame:
    return parents.select("tree", F.col("parent").alias("position"), "digest",
                          F.ceil(F.col("children") / fanout).alias("group_size"))


def _children(parents: DataFrame, fanout: int, carried: str | None = None) -> DataFrame:
    """Every node below ``parents`` with its ``step``: the siblings before and after it, null in a tree of one node."""
    slots = _slots(fanout)

    def child(k: int) -> str:
        before, after = (", ".join(["''", *part]) for part in (slots[:k], slots[k + 1:]))
        siblings = f"struct(concat_ws('', {before}) as before, concat_ws('', {after}) as after)"
        own = f", {carried}{k} as {carried}" if carried else ""
        return f"struct({k} as slot, slot{k} as digest, if(children > 1, {siblings}, null) as step{own})"

    each = F.expr(f"explode(array({', '.join(map(child, range(fanout)))}))").alias("child")
    spread = parents.select("tree", "parent", each).where("child.digest is not null")
    return spread.select("tree", "parent", (F.col("parent") * fanout + F.col("child.slot")).alias("position"), "child.digest",
                         "child.step", *([f"child.{carried}"] if carried else []))


def _climb(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The stored parents of each level, from the one above ``nodes`` to the roots."""
    levels = []
    most = nodes.agg(F.max("group_size")).first()[0] or 0
    while most > 1 or not levels:
        levels.append(cut_lineage(_parents(nodes, fanout), "tree-level"))
        nodes, most = _as_nodes(levels[-1], fanout), -(-most // fanout)
    return levels


def _below(parents: DataFrame, above: DataFrame, fanout: int, carried: str | None = None) -> DataFrame:
    """The nodes below ``parents`` with their path to the root: their own step, then the path of their parent."""
    up = above.select(F.col("tree").alias("_tree"), F.col("position").alias("_position"), F.col("path").alias("_path"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("parent") == F.col("_position"))
    path = F.concat(F.array_compact(F.array("step")), "_path").alias("path")
    return _children(parents, fanout, carried).join(up, same).select(
        "tree", "position", "digest", path, *([carried] if carried else []))


def build(rows: DataFrame, digest: str = "leaf", group: str = "source", order: str = "doc_id", into: str = "manifest",
          fanout: int = FANOUT) -> DataFrame:
    """Add the struct ``into``: the group's root ``subroot``, the ``root`` of all, and the ``path`` between leaf and root.

    In a group, leaves ascend by ``order`` (null first) and then by digest;
    equal leaves stand next to each other. Null is a group, the first. A path
    lists for each level the siblings' digests ``before`` and ``after`` the
    node. All other columns of ``rows`` stay, and travel with the leaves:
    leave long ones out. An empty table gives no rows.
    """
    kept = [c for c in rows.columns if c != into]
    plain = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(group).alias("tree"),
                        F.col(order).alias("key"), F.col(digest).alias("digest"))
    stored = cut_lineage(plain.withColumn("copy", F.monotonically_increasing_id()), "leaves")  # tells equal rows apart
    leaves = numbered_in_group(stored, "tree", ["key", "digest", "copy"])
    lowest = cut_lineage(_parents(leaves, fanout, "row"), "tree-level")
    levels = _climb(_as_nodes(lowest, fanout), fanout)

    tops = cut_lineage(numbered_in_group(levels[-1].select(F.lit(0).alias("all"), "tree", "digest"), "all", ["tree"]), "roots")
    upper = _climb(tops.select(F.col("all").alias("tree"), "position", "digest", "group_size"), fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = upper[-1].select("tree", F.col("parent").alias("position"), F.col("digest"), nothing.alias("path"))
    paths = root
    for level in reversed(upper):
        paths = _below(level, paths, fanout)
    paths = tops.select("tree", F.col("position").alias("place")).join(
        paths.select(F.col("position").alias("place"), "path"), "place").select("tree", F.lit(0).alias("position"), "path")
    for level in reversed(levels):
        paths = _below(level, paths, fanout)

    names = tops.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot"))
    found = (_below(lowest, paths, fanout, "row").join(names, F.col("tree").eqNullSafe(F.col("_tree")))
             .crossJoin(root.select(F.col("digest").alias("root"))))  # one row
    return found.select(*[F.col("row")[c].alias(c) for c in kept], F.struct("subroot", "root", "path").alias(into))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf's to the root's children."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
