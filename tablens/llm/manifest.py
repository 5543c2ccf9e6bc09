"""A Merkle manifest of a dataset: one digest for all rows, and a proof for every row that it belongs to them.

Each group of rows (a language, say) has its own tree over the rows' digests, ordered by key, and the groups' roots
have one more.  Trees are cut into superblocks of neighbouring nodes.  Going up, each superblock becomes one node of the
next level, until one is left.  Going down, the nodes of each superblock are cogrouped with the nodes that they need from
outside of it, so one small task at a time finishes the block's own tree, joins the proofs and folds them up to the root.
No task sees more than one superblock, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablens.operators.ranking import global_rank
from tablens.workspace import materialize

NODES = "tree long, place long, size long, digest string"
PATHS = "tree long, place long, digest string, before array<string>, after array<string>, subroot string, root string"
PROOFS = "name string, leaf string, subroot string, root string, siblings_digest string, folded_root string, verified boolean"


def joined_digest(*parts: str) -> str:
    """The SHA-256 of ``parts`` in a row, in hexadecimal."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """The SHA-256 of a row: each field as the length of its text in bytes, a colon and the text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def dataset_manifest(
    rows: DataFrame, fields: Sequence[str], key: str, group: str, received: str | None = None, fanout: int = 2, levels: int = 10
) -> DataFrame:
    """``key, leaf, subroot, root, siblings_digest, folded_root, verified`` for each of ``rows``.

    ``leaf`` is the digest of the columns ``fields``, ``subroot`` that of the row's ``group`` and ``root`` that of the
    dataset.  ``fanout`` neighbours form a node; the last ones of a level may be fewer.  ``siblings_digest`` stands for
    the row's proof: the nodes beside its path to the root.  ``received`` names a struct column with the same fields as a
    receiver got them (default: unchanged).  ``folded_root`` is the root that follows from these and the proof,
    and ``verified`` tells whether it is the true one.

    Groups and keys are ordered ascending, null first; rows with equal keys are ordered by their digests, and equal rows
    are separate leaves.  Other columns are ignored, and an empty table gives an empty manifest.  A superblock has
    ``fanout ** levels`` nodes.
    """
    got = [F.col(received)[f] if received else F.col(f) for f in fields]
    leaves = rows.select(
        F.col(key).cast("string").alias("name"), F.col(key).alias("key"), F.col(group).alias("group"), row_digest(*map(F.col, fields)).alias("digest"), row_digest(*got).alias("received")
    )
    # Texts are read once; the sort only moves digests.
    ordered = global_rank(materialize(leaves, "manifest_leaves"), [F.asc_nulls_first("group"), F.asc_nulls_first("key"), "digest", "received"], "rank")
    groups = ordered.groupBy("group").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = materialize(global_rank(groups, [F.asc_nulls_first("group")], "tree"), "manifest_groups").withColumnRenamed("group", "own")
    nodes = ordered.join(trees, F.col("group").eqNullSafe(F.col("own"))).select(
        "name", "received", "tree", (F.col("rank") - F.col("first")).alias("place"), "size", "digest"
    )

    blocks = Blocks(fanout, levels)
    grown = blocks.climb(nodes)
    subroots = grown[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees.count()).cast("long").alias("size"), "digest")
    crown = blocks.climb(subroots)
    none = F.array().cast("array<string>")
    top = crown[-1].select("tree", "place", "digest", none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    outer = blocks.descend(crown[:-1], top).select(
        (F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "digest", "before", "after", F.col("digest").alias("subroot"), "root"
    )
    outer = blocks.descend(grown[1:-1], outer)
    proofs = blocks.beside(nodes, outer).applyInPandas(lambda leaves, above: blocks.proofs(leaves, above), PROOFS)
    # Keys travel as text, since pandas would turn whole numbers beside a null into floating-point ones.
    return proofs.withColumn("name", F.col("name").cast(rows.schema[key].dataType)).withColumnRenamed("name", key)


class Blocks:
    """Trees in superblocks: nodes are rows ``tree, place, size, digest``, where ``size`` counts the tree's nodes on that level."""

    def __init__(self, fanout: int, levels: int):
        self.fanout, self.levels, self.width = fanout, levels, fanout**levels

    def _block(self) -> Column:
        return F.expr(f"place div {self.width}").alias("block")

    def grow(self, digests: list[str], size: int) -> list[list[str]]:
        """The levels of a superblock's own tree, in a tree of ``size`` nodes."""
        grown = [digests]
        while size > 1 and len(grown) <= self.levels:
            below = grown[-1]
            grown.append([joined_digest(*below[i : i + self.fanout]) for i in range(0, len(below), self.fanout)])
            size = -(-size // self.fanout)
        return grown

    def siblings(self, grown: list[list[str]], at: int) -> list[tuple[str, str]]:
        """What stands before and after the path from node ``at`` to the top, level by level."""
        path = []
        for level in grown[:-1]:
            first = at - at % self.fanout
            path.append(("".join(level[first:at]), "".join(level[at + 1 : first + self.fanout])))
            at //= self.fanout
        return path

    def climb(self, nodes: DataFrame) -> list[DataFrame]:
        """``nodes``, the tops of their superblocks, the tops of those, and so on to one node for each tree."""

        def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
            size = int(block["size"].iloc[0])
            (digest,) = self.grow(block.sort_values("place")["digest"].tolist(), size)[-1]
            return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // self.width)], "digest": [digest]})

        grown = [nodes]
        while len(grown) == 1 or (grown[-1].agg(F.max("size")).first()[0] or 0) > 1:
            below = grown[-1].select("tree", "place", "size", "digest")
            grown.append(materialize(below.groupBy("tree", self._block()).applyInPandas(top, NODES), "manifest_nodes"))
        return grown

    def beside(self, nodes: DataFrame, outer: DataFrame):
        """Each superblock of ``nodes`` together with the path of its top, a row of ``outer``."""
        return nodes.groupBy("tree", self._block()).cogroup(outer.groupBy("tree", F.col("place").alias("block")))

    def descend(self, levels: list[DataFrame], outer: DataFrame) -> DataFrame:
        """The paths of the nodes of the lowest of ``levels``, from the paths ``outer`` of the nodes above the highest."""

        def paths(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            nodes, above = nodes.sort_values("place"), above.iloc[0]
            grown = self.grow(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))
            own = [self.siblings(grown, i) for i in range(len(nodes))]
            return pd.DataFrame({
                "tree": nodes["tree"],
                "place": nodes["place"],
                "digest": nodes["digest"],
                "before": [[b for b, _ in path] + list(above["before"]) for path in own],
                "after": [[a for _, a in path] + list(above["after"]) for path in own],
                "subroot": above["subroot"],
                "root": above["root"],
            })

        for nodes in reversed(levels):
            outer = self.beside(nodes, outer).applyInPandas(paths, PATHS)
        return outer

    def proofs(self, leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        """The manifest's rows for the leaves of a superblock, given the path of its top."""
        leaves, above = leaves.sort_values("place"), above.iloc[0]
        grown = self.grow(leaves["digest"].tolist(), int(leaves["size"].iloc[0]))
        outside = list(zip(above["before"], above["after"], strict=True))
        beyond = "".join(b + a for b, a in outside)

        def fold(digest: str, path: list[tuple[str, str]]) -> str:
            for before, after in path:
                digest = joined_digest(before, digest, after)
            return digest

        # Most rows of a block lead to the same top, which needs to be folded further only once.
        onward = cache(lambda top: fold(top, outside))
        own = [self.siblings(grown, i) for i in range(len(leaves))]
        folded = [onward(fold(digest, path)) for digest, path in zip(leaves["received"], own, strict=True)]
        return pd.DataFrame({
            "name": leaves["name"],
            "leaf": leaves["digest"],
            "subroot": above["subroot"],
            "root": above["root"],
            "siblings_digest": [joined_digest(*(b + a for b, a in path), beyond) for path in own],
            "folded_root": folded,
            "verified": [f == above["root"] for f in folded],
        })
