"""A hash tree over a dataset, and for each changed row the version of the tree it makes.

Rows are the leaves of one tree per group; the roots of the groups form the last tree.
Eight neighbours share a parent. A tree is persistent: changing a leaf copies its
ancestors and shares every other node, so a version costs one digest a level, and the
siblings on that path prove the leaf.

Work is split into aligned blocks of 4096 leaves, which one task builds in memory. Block
roots are the leaves of the next, far smaller round, until a tree has one node. Back
down, every block learns the path above it, with which each version that began inside
the block continues to the root. A group of any size is many blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partweave.llm.scratch import stored
from partweave.llm.workers import ship_package

#: Children of a node, and levels of an aligned block.
FAN, LEVELS = 8, 4
BLOCK = FAN ** LEVELS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: Iterable[Column | str]) -> Column:
    """The leaf of a row: each value with its length before it, so no two rows read alike; null is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written).cast("binary"), 256)


class BlockTree:
    """All levels of one block, from its leaves up to its root.

    ``full`` blocks rise by all levels, so they end at equal height; the only block of a
    tree rises until one node is left.
    """

    def __init__(self, leaves: list[str], full: bool):
        self.levels = [leaves]
        while len(self.levels) <= LEVELS if full else len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([digest("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, at: int) -> list[str]:
        """For each level below the root, the digests before and after the path from leaf ``at``."""
        path = []
        for level in self.levels[:-1]:
            first = at - at % FAN
            path += ["".join(level[first:at]), "".join(level[at + 1:first + FAN])]
            at //= FAN
        return path


def copied_path(leaf: str, siblings: list[str]) -> list[str]:
    """The nodes a new version does not share: ``leaf`` and its ancestors, the root last."""
    copies = [leaf]
    for before, after in zip(siblings[::2], siblings[1::2]):
        copies.append(digest(before + copies[-1] + after))
    return copies


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``, the place of each row in its ``tree``, and ``n``, the rows of that tree.

    Spark sorts the rows into ranges, and only the counts of the ranges are added up, so
    a tree that holds most rows is numbered by many tasks.
    """
    ranked = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33).alias("part")
    counts = ranked.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return (ranked.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"pos div {BLOCK}"))


def _block_tree(block: pd.DataFrame) -> BlockTree:
    """The tree over the sorted nodes of a block, which is full if its tree has several blocks."""
    return BlockTree(block["hash"].tolist(), int(block["n"].iloc[0]) > BLOCK)


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Tables (tree, pos, n, hash) from ``nodes`` up to the roots: each holds the block roots of the one before."""

    def root(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "pos": [first["block"]], "n": [-(-int(first["n"]) // BLOCK)],
                             "hash": [_block_tree(block.sort_values("pos")).root]})

    rounds = [nodes.select("tree", "pos", "n", "hash")]
    while not rounds[-1].where("n > 1").isEmpty():
        rounds.append(stored(_blocks(rounds[-1]).groupBy("tree", "block").applyInPandas(
            root, "tree string, pos long, n long, hash string"), "roots"))
    return rounds


def _below(nodes: DataFrame, above: DataFrame, finish: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """``finish(block, paths, subroot)`` of every block of ``nodes``: ``paths`` lead from its nodes to the last root."""

    def join(block: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        tree, path = _block_tree(block), list(upper["path"].iloc[0])
        return finish(block, (tree.siblings(i) + path for i in range(len(block))), upper["subroot"].iloc[0])

    upper = above.select("tree", F.col("pos").alias("block"), "subroot", "path")
    return _blocks(nodes).groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInPandas(join, schema)


def paths_above_blocks(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, pos, subroot, path) for the blocks of the first round, given the same for the roots."""

    def extend(block: pd.DataFrame, paths: Iterable[list[str]], subroot: str) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["tree"], "pos": block["pos"], "subroot": subroot, "path": list(paths)})

    for nodes in rounds[-2:0:-1]:
        above = stored(_below(nodes, above, extend, _ABOVE), "paths")
    return above


_ABOVE = "tree string, pos long, subroot string, path array<string>"


def manifest_versions(rows: DataFrame, leaf: Column, changed: Column, group_col: str = "lang",
                      id_col: str = "doc_id") -> DataFrame:
    """One row per row: its proof in the tree of all ``leaf`` digests, and the root that ``changed`` would give.

    ``leaf`` and ``changed`` are digests (see ``row_digest``); where ``changed`` is null the
    row is unchanged. Returns the id, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (a digest of all siblings from the leaf to the root), ``folded_root``
    (the root of this row's own version) and ``verified`` (that root is the true one).

    Groups are ordered by name, null first, and rows by id, null first, then by leaf, so
    rows that repeat an id have a fixed order too. Other columns are ignored. An empty
    table has no root and gives no rows.
    """
    ship_package(rows.sparkSession)
    # '=' keeps the null group apart from the empty name and before all others
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = in_order(stored(rows.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("hash"),
                                         changed.alias("changed")), "leaves"), "id", "hash")  # sorting reads them twice
    rounds = climb(leaves)
    groups = in_order(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), "name")
    tops = climb(groups)
    top = tops[-1].first()

    def over_group(block: pd.DataFrame, paths: Iterable[list[str]], _: str) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["name"], "pos": 0, "subroot": block["hash"], "path": list(paths)})

    def verify(block: pd.DataFrame, paths: Iterable[list[str]], subroot: str) -> pd.DataFrame:
        seen = block["changed"].where(block["changed"].notna(), block["hash"])
        proofs, roots = zip(*((digest("".join(path)), copied_path(h, path)[-1]) for h, path in zip(seen, paths)))
        return pd.DataFrame({"id": block["id"], "leaf": block["hash"], "subroot": subroot, "proof_sha256": proofs,
                             "folded_root": roots})

    root = stored(tops[-1].select("tree", "pos", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("path")), "paths")
    over_groups = stored(_below(groups, paths_above_blocks(tops, root), over_group, _ABOVE), "paths")
    id_type = rows.schema[id_col].dataType.simpleString()
    checked = _below(leaves, paths_above_blocks(rounds, over_groups), verify,
                     f"id {id_type}, leaf string, subroot string, proof_sha256 string, folded_root string")
    return checked.select(F.col("id").alias(id_col), "leaf", "subroot", F.lit(top and top["hash"]).alias("root"),
                          "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(top and top["hash"])).alias("verified"))
