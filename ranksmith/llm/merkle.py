"""A Merkle manifest of a dataset: one root for all rows, and for each row the proof that it belongs there.

Rows are the leaves of one tree for each group (say, a language), and the roots
of these trees are the leaves of a last one.  A tree is dealt out in aligned
blocks of leaves.  Blocks then swap digests in rounds: in each round, sets of
eight blocks, one from each of eight neighbouring subtrees, tell each other the
roots of their subtrees, and each works out the common parent for itself.  So
after the last round every block knows the root and its own path to it, and
nothing has to be handed down again.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranksmith.llm.common import written
from ranksmith.operators.ordering import with_row_index

#: Children of a node.
FANOUT = 8
#: Levels of the tree inside one block of leaves.
BLOCK_LEVELS = 3

_KEYS = ["tree", "block"]
_BLOCK_SCHEMA = "tree bigint, block bigint, digest string"
_PROOF_SCHEMA = "id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(*fields: Column) -> Column:
    """Hexadecimal SHA-256 of the fields, each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def _levels(leaves: list[str], whole_tree: bool, levels: int) -> list[list[str]]:
    """Digests of a block level by level: up to a single root if it is a whole tree, or else up to a fixed level."""
    found = [leaves]
    while len(found[-1]) > 1 if whole_tree else len(found) <= levels:
        below = found[-1]
        found.append([_digest("".join(below[k : k + FANOUT])) for k in range(0, len(below), FANOUT)])
    return found


def _block_roots(levels: int) -> Callable[[pa.Table], pa.Table]:
    def root(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        top = _levels(leaves["leaf"].to_pylist(), leaves["blocks"][0].as_py() == 1, levels)[-1][0]
        return leaves.select(_KEYS).slice(0, 1).append_column("digest", [[top]])

    return root


def _proofs(levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Walks from each leaf of a block to the root, with the digests beside the path, and again from its claimed leaf."""

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        names, claims = leaves["leaf"].to_pylist(), leaves["claimed"].to_pylist()
        own = _levels(names, leaves["blocks"][0].as_py() == 1, levels)[:-1]
        above = [(one["left"], one["right"]) for one in block["path"][0].as_py()]
        subroot, root = block["subroot"][0].as_py(), block["digest"][0].as_py()
        proofs, folded = [], []
        for place, claim in enumerate(claims):
            path = []
            for level in own:
                first = place - place % FANOUT
                path.append(("".join(level[first:place]), "".join(level[place + 1 : first + FANOUT])))
                place //= FANOUT
            path += above
            for left, right in path:
                claim = _digest(left + claim + right)
            proofs.append(_digest("".join(left + right for left, right in path)))
            folded.append(claim)
        n = len(names)
        return pa.table(
            {
                "id": leaves["id"],
                "leaf": leaves["leaf"],
                "subroot": [subroot] * n,
                "root": [root] * n,
                "proof_sha256": proofs,
                "folded_root": folded,
                "verified": [one == root for one in folded],
            }
        )

    return prove


def _swapped(blocks: DataFrame) -> DataFrame:
    """One round: blocks learn the roots of the subtrees next to theirs, and raise their own to the parent.

    ``node`` is the place of a block's subtree on this level of ``upper``, the tree
    that grows, ``slot`` the block's place among the ``width`` blocks of that
    subtree, and ``widest`` the most blocks that one of its siblings has.  Blocks of
    a smaller subtree answer for several slots, so that no sibling goes without.
    """
    served = F.explode(F.sequence("slot", F.col("widest") - 1, "width")).alias("place")
    own = F.struct(*[name for name in blocks.columns if name not in ("upper", "node", "slot", "width", "widest", "digest")])
    sent = blocks.select("upper", F.floor(F.col("node") / FANOUT).alias("run"), (F.col("node") % FANOUT).alias("child"), "digest", "slot", own.alias("own"), served)
    member = F.struct("child", "digest", F.when(F.col("place") == F.col("slot"), F.col("own")).alias("own"))
    met = sent.groupBy("upper", "run", "place").agg(F.array_sort(F.collect_list(member)).alias("members"))
    met = met.select("members", F.explode(F.filter("members", lambda one: one["own"].isNotNull())).alias("self"))

    def beside(side: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(F.filter("members", side), lambda one: one["digest"]), "")

    left, right = beside(lambda one: one["child"] < F.col("self.child")), beside(lambda one: one["child"] > F.col("self.child"))
    raised = met.select("self.own.*", F.col("self.digest").alias("digest"), left.alias("left"), right.alias("right"))
    return raised.withColumn("path", F.concat("path", F.array(F.struct("left", "right")))).select(
        *[name for name in blocks.columns if name in raised.columns and name != "digest"],
        F.sha2(F.concat("left", "digest", "right"), 256).alias("digest"),
    )


def _within_trees(blocks: DataFrame, most_blocks: int) -> DataFrame:
    """Swap rounds until every block knows the root of its own tree."""
    stride = 1
    while stride < most_blocks:
        growing = F.col("blocks") > stride
        node = F.floor(F.col("block") / stride)
        first_of_run = F.floor(node / FANOUT) * FANOUT
        width, widest = [F.least(F.lit(stride), F.col("blocks") - first * stride) for first in (node, first_of_run)]
        active = blocks.where(growing).select(
            "*", F.col("tree").alias("upper"), node.alias("node"), (F.col("block") % stride).alias("slot"), width.alias("width"), widest.alias("widest")
        )
        blocks = written(_swapped(active).unionByName(blocks.where(~growing)), "merkle-round")
        stride *= FANOUT
    return blocks


def _across_trees(blocks: DataFrame, trees: DataFrame, n_trees: int) -> DataFrame:
    """Swap rounds between trees until every block knows the root of all; ``trees`` has tree and blocks."""
    stride = 1
    while stride < n_trees:
        node = F.floor(F.col("tree") / stride)
        same = Window.partitionBy("node")
        earlier = same.orderBy("tree").rowsBetween(Window.unboundedPreceding, -1)
        sized = trees.select("tree", "blocks", node.alias("node")).select(
            "tree", "node", F.sum("blocks").over(same).alias("width"), F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("first")
        )
        sized = sized.withColumn("widest", F.max("width").over(Window.partitionBy(F.floor(F.col("node") / FANOUT))))
        active = blocks.join(sized, "tree").withColumn("slot", F.col("first") + F.col("block")).withColumn("upper", F.lit(0)).drop("first")
        blocks = written(_swapped(active), "merkle-round")
        stride *= FANOUT
    return blocks


def prove_rows(rows: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The root of all rows, and for each row its proof and the root that its claimed content leads to.

    ``rows`` has the columns id (bigint), group (string), leaf and claimed: the
    digest of the row as recorded, and as it is found now.  Each group is a tree
    over its leaves by id, and the groups by name form the last tree, null before
    all others in both.  Returns id, leaf, subroot (of the group), root,
    proof_sha256 (over all digests beside the path to the root, left to right and
    from the leaf up), folded_root (from the claimed leaf) and verified.

    Equal ids are ordered by their leaves.  An empty table has no root and gives no
    rows.  A group of any size is spread over blocks of 8**``levels`` leaves; only
    the list of groups is ordered by a single task.
    """
    columns = ["group", "id", "leaf", "claimed"]
    indexed, _ = with_row_index(rows.select(*columns), columns, "index")
    groups = indexed.groupBy("group").agg(F.count("*").alias("n"), F.min("index").alias("first"))
    trees = written(
        groups.select(
            F.col("group").alias("name"),
            (F.row_number().over(Window.orderBy("first")) - 1).cast("bigint").alias("tree"),
            F.ceil(F.col("n") / FANOUT**levels).alias("blocks"),
            "first",
        ),
        "merkle-trees",
    )
    place = F.col("index") - F.col("first")
    leaves = indexed.join(trees, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", F.floor(place / FANOUT**levels).alias("block"), place.alias("place"), "blocks", "id", "leaf", "claimed"
    )
    sizes = trees.agg(F.count("*"), F.max("blocks")).first()
    roots = leaves.drop("id", "claimed").groupBy(*_KEYS).applyInArrow(_block_roots(levels), _BLOCK_SCHEMA)
    start = roots.join(trees.select("tree", "blocks"), "tree").withColumn("path", F.expr("cast(array() as array<struct<left: string, right: string>>)"))
    blocks = _within_trees(start, sizes[1] or 0).withColumn("subroot", F.col("digest"))
    blocks = _across_trees(blocks, trees, sizes[0]).select(*_KEYS, "subroot", "digest", "path")
    return leaves.groupBy(*_KEYS).cogroup(blocks.groupBy(*_KEYS)).applyInArrow(_proofs(levels), _PROOF_SCHEMA)
