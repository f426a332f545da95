"""A Merkle manifest of a dataset: one root digest that any changed row changes.

Every row has a leaf digest.  Within a group, such as a language, each ``FAN``
consecutive digests are hashed into one until a single one remains, and so are the
digests of the groups.  A parent keeps a copy of its hash state before each child:
with another child in place, hashing resumes there and needs only the siblings to
the right.

The tree is built in blocks of complete subtrees, one task each, and the blocks'
digests are rows of the next, far smaller table.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.ordering import running_totals
from feedlens.session import stored

FAN = 8
HEIGHT = 4
BLOCK = FAN**HEIGHT

NODES = "tree string, place long, size long, digest string"
#: The digests before and after a node and after each of its parents, up to the root.
PATHS = "tree string, place long, before array<string>, after array<string>, subroot string, root string"
PROOFS = "doc_id {0}, leaf string, subroot string, root string, before array<string>, after array<string>, folded_root string"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 (hex) of some values: ``-`` for a null, else the length in bytes, a colon
    and the value as text, so that no two rows read alike."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


class Parent:
    """A run of up to ``FAN`` digests, with the hash state before each of them."""

    def __init__(self, digests: list[str]):
        self.digests, self.states = [d.encode() for d in digests], []
        state = hashlib.sha256()
        for digest in self.digests:
            self.states.append(state.copy())
            state.update(digest)
        self.digest = state.hexdigest()

    def with_child(self, at: int, digest: str) -> str:
        """The parent's digest if child ``at`` were ``digest``."""
        state = self.states[at].copy()
        state.update(digest.encode() + b"".join(self.digests[at + 1:]))
        return state.hexdigest()

    def siblings(self, at: int) -> tuple[str, str]:
        """The digests before and after child ``at``, each side as one text."""
        return b"".join(self.digests[:at]).decode(), b"".join(self.digests[at + 1:]).decode()


def subtree(digests: list[str], whole: bool) -> list[list[Parent]]:
    """The levels of parents over a block.  A block that is a whole tree ends with a
    single digest, and needs no parent for one; a part of a larger tree always has ``HEIGHT`` levels."""
    levels: list[list[Parent]] = []
    while len(digests) > 1 if whole else len(levels) < HEIGHT:
        levels.append([Parent(digests[i:i + FAN]) for i in range(0, len(digests), FAN)])
        digests = [p.digest for p in levels[-1]]
    return levels


def _block_digest(key: tuple, nodes: pa.Table) -> pa.Table:
    tree, block, size = (k.as_py() for k in key)
    digests = nodes.sort_by("place")["digest"].to_pylist()
    levels = subtree(digests, size <= BLOCK)
    return pa.table({"tree": pa.array([tree], pa.string()), "place": pa.array([block], pa.int64()),
                     "size": pa.array([-(-size // BLOCK)], pa.int64()), "digest": [levels[-1][0].digest if levels else digests[0]]})


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the digests of their blocks, those of the blocks' blocks, and so on
    until every tree has one row."""
    storeys, most = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(storeys) == 1 or most > 1:
        blocks = storeys[-1].groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size")
        storeys.append(stored(blocks.applyInArrow(_block_digest, NODES), "manifest-nodes"))
        most = -(-most // BLOCK)
    return storeys


def _paths(levels: list[list[Parent]], above: pa.Table) -> list[tuple[list[str], list[str]]]:
    """For each node of a block, the siblings before and after it on every level up to the root."""
    paths = [(above["before"][0].as_py(), above["after"][0].as_py())]
    for level in reversed(levels):
        sides = [(parent.siblings(i), path) for parent, path in zip(level, paths) for i in range(len(parent.digests))]
        paths = [([before, *path[0]], [after, *path[1]]) for (before, after), path in sides]
    return paths


def _same(above: pa.Table, name: str, count: int) -> pa.Array:
    return pa.array([above[name][0].as_py()] * count, pa.string())


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    before, after = zip(*_paths(subtree(nodes["digest"].to_pylist(), nodes["size"][0].as_py() <= BLOCK), above))
    texts = pa.list_(pa.string())
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "before": pa.array(before, texts), "after": pa.array(after, texts),
                     "subroot": _same(above, "subroot", len(before)), "root": _same(above, "root", len(before))})


def _row_proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    leaves = rows["digest"].to_pylist()
    levels = subtree(leaves, rows["size"][0].as_py() <= BLOCK)
    beyond = [(hashlib.sha256(b.encode()), a.encode()) for b, a in zip(above["before"][0].as_py(), above["after"][0].as_py())]
    folded = []
    for at, (leaf, found) in enumerate(zip(leaves, rows["found"].to_pylist())):
        digest = found or leaf
        for level in levels:
            digest = level[at // FAN].with_child(at % FAN, digest)
            at //= FAN
        for before, after in beyond:
            state = before.copy()
            state.update(digest.encode() + after)
            digest = state.hexdigest()
        folded.append(digest)
    before, after = zip(*_paths(levels, above))
    texts = pa.list_(pa.string())
    return pa.table({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": _same(above, "subroot", len(leaves)),
                     "root": _same(above, "root", len(leaves)), "before": pa.array(before, texts), "after": pa.array(after, texts),
                     "folded_root": folded})


def _with(nodes: DataFrame, above: DataFrame, body, schema: str) -> DataFrame:
    """``body`` of every block of ``nodes`` with the row that ``above`` has for it."""
    blocks = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(body, schema)


def _descend(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """The paths of the second storey's nodes, from those of the last."""
    for nodes in reversed(storeys[1:-1]):
        above = stored(_with(nodes, above, _node_paths, PATHS), "manifest-paths")
    return above


def prove_rows(rows: DataFrame) -> DataFrame:
    """The manifest of ``rows`` (``doc_id``, ``lang``, ``leaf`` and ``found``), one row each:
    ``doc_id``, ``leaf``, ``subroot`` (its language's digest), ``root``, the digests ``before`` and
    ``after`` it and its parents on each level, ``folded_root`` and ``verified``.

    ``found`` is the digest that the row has now, or null if it was not looked at.
    ``folded_root`` is the root with that digest in the row's place, all others unchanged, and
    ``verified`` tells whether it is still the same.  Rows of a language are in the order of
    ``doc_id``, null first; rows with the same id follow by ``leaf``.  A null language comes
    first.  An empty table has an empty manifest.  Other columns are left out.
    """
    # Texts sort by their bytes; the mark keeps a null apart from an empty text, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    # Stored, as sorting reads its input twice and hashing whole rows is the costly part.
    named = stored(rows.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "found"), "manifest-leaves")
    ordered = running_totals(named, [F.col("tree"), F.col("doc_id").asc_nulls_first(), F.col("digest")])
    trees = stored(ordered.groupBy("tree").agg(F.min("row_no").alias("first"), F.count("*").alias("size")), "manifest-trees")
    leaves = ordered.join(trees, "tree").withColumn("place", F.col("row_no") - F.col("first")).drop("row_no", "first")
    own = _climb(leaves)

    groups = running_totals(own[-1].select("tree", "digest"), [F.col("tree")])
    count = groups.count()
    top = _climb(groups.select(F.lit("").alias("tree"), F.col("row_no").alias("place"), F.lit(count).cast("long").alias("size"), "digest"))
    none = F.array().cast("array<string>")
    start = top[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"),
                           F.col("digest").alias("root"))
    over = _with(top[0], _descend(top, start), _node_paths, PATHS)
    above = (groups.join(over.drop("tree", "subroot"), F.col("row_no") == F.col("place"))
             .select("tree", F.lit(0).cast("long").alias("place"), "before", "after", F.col("digest").alias("subroot"), "root"))
    schema = PROOFS.format(rows.schema["doc_id"].dataType.simpleString())
    return _with(leaves, _descend(own, stored(above, "manifest-paths")), _row_proofs, schema).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
