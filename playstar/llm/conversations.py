"""The prefix trie of conversations: which openings they share, and how much text that saves.

A node stands for one distinct sequence of first turns. The trie is built by
peeling: at the greatest depth all conversations that end there form nodes.
Each node then loses its last turn and meets, one level up, its siblings and
the conversations that end on that level; grouping them gives that level's
nodes with their totals. So every level reads only what the one below left of
it, and a node is found and summed up in the same step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.texts import arrow_batches, stored

#: Key of the root, the node without turns.
ROOT = b"\x00" * 16
SUMS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, path array<binary>, sizes array<int>"
NODE = "node binary, parent binary, depth int, " + SUMS


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the key of each node a conversation passes, and the code points of each turn's text.

    A key digests all turns so far. A conversation's keys (16 bytes a turn) must fit a task; its texts need not.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text))).alias("digest"), F.char_length(text).alias("size"))
    rows = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if ids is not None:
        rows = ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(rows, "conv_id", "left")

    def chained(digests: list[bytes] | None) -> list[bytes]:
        keys, key = [], ROOT
        for digest in digests or []:
            key = blake2b(key + digest, digest_size=16).digest()
            keys.append(key)
        return keys

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            path = [chained(d) for d in batch.column("digests").to_pylist()]
            yield {"conv_id": batch.column("conv_id"), "path": path, "sizes": batch.column("sizes")}

    sizes = F.coalesce("turns.size", F.expr("cast(array() as array<int>)"))
    return arrow_batches(rows.select("conv_id", F.col("turns.digest").alias("digests"), sizes.alias("sizes")), work, T.StructType.fromDDL("conv_id long, path array<binary>, sizes array<int>"))


def _peel_rest(ended: DataFrame, top: int) -> DataFrame:
    """All nodes deeper than `top`, peeled subtree by subtree; those at top + 1 keep their paths."""
    schema = T.StructType.fromDDL(NODE)
    names = schema.fieldNames()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        levels: dict[int, dict[bytes, list]] = defaultdict(dict)

        def meet(depth: int, conv: int, n: int, children: int, leaves: int, saved: int, path: list, sizes: list) -> None:
            node = levels[depth].setdefault(path[depth - 1], [conv, 0, 0, 0, 0, path, sizes])
            node[0] = min(node[0], conv)
            for i, x in enumerate((n, children, leaves, saved), 1):
                node[i] += x

        for batch in batches:
            for row in batch.to_pylist():
                meet(len(row["path"]), row["conv_id"], 1, 0, 0, 0, row["path"], row["sizes"])
        for depth in range(max(levels, default=0), top, -1):
            out = []
            for key, (conv, n, children, leaves, saved, path, sizes) in levels.pop(depth, {}).items():
                leaves, saved = max(leaves, 1), saved + (n - 1) * sizes[depth - 1]
                parent, last = path[depth - 2] if depth > 1 else ROOT, depth == top + 1
                out.append((key, parent, depth, conv, n, children, leaves, saved, path[:depth] if last else None, sizes[:depth] if last else None))
                if not last:
                    meet(depth - 1, conv, n, 1, leaves, saved, path, sizes)
            if out:
                yield dict(zip(names, zip(*out, strict=True), strict=True))

    return arrow_batches(ended.repartition(F.col("path")[top]), work, schema)


def _key(depth: int) -> Column:
    return F.col("path")[depth - 1] if depth else F.lit(ROOT)


def prefix_trie(paths: DataFrame, few: int = 5000) -> DataFrame:
    """The nodes of the trie over conversation_paths(), one row each.

    Columns: node and parent (keys; the root has no parent), depth, conv_id
    (the smallest member), parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, itself included) and saved_tokens
    (code points that storing shared turns once saves in the subtree). Without
    conversations there are no nodes.

    Levels are peeled by one grouping each. Those that at most `few`
    conversations reach, however many there are, take a single step together,
    dealt out by subtree.
    """
    length = F.size("path")
    longest = paths.select(length.alias("n")).orderBy(F.desc("n")).limit(few + 1).agg(F.count("n").alias("convs"), F.min("n").alias("n")).first()
    top = longest["n"] if longest["convs"] > few else 0
    levels = [stored(_peel_rest(paths.where(length > top), top), "trie-deep")]
    for depth in range(top, -1, -1):
        none = F.lit(0).cast("long")
        ended = paths.where(length == depth).select("conv_id", F.lit(1).cast("long").alias("n_convs"), none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"), "path", "sizes")
        shorter = [F.slice(c, 1, depth).alias(c) for c in ("path", "sizes")]
        below = levels[-1].where(F.col("depth") == depth + 1).select("conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens", *shorter)
        size = F.col("sizes")[depth - 1] if depth else F.lit(0)
        nodes = ended.unionByName(below).groupBy(_key(depth).alias("node")).agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("below"),
            F.first("path").alias("path"), F.first("sizes").alias("sizes"),
        ).withColumn("saved_tokens", F.col("below") + (F.col("n_convs") - 1) * size)
        parent = _key(depth - 1) if depth else F.lit(None).cast("binary")
        levels.append(stored(nodes.withColumn("parent", parent).withColumn("depth", F.lit(depth)).select(T.StructType.fromDDL(NODE).fieldNames()), "trie-level"))
    nodes = levels[0].drop("path", "sizes")
    for level in levels[1:]:
        nodes = nodes.unionByName(level.drop("path", "sizes"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left")


def ended_at(paths: DataFrame) -> DataFrame:
    """(node, conv_id): the node at which each conversation ends."""
    return paths.select(F.coalesce(F.element_at(F.col("path"), F.when(F.size("path") > 0, -1)), F.lit(ROOT)).alias("node"), "conv_id")


def ends_digest(ended: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of each node's conversations in ascending order, comma-joined.

    Ids stream through the digest in sorted order, so a node at which very many conversations end takes no memory.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        node, digest = None, None
        for batch in batches:
            done = {"node": [], "ends_sha256": []}
            for key, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if key != node:
                    if node is not None:
                        done["node"].append(node)
                        done["ends_sha256"].append(digest.hexdigest())
                    node, digest = key, sha256(str(conv).encode())
                else:
                    digest.update(b",%d" % conv)
            yield done
        if node is not None:
            yield {"node": [node], "ends_sha256": [digest.hexdigest()]}

    return arrow_batches(ended.repartition("node").sortWithinPartitions("node", "conv_id"), work, T.StructType.fromDDL("node binary, ends_sha256 string"))


def shared_openings(turns: DataFrame, ids: DataFrame | None = None, few: int = 5000) -> DataFrame:
    """The prefix trie of turns(conv_id, turn, role, text), each node with a digest of the conversations that end there.

    Turns are ordered by turn, NULL first; turns with the same number come in a
    fixed order. A NULL role or text counts as empty. ids(conv_id) may name
    conversations without turns. Rows without a conv_id belong to no
    conversation and stay out. Other columns are ignored. few is that of
    prefix_trie().
    """
    paths = stored(conversation_paths(turns, ids), "conversation-paths")
    nodes = prefix_trie(paths, few).join(ends_digest(ended_at(paths)), "node", "left")
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
