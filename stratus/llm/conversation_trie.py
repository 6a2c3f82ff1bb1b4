"""A prefix trie of conversations: which beginnings are shared, and what sharing them saves.

A node is a distinct sequence of first turns. The conversations below a trie head lie in one
container; a container above its size limit bursts by the next turn, which makes a new head
for each turn found there. The containers that remain are dealt to tasks, sorted and swept
once. Burst nodes are then put together from the nodes right below them.

A turn is held as 16 bytes: 12 of its SHA-256 and 4 for the length of its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.components import stored

TURN_BYTES = 16
#: A container's paths are at most so long together, unless all are equal.
CONTAINER_BYTES = 4 << 20
#: Conversations share their beginnings in families of this many consecutive ids.
FAMILY = 5
LONGEST_SHARED = 9
_TURN_BLOCK = 12
_ID_BLOCK = 12
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = (
    "above binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_RECORD = ["head", "cut", "path", "block", "ids", "ends_sha256", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_paths(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, as one binary path (conv_id, path).

    Turns are ordered by number, nulls first; those with one number by role and text, of
    which the first 40 characters count and then a hash. A null role or text is empty. Turns
    are joined in blocks of 4,096 numbers first, so a long conversation is put together from
    few rows; its path, 16 bytes a turn, lies in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)
    turn = F.concat(F.substring(content, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    ordered = F.struct("turn", F.left(role, F.lit(40)).alias("role"), F.left(text, F.lit(40)).alias("text"), turn.alias("id"))
    block = F.shiftright("turn", _TURN_BLOCK).alias("block")
    blocks = turns.select("conv_id", block, ordered.alias("turn")).groupBy("conv_id", "block").agg(
        _joined(F.collect_list("turn"), "id").alias("ids"))
    whole = blocks.groupBy("conv_id").agg(_joined(F.collect_list(F.struct("block", "ids")), "ids").alias("path"))
    return whole.select("conv_id", F.unhex("path").alias("path"))


def _joined(items: Column, name: str) -> Column:
    return F.array_join(F.transform(F.sort_array(items), lambda x: x[name]), "")


def share_beginnings(paths: DataFrame) -> DataFrame:
    """Replace each conversation's first turns by those of the first of its family.

    How many, 0 to 8, follows from the CRC-32 of its id. A family without a first
    conversation has nothing to put in their place.
    """
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % LONGEST_SHARED * TURN_BYTES
    firsts = paths.where(F.col("conv_id") % FAMILY == 0).select(
        F.col("conv_id").alias("first_id"), F.substring("path", 1, LONGEST_SHARED * TURN_BYTES).alias("first"))
    both = paths.withColumn("first_id", F.col("conv_id") - F.col("conv_id") % FAMILY).join(firsts, "first_id", "left")
    begin = F.coalesce(F.substring("first", F.lit(1), shared.cast("int")), F.lit(b""))
    return both.select("conv_id", F.concat(begin, _after("path", shared)).alias("path"))


def _after(path: str, length: Column) -> Column:
    return F.substring(path, length.cast("int") + 1, F.greatest(F.length(path) - length.cast("int"), F.lit(0)))


def _equal_paths(paths: DataFrame) -> DataFrame:
    """Conversations with equal paths together, in blocks of 4,096 ids each."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    return paths.groupBy("path", F.shiftright("conv_id", _ID_BLOCK).alias("block")).agg(
        ids.alias("ids"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))


def _head(cut: Column, path: str = "path") -> Column:
    """The path to the container's head: one turn below the node that burst."""
    return F.substring(path, F.lit(1), cut + TURN_BYTES)


def _common(a: bytes, b: bytes) -> int:
    """Number of turns that two paths begin with alike."""
    turns = min(len(a), len(b)) // TURN_BYTES
    if a[: turns * TURN_BYTES] == b[: turns * TURN_BYTES]:
        return turns
    return next(i for i in range(turns) if a[i * TURN_BYTES : (i + 1) * TURN_BYTES] != b[i * TURN_BYTES : (i + 1) * TURN_BYTES])


class _Sweep:
    """Nodes of one container, built from its paths in ascending order."""

    def __init__(self, cut: int):
        self.base = cut // TURN_BYTES
        self.path, self.open = b"", []
        self.parent, self.depth, self.conv, self.members = [], [], [], []
        self.children, self.leaves, self.saved, self.size, self.ends = [], [], [], [], []

    def add(self, row: dict) -> None:
        path = row["path"]
        if not self.open or path != self.path:
            keep = max(_common(path, self.path) - self.base, 0) if self.open else 0
            del self.open[keep:]
            turns = len(path) // TURN_BYTES
            # A path that ends at the burst node itself stands for it, a turn higher than the rest.
            for depth in range(min(self.base + 1, turns) + keep, turns + 1):
                self.parent.append(self.open[-1] if self.open else -1)
                self.open.append(len(self.depth))
                self.depth.append(depth)
                self.size.append(int.from_bytes(path[depth * TURN_BYTES - 4 : depth * TURN_BYTES]))
                for column in (self.members, self.children, self.leaves, self.saved):
                    column.append(0)
                self.conv.append(None)
                self.ends.append(None)
            self.path = path
        node = self.open[-1]
        self.conv[node] = row["conv_id"] if self.conv[node] is None else min(self.conv[node], row["conv_id"])
        self.members[node] += row["n_convs"]
        if row["ids"] is None:  # a burst node, known from what lies below it
            self.ends[node] = row["ends_sha256"]
            self.children[node], self.leaves[node], self.saved[node] = row["n_children"], row["n_leaves"], row["saved_tokens"]
        elif self.ends[node] is None:
            self.ends[node] = hashlib.sha256(row["ids"].encode())
        else:
            self.ends[node].update(b"," + row["ids"].encode())

    def nodes(self, head: bytes) -> pa.RecordBatch:
        for node in range(len(self.depth) - 1, -1, -1):
            self.leaves[node] = self.leaves[node] or 1
            self.saved[node] += (self.members[node] - 1) * self.size[node]
            above = self.parent[node]
            if above >= 0:
                below = self.conv[node]
                self.conv[above] = below if self.conv[above] is None else min(self.conv[above], below)
                self.members[above] += self.members[node]
                self.children[above] += 1
                self.leaves[above] += self.leaves[node]
                self.saved[above] += self.saved[node]
        ends = [_NO_ENDS if e is None else e if isinstance(e, str) else e.hexdigest() for e in self.ends]
        parents = [self.conv[p] if p >= 0 else None for p in self.parent]
        # Only the container's head hangs from a node outside.
        above = [head[: self.base * TURN_BYTES] if p < 0 else None for p in self.parent]
        columns = [pa.array(above, pa.binary())]
        columns += [pa.array(c, pa.int64()) for c in (
            self.depth, self.conv, parents, self.members, self.children, self.leaves, self.saved)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(ends, pa.string())], [c.split()[0] for c in _NODE.split(", ")])


def _sweep_containers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    head, sweep = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["head"] != head:
                if sweep is not None:
                    yield sweep.nodes(head)
                head, sweep = row["head"], _Sweep(row["cut"])
            sweep.add(row)
    if sweep is not None:
        yield sweep.nodes(head)


def _swept(records: DataFrame) -> DataFrame:
    """All nodes of the containers, each container in one task."""
    dealt = records.select(*_RECORD).repartition("head").sortWithinPartitions("head", "path", "block")
    return stored(dealt.mapInArrow(_sweep_containers, _NODE), "nodes")


def _bursts(records: DataFrame, container_bytes: int) -> DataFrame:
    """The containers that are too large: their head, the node where they part, and old cut.

    Paths that begin alike for many turns part in one step, at the last turn they share.
    """
    common = F.udf(lambda low, high: _common(low, high) * TURN_BYTES, "int")
    sizes = records.groupBy("head").agg(
        F.sum(F.length("path") - F.col("cut")).alias("size"), F.min("path").alias("low"), F.max("path").alias("high"),
        F.min("cut").alias("old_cut"))
    large = sizes.where((F.col("size") > container_bytes) & (F.col("low") < F.col("high")))
    large = large.withColumn("new_cut", common("low", "high"))
    return stored(large.select("head", "old_cut", "new_cut", F.substring("low", F.lit(1), F.col("new_cut")).alias("above")), "bursts")


def _burst_nodes(nodes: DataFrame) -> DataFrame:
    """One row per burst node, put together from the nodes and path ends right below it."""
    below = F.col("depth") * TURN_BYTES > F.length("above")
    return nodes.where(F.col("above").isNotNull()).groupBy("above").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.count_if(below).alias("n_children"),
        F.coalesce(F.sum(F.when(below, F.col("n_leaves"))), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum(F.when(below, F.col("saved_tokens"))), F.lit(0)).alias("saved_tokens"),
        F.coalesce(F.max(F.when(~below, F.col("ends_sha256"))), F.lit(_NO_ENDS)).alias("ends_sha256"),
    )


def prefix_nodes(paths: DataFrame, container_bytes: int = CONTAINER_BYTES) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one down.

    `paths` has conv_id and path, as `turn_paths` makes them; conv_id is unique. Returns
    conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes
    without children below, or itself), saved_tokens (bytes of text that needn't be repeated
    if each shared turn is kept once) and ends_sha256 (of the ids that end here). Without
    conversations there are no nodes. `container_bytes` changes only how the work is dealt.
    """
    records = stored(_equal_paths(paths).select(
        "*", F.lit(0).alias("cut"), _head(F.lit(0)).alias("head"), F.lit(None).cast("string").alias("ends_sha256"),
        *[F.lit(None).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]), "paths")
    bursts = []
    while not (large := _bursts(records, container_bytes)).isEmpty():
        bursts.append(large)
        moved = records.join(large.select("head", "new_cut"), "head", "left")
        cut = F.coalesce("new_cut", "cut")
        records = stored(moved.select(*[c for c in _RECORD if c not in ("head", "cut")], cut.alias("cut"), _head(cut).alias("head")), "paths")
    nodes, heads = _swept(records), []
    for large in reversed(bursts):
        head = stored(_burst_nodes(nodes).join(large, "above"), "heads")
        heads.append(head.select("above", F.col("conv_id").alias("head_conv_id")))
        nodes = nodes.unionByName(_swept(head.select(
            "*", F.col("above").alias("path"), F.col("old_cut").alias("cut"),
            F.lit(None).cast("long").alias("block"), F.lit(None).cast("string").alias("ids"))))
    return _with_parents(nodes, heads)


def _with_parents(nodes: DataFrame, heads: list[DataFrame]) -> DataFrame:
    """Add the root, and give the nodes below burst ones their parent."""
    root = stored(_burst_nodes(nodes.where(F.length("above") == 0)), "root")
    first = root.agg(F.min("conv_id")).first()[0]
    inside = nodes.where(F.col("above").isNull())
    top = nodes.where((F.length("above") == 0) & (F.col("depth") > 0)).withColumn("parent_conv_id", F.lit(first).cast("long"))
    found = inside.select(*COLUMNS).unionByName(top.select(*COLUMNS))
    for head in heads:
        below = nodes.where(F.col("depth") * TURN_BYTES > F.length("above")).join(head.where(F.length("above") > 0), "above")
        found = found.unionByName(below.withColumn("parent_conv_id", F.col("head_conv_id")).select(*COLUMNS))
    return found.unionByName(root.select(
        "*", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id")).select(*COLUMNS))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each rebuilt with the beginning of its family."""
    return prefix_nodes(share_beginnings(turn_paths(spark.read.parquet(f"{sf_dir}/conversations.parquet"))))
