"""Shared beginnings of conversations, as the nodes of a prefix trie.

Many conversations begin with the same turns, so what a model computes for them
can be kept and reused.  Each distinct beginning is a node; its figures say how
many conversations share it and what reuse saves below it.

The trie is built as a burst trie.  A conversation becomes a string of short
turn ids; equal strings are merged first.  Containers hold the strings below
one trie head, at first one head for every opening turn.  A container with too
many strings is burst: its strings move to containers one turn past the
beginning that they all share, and that beginning becomes upper trie nodes.
The containers that remain are sorted and swept once, which yields their nodes
while only the path to the current string is open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.batches import store

TURN = 20  # bytes of a turn in a string: 16 of a digest, 4 of the text's size
NO_ENDS = hashlib.sha256(b"").hexdigest()
FIGURES = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
           "saved_tokens long, ends_sha256 string")


def beginning(string: Column | str, turns: Column | int) -> Column:
    """The first turns of a string."""
    return F.substring(string, 1, turns * TURN if isinstance(turns, Column) else F.lit(turns * TURN))


def common_turns(a: bytes, b: bytes, at: int = 0) -> int:
    """Number of leading turns two strings share, of which ``at`` are known."""
    end = min(len(a), len(b)) // TURN
    while at < end and a[at * TURN:(at + 1) * TURN] == b[at * TURN:(at + 1) * TURN]:
        at += 1
    return at


def turn_strings(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row (``conv_id``, ``string``) per conversation.  A string takes 20 bytes a turn, whatever its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    code = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    coded = turns.select(F.col("conv_id").cast("long"), F.struct("turn", code.alias("code")).alias("t"))
    if members is not None:
        coded = coded.unionByName(members.select(F.col("conv_id").cast("long"), F.lit(None).alias("t")))
    ordered = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["code"])
    return (coded.where("conv_id is not null").groupBy("conv_id")
            .agg(F.unhex(F.array_join(ordered, "")).alias("string")))


def merge_equal(strings: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Each distinct string with its number of conversations, the smallest and the digest of their ids.

    Ids are gathered in ranges of at most ``chunk`` values, so a conversation
    with any number of copies is a short sorted list of ranges, read in a stream.
    """
    ranges = (strings.groupBy("string", F.expr(f"conv_id div {chunk}").alias("part"))
              .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
              .select("string", "conv_id", "n", "ids"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            rows = []
            for string, conv_id, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current[0] != string:
                    rows += [current] if current else []
                    current = [string, conv_id, 0, hashlib.sha256()]
                else:
                    current[3].update(b",")
                current[2] += n
                current[3].update(ids.encode())
            yield _batch([(*r[:3], r[3].hexdigest()) for r in rows], MERGED)
        if current:
            yield _batch([(*current[:3], current[3].hexdigest())], MERGED)

    return (ranges.repartition("string").sortWithinPartitions("string", "conv_id")
            .mapInArrow(merge, "string binary, conv_id long, n long, ends string"))


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


MERGED = pa.schema([("string", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])
SWEPT = pa.schema([("head", pa.binary()), ("depth", pa.int32()),
                   *((name, pa.int64()) for name in ("conv_id", "parent_conv_id", "n_convs", "n_children",
                                                     "n_leaves", "saved_tokens")), ("ends_sha256", pa.string())])


class Node:
    """An open node of the sweep; ``below`` holds closed children, which lack only their parent's conv_id."""

    __slots__ = ("depth", "size", "conv_id", "n", "leaves", "saved", "ends", "below", "children")

    def __init__(self, depth: int, size: int):
        self.depth, self.size, self.conv_id, self.ends = depth, size, None, NO_ENDS
        self.n = self.leaves = self.saved = self.children = 0
        self.below = []

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the containers in sorted strings; a container's top node keeps its string in ``head``."""
    path, last, top, done = [], b"", None, []

    def close(keep: int) -> None:
        while len(path) > keep:
            node = path.pop()
            done.extend((None, depth, conv_id, node.conv_id, *rest) for depth, conv_id, *rest in node.below)
            node.saved += (node.n - 1) * node.size
            node.leaves = node.leaves or 1
            row = node.depth, node.conv_id, node.n, node.children, node.leaves, node.saved, node.ends
            if path:
                parent = path[-1]
                parent.add(node.conv_id, node.n)
                parent.children += 1
                parent.leaves += node.leaves
                parent.saved += node.saved
                parent.below.append(row)
            else:
                done.append((top[0], node.depth, node.conv_id, top[1], *row[2:]))

    for batch in batches:
        for string, conv_id, n, ends, depth, parent in zip(*(column.to_pylist() for column in batch.columns)):
            head = string[:depth * TURN]
            if top is None or top[0] != head:
                close(0)
                top, shared = (head, parent), depth - 1
            else:
                shared = common_turns(last, string, depth)
                close(shared - depth + 1)
            for at in range(shared + 1, len(string) // TURN + 1):
                path.append(Node(at, int.from_bytes(string[at * TURN - 4:at * TURN], "big")))
            path[-1].add(conv_id, n)
            path[-1].ends, last = ends, string
        yield _batch(done, SWEPT)
        done.clear()
    close(0)
    yield _batch(done, SWEPT)


def prefix_nodes(turns: DataFrame, members: DataFrame | None = None, container_strings: int = 5_000) -> DataFrame:
    """The nodes of the prefix trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, nulls first, then by a digest.  Null
    roles and texts are empty; turns without a ``conv_id`` belong to no
    conversation.  ``members`` may name conversations without turns.

    A node stands for the first ``depth`` turns of conversation ``conv_id``, the
    smallest that begins so.  It has the ``conv_id`` of its parent,
    ``n_convs`` conversations that begin so, ``n_children``, ``n_leaves`` (nodes
    without children at or below it), ``saved_tokens`` (UTF-8 bytes of text at
    or below it that need not be read again) and ``ends_sha256``, a digest of
    the ids of conversations that end there.  Without conversations there are
    no nodes, not even the root.
    """
    spark = turns.sparkSession
    strings = store(merge_equal(turn_strings(turns, members)), "turn-strings")
    smallest, total = strings.agg(F.min("conv_id"), F.sum("n")).first()
    heads = [spark.createDataFrame([(bytearray(), 0, smallest, None, total)] if total else [],
                                   "head binary, depth int, conv_id long, parent_conv_id long, n_convs long")]
    live = strings.select("*", F.lit(1).alias("depth"), F.lit(smallest).cast("long").alias("parent"))
    shared_turns = F.pandas_udf(lambda a, b: pd.Series([common_turns(x, y) for x, y in zip(a, b)], dtype="int32"),
                                "int")
    settled = []
    while True:
        live = live.withColumn("head", beginning("string", F.col("depth")))
        inside = F.length("string") >= F.col("depth") * TURN
        crowded = store(live.where(inside).groupBy("head").count().where(F.col("count") > container_strings)
                        .select("head"), "crowded-heads")
        if crowded.isEmpty():
            settled.append(live)
            break
        settled.append(live.join(crowded, "head", "left_anti"))
        moving = store(live.join(crowded, "head", "left_semi"), "burst-strings")
        burst = store(moving.groupBy("head").agg(
            F.min("string").alias("low"), F.max("string").alias("high"), F.min("conv_id").alias("first"),
            F.sum("n").alias("n_convs"), F.first("depth").alias("top"), F.first("parent").alias("above"))
            .withColumn("shared", shared_turns("low", "high")), "burst-heads")
        depth = F.explode(F.sequence("top", "shared"))
        heads.append(burst.select("*", depth.alias("depth")).select(
            beginning("low", F.col("depth")).alias("head"), "depth", F.col("first").alias("conv_id"),
            F.when(F.col("depth") == F.col("top"), F.col("above")).otherwise(F.col("first")).alias("parent_conv_id"),
            "n_convs"))
        live = store(moving.select("head", *strings.columns).join(burst, "head").select(
            *strings.columns, (F.col("shared") + 1).alias("depth"), F.col("first").alias("parent")), "burst-strings")

    settled = reduce(DataFrame.unionByName, settled)
    inner = F.length("string") >= F.col("depth") * TURN
    swept = store(settled.where(inner).repartition("head").sortWithinPartitions("string")
                  .select("string", "conv_id", "n", "ends", "depth", "parent")
                  .mapInArrow(sweep, f"head binary, {FIGURES}"), "trie-nodes")

    upper = reduce(DataFrame.unionByName, heads)
    size = F.coalesce(F.conv(F.hex(F.substring("head", -4, 4)), 16, 10).cast("long"), F.lit(0))
    parts = swept.where("head is not null").select(
        "head", "depth", "n_leaves", "saved_tokens", (F.col("depth") - 1).alias("up_to")).unionByName(
        upper.select("head", "depth", F.lit(0).cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * size).alias("saved_tokens"), F.col("depth").alias("up_to")))
    sums = (parts.withColumn("at", F.explode(F.sequence(F.lit(0), "up_to")))
            .groupBy(beginning("head", F.col("at")).alias("head"))
            .agg(F.sum((F.col("at") == F.col("depth") - 1).cast("long")).alias("n_children"),
                 F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    ends = settled.where(~inner).select(F.col("string").alias("head"), "ends")
    upper = (upper.join(sums, "head").join(ends, "head", "left")
             .withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))))
    columns = [F.col(c.split()[0]) for c in FIGURES.split(", ")]
    return swept.select(*columns).unionByName(upper.select(*columns)).withColumn("depth", F.col("depth").cast("long"))
