"""Near-duplicate groups by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits must agree on at
least two of ``max_bits + 2`` blocks (pigeonhole).  Fingerprints are joined on
pairs of blocks to find those with a possible partner.  Partners are then
linked through a common midpoint, a bit string at most half the distance from
each, and each link's Hamming distance is verified.  A group of any size costs
rows in proportion to its members, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.batches import schema_with, store, text_slices


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle has one shingle of all its words; a null text or
    one without words has fingerprint zero.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, n)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Replace column ``text`` by ``fingerprint`` (the 64 bits as a signed long)."""
    kept = [c for c in docs.columns if c not in ("text", "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in part["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(found.view(np.int64))],
                                             [*kept, "fingerprint"])

    source = docs.select(*kept, "text")
    return source.mapInArrow(run, schema_with(source.drop("text"), fingerprint="long"))


def _bits(start: int, stop: int) -> int:
    mask = ((1 << stop) - 1) ^ ((1 << start) - 1)
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``u`` > ``v`` whose connected components are those of all pairs within ``max_bits``.

    ``prints`` has distinct values of ``fingerprint``.  ``max_bits`` is 0, 2 or 4.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    n_blocks = max_bits + 2
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    masks = [_bits(edges[i], edges[i + 1]) | _bits(edges[j], edges[j + 1])
             for i, j in combinations(range(n_blocks), 2)]
    print_ = F.col("fingerprint")
    blocked = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), print_.bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(masks)])).alias("block")).select("fingerprint", "block.*")
    shared = (blocked.groupBy("pair", "bits").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
              .where("a < b").select("pair", "bits"))
    # Both joins are merged: planning from the size before explode() would broadcast far more than it expects.
    close = store(blocked.join(shared.hint("merge"), ["pair", "bits"], "left_semi").select("fingerprint").distinct(),
                  "block-partners")

    flips = [0] + [_bits(i, i + 1) for i in range(64)] if max_bits else [0]
    if max_bits == 4:
        flips += [_bits(i, i + 1) | _bits(j, j + 1) for i, j in combinations(range(64), 2)]
    near = close.select("fingerprint", F.explode(F.transform(
        F.array(*map(F.lit, flips)), lambda flip: print_.bitwiseXOR(flip))).alias("midpoint"))
    heads = (near.groupBy("midpoint").agg(F.min("fingerprint").alias("v"), F.max("fingerprint").alias("last"))
             .where("v < last").select("midpoint", "v"))
    return (near.join(heads.hint("merge"), "midpoint").select(print_.alias("u"), "v").where("u > v").distinct()
            .where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits))


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``u`` > ``v``: each linked ``node`` with the smallest of its group.

    Alternates two steps that hang neighbours on the smallest node they know
    until nothing changes.  Every round is written out, so a lost executor
    costs at most the current round.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    current = store(links, "links")
    before = state(current)
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        current = store(small.select("e.*").where("u > v").distinct(), "links")
        after = state(current)
        if after == before:
            groups = current.select(F.col("u").alias("node"), F.col("v").alias("group"))
            return groups.unionByName(groups.select(F.col("group").alias("node"), "group").distinct())
        before = after


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's key columns with ``fingerprint``, its group and the smallest ``doc_id`` of the group.

    ``docs`` has ``doc_id`` and ``text``; other columns are passed on.  Documents
    belong to one group if a chain of fingerprints, each within ``max_bits``
    bits of the next, connects them.  Texts without words share fingerprint
    zero.  Null ids count only if a group has no other.  Results:
    ``fingerprint`` (long), ``group_print`` (long), ``component_id``.
    """
    docs = docs.drop("fingerprint", "group_print", "component_id")
    printed = store(add_fingerprints(docs, shingle_words), "fingerprints")
    firsts = store(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-prints")
    groups = components(link_fingerprints(firsts.select("fingerprint"), max_bits))
    placed = (firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", F.coalesce("group", "fingerprint").alias("group_print"), "first"))
    smallest = placed.groupBy("group_print").agg(F.min("first").alias("component_id"))
    labels = store(placed.join(smallest, "group_print").select("fingerprint", "group_print", "component_id"),
                   "print-groups")
    return printed.join(labels, "fingerprint")


def hex_print(fingerprint_: Column) -> Column:
    """The 64 bits as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint_), 16, "0"))


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One whole row of each near-duplicate group: that with the smallest id, of repeated ids any one."""
    keyed = docs.withColumn("row_key", F.xxhash64(*docs.columns))
    found = near_duplicates(keyed.select("doc_id", "row_key", "text"), shingle_words, max_bits)
    kept = found.groupBy("group_print").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("k"))
    return (keyed.join(store(kept.select("k.row_key"), "kept-rows"), "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select(*docs.columns))
