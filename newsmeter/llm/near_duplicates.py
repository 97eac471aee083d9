"""Group near-duplicate documents by SimHash with a self-join of binary tries.

Fingerprints are the leaves of a binary trie.  Pairs of nodes go down together,
collecting the bits in which they differ, and are dropped as soon as they exceed
the allowed number.  Spark deals pairs of subtrees to tasks; a task follows its
pair downwards in numpy and returns only enough links to connect what it found.
Components then grow together in a few joins.  Equal fingerprints are one leaf,
so copies cost nothing, however many there are.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmeter.llm.fingerprint import as_hex, voted_bits
from newsmeter.session import checkpoint_root

BITS = 64
#: Subtrees are at least this deep, and go deeper in steps of as many bits.
SUBTREE_BITS = 5
#: Most fingerprints in one subtree; two subtrees at a time have to fit a task.
SUBTREE_SIZE = 250_000
#: Fingerprints that a task gets, over all its pairs of subtrees.
TASK_LEAVES = 100_000
#: From here on tasks get more pairs instead.
MOST_TASKS = 50_000
#: Node pairs that a task follows at once.
FRONTIER = 500_000
SPACE = " \t\n\x0b\f\r"


def shingle_fingerprints(docs: DataFrame, words_per_shingle: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``simhash`` of every row, from hashes of its word shingles.

    A-Z are lower-cased and words end at ASCII white space.  Shingles count as
    often as they occur; fewer words make one shingle.  Without words, or with a
    null text, the fingerprint is 0.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(*keep, F.monotonically_increasing_id().alias("_row"),
                       F.split(F.btrim(lowered, F.lit(SPACE)), r"[\x20\x09-\x0D]+").alias("_words"))
    count = F.greatest(F.size("_words") - words_per_shingle + 1, F.lit(1))
    columns = [F.slice("_words", i + 1, count) for i in range(words_per_shingle)]
    names = [f"_word{i}" for i in range(words_per_shingle)]
    shingles = rows.select(*keep, "_row", F.inline(F.arrays_zip(*columns)).alias(*names))
    votes = shingles.select(*keep, "_row", F.xxhash64(F.concat_ws(" ", *names)).alias("hash"),
                            (F.col("_word0") != "").cast("long").alias("weight"))
    return voted_bits(votes, [*keep, "_row"]).drop("_row")


def node_at(depth: int) -> Column:
    """Number of the trie node at ``depth`` above ``simhash``: a 1, then the leading bits."""
    return F.shiftrightunsigned("simhash", BITS - depth).bitwiseOR(F.lit(1 << depth))


def subtrees(prints: DataFrame) -> tuple[DataFrame, list[int]]:
    """``node``, ``depth`` and ``leaves`` of subtrees that hold all fingerprints, none too large for a task, and their depths."""
    found, depths, rest = None, [], prints
    while True:
        depths.append(depth := SUBTREE_BITS * (len(depths) + 1))
        nodes = rest.groupBy(node_at(depth).alias("node")).agg(F.count(F.lit(1)).alias("leaves")).checkpoint()
        full = (F.col("leaves") > SUBTREE_SIZE) & F.lit(depth + SUBTREE_BITS <= BITS)
        level = nodes.where(~full).select("node", F.lit(depth).alias("depth"), "leaves")
        found = level if found is None else found.unionAll(level)
        if nodes.where(full).isEmpty():
            return found, depths
        rest = rest.withColumn("node", node_at(depth)).join(nodes.where(full), "node", "left_semi").drop("node")


def subtree_pairs(nodes: DataFrame, depths: list[int], max_bits: int) -> DataFrame:
    """Pairs (a, b) of subtrees, each with itself too, that differ in at most ``max_bits`` bits down to the depth
    of the higher one, b, and the ``leaves`` of both.

    Each subtree names the nodes that can be its partners, by flipping bits of its number.
    """
    # One literal, as there are thousands of flips far down.
    flips = lambda depth: F.split(F.lit(",".join(str(sum(1 << bit for bit in chosen)) for size in range(max_bits + 1)
                                                 for chosen in combinations(range(depth), size))), ",").cast("array<long>")
    partners = [nodes.where(F.col("depth") >= depth).select(
        F.col("node").alias("a"), F.col("leaves").alias("_leaves"),
        F.expr(f"shiftrightunsigned(node, depth - {depth})").alias("_above"), F.explode(flips(depth)).alias("_flip"))
        for depth in depths]
    return (reduce(DataFrame.unionAll, partners).withColumn("b", F.col("_above").bitwiseXOR(F.col("_flip"))).where("b <= a")
            .join(nodes.select(F.col("node").alias("b"), "leaves"), "b")
            .select("a", "b", (F.col("leaves") + F.col("_leaves")).alias("leaves")))


class Links:
    """Which of ``size`` leaves hang together, by the smallest leaf of each component."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, above := self.root[self.root]):
                self.root = above


def link_leaves(leaves: np.ndarray, max_bits: int) -> np.ndarray:
    """Component root, as an index, of each of the sorted, distinct 64-bit ``leaves``."""
    links, ones = Links(len(leaves)), {}
    start, end = np.zeros(1, np.int32), np.full(1, len(leaves), np.int32)
    open_pairs = [(0, start, end, start, end, np.zeros(1, np.int8))]
    while open_pairs:
        depth, a0, a1, b0, b1, apart = open_pairs.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(leaves[a] ^ leaves[b]) <= max_bits
            links.add(a[near], b[near])
            a0, a1, b0, b1, apart = (x[~single] for x in (a0, a1, b0, b1, apart))
        if not len(a0):
            continue
        if depth not in ones:  # how many of the leaves before each have this bit set
            bit = (leaves >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
        set_before = ones[depth]
        a_mid, b_mid = a1 - (set_before[a1] - set_before[a0]), b1 - (set_before[b1] - set_before[b0])
        same = (a0 == b0) & (a1 == b1)
        children = [(a0, a_mid, b0, b_mid, apart), (a_mid, a1, b_mid, b1, apart), (a0, a_mid, b_mid, b1, apart + 1),
                    tuple(x[~same] for x in (a_mid, a1, b0, b_mid, apart + 1))]
        a0, a1, b0, b1, apart = (np.concatenate(x) for x in zip(*children))
        kept = (a1 > a0) & (b1 > b0) & (apart <= max_bits)
        level = [x[kept] for x in (a0, a1, b0, b1, apart)]
        for i in range(0, len(level[0]), FRONTIER):
            open_pairs.append((depth + 1, *(x[i:i + FRONTIER] for x in level)))
    return links.root


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints differing in at most ``max_bits`` bits."""
    nodes, depths = subtrees(prints)
    pairs = subtree_pairs(nodes, depths, max_bits).checkpoint()
    leaves = pairs.agg(F.sum("leaves")).first()[0] or 0
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("node"))
    # Few bytes take long here, so the number of tasks follows the work and not the bytes.
    dealt = (prints.select("simhash", F.explode(F.array(*map(node_at, depths))).alias("node")).join(sides, "node")
             .select("a", "b", "simhash").repartition(min(leaves // TASK_LEAVES + 1, MOST_TASKS), "a", "b"))

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        leaves = np.sort(rows["simhash"].to_numpy().view(np.uint64))
        root = link_leaves(leaves, max_bits)
        linked = np.flatnonzero(root != np.arange(len(leaves)))
        return pd.DataFrame({"a": leaves[root[linked]].view(np.int64), "b": leaves[linked].view(np.int64)})

    return dealt.groupBy("a", "b").applyInPandas(connect, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node with a link (a, b).

    In each turn every node sends its larger neighbours to its smallest one, then
    itself and its smaller neighbours to the smallest of those, until nothing
    changes.  Each turn is checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    mark = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before, now = None, mark(links)
    while now != before:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("_least"))
        links = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("_least"))
        links = (links.join(smallest, "a").where("b != _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
                 .unionAll(smallest.select("a", F.col("_least").alias("b"))).distinct().checkpoint())
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def grouped(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``prints`` (doc_id and ``simhash``) with ``group``, a fingerprint that stands for each near-duplicate
    group, and ``component_id``, the group's smallest doc_id."""
    leaves = prints.groupBy("simhash").agg(F.min("doc_id").alias("_first")).checkpoint()
    components = connected_components(close_links(leaves.select("simhash"), max_bits))
    rooted = leaves.join(components.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "group", F.coalesce("root", "simhash"))
    firsts = rooted.groupBy("group").agg(F.min("_first").alias("component_id"))
    return prints.join(rooted.join(firsts, "group").select("simhash", "group", "component_id"), "simhash")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document row: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id that links lead to, its own included.

    Texts without words, null ones too, have fingerprint 0 and are linked like any
    other.  Rows that repeat a doc_id each get their row.  A null doc_id never
    becomes a component_id, unless a component has no other.  No documents give an
    empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    found = grouped(shingle_fingerprints(docs, words_per_shingle).checkpoint(), max_bits)
    return found.select("doc_id", as_hex(F.col("simhash")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest doc_id.

    A row without a doc_id stays only if its group has no other.  Of rows that repeat
    a doc_id, each group keeps one, so different texts under one id all stay.
    """
    checkpoint_root(docs.sparkSession)
    # Null and 0 may share a key: rows with equal texts are in one group, which keeps one of them.
    keys = {"_id": F.coalesce("doc_id", F.lit(0)), "_text": F.xxhash64("text")}
    rows = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("_kept"), *[key.alias(name) for name, key in keys.items()])
    prints = shingle_fingerprints(docs.select("doc_id", "text", keys["_text"].alias("_text")), words_per_shingle, ("doc_id", "_text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_text"))
    kept = (grouped(prints.checkpoint(), max_bits).groupBy("group").agg(first.alias("_first"))
            .select(F.coalesce("_first.doc_id", F.lit(0)).alias("_id"), "_first._text"))
    return rows.dropDuplicates(list(keys)).join(kept, list(keys), "left_semi").select("_kept.*")
