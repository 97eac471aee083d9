"""Find benchmark passages in documents with a Wu-Manber search over words.

Benchmark texts are cut into windows of consecutive words, the patterns.  A
search window slides over the document; the block of two words at its end says
how far it may jump without missing a pattern.  Where it may not jump, the block
selects the few patterns that end with it, and these are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bytes of benchmark text searched in one pass over the documents.
PASS_BYTES = 2 << 20
#: Bytes that belong to no word become spaces; A-Z become a-z.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Patterns:
    """Word sequences of one length, ready for the search."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.items: dict[tuple, set] = {}
        self.jump: dict[tuple, int] = {}
        self.ending: dict[tuple, list[tuple]] = {}

    def add(self, pattern: tuple, item) -> None:
        if pattern in self.items:
            self.items[pattern].add(item)
            return
        self.items[pattern] = {item}
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block:end]
            self.jump[block] = min(self.length - end, self.jump.get(block, self.length))
        self.ending.setdefault(pattern[-self.block:], []).append(pattern)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, set]]:
        """First word and items of every occurrence, from left to right."""
        jump, block, farthest = self.jump, self.block, self.length - self.block + 1
        end = self.length
        while end <= len(text):
            last = tuple(text[end - block:end])
            step = jump.get(last, farthest)
            if not step:
                start = end - self.length
                for pattern in self.ending[last]:
                    if text[start] == pattern[0] and tuple(text[start:end]) == pattern:
                        yield start, self.items[pattern]
                step = 1
            end += step


def patterns(items: list[tuple], window: int) -> list[Patterns]:
    """Search tables, one for each pattern length, from (item_id, text) rows."""
    by_length: dict[int, Patterns] = {}
    for item, text in items:
        found = words(text)
        length = min(window, len(found))
        for start in range(len(found) - length + 1 if length else 0):
            by_length.setdefault(length, Patterns(length)).add(tuple(found[start:start + length]), item)
    return list(by_length.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same (start, end) ranges without overlaps, in order."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            start, end = result[-1][0], max(end, result.pop()[1])
        result.append((start, end))
    return result


def _search(docs: DataFrame, items: list[tuple], window: int) -> DataFrame:
    """Add what these items hit to ``starts`` and ``ends`` of hit words and to ``items``."""
    tables = docs.sparkSession.sparkContext.broadcast(patterns(items, window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(name).to_pylist() for name in ("text", "starts", "ends", "items"))):
                text, spans, items = words(row[0]), list(zip(row[1], row[2])), set(row[3])
                for table in tables.value:
                    for start, found in table.find(text):
                        spans.append((start, start + table.length))
                        items |= found
                spans = merged(spans)
                rows.append((len(text), [s for s, _ in spans], [e for _, e in spans], sorted(items)))
            new = dict(zip(("n_words", "starts", "ends", "items"), zip(*rows)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema], schema=batch.schema)

    return docs.mapInArrow(search, docs.schema)


def _hits(docs: DataFrame, benchmark: DataFrame, window: int, keep: list[str]) -> DataFrame:
    """``kept``, a struct with the columns ``keep``, n_words, ``starts`` and ``ends`` of hit words, and items of every row.

    The benchmark is searched in passes of at most ``PASS_BYTES``, or one item if
    that is longer, each pass adding to what the earlier ones found.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).dropna()
    sizes = items.select(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + sizes * 2 // PASS_BYTES
    found = docs.select(F.struct(*[docs[name] for name in keep]).alias("kept"), F.col("text").cast("binary").alias("text"),
                        F.lit(0).cast("long").alias("n_words"),
                        *[F.array().cast(kind).alias(name) for name, kind in
                          (("starts", "array<long>"), ("ends", "array<long>"), ("items", "array<string>"))])
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i)
        found = _search(found, [tuple(r) for r in part.collect()], window)
    return found


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document row: doc_id, n_words, n_hit, n_items, items and contaminated.

    Words are runs of letters and digits, A-Z lower-cased.  A pattern is any
    ``window`` consecutive words of a benchmark item, or all words of a shorter one.
    A document word inside any occurrence of a pattern is hit; ``items`` lists the
    items that occur, sorted as strings.

    Null texts have no words; items without words or without an id never occur.
    Rows repeating an item_id are one item.  Repeated document rows stay repeated.
    Empty tables work on either side; other columns are ignored.
    """
    n_hit = F.aggregate(F.zip_with("ends", "starts", lambda end, start: end - start), F.lit(0).cast("long"), lambda a, b: a + b)
    return _hits(docs, benchmark, window, ["doc_id"]).select(
        "kept.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items",
        (F.size("items") > 0).alias("contaminated"))


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``benchmark_hits`` would not call contaminated."""
    return _hits(docs, benchmark, window, docs.columns).where(F.size("items") == 0).select("kept.*")
