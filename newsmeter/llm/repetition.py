"""Find stretches of text that repeat themselves, and keep each repeated part once.

A run is a longest stretch of words with a period: words that many places apart
are the same.  Runs are found with the suffix automaton of the text.  Its links form
a tree, in which the path from a prefix to the root holds everything that ends there,
and every state knows where its words last ended.  Appending a word recolours one such
path.  States that were coloured together form one segment, kept as a splay tree as in
a link-cut tree, so that a whole segment is read and recoloured at once.  If the
distance between the new and the previous end is no longer than what ends at both, the
part between them stands there twice in a row; that square is then extended to its run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NONE = -1


def suffix_automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Link and longest length of every state, and the state that each prefix reaches; state 0 is the empty one."""
    follow: list[dict[int, int]] = [{}]
    link, length, prefixes = [NONE], [0], [0]
    for word in words:
        state, new = prefixes[-1], len(follow)
        follow.append({})
        link.append(0)
        length.append(length[state] + 1)
        prefixes.append(new)
        while state != NONE and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state == NONE:
            continue
        target = follow[state][word]
        if length[target] > length[state] + 1:  # only its shorter strings also end here: they get a state of their own
            whole, target = target, len(follow)
            follow.append(dict(follow[whole]))
            link.append(link[whole])
            length.append(length[state] + 1)
            link[whole] = target
            while state != NONE and follow[state].get(word) == whole:
                follow[state][word] = target
                state = link[state]
        link[new] = target
    return link, length, prefixes[1:]


class ColouredPaths:
    """The tree of links, cut into segments that were coloured together.

    Each segment is a splay tree ordered by depth.  Its top node carries the colour and
    has the next segment towards the root as ``up``, without being a child there.
    """

    def __init__(self, link: list[int]):
        self.up = list(link)
        self.shallow, self.deep = [NONE] * len(link), [NONE] * len(link)
        self.colour = [NONE] * len(link)

    def _lift(self, node: int) -> None:
        """Put ``node`` above its parent within the segment."""
        up, shallow, deep = self.up, self.shallow, self.deep
        parent = up[node]
        above = up[parent]
        if shallow[parent] == node:
            moved = shallow[parent] = deep[node]
            deep[node] = parent
        else:
            moved = deep[parent] = shallow[node]
            shallow[node] = parent
        if moved != NONE:
            up[moved] = parent
        if above != NONE:
            if shallow[above] == parent:
                shallow[above] = node
            elif deep[above] == parent:
                deep[above] = node
        up[parent], up[node] = node, above
        self.colour[node] = self.colour[parent]

    def _is_top(self, node: int) -> bool:
        parent = self.up[node]
        return parent == NONE or (self.shallow[parent] != node and self.deep[parent] != node)

    def _to_top(self, node: int) -> None:
        while not self._is_top(node):
            parent = self.up[node]
            if not self._is_top(parent):
                straight = (self.shallow[parent] == node) == (self.shallow[self.up[parent]] == parent)
                self._lift(parent if straight else node)
            self._lift(node)

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``node`` to the root; returns (deepest node on the path, old colour) of its segments."""
        segments, below, at = [], NONE, node
        while at != NONE:
            self._to_top(at)
            segments.append((at, self.colour[at]))
            if self.deep[at] != NONE:  # what lies deeper keeps its colour and becomes a segment of its own
                self.colour[self.deep[at]] = self.colour[at]
            self.deep[at] = below
            below, at = at, self.up[at]
        self._to_top(node)
        self.colour[node] = colour
        return segments


def all_runs(words: Sequence[int]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run that is at least two periods long."""
    link, length, prefixes = suffix_automaton(words)
    paths = ColouredPaths(link)
    runs, reached = [], {}  # reached: last word of the latest run of each period
    for end, state in enumerate(prefixes):
        for node, earlier in paths.recolour(state, end):
            period = end - earlier
            if earlier == NONE or period > length[node] or end <= reached.get(period, NONE):
                continue
            start, last = end - 2 * period + 1, end
            while start > 0 and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while last + 1 < len(words) and words[last + 1] == words[last + 1 - period]:
                last += 1
            reached[period] = last
            runs.append((start, last - start + 1, period))
    return runs


def repeated_stretches(words: list[bytes], least: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches that can hold runs of ``least`` words or more.

    At least half of a run lies one period before the rest of it, so each word of the
    run belongs to a sequence of ``least`` / 2 words that the text has twice.  Equal hashes of
    different words can only make stretches longer.
    """
    size = (least + 1) // 2
    if len(words) < least:
        return
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    starts = len(words) - size + 1
    sequence = np.zeros(starts, np.uint64)
    for i in range(size):
        sequence = sequence * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + starts]
    order = np.argsort(sequence)
    twice = np.flatnonzero(sequence[order[1:]] == sequence[order[:-1]])
    if not len(twice):
        return
    edges = np.zeros(len(words) + 1, np.int64)
    found = np.union1d(order[twice], order[twice + 1])
    np.add.at(edges, found, 1)
    np.add.at(edges, found + size, -1)
    covered = np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]]).astype(np.int8)
    for start, end in zip(np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1)):
        if end - start >= least:
            yield int(start), int(end)


def find_runs(words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words and two periods, by start and period."""
    runs = []
    for begin, end in repeated_stretches(words, least):
        numbers: dict[bytes, int] = {}
        stretch = [numbers.setdefault(word, len(numbers)) for word in words[begin:end]]
        runs += [(begin + start, length, period) for start, length, period in all_runs(stretch) if length >= least]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that are left when every run keeps its first period only."""
    drop = bytearray(len(words))
    for start, length, period in runs:
        drop[start + period:start + length] = b"\1" * (length - period)
    return [word for word, dropped in zip(words, drop) if not dropped] if runs else words


def collapse_repetition(docs: DataFrame, least: int = 12) -> DataFrame:
    """One row per document row: doc_id, ``runs``, an array of (start, length, period), and ``text`` without repeats.

    Positions count words from 0; words end at ASCII white space and are joined by one
    space in the result.  A run has at least ``least`` words and two periods.  A null or
    empty text has no runs and an empty result.  Repeated rows stay repeated, no documents
    give an empty result, and other columns are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text"):
                words = text.as_py().split()
                found = find_runs(words, least)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(without_repeats(words, found)).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "text"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(collapse, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                     "runs array<struct<start: long, length: long, period: long>>, text string")
