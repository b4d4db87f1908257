"""Finding windows that occur more than once in a corpus, without sending every window.

Texts are dealt into blocks.  In each text, windows in a row that share the same smallest inner
hash (their anchor) form a piece, so equal windows are always in pieces of one anchor.  Each block
asks about its pieces; the answers say which pieces stand elsewhere as a whole, and which only
share their anchor with different pieces and must be compared window by window.

A block asks once for each different piece, however often it holds it.  So a passage that a third
of all texts share makes one row a block, and no task meets a large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.hashing import Stretches, as_long, grouped, sliding_min

BLOCK_BYTES = 8 << 20
#: An anchor with more different pieces than this is settled by counting windows.
MERGED_PIECES = 256

#: Kinds of answers: the piece stands elsewhere; compare its windows; merge it with the others of its anchor.
ELSEWHERE, COMPARE, MERGE = 1, 2, 3

ASK = "block int, key long, content long, value long"
ANSWER = "block int, kind int, content long"


def in_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """The documents with a column ``block``, and how many blocks there are (about ``BLOCK_BYTES`` of text each)."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    return docs.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")), blocks


def pieces(items: np.ndarray, rows: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor, content, first and last-but-one window start of each piece; ``rows``: where each text starts."""
    stretches = Stretches(items)
    lowest = sliding_min(stretches.rolling(anchor) if len(items) >= anchor else items[:0], window - anchor + 1)
    # Windows that begin among the last items of a text reach into the next one.
    inside = np.ones(len(lowest), bool)
    for end in rows[1:].tolist():
        inside[max(0, end - window + 1):end] = False
    for begin, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if end - begin < window:
            inside[begin:end] = False
    same = (lowest[1:] == lowest[:-1]) & inside[1:] & inside[:-1]
    first = np.flatnonzero(inside & ~np.concatenate(([False], same)))
    past = np.flatnonzero(inside & ~np.concatenate((same, [False]))) + 1
    return lowest[first], stretches.hashes(first, past + window - 1), first, past


def settle(asks: DataFrame, parts: int, earliest: bool, merge: bool = False) -> DataFrame:
    """Answers to the blocks' questions.

    earliest: ``value`` is a document's number, and a piece counts as elsewhere if a smaller one has
    it; else ``value`` is a number of occurrences, and any further one counts."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        block, key, content, value = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
        order, starts = grouped(key, content, value)
        # Sorted by value within a piece; its groups start where anchor or content change.
        block, key, content, value = block[order], key[order], content[order], value[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(key)))
        if earliest:
            elsewhere = value > np.repeat(value[starts], sizes)
        else:
            elsewhere = (value == 1) & np.repeat(np.add.reduceat(value, starts) > 1, sizes)
        anchors, contents = np.unique(key[starts], return_counts=True)
        several = contents[np.searchsorted(anchors, key[starts])]
        small = starts[(several > 1) & (several <= MERGED_PIECES)]
        large = starts[several > MERGED_PIECES]
        found = [(np.flatnonzero(elsewhere), ELSEWHERE), (small, MERGE if merge else COMPARE), (large, COMPARE)]
        for rows, kind in found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[rows]), pa.array(np.full(len(rows), kind, np.int32)), pa.array(content[rows])],
                names=["block", "kind", "content"])

    return asks.repartition(parts, "key").mapInArrow(answer, ANSWER)


def ask_rows(block: int, key: np.ndarray, content: np.ndarray, value: np.ndarray) -> pa.Table:
    return pa.table({"block": pa.array(np.full(len(key), block, np.int32)), "key": as_long(key),
                     "content": as_long(content), "value": pa.array(value.astype(np.int64))})


def answers_of(table: pa.Table, kind: int) -> np.ndarray:
    """The contents with one kind of answer, sorted."""
    own = table["kind"].to_numpy() == kind
    return np.sort(table["content"].to_numpy()[own].view(np.uint64))


def with_answers(blocked: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """``work`` on each block of texts together with what was answered to it."""
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)


def covered(first: np.ndarray, past: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches [begin, end) under windows that start in the ranges [first, past); those that overlap or touch are one."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(past[order] + window - 1) if len(order) else past
    new = np.ones(len(first), bool)
    new[1:] = first[1:] > end[:-1]
    return first[new], end[np.flatnonzero(np.append(new[1:], True))] if len(first) else end


def expanded(first: np.ndarray, past: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [first, past), in a row."""
    size = past - first
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
