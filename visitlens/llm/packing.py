"""Packing of document pieces into as few training sequences as possible."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlens.llm.shared_files import written
from visitlens.llm.token_pieces import SEQUENCE_TOKENS, token_pieces

#: Pieces that one task packs together; a task leaves less than one sequence unfilled on top of the best packing.
GROUP_PIECES = 40_000
#: Underfull bins that exchange among themselves first, which is fast; then all do.
NEAR_BINS = 250


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Bins of piece numbers: longest piece first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_rest: dict[int, list[int]] = defaultdict(list)
    open_rests = np.zeros(room + 1, bool)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[piece]
        step = int(open_rests[size:].argmax())
        if open_rests[size + step]:
            rest = size + step
            number = by_rest[rest].pop()
            open_rests[rest] = bool(by_rest[rest])
        else:
            rest, number = room, len(bins)
            bins.append([])
        bins[number].append(piece)
        by_rest[rest - size].append(number)
        open_rests[rest - size] = True
    return bins


def exchange(bins: list[list[int]], lengths: list[int], room: int) -> list[list[int]]:
    """Empty underfull bins by local search.

    From the emptiest bin on, each underfull one moves a document to any other, swaps one for one,
    or, where neither helps, swaps two for one; always the exchange that raises the sum of squared
    fill most.  A raise means that fuller bins get fuller, until the emptiest hold nothing.  The
    search stops when no bin finds a raise or the rest could not fit into one bin less.  Many bins
    first exchange in parts of ``NEAR_BINS``, then all with all."""
    bins = [list(b) for b in bins]
    # What a partner gives back: one of its documents, or nothing (one entry of size 0 for each bin).
    sizes = np.array([*lengths, *[0] * len(bins)], np.int64)
    place = np.concatenate((np.zeros(len(lengths), np.int64), np.arange(len(bins))))
    for number, members in enumerate(bins):
        place[members] = number
    fill = np.bincount(place, sizes, len(bins)).astype(np.int64)
    for width in (NEAR_BINS, len(bins)):
        while _raise_fill(bins, fill, place, sizes, room, width):
            pass
    return [b for b in bins if b]


def _raise_fill(bins: list[list[int]], fill: np.ndarray, place: np.ndarray, sizes: np.ndarray, room: int, width: int) -> bool:
    """One pass over all underfull bins, each with partners among ``width`` of them; whether any exchange was made."""
    raised = False
    live = np.flatnonzero((fill > 0) & (fill < room))
    live = live[np.argsort(fill[live], kind="stable")]
    spare = int((room - fill[live]).sum())
    parts = -(-len(live) // width) if spare >= room else 0
    for part in (live[i::parts] for i in range(parts)):
        entries = np.flatnonzero(np.isin(place, part))
        for low in part.tolist():
            while fill[low] and spare >= room:
                partners = entries[place[entries] != low]
                found = _best_exchange(bins[low], fill[low], sizes, partners, fill[place[partners]], room)
                if found is None:
                    break
                given, back = found
                other = int(place[back])
                bins[low] = [p for p in bins[low] if p not in given]
                bins[other] += given
                place[given] = other
                if sizes[back]:
                    bins[other].remove(back)
                    bins[low].append(back)
                    place[back] = low
                moved = sizes[given].sum() - sizes[back]
                fill[low] -= moved
                fill[other] += moved
                spare -= 0 if fill[low] else room
                raised = True
    return raised


def _best_exchange(members: list[int], own: int, sizes: np.ndarray, partners: np.ndarray, fills: np.ndarray,
                   room: int) -> tuple[list[int], int] | None:
    """What a bin gives and gets for the largest raise, or None; ``own``: its fill, ``fills``: those of the partners' bins."""
    of_size = {int(sizes[p]): p for p in members}
    singles = {size: [p] for size, p in of_size.items()}
    pairs = {int(sizes[p] + sizes[q]): [p, q] for p in of_size.values() for q in members if p != q}
    for gifts in (singles, pairs):
        most, best = 0, None
        for size, given in gifts.items():
            more = size - sizes[partners]
            raises = np.where((more > 0) & (more <= room - fills), more * (fills - own + more), 0)
            at = int(raises.argmax()) if len(raises) else 0
            if len(raises) and raises[at] > most:
                most, best = raises[at], (given, int(partners[at]))
        if best:
            return best
    return None


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (the place in the sequence, without gaps from 0).

    Pieces are dealt at random into groups of about ``GROUP_PIECES``, each packed in one task, so
    memory is bounded and the loss against one global packing is below one sequence a group.
    Every row gets a place, repeated rows too; an empty table gives an empty table, and columns
    that have the new names already are replaced."""
    pieces = pieces.drop("sequence_id", "offset")
    groups = pieces.count() // GROUP_PIECES + 1
    schema = StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    names = schema.names
    at = pieces.columns.index(length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = list(batches)
        if not sum(b.num_rows for b in held):
            return
        table = pa.Table.from_batches(held).combine_chunks()
        sizes = table.column(at).to_pylist()
        bins = exchange(best_fit(sizes, room), sizes, room)
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        first = TaskContext.get().partitionId() << 32
        for number, members in enumerate(bins):
            used = 0
            for p in members:
                sequence[p], offset[p] = first + number, used
                used += sizes[p]
        out = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from out.rename_columns(names).to_batches()

    return pieces.repartition(groups, F.xxhash64(*pieces.columns)).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most 2048 tokens."""
    return pack(written(token_pieces(docs, vocabulary)))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs every document into training sequences; one row per piece."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


