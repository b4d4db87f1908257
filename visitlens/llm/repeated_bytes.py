"""Removing every byte that lies in a long string that the corpus holds more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlens.llm import shared_windows as shared
from visitlens.llm.bwt_merge import repeated_windows
from visitlens.llm.hashing import BYTE_VALUES, Stretches, grouped, lookup, spans, text_buffers
from visitlens.llm.shared_files import written

REPEATED_BYTES = 200
ANCHOR_BYTES = 64
#: Anchor of the parts into which pieces are cut where very many differ.
PART_ANCHOR_BYTES = 180
#: Bytes of pieces whose transforms one step merges.
MERGED_BYTES = 1 << 20
PIECE = "block int, key long, content long, piece binary"
RANGE = f"{shared.ANSWER}, first int, past int"
#: More kinds of answers: a window that occurs elsewhere; a range of such windows in a piece; a part of a
#: piece that stands elsewhere; one to be compared window by window.
WINDOW_ELSEWHERE, WINDOWS_ELSEWHERE, PART_ELSEWHERE, PART_COMPARE = 4, 5, 6, 7


class ByteBlock:
    """The texts of a block as bytes, and their pieces."""

    def __init__(self, table: pa.Table):
        self.data, self.offsets = text_buffers(table["text"])
        found = [(np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2]
        for low, high in spans(self.offsets):
            rows = self.offsets[low:high + 1]
            items = BYTE_VALUES[self.data[rows[0]:rows[-1]]]
            key, content, first, past = shared.pieces(items, rows - rows[0], REPEATED_BYTES, ANCHOR_BYTES)
            found.append((key, content, first + rows[0], past + rows[0]))
        self.key, self.content, self.first, self.past = (np.concatenate(x) for x in zip(*found, strict=True))
        order, starts = grouped(self.key, self.content)
        counts = np.diff(np.append(starts, len(order)))
        #: One piece of each content, and how many the block has of each.
        self.one, self.count = order[starts], counts
        self.copies = np.empty(len(order), np.int64)
        self.copies[order] = np.repeat(counts, counts)

    def held_twice(self) -> np.ndarray:
        """Start of each window that its own piece holds at another place too."""
        out = [np.zeros(0, np.int64)]
        reach = REPEATED_BYTES - ANCHOR_BYTES
        for low, high in spans(self.offsets):
            begin, end = self.offsets[low], self.offsets[high]
            own = slice(*np.searchsorted(self.first, (begin, end)))
            first, past, key = self.first[own] - begin, self.past[own] - begin, self.key[own]
            if not len(first):
                continue
            stretches = Stretches(BYTE_VALUES[self.data[begin:end]])
            # That takes a piece with its anchor at two places.
            inner = stretches.rolling(ANCHOR_BYTES)[shared.expanded(first, past + reach)]
            sizes = past + reach - first
            anchors = np.add.reduceat(inner == np.repeat(key, sizes), np.cumsum(sizes) - sizes, dtype=np.int64)
            at = shared.expanded(first[anchors > 1], past[anchors > 1])
            _, number, count = np.unique(stretches.hashes(at, at + REPEATED_BYTES), return_inverse=True, return_counts=True)
            out.append(at[count[number] > 1] + begin)
        return np.concatenate(out)

    def named(self, answers: pa.Table, kind: int) -> np.ndarray:
        """One piece of each content that got this answer."""
        return self.one[lookup(shared.answers_of(answers, kind), self.content[self.one])]

class Parts:
    """Shorter stretches of the pieces that share an anchor with very many others."""

    def __init__(self, own: ByteBlock, answers: pa.Table):
        chosen = own.named(answers, shared.COMPARE)
        first, end = own.first[chosen], own.past[chosen] + REPEATED_BYTES - 1
        rows = np.concatenate(([0], np.cumsum(end - first)))
        items = BYTE_VALUES[own.data[shared.expanded(first, end)]]
        self.stretches = Stretches(items)
        self.key, self.content, self.first, self.past = shared.pieces(items, rows, REPEATED_BYTES, PART_ANCHOR_BYTES)
        #: What to add for the place in the block.
        self.shift = (first - rows[:-1])[np.searchsorted(rows, self.first, "right") - 1]
        self.one, self.copies = counted(self.content)

    def windows(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Place in the block and hash of each window that is counted on its own; one row a hash, and how many each has."""
        own = self.one[lookup(shared.answers_of(answers, PART_COMPARE), self.content[self.one])]
        at = shared.expanded(self.first[own], self.past[own])
        window = self.stretches.hashes(at, at + REPEATED_BYTES)
        return (at + np.repeat(self.shift[own], self.past[own] - self.first[own]), window, *counted(window))


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different value, and for every place how often its value occurs."""
    _, one, number, count = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    return one, count[number]


def _block(table: pa.Table) -> int:
    return table["block"][0].as_py() if table.num_rows else 0


def _ask_pieces(table: pa.Table) -> pa.Table:
    own = ByteBlock(table)
    return shared.ask_rows(_block(table), own.key[own.one], own.content[own.one], own.count)


def _ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
    if not table.num_rows or not answers.num_rows:
        return shared.ask_rows(0, *(np.zeros(0, np.int64),) * 3)
    _, window, one, count = Parts(ByteBlock(table), answers).windows(answers)
    return shared.ask_rows(_block(table), window[one], window[one], count[one])


def _ask_further(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Pieces to merge with others of their anchor, with their bytes; and parts of pieces, without."""
    if not table.num_rows or not answers.num_rows:
        return pa.Table.from_batches([], pa.schema([("block", pa.int32()), ("key", pa.int64()), ("content", pa.int64()),
                                                    ("value", pa.int64()), ("piece", pa.binary())]))
    own = ByteBlock(table)
    merged = own.named(answers, shared.MERGE)
    piece = [own.data[a:b + REPEATED_BYTES - 1].tobytes() for a, b in zip(own.first[merged], own.past[merged], strict=True)]
    rows = shared.ask_rows(_block(table), own.key[merged], own.content[merged], np.zeros(len(merged), np.int64))
    parts = Parts(own, answers)
    asked = shared.ask_rows(_block(table), *(x[parts.one] for x in (parts.key, parts.content, parts.copies)))
    return pa.concat_tables([rows.append_column("piece", pa.array(piece, pa.binary())),
                             asked.append_column("piece", pa.nulls(len(asked), pa.binary()))])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the transforms of pieces, some anchors at a time."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).sort_by([("key", "ascending"), ("content", "ascending")]).combine_chunks()
    key = table["key"].to_numpy()
    pieces = table["piece"].chunk(0).cast(pa.large_binary())
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)
    bounds = np.append(np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))), len(key))
    for low, high in spans(offsets[bounds], MERGED_BYTES):
        low, high = int(bounds[low]), int(bounds[high])
        sizes = np.diff(offsets[low:high + 1])
        found = repeated_windows(data[offsets[low]:offsets[high]], sizes, REPEATED_BYTES)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], found, [False])).astype(np.int8)))
        first, past = edges[::2], edges[1::2]
        piece = np.searchsorted(np.cumsum(sizes), first, "right")
        begin = (np.cumsum(sizes) - sizes)[piece]
        yield pa.RecordBatch.from_arrays(
            [table["block"].chunk(0).take(pa.array(piece + low)), pa.array(np.full(len(piece), WINDOWS_ELSEWHERE, np.int32)),
             table["content"].chunk(0).take(pa.array(piece + low)), pa.array((first - begin).astype(np.int32)),
             pa.array((past - begin).astype(np.int32))], names=["block", "kind", "content", "first", "past"])


def _remove(names: list[str]):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = ByteBlock(table)
        whole = (own.copies > 1) | lookup(shared.answers_of(answers, shared.ELSEWHERE), own.content)
        parts = Parts(own, answers)
        again = (parts.copies > 1) | lookup(shared.answers_of(answers, PART_ELSEWHERE), parts.content)
        at, window, _, count = parts.windows(answers)
        at = at[(count > 1) | lookup(shared.answers_of(answers, WINDOW_ELSEWHERE), window)]
        ranges = answers.filter(pc.equal(answers["kind"], WINDOWS_ELSEWHERE))
        order = np.argsort(own.content[own.one])
        sorted_content = own.content[own.one][order]
        base = own.first[own.one[order[np.searchsorted(sorted_content, ranges["content"].to_numpy().view(np.uint64))]]] \
            if len(ranges) else np.zeros(0, np.int64)
        at = np.concatenate((at, own.held_twice()))
        first = np.concatenate((own.first[whole], (parts.first + parts.shift)[again], at, base + ranges["first"].to_numpy())).astype(np.int64)
        past = np.concatenate((own.past[whole], (parts.past + parts.shift)[again], at + 1, base + ranges["past"].to_numpy())).astype(np.int64)
        document = np.searchsorted(own.offsets, first, "right") - 1
        # A gap between texts keeps removed runs of neighbours apart.
        begin, end = shared.covered(first + document, past + document, REPEATED_BYTES)
        document = np.searchsorted(own.offsets + np.arange(len(own.offsets)), begin, "right") - 1
        begin, end = begin - document, end - document
        rows = table.num_rows
        removed = np.bincount(document, end - begin, rows).astype(np.int64)
        runs = np.bincount(document, minlength=rows)
        ahead = np.concatenate(([0], np.cumsum(runs)))
        kept = []
        for i in range(rows):
            a, b = ahead[i], ahead[i + 1]
            cuts = np.empty(2 * (b - a) + 2, np.int64)
            cuts[0], cuts[-1], cuts[1:-1:2], cuts[2:-1:2] = own.offsets[i], own.offsets[i + 1], begin[a:b], end[a:b]
            kept.append(b"".join([own.data[x:y].tobytes() for x, y in zip(cuts[::2].tolist(), cuts[1::2].tolist(), strict=True)]))
        out = table.drop_columns(["block"])
        for name, column in (("n_bytes", np.diff(own.offsets)), ("n_removed", removed), ("n_spans", runs.astype(np.int64))):
            out = out.append_column(name, pa.array(column))
        return out.append_column("kept", pa.array(kept, pa.binary())).select(names)

    return remove


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Takes out of each text all bytes of strings of 200 bytes that start at another place too.

    Both places may lie in one text, and may overlap; strings do not cross texts.  Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the other bytes; these need not be valid
    UTF-8.  Null texts count as empty; every row, repeated ones too, counts as a text of its own.
    Columns that have the new names already are replaced.

    Blocks first ask which of their pieces stand elsewhere as a whole.  Different pieces with one
    anchor are settled by merging Burrows-Wheeler transforms; where an anchor has more than
    ``MERGED_PIECES`` different ones, shorter parts of them and then single windows are counted
    instead, so that they spread over all tasks."""
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept", "block")
    blocked, blocks = shared.in_blocks(docs)
    texts = blocked.select("block", "text")
    parts = blocks // 4 + 1
    answers = written(shared.settle(texts.groupBy("block").applyInArrow(_ask_pieces, shared.ASK), parts, earliest=False, merge=True))
    open_kinds = answers.where(F.col("kind") != shared.ELSEWHERE)
    further = written(shared.with_answers(texts, open_kinds, _ask_further, f"{shared.ASK}, piece binary"))
    merged = (further.where("piece is not null").select("block", "key", "content", "piece")
              .repartition(parts, "key").mapInArrow(_merge, RANGE))
    asked = further.where("piece is null").drop("piece")
    parted = written(shared.settle(asked, parts, earliest=False)
                     .withColumn("kind", F.expr(f"if(kind = {shared.ELSEWHERE}, {PART_ELSEWHERE}, {PART_COMPARE})")))
    left = answers.where(F.col("kind") == shared.COMPARE).unionByName(parted.where(F.col("kind") == PART_COMPARE))
    windows = (shared.settle(shared.with_answers(texts, left, _ask_windows, shared.ASK), parts, earliest=False)
               .where(F.col("kind") == shared.ELSEWHERE).withColumn("kind", F.lit(WINDOW_ELSEWHERE)))
    none = F.lit(None).cast("int")
    known = answers.unionByName(parted).unionByName(windows).withColumns({"first": none, "past": none}).unionByName(merged)
    schema = StructType(list(docs.schema)).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return shared.with_answers(blocked, known, _remove(schema.names), schema)


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats within the corpus, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
