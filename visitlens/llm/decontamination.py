"""Finds benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlens.llm.columns import set_aside, taken_back
from visitlens.llm.hashing import MARK_SEPARATORS, WordTable, lookup, spans, text_buffers
from visitlens.llm.phrase_index import PhraseIndex

WINDOW_WORDS = 13
#: Text of benchmark items that is sent to the tasks at once.
BLOCK_BYTES = 16 << 20
#: Text of a shard with an index of its own.
SHARD_BYTES = 8 << 20
_WORDS = WordTable(MARK_SEPARATORS, fold_case=True)


class PhraseTable:
    """The word windows of benchmark items, each once, and the items that have it."""

    def __init__(self, names: list[str | None], texts: list[str | None], window: int):
        data, offsets = text_buffers(pa.array(texts, pa.string()))
        starts, _, rows = _WORDS.split(data, offsets)
        hashes = _WORDS.hashes(data, starts)
        self.vocabulary = np.unique(hashes)
        symbols = np.searchsorted(self.vocabulary, hashes) + 1
        owners: dict[tuple[int, ...], set[str]] = {}
        for i, name in enumerate(names):
            own = symbols[rows[i]:rows[i + 1]].tolist()
            for at in range(max(1, len(own) - window + 1) if own else 0):
                owners.setdefault(tuple(own[at:at + window]), set()).update([name] if name is not None else [])
        phrases = sorted(owners, key=len)
        self.owners = [owners[p] for p in phrases]
        self.lengths = np.array([len(p) for p in phrases], np.int64)
        self.by_length = [(int(n), np.flatnonzero(self.lengths == n)) for n in np.unique(self.lengths)]
        self.symbols = [np.array([phrases[i] for i in at], np.int64) for _, at in self.by_length]

    @cached_property
    def shortest(self) -> int:
        return int(self.lengths.min()) if len(self.lengths) else 0

    def find(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and first word of each occurrence in the words of a shard."""
        none = np.zeros(0, np.int64)
        if not self.shortest or not len(hashes):
            return none, none
        known = lookup(self.vocabulary, hashes)
        # Only runs of benchmark words as long as the shortest phrase can hold one.
        edge = known.copy()
        edge[1:] &= ~known[:-1]
        inner = rows[(rows > 0) & (rows < len(known))]
        edge[inner] = known[inner]
        first = np.flatnonzero(edge)
        stop = np.zeros(len(known) + 1, bool)
        stop[-1] = True
        stop[:-1] = ~known | edge
        stops = np.flatnonzero(stop)
        past = stops[np.searchsorted(stops, first, "right")]
        long = past - first >= self.shortest
        first, size = first[long], (past - first)[long]
        if not len(first):
            return none, none
        # Texts in a row, each with a separator behind it.
        ahead = np.concatenate(([0], np.cumsum(size + 1)))
        word = np.arange(ahead[-1]) - np.repeat(ahead[:-1] - first, size + 1)
        symbols = np.searchsorted(self.vocabulary, hashes[np.minimum(word, len(hashes) - 1)]) + 1
        symbols[ahead[1:] - 1] = 0
        index = PhraseIndex(symbols)
        phrase, place = [], []
        for (_, numbers), symbol in zip(self.by_length, self.symbols, strict=True):
            low, high = index.search(symbol)
            count = high - low
            phrase.append(np.repeat(numbers, count))
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place.append(index.locate(np.repeat(low, count) + within))
        return np.concatenate(phrase), word[np.concatenate(place)]


def merge_spans(first: np.ndarray, past: np.ndarray) -> list[dict[str, int]]:
    """Spans that overlap or touch become one."""
    order = np.argsort(first, kind="stable")
    out: list[dict[str, int]] = []
    for a, b in zip(first[order].tolist(), past[order].tolist(), strict=True):
        if out and a <= out[-1]["past"]:
            out[-1]["past"] = max(out[-1]["past"], b)
        else:
            out.append({"first": a, "past": b})
    return out


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text",
                    window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds to each document its number of words, the benchmark items found in it and their word spans.

    Words are runs of letters and digits, without regard to the case of A-Z.  An item is found
    where ``window`` of its words stand in a row, or all of them if it has fewer.  Each shard of
    documents gets an FM-index, and all items are searched for in it.  Items are sent in blocks of
    about ``block_bytes``, one pass for each, so no more is ever in memory.

    Null or empty texts have no words and match nothing; repeated rows are judged alike; a match
    of an item without an id leaves spans but no name; an empty benchmark finds nothing.  Columns
    of the documents named like the new ones are replaced."""
    docs = docs.drop("found_items", "found_spans", "n_words")
    items = benchmark.select(F.col(item).cast("string").alias("name"), F.col(text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    out = docs.selectExpr("*", "cast(null as array<string>) as found_items",
                          "cast(null as array<struct<first:long,past:long>>) as found_spans",
                          "cast(null as long) as n_words")
    schema = StructType(list(out.schema))
    column = docs.columns.index("text")
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == number).collect()
        sent = docs.sparkSession.sparkContext.broadcast(([r.name for r in part], [r.text for r in part]))
        out = out.mapInArrow(_search(sent, column, window), schema)
    return out


def _search(sent, column: int, window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PhraseTable(*sent.value, window)
        for batch in batches:
            data, offsets = text_buffers(batch.column(column))
            items, places, counts = (batch.column(batch.num_columns - 3).to_pylist(),
                                     batch.column(batch.num_columns - 2).to_pylist(), [])
            for low, high in spans(offsets, SHARD_BYTES):
                words = []
                for a, b in spans(offsets[low:high + 1]):
                    at = offsets[low + a:low + b + 1]
                    own = data[at[0]:at[-1]]
                    starts, _, rows = _WORDS.split(own, at - at[0])
                    words.append(_WORDS.hashes(own, starts))
                    counts.append(np.diff(rows))
                rows = np.concatenate(([0], np.cumsum(np.concatenate(counts)[low:high])))
                phrase, place = table.find(np.concatenate(words), rows)
                doc = np.searchsorted(rows, place, "right") - 1
                order = np.argsort(doc, kind="stable")
                cuts = np.flatnonzero(np.diff(doc[order])) + 1
                for group in np.split(order, cuts) if len(order) else []:
                    i = low + int(doc[group[0]])
                    first = place[group] - rows[i - low]
                    past = first + table.lengths[phrase[group]]
                    have = places[i] or []
                    places[i] = merge_spans(np.concatenate((first, np.array([x["first"] for x in have], np.int64))),
                                            np.concatenate((past, np.array([x["past"] for x in have], np.int64))))
                    items[i] = sorted(set(items[i] or []).union(*(table.owners[p] for p in np.unique(phrase[group]))))
            made = [pa.array([x or [] for x in items], batch.schema.field(batch.num_columns - 3).type),
                    pa.array([x or [] for x in places], batch.schema.field(batch.num_columns - 2).type),
                    pa.array(np.concatenate(counts) if counts else [], pa.int64())]
            yield pa.RecordBatch.from_arrays(batch.columns[:-3] + made, names=batch.schema.names)

    return search


N_HIT = "aggregate(found_spans, 0L, (n, s) -> n + s.past - s.first)"
#: A twentieth of the words lies in benchmark passages.
CONTAMINATED = f"{N_HIT} > 0 and 20 * {N_HIT} >= n_words"


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those of which benchmark passages make up a twentieth or more; their columns stay as they were."""
    return benchmark_spans(set_aside(docs), benchmark).where(f"not ({CONTAMINATED})").select(*taken_back(docs.columns))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_spans(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.selectExpr(
        "doc_id", "n_words", f"{N_HIT} as n_hit", "cast(size(found_items) as long) as n_items",
        "sha2(array_join(found_items, ','), 256) as items_sha256", f"{CONTAMINATED} as contaminated")
