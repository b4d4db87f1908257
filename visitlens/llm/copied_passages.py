"""Removing passages that an earlier document holds already.

A word is copied if it lies in a sequence of 13 words that an earlier document holds.  Sequences are
compared by their hashes, in blocks of documents that ask about all of theirs at once.  Copied
sequences that overlap or touch are removed as one passage, even if they come from different documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlens.llm import shared_windows as shared
from visitlens.llm.columns import set_aside, taken_back
from visitlens.llm.hashing import SPACE_SEPARATORS, Stretches, WordTable, grouped, lookup, spans, text_buffers
from visitlens.llm.shared_files import written

FACTOR_WORDS = 13
ANCHOR_WORDS = 4
#: Words whose windows are hashed at once.
PART_WORDS = 1 << 17
_WORDS = WordTable(SPACE_SEPARATORS, fold_case=False)
NO_NUMBER = np.iinfo(np.int64).max


class ParsedBlock:
    """The words of a block's documents and their pieces."""

    def __init__(self, table: pa.Table):
        self.data, self.offsets = text_buffers(table["text"])
        none, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        found, counts, before = [(none, hashes, hashes, hashes, none, none)], [np.zeros(1, np.int64)], 0
        for low, high in spans(self.offsets):
            at = self.offsets[low:high + 1]
            own = self.data[at[0]:at[-1]]
            starts, _, rows = _WORDS.split(own, at - at[0])
            words = _WORDS.hashes(own, starts)
            key, content, first, past = shared.pieces(words, rows, FACTOR_WORDS, ANCHOR_WORDS)
            found.append((starts + at[0], words, key, content, first + before, past + before))
            counts.append(np.diff(rows))
            before += len(words)
        self.starts, self.words, self.key, self.content, self.first, self.past = (np.concatenate(x) for x in zip(*found, strict=True))
        self.rows = np.cumsum(np.concatenate(counts))
        self.number = pc.fill_null(table["doc_id"].cast(pa.int64()), int(NO_NUMBER)).to_numpy()
        self.holder = self.documents(self.first)

    def documents(self, at: np.ndarray) -> np.ndarray:
        """The number of the document that holds each of these words."""
        return self.number[np.searchsorted(self.rows, at, "right") - 1]

    def windows(self, at: np.ndarray) -> np.ndarray:
        """The hash of the window at each of these words, which are in order; some words at a time, to save memory."""
        out = np.empty(len(at), np.uint64)
        for low in range(0, len(self.words), PART_WORDS):
            some = slice(*np.searchsorted(at, (low, low + PART_WORDS)))
            own = at[some] - low
            out[some] = Stretches(self.words[low:low + PART_WORDS + FACTOR_WORDS]).hashes(own, own + FACTOR_WORDS)
        return out

    def earliest(self, *keys: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One row for each different key, the one with the smallest value; and that value for every row."""
        order, _ = grouped(*keys, value)
        new = np.ones(len(order), bool)
        if len(order):
            new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
        starts = np.flatnonzero(new)
        least = np.empty(len(order), value.dtype)
        least[order] = np.repeat(value[order[starts]], np.diff(np.append(starts, len(order))))
        return order[starts], least

    def compared(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and document of each window that is looked up on its own."""
        own = np.flatnonzero(lookup(shared.answers_of(answers, shared.COMPARE), self.content))
        own = own[self.holder[own] == self.earliest(self.content, value=self.holder)[1][own]] if len(own) else own
        at = shared.expanded(self.first[own], self.past[own])
        return at, self.windows(at), self.documents(at)


def _number(table: pa.Table) -> int:
    return table["block"][0].as_py()


def _ask_pieces(table: pa.Table) -> pa.Table:
    parsed = ParsedBlock(table)
    one, _ = parsed.earliest(parsed.key, parsed.content, value=parsed.holder)
    return shared.ask_rows(_number(table), parsed.key[one], parsed.content[one], parsed.holder[one])


def _ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
    if not table.num_rows or not answers.num_rows:
        return shared.ask_rows(0, *(np.zeros(0, np.int64),) * 3)
    parsed = ParsedBlock(table)
    _, window, document = parsed.compared(answers)
    one, _ = parsed.earliest(window, value=document)
    return shared.ask_rows(_number(table), window[one], window[one], document[one])


def _remove(schema_names: list[str]):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        parsed = ParsedBlock(table)
        windows = answers.filter(pc.equal(answers["kind"], -shared.ELSEWHERE))
        # A piece is copied if another block or this one has it in an earlier document.
        _, least = parsed.earliest(parsed.content, value=parsed.holder)
        copied = (parsed.holder > least) | lookup(shared.answers_of(answers, shared.ELSEWHERE), parsed.content)
        at, window, document = parsed.compared(answers)
        _, first = parsed.earliest(window, value=document)
        again = (document > first) | lookup(shared.answers_of(windows, -shared.ELSEWHERE), window)
        factors = shared.covered(np.concatenate((parsed.first[copied], at[again])),
                                 np.concatenate((parsed.past[copied], at[again] + 1)), FACTOR_WORDS)
        gone = np.zeros(len(parsed.words), bool)
        gone[shared.expanded(*factors)] = True
        removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[parsed.rows])
        texts = table["text"].combine_chunks()
        changed = removed > 0
        kept = []
        for i in np.flatnonzero(changed):
            low, high, end = parsed.rows[i], parsed.rows[i + 1], parsed.offsets[i + 1]
            own, starts = gone[low:high], np.append(parsed.starts[low:high], end)
            edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).astype(np.int8)))
            cuts = np.concatenate(([parsed.offsets[i]], starts[edges], [end])).tolist()
            kept.append(b"".join(parsed.data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2], strict=True)).decode())
        texts = pc.replace_with_mask(texts, pa.array(changed), pa.array(kept, texts.type)) if kept else texts
        out = table.set_column(table.schema.get_field_index("text"), "text", texts).drop_columns(["block"])
        return (out.append_column("n_words", pa.array(np.diff(parsed.rows)))
                .append_column("n_removed", pa.array(removed.astype(np.int64))).select(schema_names))

    return remove


def remove_copied_passages(docs: DataFrame) -> DataFrame:
    """Takes out of each text the words of every copied passage of 13 or more words.

    A passage is copied if a document with a smaller doc_id (an integer) holds it; this is judged on
    the texts as they come in.  Adds ``n_words`` and ``n_removed``; what stays of a text keeps its
    spacing.  Null texts stay null and have no words.  A null doc_id counts as larger than any
    other.  Rows with one doc_id are not copies of each other.  Columns that have the new names
    already are replaced."""
    docs = docs.drop("n_words", "n_removed")
    return _without_copies(set_aside(docs)).select(*taken_back(docs.columns), "n_words", "n_removed")


def _without_copies(docs: DataFrame) -> DataFrame:
    """Documents as ``set_aside`` gives them, with ``n_words`` and ``n_removed``."""
    blocked, blocks = shared.in_blocks(docs)
    texts = blocked.select("block", "doc_id", "text")
    parts = blocks // 2 + 1
    pieces = written(shared.settle(texts.groupBy("block").applyInArrow(_ask_pieces, shared.ASK), parts, earliest=True))
    asked = shared.with_answers(texts, pieces.where(F.col("kind") == shared.COMPARE), _ask_windows, shared.ASK)
    windows = shared.settle(asked, parts, earliest=True).withColumn("kind", -F.col("kind"))
    schema = StructType(list(docs.schema)).add("n_words", "long").add("n_removed", "long")
    return shared.with_answers(blocked, pieces.unionByName(windows), _remove(schema.names), schema)


def without_copied_passages(docs: DataFrame) -> DataFrame:
    """The documents without copied passages; those of which nothing is left go.

    ``n_chars`` follows the text if the documents have it; all other columns stay as they were."""
    kept = _without_copies(set_aside(docs)).where("n_removed = 0 or n_removed < n_words").select(*taken_back(docs.columns))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def copied_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one holds already, and a digest of those that stay."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \x09-\x0D]+", " "))
    return remove_copied_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
