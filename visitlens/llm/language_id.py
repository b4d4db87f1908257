"""Language identification with one filter that knows every language's n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlens.llm.columns import set_aside, taken_back
from visitlens.llm.hashing import mix, spans, text_buffers

GRAM_BYTES = 4
#: Different n-grams that statistics tell apart.
GRAM_SLOTS = 1 << 20
FILTER_SLOTS = 1 << 22
FILTER_HASHES = 3
#: An n-gram belongs to a language if it is at least this common there...
LEAST_SHARE = 2e-6
#: ...and at least this common beside the language where it is most common.
LEAST_OF_BEST = 0.2
UNDETERMINED = "und"

_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[:97] = _CLEAN[123:128] = 32
_CLEAN[65:91] = np.arange(97, 123)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram number at each byte that starts one, and for each row the number before it.

    Everything but letters reads as one blank; each text begins and ends with one."""
    spaced = np.full(len(data) + len(offsets), 32, np.uint8)
    row = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    spaced[np.arange(len(data)) + row] = _CLEAN[data]
    blank = spaced == 32
    keep = np.ones(len(spaced), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    text = spaced[keep].astype(np.uint32)
    bounds = np.concatenate(([0], np.cumsum(keep)))[offsets + np.arange(len(offsets))]
    size = max(0, len(text) - GRAM_BYTES + 1)
    value = np.zeros(size, np.uint32)
    for j in range(GRAM_BYTES):
        value = (value << np.uint32(8)) | text[j:j + size]
    # Blanks of neighbouring texts are one; an n-gram with a blank inside spans two words.
    inner = np.zeros(size, bool)
    for j in range(1, GRAM_BYTES - 1):
        inner |= text[j:j + size] == 32
    at = np.flatnonzero(~inner)
    number = (mix(value[at].astype(np.uint64)) >> np.uint64(44)).astype(np.int64)
    return number, np.searchsorted(at, bounds)


class LanguageFilter:
    """Bloom filter whose every slot holds one bit for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """counts: how often each language has each n-gram."""
        self.languages = languages
        share = counts / np.maximum(1, counts.sum(1, keepdims=True))
        member = (share >= LEAST_SHARE) & (share >= LEAST_OF_BEST * share.max(0, initial=0))
        self.slices = np.zeros((FILTER_SLOTS, len(languages) + 7 >> 3), np.uint8)
        for number in range(len(languages)):
            for slot in self.slots(np.flatnonzero(member[number])):
                self.slices[slot, number >> 3] |= np.uint8(1 << (number & 7))
        bits = np.unpackbits(self.slices, axis=1, bitorder="little", count=len(languages))
        #: How likely a language seems to hold an n-gram that it lacks.
        self.false_rate = bits.mean(0) ** FILTER_HASHES

    @staticmethod
    def slots(gram: np.ndarray) -> list[np.ndarray]:
        return [(mix(gram.astype(np.uint64) + np.uint64((j + 1) << 32)) % np.uint64(FILTER_SLOTS)).astype(np.int64)
                for j in range(FILTER_HASHES)]

    def containing(self, gram: np.ndarray) -> np.ndarray:
        """The languages of each n-gram as bits."""
        slots = self.slots(gram)
        out = self.slices[slots[0]]
        for slot in slots[1:]:
            out = out & self.slices[slot]
        return out

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language holds."""
        number, rows = grams(data, offsets)
        masks = self.containing(number)
        size = np.maximum(1, np.diff(rows))
        out = np.zeros((len(rows) - 1, len(self.languages)))
        for i in range(len(self.languages)):
            held = np.concatenate(([0], np.cumsum(masks[:, i >> 3] >> np.uint8(i & 7) & np.uint8(1), dtype=np.int64)))
            seen = (held[rows[1:]] - held[rows[:-1]]) / size
            out[:, i] = np.clip((seen - self.false_rate[i]) / (1 - self.false_rate[i]), 0, 1)
        return out


def fit_language_filter(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Learn the n-grams of each language from all labelled texts; rows without text or language are left out.

    Each task sums up its texts first.  What reaches the driver has at most one number for each
    language and n-gram slot, whatever the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_buffers(pc.utf8_lower(batch.column(0)))
            langs = np.array(batch.column(1).to_pylist(), object)
            for low, high in spans(offsets):
                at = offsets[low:high + 1]
                number, rows = grams(data[at[0]:at[-1]], at - at[0])
                own = np.repeat(langs[low:high], np.diff(rows))
                for name in set(langs[low:high]):
                    sums.setdefault(name, np.zeros(GRAM_SLOTS, np.int64))
                    sums[name] += np.bincount(number[own == name], minlength=GRAM_SLOTS)
        for name, n in sums.items():
            slot = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(slot), pa.string()), pa.array(slot), pa.array(n[slot])],
                                             names=["lang", "slot", "n"])

    counted = (labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
               .mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(pc.unique(counted["lang"]).to_pylist())
    table = np.zeros((len(names), GRAM_SLOTS), np.int64)
    if counted.num_rows:
        row = pc.index_in(counted["lang"], pa.array(names)).to_numpy()
        table[row, counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return LanguageFilter(names, table)


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``held`` (0 to 1).

    The language that holds the largest share of a text's n-grams wins, the first in order of name
    on a tie.  ``held`` is that share, and the score is its part of all languages' shares.  A null text, one without any letter
    and every text under a model without languages gets ``und`` with score 0.  Columns that have
    the new names already are replaced."""
    docs = docs.drop("lang_pred", "score", "held")
    schema = StructType(list(docs.schema)).add("lang_pred", "string").add("score", "double").add("held", "double")
    names, column = schema.names, docs.columns.index(text)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            data, offsets = text_buffers(pc.utf8_lower(batch.column(column)))
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(column), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score, held = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for low, high in spans(offsets) if known.languages else ():
                at = offsets[low:high + 1]
                shares = known.shares(data[at[0]:at[-1]], at - at[0])
                best[low:high] = shares.argmax(1)
                held[low:high] = shares.max(1)
                score[low:high] = held[low:high] / np.maximum(shares.sum(1), 1e-9)
            lang = [known.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered & bool(known.languages), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(np.where(lettered, score, 0.0)),
                 pa.array(np.where(lettered, held, 0.0))], names=names)

    return docs.mapInArrow(identify, schema)


#: Rows by which the model is judged, never learned from.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


#: A text in a language that was learned has about all of its n-grams in it, one in another language few.
LEAST_HELD = 0.25


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in a language that the filter learned from them, with their columns as they were.

    Texts that are null or have no letter go, and so do those of which no learned language holds a
    fair share of n-grams.  If no document has a language, nothing can be learned and every text
    with a letter stays."""
    model = fit_language_filter(docs.where(f"not ({HELD_OUT})"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified = identify_languages(set_aside(docs), model)
    return identified.where((F.col("lang_pred") != UNDETERMINED) & (F.col("held") >= LEAST_HELD)).select(*taken_back(docs.columns))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language_filter(docs.where(f"not ({HELD_OUT})"))
    return identify_languages(docs.selectExpr("doc_id", f"{HELD_OUT} as held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
