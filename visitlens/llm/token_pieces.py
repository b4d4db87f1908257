"""Token ids of documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048
#: Encoded words that a Python worker keeps at once.
CACHED_WORDS = 800_000
_CLOSING_MARK = re.compile(r"(?<=[A-Za-z])([,.])(?=\s|$)")


def vocabulary_path(name: str = WORD_VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    The vocabulary drops white space and merges nothing across it, so the ids of a text are
    those of its blank-separated parts in a row.  A comma or full stop between a letter and
    white space is a token of its own, so it is set apart as well.

    Broadcast the encoder itself: a Python worker then keeps it and its words from task to task,
    and frees them when it turns to other work."""

    def __init__(self, vocabulary: bytes):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {"": b""}

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_buffer(self.vocabulary)

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        words = _CLOSING_MARK.sub(r" \1", text).replace("\n", " ").split(" ")
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > CACHED_WORDS:
            # Frequent words were met early, so the later half goes.
            for word in list(known)[CACHED_WORDS // 2:]:
                del known[word]
        new = [w for w in set(words) if w not in known]
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = np.array(encoding.ids, "<u4").tobytes()
        return b"".join(map(known.__getitem__, words))


def token_pieces(docs: DataFrame, vocabulary: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's pieces: (key, piece, start, length, ids_crc32).

    A document is its token ids followed by one end mark; only one longer than
    ``sequence_tokens`` is cut, and only its last piece may be shorter.  Null text counts as
    empty: one piece of one token.  Repeated rows and null keys give pieces of their own."""
    with open(vocabulary or vocabulary_path(), "rb") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    names = [key, "piece", "start", "length", "ids_crc32"]
    width = 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.value
        for batch in batches:
            rows, pieces, lengths, sums = [], [], [], []
            for i, value in enumerate(batch.column(1)):
                ids = encode(value.as_py() or "") + end
                for j, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append(i)
                    pieces.append(j)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            piece = np.array(pieces, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece),
                 pa.array(piece.astype(np.int64) * sequence_tokens), pa.array(lengths, pa.int64()),
                 pa.array(sums, pa.int64())], names=names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")
