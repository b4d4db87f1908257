"""Compressing vectors to one byte for each part, with codebooks trained by active-entry Lloyd rounds.

Every round assigns each part to its nearest codebook entry and moves the entries to the mean of
their parts.  A part remembers its entry and distance; as long as that entry stays in place, only
entries that moved are compared.  All arithmetic is in integers, so results are exact and don't
depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlens.llm.codebooks import nearest, nearest_again
from visitlens.llm.shared_files import WrittenTable

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A component of 1 in whole steps.
STEPS = 1024
#: Distances between vectors of up to this component are exact in 64 bits.
LARGEST = (1 << 24) / STEPS

Codebooks = list[np.ndarray]


def _usable(vector: Column) -> Column:
    """Vectors without null, infinite or undefined components; those beyond the range of the steps go too."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)) & ~F.isnan(x))


def whole_steps(vectors: DataFrame, carried: list[str], vector: str) -> DataFrame:
    """(carried, steps): the carried columns in one struct, and each usable vector as 32-bit integers."""
    rows = vectors.where(_usable(F.col(f"`{vector}`"))).select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("carried"), F.col(f"`{vector}`").alias("vector"))

    def floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            steps = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS).astype("<i4")
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64) * 4
            offsets = pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32))
            cut = pa.BinaryArray.from_buffers(pa.binary(), len(column), [None, offsets, pa.py_buffer(steps)])
            yield pa.RecordBatch.from_arrays([batch.column(0), cut], names=["carried", "steps"])

    return rows.mapInArrow(floor, StructType(rows.schema.fields[:1]).add("steps", "binary"))


def _matrix(column: pa.Array, number: str, width: int) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), number).reshape(len(column), width)


def assign_parts(state: DataFrame, codebooks: Codebooks, moved: np.ndarray | None) -> DataFrame:
    """(carried, steps, code, distances, error) of each vector under the codebooks; ``error`` is the sum of the distances.

    ``moved`` marks the entries that differ from those of the last assignment in ``state``; without
    it, there was none and every part compares all entries."""
    schema = StructType(state.schema.fields[:2]).add("code", "binary").add("distances", "binary").add("error", "long")
    sent = state.sparkSession.sparkContext.broadcast((codebooks, moved))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, changed = sent.value
        width = books[0].shape[1]
        for batch in batches:
            steps = _matrix(batch.column(1), "<i4", PARTS * width).astype(np.int64)
            code, far = np.zeros((len(steps), PARTS), np.uint8), np.zeros((len(steps), PARTS), "<i8")
            if changed is not None:
                last, before = _matrix(batch.column(2), "u1", PARTS).astype(np.int64), _matrix(batch.column(3), "<i8", PARTS)
            for part, book in enumerate(books):
                own = steps[:, part * width:(part + 1) * width]
                code[:, part], far[:, part] = nearest(own, book) if changed is None else nearest_again(
                    own, book, changed[part], last[:, part], before[:, part])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(map(bytes, code), pa.binary()),
                                              pa.array([x.tobytes() for x in far], pa.binary()),
                                              pa.array(far.sum(1))], names=schema.names)

    return state.mapInArrow(assign, schema)


def moved_codebooks(state: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Each entry at the mean of its parts, rounded down; entries without parts stay.

    Each task sums up its rows first; what reaches the driver has one row for each entry."""
    width, entries = codebooks[0].shape[1], len(codebooks[0])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held = np.zeros((PARTS * entries, width), np.int64), np.zeros(PARTS * entries, np.int64)
        for batch in batches:
            steps = _matrix(batch.column(0), "<i4", PARTS * width).reshape(-1, width)
            entry = (_matrix(batch.column(1), "u1", PARTS) + np.arange(PARTS) * entries).ravel()
            held += np.bincount(entry, minlength=len(held))
            order = np.argsort(entry, kind="stable")
            used, first = np.unique(entry[order], return_index=True)
            if len(used):
                sums[used] += np.add.reduceat(steps[order].astype(np.int64), first)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["entry", "held", "sums"])

    # Sums of 32-bit steps fit a long for up to four billion parts of one entry at the largest size, in decimals always.
    total = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(str(i)) for i in range(width)]
    rows = (state.select("steps", "code").mapInArrow(add, "entry long, held long, sums array<long>")
            .groupBy("entry").agg(F.sum("held").alias("held"), *total).collect())
    moved = [book.copy() for book in codebooks]
    for entry, held, *sums in rows:
        moved[entry // entries][entry % entries] = [int(x) // held for x in sums]
    return moved


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", carried: tuple[str, ...] = ()
                     ) -> tuple[DataFrame, Codebooks]:
    """One row for each usable vector, and the codebooks of its four equal parts.

    The rows have ``carried`` (a struct of the id and the carried columns), ``code`` (one byte for
    each part) and ``error``, the squared distance from the coded vector in whole steps.  Codebooks
    start as the parts of the 256 vectors with the smallest ids; equal ids are ordered by their
    vectors, and null ids come last.  Vectors that are null, hold a null, infinite or undefined
    component or one of 16,384 or more, or aren't as long as the first one, are left out."""
    columns = list(dict.fromkeys([vec_id, *carried]))
    steps = whole_steps(vectors, columns, vector)
    first = steps.orderBy(F.col(f"carried.`{vec_id}`").asc_nulls_last(), "steps").limit(ENTRIES).select("steps").collect()
    size = len(first[0].steps) if first else 4 * PARTS
    if size % (4 * PARTS):
        raise ValueError(f"vectors of {size // 4} components can't be cut into {PARTS} equal parts")
    start = np.frombuffer(b"".join(x.steps for x in first if len(x.steps) == size), "<i4").astype(np.int64)
    codebooks = [np.ascontiguousarray(x) for x in start.reshape(-1, PARTS, size // 4 // PARTS).transpose(1, 0, 2)]
    steps = steps.where(F.length("steps") == size)

    state = WrittenTable(assign_parts(steps, codebooks, None))
    for _ in range(ROUNDS):
        after = moved_codebooks(state.rows, codebooks)
        moved = np.array([(new != old).any(1) for new, old in zip(after, codebooks, strict=True)])
        codebooks, last = after, state
        state = WrittenTable(assign_parts(last.rows, codebooks, moved))
        last.remove()
    return state.rows.select("carried", "code", "error"), codebooks


def codebooks_digest(codebooks: Codebooks) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, with its error and that of all vectors with the same label."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), carried=("label",))
    rows = coded.select("carried.vec_id", F.lower(F.hex("code")).alias("code"), "error", F.col("carried.label").alias("label"))
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
