"""Groups of documents that share most of their five-word sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.components import components
from visitlens.llm.hashing import SPACE_SEPARATORS, U64, Stretches, WordTable, as_long, mix, spans, text_buffers
from visitlens.llm.shared_files import ScratchTables, written

SHINGLE_WORDS = 5
#: Two documents are linked if they share this percentage of their joint shingles.
LEAST_PERCENT = 75
SKETCH_VALUES = 32
#: Members of an inverted list that all others are compared with first; a search by rare shingles covers the rest.
PIVOTS = 5
#: Sketches of this estimated percentage are compared in full: so far below the limit that a pair at
#: the limit is missed less than once in a billion.
ESTIMATED_PERCENT = 25
_WORDS = WordTable(SPACE_SEPARATORS, fold_case=True)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's shingles; a text of fewer words is one shingle, one without words none."""
    data, offsets = text_buffers(texts)
    for low, high in spans(offsets):
        at = offsets[low:high + 1]
        own = data[at[0]:at[-1]]
        starts, _, rows = _WORDS.split(own, at - at[0])
        stretches = Stretches(_WORDS.hashes(own, starts))
        all_shingles = stretches.rolling(SHINGLE_WORDS) if len(starts) >= SHINGLE_WORDS else np.zeros(0, U64)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(all_shingles[a:b - SHINGLE_WORDS + 1])
            else:
                yield stretches.hashes(np.array([a]), np.array([b])) if b > a else np.zeros(0, U64)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, sketch): a digest of each shingle set and its smallest hashes."""
    names = ["doc_id", "n_shingles", "set_a", "set_b", "sketch"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b, least = [], [], [], []
            for values in shingle_sets(batch.column(1)):
                sizes.append(len(values))
                a.append(values.sum(dtype=U64))
                b.append(mix(values).sum(dtype=U64))
                least.append(values[:SKETCH_VALUES].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), as_long(np.array(a, U64)), as_long(np.array(b, U64)),
                 pa.array(least, pa.list_(pa.int64()))], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def inverted_lists(sets: DataFrame) -> DataFrame:
    """(list, doc_id, n_shingles, lists, members): the lists of retained values that hold several sets.

    A list belongs to two values that follow each other in a sketch.  Two sets of at most
    ``SKETCH_VALUES`` shingles above the limit always share such a list, larger ones but for one
    pair in ten million."""
    lists = sets.selectExpr("doc_id", "n_shingles", "size(sketch) as lists",
                            "explode(transform(slice(sketch, 1, size(sketch) - 1), (v, i) -> xxhash64(v, sketch[i + 1]))) as list")
    sizes = lists.groupBy("list").agg(F.count("*").alias("members")).where("members > 1")
    return lists.join(sizes, "list")


def central_pairs(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member of a list with the list's most central ones.

    Central are those that share most of their own lists, as an original does whose copies were
    edited here and there.  This covers lists of up to ``PIVOTS`` sets; ``outer_pairs`` finds the
    others."""
    central = lists.groupBy("doc_id").agg((F.count("*") / F.first("lists")).alias("central"))
    ranked = lists.join(central, "doc_id").select("list", "doc_id", "central")
    pivots = (ranked.withColumn("rank", F.row_number().over(Window.partitionBy("list").orderBy(F.desc("central"), "doc_id")))
              .where(F.col("rank") <= PIVOTS).select("list", F.col("doc_id").alias("pivot")))
    return (lists.join(pivots, "list").where("doc_id <> pivot")
            .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct())


def exploded(shingles: DataFrame) -> DataFrame:
    """(doc_id, shingle): one row for each shingle of each set."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(1)]
            owners = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(np.concatenate(sets))], names=["doc_id", "shingle"])

    return shingles.mapInArrow(explode, "doc_id long, shingle long")


def rare_shingles(shingles: DataFrame, sizes: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, n, shingle, reach): the rarest shingles of each set, by which any similar set can be found.

    Order the n shingles of a set by the number of sets that have them.  If r of them come before
    the first one that it shares with a partner, the two share at most n - r.  So the partner has at
    most (n - r) * (100 + p) / p - n shingles, p being the limit in percent: the ``reach`` of that
    shingle.  Shingles whose reach is below p percent of n lead nowhere and are left out, and so
    are those that no other set has."""
    counts = write(exploded(shingles).groupBy("shingle").agg(F.count("*").alias("sets"), F.min("doc_id").alias("doc_id")))
    lone = counts.where("sets = 1").groupBy("doc_id").agg(F.count("*").alias("lone"))
    reach = f"(100 + {LEAST_PERCENT}) * (n - {{}}) div {LEAST_PERCENT} - n"
    able = write(sizes.join(lone, "doc_id", "left").selectExpr("doc_id", "n_shingles as n", "coalesce(lone, 0) as lone")
                 .where(f"100 * ({reach.format('lone')}) >= {LEAST_PERCENT} * n"))
    order = Window.partitionBy("doc_id").orderBy("sets", "shingle")
    return (exploded(shingles.join(able, "doc_id", "left_semi")).join(counts.where("sets > 1").select("shingle", "sets"), "shingle")
            .withColumn("place", F.row_number().over(order)).join(able, "doc_id")
            .selectExpr("doc_id", "n", "shingle", f"{reach.format('(lone + place - 1)')} as reach")
            .where(f"100 * reach >= {LEAST_PERCENT} * n"))


def outer_pairs(rare: DataFrame, group: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All pairs (a, b) that may be similar enough and are not connected yet.

    The first shingle that two similar sets share is a rare one of both and reaches the other's
    size.  Sets outside the largest component at a shingle look for partners there: first among the
    sizes that occur, then among the sets of those sizes.  A copy with many edits of its own has its
    edits as rare shingles, which hardly any other copy shares, so few pairs are left of a large group."""
    rare = write(rare.join(group.toDF("doc_id", "component"), "doc_id", "left")
                 .withColumn("component", F.coalesce("component", "doc_id")))
    main = (rare.groupBy("shingle", "component").agg(F.count("*").alias("members")).groupBy("shingle")
            .agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("components"))
            .where("components > 1").select("shingle", "main"))
    sizes = rare.groupBy("shingle", "n").agg(F.max("reach").alias("reach")).alias("s")
    asking = (rare.join(main, "shingle").where("component <> main").alias("x")
              .join(sizes, F.expr("x.shingle = s.shingle and s.n <= x.reach and x.n <= s.reach"))
              .selectExpr("x.*", "s.n as partner_n").alias("x"))
    return (asking.join(rare.alias("y"), F.expr(
        "x.shingle = y.shingle and x.partner_n = y.n and x.n <= y.reach and x.component <> y.component "
        "and (y.component = x.main or x.doc_id < y.doc_id)"))
        .selectExpr("least(x.doc_id, y.doc_id) as a", "greatest(x.doc_id, y.doc_id) as b").distinct())


def estimated(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``estimate``: the percentage of the union's sketch that lies in both; drops hopeless pairs."""
    side = sets.select("doc_id", "n_shingles", "sketch")
    both = (pairs.join(side.toDF("a", "n_a", "sketch_a"), "a").where("n_a > 0").join(side.toDF("b", "n_b", "sketch_b"), "b")
            .where(f"100 * least(n_a, n_b) >= {LEAST_PERCENT} * greatest(n_a, n_b)"))
    # Signed longs sort otherwise than the unsigned hashes, so the sign bit is turned.
    turned = "transform(array_union(sketch_a, sketch_b), v -> v ^ (-9223372036854775807L - 1))"
    union = f"transform(slice(array_sort({turned}), 1, {SKETCH_VALUES}), v -> v ^ (-9223372036854775807L - 1))"
    return (both.withColumn("union", F.expr(union))
            .withColumn("estimate", F.expr("100 * size(array_intersect(array_intersect(union, sketch_a), sketch_b)) / size(union)"))
            .where(F.col("estimate") >= ESTIMATED_PERCENT).select("a", "b", "estimate"))


def verified(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                joint = np.sort(np.concatenate((x, y)), kind="stable")
                shared = int((joint[1:] == joint[:-1]).sum())
                linked.append(100 * shared >= LEAST_PERCENT * (len(joint) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return (pairs.select("a", "b").join(shingles.toDF("a", "set_a"), "a").join(shingles.toDF("b", "set_b"), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"))


def shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the wanted documents."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in shingle_sets(batch.column(1))], pa.binary())], names=["doc_id", "shingles"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .mapInArrow(gather, "doc_id long, shingles binary"))


def links(docs: DataFrame, sets: DataFrame, write: Callable[[DataFrame], DataFrame] = written) -> DataFrame:
    """Pairs that connect the same sets as all pairs above the limit do.

    First each set is compared with the central one whose sketch is most alike, then with the other
    central ones, and at last the members of crowded lists with all that share a rare shingle;
    always only where the two are not connected yet.  ``write`` keeps intermediate tables."""
    lists = write(inverted_lists(sets))
    crowded = write(lists.where(F.col("members") > PIVOTS).select("doc_id", "n_shingles").distinct())
    pairs = write(estimated(central_pairs(lists), sets))
    wanted = pairs.selectExpr("explode(array(a, b)) as doc_id").unionByName(crowded.select("doc_id")).distinct()
    shingles = write(shingles_of(docs, wanted))
    ends = pairs.unionByName(pairs.selectExpr("b as a", "a as b", "estimate"))
    best = (ends.groupBy("a").agg(F.max(F.struct("estimate", -F.col("b"))).alias("best"))
            .select("a", (-F.col("best.col2")).alias("b")).selectExpr("least(a, b) as a", "greatest(a, b) as b").distinct())
    group = write(components(verified(best, shingles), write))
    rest = (pairs.join(best, ["a", "b"], "left_anti")
            .join(group.toDF("a", "group_a"), "a", "left").join(group.toDF("b", "group_b"), "b", "left")
            .where("coalesce(group_a, a) <> coalesce(group_b, b)"))
    group = write(components(group.toDF("a", "b").unionByName(verified(rest, shingles)), write))
    rare = rare_shingles(shingles.join(crowded, "doc_id", "left_semi"), crowded, write)
    outer = outer_pairs(rare, group, write).join(pairs, ["a", "b"], "left_anti")
    return group.toDF("a", "b").unionByName(verified(estimated(outer, sets), shingles))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked if they share at least three quarters of their joint shingles: five words
    in a row, without regard to the case of A-Z.  ``component_id`` is the smallest doc_id (an
    integer) that links lead to; the document that has it is ``kept``.  Equal sets are compared as
    one.  A text that is null or has no words is linked with nothing.  A row without doc_id has no
    component and is kept; repeated rows are all returned."""
    rows = written(sketches(docs))
    filled = rows.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                                                 F.first("sketch").alias("sketch"))
    first = written(first)
    with ScratchTables() as scratch:
        group = written(components(links(docs, first.selectExpr("first_id as doc_id", "n_shingles", "sketch"), scratch.write), scratch.write))
    classes = first.join(group.toDF("first_id", "component"), "first_id", "left").selectExpr(
        "set_a", "set_b", "coalesce(component, first_id) as component")
    return (rows.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.expr("case when doc_id is null then null when n_shingles = 0 then doc_id else component end"))
            .selectExpr("doc_id", "n_shingles", "component_id", "coalesce(doc_id = component_id, true) as kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
