"""Mixing sources to target weights by pivotal dependent rounding.

A source's target asks for a fractional number of copies of each of its documents.  The whole
copies are taken as they are.  Of the rest, documents meet in pairs: words move from one to the
other, at random and without changing their sum, until one of the two is taken whole or not at
all.  The other goes on to its next pair.  Documents are dealt to small groups; what a group
leaves undecided, one document at most, meets the leavings of other groups a level higher, up to
one group for each source.  So no task ever holds a whole source, however large.

A document too large for the words of one small group would stay undecided to the end and make its
source miss the target.  So the few that hold more than a 256th of their source come first, the
largest at the start, and each meets all smaller ones together.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.shared_files import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MOST_COPIES = 3
#: How many documents, or leavings of groups, meet in one group on average.
GROUP = 64
#: A document with more than this part of its source's words is large, so a source has fewer of them than this.
LARGE = 256
#: Parts that a word is split into while documents exchange fractions of copies.
WORD_PARTS = 1 << 10


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, documents, source_size, target): how many words the mix takes from each source.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null last, get the weights
    in turn and share the total size by them.  A target ends at ``most`` times its source's size;
    the others share the excess by weight.  Sources are sorted by the share at which they reach
    that end, so running sums tell which of them do.  One row per source is sorted in one task."""
    sources = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.select("*", weight.cast("double").alias("weight"), (F.lit(most) * F.col("source_size")).alias("end"))
    order = Window.orderBy(F.col("end") / F.col("weight"), "weight")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    share = (total - F.coalesce(F.sum("end").over(before), F.lit(0))) / F.sum("weight").over(onward)
    sources = sources.select("*", total.alias("total"), (share * F.col("weight") >= F.col("end")).alias("full"))
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("end")).otherwise(0)).over(everything)
    shared = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("end").cast("double")).otherwise(rest * F.col("weight") / shared)
    return sources.select("source", "documents", "source_size", target.alias("target"))


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long")


def _of_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with the columns of their source, which ``sources`` calls ``named``."""
    both = rows.join(sources, F.col("source").eqNullSafe(F.col("named")), how)
    return both.drop("named") if how == "inner" else both


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _moved(gain: Column, loss: Column, drawn: Column) -> Column:
    """Words that the first of a pair gains; a gain comes up as often as a loss is large, so none is expected."""
    return F.when(F.pmod(drawn, F.greatest(gain + loss, F.lit(1))) < loss, gain).otherwise(-loss)


def _meet_smaller(seed: int):
    """A large document against all smaller ones of its source, which together are to have ``mass`` of their ``room``.

    Where these can make up for the document in one direction only, words move in that one: a document
    left undecided now would stay so, and its source would miss the target by up to half of it."""

    def step(state: Column, member: Column) -> Column:
        room = state["room"] - member["room"]
        even = F.round(state["mass"] / F.greatest(state["room"], F.lit(1)) * member["room"]).cast("long")
        own = F.least(F.greatest(even, state["mass"] - room, F.lit(0)), member["room"], state["mass"])

        def settle(own: Column) -> Column:
            others = state["mass"] - own
            gain, loss = F.least(member["room"] - own, others), F.least(own, room - others)
            whole, gone = gain == member["room"] - own, loss == own
            moved = F.when(whole & ~gone, gain).when(gone & ~whole, -loss).otherwise(
                _moved(gain, loss, F.xxhash64(F.lit(seed), member["doc_id"], own)))
            return _let(own + moved, lambda mass: F.struct(
                room.alias("room"), (state["mass"] - mass).alias("mass"),
                F.concat(state["done"], F.array(member.withField("mass", mass))).alias("done")))

        return _let(own, settle)

    return step


def _meet_next(seed: int):
    """The undecided document ``held`` against the next one."""
    decided = lambda x: (x["mass"] == 0) | (x["mass"] == x["room"])

    def step(state: Column, other: Column) -> Column:
        held = state["held"]
        gain = F.least(held["room"] - held["mass"], other["mass"])
        loss = F.least(held["mass"], other["room"] - other["mass"])
        drawn = F.xxhash64(F.lit(seed), held["doc_id"], held["mass"], other["doc_id"], other["mass"])

        def settle(pair: Column) -> Column:
            first, second = pair["first"], pair["second"]
            nobody = second.withField("mass", F.lit(0).cast("long")).withField("room", F.lit(0).cast("long"))
            done = F.filter(F.array(first, second), lambda x: decided(x) & (x["room"] > 0))
            return F.struct(F.when(~decided(first), first).when(~decided(second), second).otherwise(nobody).alias("held"),
                            F.concat(state["done"], done).alias("done"))

        return _let(_moved(gain, loss, drawn), lambda moved: _let(F.struct(
            held.withField("mass", held["mass"] + moved).alias("first"),
            other.withField("mass", other["mass"] - moved).alias("second")), settle))

    return step


def _largest_first(seed: int) -> Column:
    """All members of a group, in an order that doesn't depend on how rows arrive."""
    order = F.struct((-F.col("member.room")).alias("size"), F.xxhash64(F.lit(seed), "member.doc_id").alias("draw"), "member")
    return F.transform(F.sort_array(F.collect_list(order)), lambda x: x["member"])


def draw_copies(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0, doc_id: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies.

    ``size`` is the number of words; a null text has none.  Documents without words get no copies,
    since they change no total.  Each source misses its target by half a small document at most, unless
    large ones leave it no choice.  Rows that
    are equal in doc_id, source and size are drawn together and get equal copies; a null doc_id is a
    value like any other.  The same documents and seed give the same draw."""
    sizes = written(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"), _words(text).alias("size")))
    targets = written(source_targets(sizes, weights, most))

    # Each source takes ``copies`` of every document and one more of some: ``mass`` of its ``room`` in parts of words.
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    copies = F.least(F.floor(wanted), F.lit(most)).cast("int")
    room = F.col("source_size") * WORD_PARTS
    mass = F.when(copies < most, F.least(F.round((wanted - copies) * room).cast("long"), room)).otherwise(0)
    sources = targets.select(F.col("source").alias("named"), "source_size", "target", copies.alias("copies"), room.alias("room"),
                             mass.cast("long").alias("mass"))

    units = _of_source(sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), sources.select("named", "room", "mass"))
    words = F.col("size") * F.col("rows") * WORD_PARTS
    member = lambda mass: F.struct("doc_id", "size", "rows", mass.cast("long").alias("mass"), words.alias("room")).alias("member")
    no_members = F.filter("members", lambda x: F.lit(False)).alias("done")

    large = units.where(words * LARGE > F.col("room")).select("source", "room", "mass", member(F.lit(0)))
    large = large.groupBy("source", "room", "mass").agg(_largest_first(seed).alias("members"))
    met = written(large.select(F.col("source").alias("named"), F.aggregate(
        "members", F.struct("room", "mass", no_members), _meet_smaller(seed)).alias("met")))
    drawn = [met.select(F.col("named").alias("source"), F.explode("met.done").alias("member"))]

    left = met.select(F.col("named").alias("source"), F.col("met.room").alias("left"), F.col("met.mass").alias("mass_left"))
    left = _of_source(left, sources.select("named", "room", "mass"), "right").select(
        "named", F.coalesce("left", "room").alias("room"), F.coalesce("mass_left", "mass").alias("mass"))
    small = _of_source(units.where(words * LARGE <= F.col("room")).drop("room", "mass"), left)
    small = small.select("source", member(F.least(F.round(F.col("mass") / F.greatest("room", F.lit(1)) * words), words)))
    undecided = (F.col("member.mass") > 0) & (F.col("member.mass") < F.col("member.room"))
    drawn.append(small.where(~undecided))

    levels, most_documents = 1, targets.agg(F.max("documents")).first()[0] or 0
    while GROUP ** levels < most_documents:
        levels += 1
    slot = F.pmod(F.xxhash64(F.lit(seed), "member.doc_id", "member.size"), F.lit(GROUP ** levels))
    waiting = small.where(undecided).select("source", slot.alias("slot"), "member")
    for _ in range(levels):
        groups = waiting.groupBy("source", F.floor(F.col("slot") / GROUP).alias("slot")).agg(_largest_first(seed).alias("members"))
        nobody = F.col("members")[0].withField("mass", F.lit(0).cast("long")).withField("room", F.lit(0).cast("long"))
        met = written(groups.select("source", "slot", F.aggregate(
            "members", F.struct(nobody.alias("held"), no_members), _meet_next(seed)).alias("met")))
        drawn.append(met.select("source", F.explode("met.done").alias("member")))
        waiting = met.where("met.held.room > 0").select("source", "slot", F.col("met.held").alias("member"))
    drawn.append(waiting.select("source", "member"))

    # The last one of a source is rounded to the nearer side.
    taken = F.col("copies") + F.when(2 * F.col("member.mass") >= F.col("member.room"), 1).otherwise(0)
    return (_of_source(reduce(DataFrame.unionByName, drawn), sources.drop("room", "mass"))
            .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("member.rows"))))
            .select("member.doc_id", "source", "member.size", "source_size", "target",
                    F.when(F.col("member.size") > 0, taken).otherwise(0).alias("copies")))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0, doc_id: str = "doc_id",
                    text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs``, all its columns unchanged, as often as it was drawn."""
    draws = draw_copies(docs, weights, most, seed, doc_id, text, source).where("copies > 0").select(
        F.struct("doc_id", "source", "size").alias("key"), "copies").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.struct(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"), _words(text).alias("size")).alias("wanted"))
    return (rows.join(draws, F.col("wanted").eqNullSafe(F.col("key")))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by the weights 1, 2, 3 takes."""
    draws = draw_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return draws.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
