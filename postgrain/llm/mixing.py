"""Mixing documents of several sources to target weights by repeating or leaving them.

A source's target says how many words the mix takes from it (`source_targets`),
which makes so many copies of each of its documents on average: 1.3, say.  The whole
part is certain; the rest is a probability, rounded by pairs (`settled`).  Of two
documents one gives words to the other, in a direction drawn so that both keep their
chances, until one of them is fully in or out.  The words of both together stay the
same, so a source comes out near its target, not just on average.

Pairing is a tree.  Documents of a source that are of like size are dealt into
buckets of some hundred; each bucket is paired off until one open document is left,
and these are dealt into buckets again.  At last a source has one open document of
each size class.  Those are settled from the largest down, so that smaller ones make
up for larger ones.

Everything is an expression of Spark's own.  Draws depend on the document's id, so
that reruns agree.  Null texts have no words; a null source is a source, and its
name comes last.  Rows that repeat an id, source and size are taken together and
share their copies evenly, however many they are.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgrain.llm.stage import read_table, staged

#: No document is taken more often.
MOST_COPIES = 3
#: Documents that a bucket holds on average.
BUCKET = 128
#: Words are given in parts of 2 ** -20, as whole numbers, so that none get lost.
_PARTS = 20
#: Repeated rows that are written out at once.
_ROWS = 4096

_WORDS = r"[^\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ranked_sources(sources: DataFrame) -> DataFrame:
    """The rows with their `rank`, from 1, by source in code point order, null last.

    Each task numbers its own range of names, then adds what stands before it."""
    ordered = sources.repartitionByRange(F.asc_nulls_last("source")).sortWithinPartitions(F.asc_nulls_last("source"))
    place = F.monotonically_increasing_id()
    numbered = staged(ordered.select("*", F.shiftright(place, 33).alias("task"),
                                     place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), "sources")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = numbered.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return numbered.join(tasks, "task").withColumn("rank", F.col("before") + F.col("place") + 1).drop("task", "place", "before")


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """`sources` (source, source_size, weight) with the `target`, in words, of each.

    The targets sum up to all sizes and follow the weights, but none exceeds `most_copies`
    times its source's size; what is cut off goes to the others by weight."""
    limit = F.col("source_size") * most_copies
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = last = 0.0  # words for a weight of 1; it only rises, and ends after a few steps
    while True:
        full = limit <= F.col("weight") * level
        used, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        level = (total - (used or 0)) / open_weight
        if level <= last:
            break
        last = level
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(float(level))))


def _draw(item: Column, use: int) -> Column:
    """A number from 0 to 1 that depends on the document alone."""
    return F.shiftrightunsigned(F.xxhash64(item["doc_id"], item["size"], F.lit(use)), 11) / F.lit(float(1 << 53))


def _paired(items: Column, level: int) -> Column:
    """The documents of a bucket after pairing: all are fully in or out but one."""

    def whole(item: Column) -> Column:
        return (item["mass"] == 0) | (item["mass"] == item["room"])

    def moved(item: Column, words: Column) -> Column:
        return item.withField("mass", item["mass"] + words)

    def meet(state: Column, item: Column) -> Column:
        held = state["held"]
        into, out = F.least(held["room"] - held["mass"], item["mass"]), F.least(held["mass"], item["room"] - item["mass"])
        words = F.when(_draw(item, level) * (into + out) < out, into).otherwise(-out)

        def after(given: Column) -> Column:
            held_now, item_now = moved(held, given), moved(item, -given)
            return F.when(whole(held_now), F.struct(item_now.alias("held"), F.concat(state["done"], F.array(held_now)).alias("done"))) \
                .otherwise(F.struct(held_now.alias("held"), F.concat(state["done"], F.array(item_now)).alias("done")))

        # A held document that is settled already, as after an even exchange, gives and takes nothing.
        return _let(F.when(whole(held), F.lit(0)).otherwise(words), after)

    start = F.struct(F.get(items, F.lit(0)).alias("held"), F.slice(items, 1, 0).alias("done"))
    rest = F.slice(items, 2, F.greatest(F.size(items), F.lit(1)))
    return F.aggregate(rest, start, meet, lambda state: F.concat(state["done"], F.array(state["held"])))


def _rounded(items: Column) -> Column:
    """A source's last open documents, each in or out, so that their words stay as near as they can."""

    def total(field: str) -> Column:
        return F.aggregate(items, F.lit(0).cast("long"), lambda sum_, item: sum_ + item[field])

    def settle(state: Column, item: Column) -> Column:
        room, left = item["room"], state["room"] - item["room"]
        # What stays missing or too much if the document is in, and if it is out.
        inside = F.greatest(room - state["mass"], state["mass"] - room - left, F.lit(0))
        outside = F.greatest(state["mass"] - left, -state["mass"], F.lit(0))
        taken = F.when(inside == outside, _draw(item, 0) * room < item["mass"]).otherwise(inside < outside)
        return _let(F.when(taken, room).otherwise(F.lit(0)), lambda mass: F.struct(
            (state["mass"] - mass).alias("mass"), left.alias("room"),
            F.concat(state["done"], F.array(item.withField("mass", mass))).alias("done")))

    start = F.struct(total("mass").alias("mass"), total("room").alias("room"), F.slice(items, 1, 0).alias("done"))
    return F.aggregate(items, start, settle, lambda state: state["done"])


def settled(items: DataFrame) -> DataFrame:
    """`items` with each `mass` either 0 or `room`; the sum for each source stays nearly the same.

    An item has source, doc_id, size, and how much of `room` it takes up on average (`mass`)."""
    columns = items.columns
    is_open = (F.col("mass") > 0) & (F.col("mass") < F.col("room"))
    item = F.struct("room", *[c for c in columns if c not in ("source", "room")])
    size_class = F.length(F.bin("size")).alias("class")
    done, rest, level = [items.where(~is_open)], items.where(is_open), 0
    while True:
        counts = staged(rest.groupBy("source", size_class).agg(F.count(F.lit(1)).alias("n")), "open-documents")
        most = counts.agg(F.max("n")).first()[0] or 0
        level += 1
        if most <= 1:
            break
        buckets = F.ceil(F.col("n") / BUCKET)
        # Null sources meet each other, too.
        dealt = rest.select("*", size_class).alias("a").join(counts.alias("b"), F.expr("a.source <=> b.source and a.class = b.class")) \
            .select("a.*", F.pmod(F.xxhash64("doc_id", "size", F.lit(-level)), buckets).alias("bucket"))
        groups = dealt.groupBy("source", "class", "bucket").agg(F.sort_array(F.collect_list(item)).alias("items"))
        now = staged(groups.select("source", F.inline(_paired(F.col("items"), level))).select(columns), "paired-documents")
        done.append(now.where(~is_open))
        rest = now.where(is_open)
    last = rest.groupBy("source").agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
    done.append(last.select("source", F.inline(_rounded(F.col("items")))).select(columns))
    every = done[0]
    for part in done[1:]:
        every = every.unionByName(part)
    return every


def mixed_documents(docs: DataFrame, weights: Callable[[DataFrame], DataFrame], most_copies: int = MOST_COPIES) -> DataFrame:
    """How often to take each document: doc_id, source, size (in words), source_size, target (its
    source's, in words), copies and taken (words).

    `docs` has doc_id, text and source.  `weights` gives the table of sources a `weight` each."""
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORDS)), F.lit(0)).cast("long").alias("size"))
    rows = staged(sized.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("rows")), "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = staged(source_targets(weights(staged(sizes, "source-sizes")), most_copies), "source-targets")
    copies = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)) * F.col("rows")
    items = rows.alias("a").join(targets.alias("b"), F.expr("a.source <=> b.source")).select(
        "a.*", "source_size", "target", copies.alias("average"), F.floor(copies).alias("sure"),
        F.shiftleft("size", _PARTS).alias("room"))
    items = items.withColumn("mass", F.floor((F.col("average") - F.col("sure")) * F.col("room"))).drop("average")
    taken = settled(staged(items, "documents-to-mix")).withColumn(
        "all", F.col("sure") + F.when((F.col("room") > 0) & (F.col("mass") == F.col("room")), 1).otherwise(0))
    # Rows that were taken together share their copies; many of them are written out in blocks.
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(_ROWS).cast("long"))).alias("first")
    row = F.explode(F.sequence("first", F.least(F.col("first") + _ROWS, "rows") - 1)).alias("row")
    each = taken.select("*", block).select("*", row).withColumn(
        "copies", F.floor(F.col("all") / F.col("rows")) + F.when(F.col("row") < F.col("all") % F.col("rows"), 1).otherwise(0))
    return each.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def repeating_weights(sources: DataFrame) -> DataFrame:
    """Weights of 1, 2, 3, 1, 2, 3 and so on, by the order of the sources' names."""
    return ranked_sources(sources).withColumn("weight", (F.col("rank") - 1) % 3 + 1).drop("rank")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of all `documents` in which sources weigh 1, 2, 3, repeating."""
    mix = mixed_documents(read_table(spark, root, "documents"), repeating_weights)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
