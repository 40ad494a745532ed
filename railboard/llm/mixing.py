"""A mix of sources in given proportions, spread evenly over the whole of training.

The mix is a schedule of slots, all of one length. Slot n belongs to the source whose share of the unit
interval holds the fraction of n times the golden ratio. Such points fill the interval as evenly as
can be, so each stretch of the schedule, not just the whole, has the wanted proportions. The words of
each source, in shuffled order, are cut into equal blocks; the source's slots take them in turn, and
start again at the first when all are used. A source with fewer than ``FEW`` slots would miss its target by
too much, or get none at all: it gives exactly its target instead, as whole repeats and the start of its shuffled order.

Targets: sources share all words by weight, but none gets more than ``REPEATS`` times its own; what is
over goes to the others by weight.

The order within a source is by a hash of the id. Word offsets are summed in two steps, within buckets of
the hash and over the buckets, so that one source may hold any part of the corpus.

Defined cases: a document without words takes part with size 0; a null source is one of its own, the last;
rows with equal ids are ordered by size; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railboard.llm.components import saved

REPEATS = 3
#: The most slots of a schedule. More slots follow the shares more closely; blocks get shorter.
SLOTS = 1 << 18
#: With so many slots, one more or less changes what a source gives by a thousandth.
FEW = 1000
GOLDEN = 0.6180339887498949
CELLS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(rank: Column) -> Column:
    """1, 2, 3, 1, 2, 3, ... for the ranks 1, 2, 3, ..."""
    return ((rank - 1) % 3 + 1).cast("double")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights=cycling_weights, order_col: str | None = None) -> DataFrame:
    """Columns id, size, source_size, target (of the source) and taken (words the mix takes), for each row.

    weights turns the rank of a source, in order of its name, into its weight. The hash of order_col, or else
    of the id, gives the order within a source.
    """
    id_, source, text, order = (F.col(f"`{c}`") for c in (id_col, source_col, text_col, order_col or id_col))
    sized = saved(docs.select(id_.alias("id"), order.alias("order"), source.alias("source"), word_count(text).alias("size")))
    sources = saved(_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    slots = min(SLOTS, words)
    if not slots:
        return sized.select("id", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"), F.lit(0).cast("long").alias("taken"))
    sources = sources.withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("source_size") * slots / words)).cast("long"))

    used = schedule(sources, slots).where(F.col("turn") < REPEATS * F.col("blocks"))
    used = used.groupBy("rank", (F.col("turn") % F.col("blocks")).alias("block")).agg(F.count("*").alias("times"))
    placed = saved(_placed(sized.join(sources, F.col("source").eqNullSafe(F.col("name")))))
    cut = lambda k: F.expr(f"({k}) * source_size div blocks")
    first, last = F.expr("((offset + 1) * blocks - 1) div source_size"), F.expr("((offset + size) * blocks - 1) div source_size")
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    pieces = pieces.withColumn("words", F.least(cut("block + 1"), F.expr("offset + size")) - F.greatest(cut("block"), F.col("offset")))
    few = F.col("target") * slots < F.lit(float(FEW * words))
    want = F.round("target").cast("long")
    started = F.greatest(F.lit(0), F.least(want % F.col("source_size") - F.col("offset"), F.col("size")))
    exact = F.when(few & (F.col("size") > 0), F.floor(want / F.col("source_size")) * F.col("size") + started)
    taken = pieces.join(used, ["rank", "block"]).groupBy("rank", "offset").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    out = placed.withColumn("exact", exact).join(taken, (placed["rank"] == taken["rank"]) & (placed["offset"] == taken["offset"]) & (placed["size"] > 0), "left")
    return out.select("id", "size", "source_size", "target", F.coalesce("exact", "taken", F.lit(0)).cast("long").alias("taken"))


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """Each slot with the rank and blocks of its source, and its turn among the source's slots, from 0."""
    shares = sources.select("rank", "blocks", "low", "high").where("high > low")
    last = F.least(F.lit(CELLS - 1), F.floor(F.col("high") * CELLS)).cast("int")
    shares = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS).cast("int"), last)))
    points = sources.sparkSession.range(1, slots + 1).select("id", ((F.col("id") * GOLDEN) % 1).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS).cast("int"))
    found = points.join(shares, "cell").where("point >= low and point < high")
    turn = F.row_number().over(Window.partitionBy("rank").orderBy("id")) - 1
    return found.select(F.col("id").alias("slot"), "rank", "blocks", turn.alias("turn"))


def _targets(sources: DataFrame, weights) -> DataFrame:
    """One row for each source: name, rank, source_size, target, and its share of the unit interval."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_name = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    out = sources.withColumn("rank", by_name).withColumn("weight", weights(F.col("rank"))).withColumn("most", F.col("source_size") * float(REPEATS))
    # Sources reach their limit in the order of limit by weight. The level is what a weight of 1 gets.
    fill = so_far(F.col("most") / F.col("weight"), "rank")
    full, total, heavy = F.sum("most").over(fill) - F.col("most"), F.sum("source_size").over(everything), F.sum("weight").over(everything)
    out = out.withColumn("level", (total - full) / (heavy - F.sum("weight").over(fill) + F.col("weight")))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    out = out.withColumn("target", F.coalesce(F.least(F.col("most"), level * F.col("weight")), F.lit(0.0)))
    high = F.sum("target").over(so_far("rank")) / F.greatest(total, F.lit(1))
    out = out.withColumn("high", high)
    low = F.coalesce(F.lag("high").over(Window.orderBy("rank")), F.lit(0.0))
    return out.select(F.col("source").alias("name"), "rank", "source_size", "target", low.alias("low"), "high")


def _placed(sized: DataFrame) -> DataFrame:
    """sized with offset, the number of words before each document in its source's shuffled order."""
    buckets = 4 * int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64("order", F.lit("mix"))
    sized = sized.withColumn("key", key).withColumn("bucket", F.expr(f"pmod(shiftright(key, 16), {buckets})"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = sized.groupBy("rank", "bucket").agg(F.sum("size").alias("all"))
    past = F.sum("all").over(before(Window.partitionBy("rank").orderBy("bucket")))
    totals = totals.select("rank", "bucket", F.coalesce(past, F.lit(0)).alias("past"))
    own = F.sum("size").over(before(Window.partitionBy("rank", "bucket").orderBy("key", "order", "size", "id")))
    placed = sized.withColumn("own", F.coalesce(own, F.lit(0))).join(totals, ["rank", "bucket"])
    return placed.select("id", "size", "rank", "source_size", "target", "blocks", (F.col("past") + F.col("own")).alias("offset"))
