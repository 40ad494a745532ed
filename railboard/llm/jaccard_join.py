"""Groups of documents whose sets of word n-grams are nearly equal.

Two documents link when the Jaccard similarity of their sets of n-grams reaches the threshold; a group
is what links connect. No link between different texts is lost, yet the pairs within a group are not
all compared:

1. Documents with equal sets are one class; its document with the smallest id stands for it.
2. A count-min sketch of all sets tells how rare each n-gram is. With the rarest first, two similar sets
   share an n-gram among their first few. Most documents have only unique ones there, and drop out.
3. The documents that share such an n-gram are first compared with the most typical one among them: in
   a group of near copies that is the original or a close relative, and it links most of the rest.
4. Pairs that are not connected yet are joined on the n-gram. Length, positional and suffix filters bound
   their overlap before the join makes a row; each pair is then verified once against the whole sets.

Defined cases: documents without words or text have an empty set and link with nothing; a document of
fewer words than an n-gram counts as one shorter n-gram; rows with equal ids count as one document
(the smallest text decides n_shingles); an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.llm import blocks as b
from railboard.llm.components import connected_components, saved

BASE = 0xD6E8FEB86659FD93
PARTS = 16


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Columns id, n_shingles and component_id, the smallest id of the group, for every row of docs.

    percent is the least Jaccard similarity, in hundredths.
    """
    shards = b.shard_count(docs)
    dealt = b.in_blocks(docs.select(id_col, text_col), id_col, text_col, shards)
    grouped = dealt.groupBy("block")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in b.slices(batch, "text"):
                grams, offsets = ngram_sets(pa.chunked_array([part["text"]]), width)
                sums = [_sums(x, offsets).view(np.int64) for x in (grams, b.mix(grams))]
                yield pa.record_batch([part["block"], part["id"], pa.array(np.diff(offsets)), *map(pa.array, sums)], ["block", "id", "n", "d1", "d2"])

    sets = saved(dealt.mapInArrow(digests, "block int, id long, n long, d1 long, d2 long"))
    first = sets.where("n > 0 and id is not null").groupBy("n", "d1", "d2").agg(F.min("id").alias("first"))
    classes = saved(sets.join(first, ["n", "d1", "d2"], "left").select("block", "id", "n", F.coalesce("first", "id").alias("first")))
    copies = classes.where("id <> first or id is null").select(
        F.lit(-1).alias("shard"), "block", F.coalesce("id", F.lit(-1)).cast("string").cast("binary").alias("data")
    )

    def ask_estimates(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, _ = _without_copies(table, answers)
        if not table.num_rows:
            return b.payloads([])
        return b.payloads(b.sketch(table["block"][0].as_py(), ngram_sets(table["text"], width)[0], shards))

    def rarest(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, answers = _without_copies(table, answers)
        grams, offsets = ngram_sets(table["text"], width)
        level = b.levels(grams, answers, shards)
        ids, rows = table["id"].to_pylist(), []
        for k, (lo, hi) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            n, own, how = int(hi - lo), grams[lo:hi], level[lo:hi]
            few = n + percent * n // -100 + 1
            if not n or np.count_nonzero(how == 0) >= few:
                continue
            order = np.argsort(how, kind="stable")[:few]
            place = np.flatnonzero(how[order])
            parts = np.bincount((own >> np.uint64(60)).astype(np.int64), minlength=PARTS)
            rows.append((ids[k], n, int(how.sum(dtype=np.int64) * 1000 // n), parts, own[order[place]].view(np.int64), place, own.view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 4
        return pa.table({x: pa.array(c, t) for x, c, t in zip(fields, columns, kinds, strict=True)})

    fields = ["id", "n", "typical", "parts", "rare", "place", "grams"]
    estimates = b.ask_shards(grouped.cogroup(copies.groupBy("block")).applyInArrow(ask_estimates, b.PAYLOAD), b.merge_sketches)
    schema = "id long, n long, typical long, parts array<long>, rare array<long>, place array<long>, grams array<long>"
    maybe = saved(grouped.cogroup(estimates.union(copies).groupBy("block")).applyInArrow(rarest, schema))

    links = _links(maybe, percent)
    groups = connected_components(links).withColumnRenamed("id", "first")
    out = classes.join(groups, "first", "left")
    return out.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))


def ngram_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as ascending hashes, and where each text's begin."""
    data, offsets = b.text_bytes(texts)
    data += (data - np.uint8(65) < 26).astype(np.uint8) * np.uint8(32)
    starts, ends, words = b.split_words(data, offsets, b.is_space(data))
    hashes = b.word_hashes(data, starts, ends)
    count = np.diff(words)
    grams, edges = np.zeros(len(hashes), np.uint64), words[:-1] + np.where(count < width, np.minimum(count, 1), count - width + 1)
    at = b.whole_windows(words, width)
    grams[at] = b.window_hashes(hashes, width, BASE)[at]
    for short in range(1, width):
        at = words[:-1][count == short]
        if len(at):
            grams[at] = b.window_hashes(hashes, short, BASE + 2 * (width - short))[at]
    keep = np.zeros(len(hashes) + 1, bool)
    for lo, hi in zip(words[:-1], edges, strict=True):
        grams[lo:hi].sort()
        keep[lo:hi] = True
    new = keep[:-1].copy()
    new[1:] &= grams[1:] != grams[:-1]
    new[words[:-1][count > 0]] = True
    return grams[new], np.concatenate([[0], np.cumsum(new)])[words]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _without_copies(table: pa.Table, answers: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The rows of table that stand for their class, in order, and the answers that aren't about copies."""
    about = np.asarray(answers["shard"]) == -1
    copies = {int(x.as_py()) for x in answers.filter(pa.array(about))["data"]}
    table = b.in_order(table)
    ids, seen, keep = table["id"].to_pylist(), set(), []
    for x in ids:
        keep.append(x is not None and x not in copies and x not in seen)
        seen.add(x)
    return table.filter(pa.array(keep, pa.bool_())).combine_chunks(), answers.filter(pa.array(~about))


def _links(maybe: DataFrame, percent: int) -> DataFrame:
    """Enough verified links (a, b) to connect all documents that are connected."""
    rare = maybe.select("id", "n", "typical", "parts", F.explode(F.arrays_zip("rare", "place")).alias("x"))
    rare = rare.select("id", "n", "typical", "parts", F.col("x.rare").alias("gram"), F.col("x.place").alias("place"))
    shared = rare.groupBy("gram").agg(F.max_by(F.struct("id", "n", "parts", "place"), F.struct("typical", -F.col("id"))).alias("hub"), F.count("*").alias("docs"))
    near = rare.join(shared.where("docs > 1"), "gram").where("id <> hub.id")
    near = near.where(_may_link(F.col, lambda c: F.col(f"hub.{c}"), percent))
    tried = saved(near.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())
    links = saved(_verified(tried, maybe, percent))

    known = connected_components(links)
    rare = rare.drop("typical").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = rare.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    rare = rare.join(apart.select("gram"), "gram", "left_semi")
    one, two = rare.alias("one"), rare.alias("two")
    pairs = one.join(two, (F.col("one.gram") == F.col("two.gram")) & (F.col("one.id") < F.col("two.id")) & (F.col("one.component") != F.col("two.component")) & _may_link(lambda c: F.col(f"one.{c}"), lambda c: F.col(f"two.{c}"), percent))
    pairs = pairs.select(F.col("one.id").alias("a"), F.col("two.id").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    return links.union(_verified(pairs, maybe, percent))


def _may_link(one, two, percent: int):
    """Whether the overlap of two sets can be large enough, given the place of a shared n-gram in each.

    The positional filter counts what is left after the place; for the first shared n-gram that is all.
    The suffix filter cuts both sets into parts by hash, and adds up the smaller part of each.
    """
    enough = lambda overlap: (100 + percent) * overlap >= percent * (one("n") + two("n"))
    left = F.least(one("n") - one("place"), two("n") - two("place"))
    parts = sum((F.least(one("parts")[k], two("parts")[k]) for k in range(PARTS)), F.lit(0))
    return (100 * F.least(one("n"), two("n")) >= percent * F.greatest(one("n"), two("n"))) & enough(left) & enough(parts)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    one = sets.select(F.col("id").alias("a"), F.col("grams").alias("x"))
    two = sets.select(F.col("id").alias("b"), F.col("grams").alias("y"))
    same = F.size(F.array_intersect("x", "y"))
    return pairs.join(one, "a").join(two, "b").where((100 + percent) * same >= percent * (F.size("x") + F.size("y"))).select("a", "b")
