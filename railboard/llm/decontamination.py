"""Removal of training documents that repeat passages of a benchmark.

The training texts are indexed in shards, groups of whole documents of a few megabytes, each with a
suffix array of its words. Every suffix of every benchmark item is searched in every shard by bisection.
A match is followed word by word to its full length, so each result is a longest verbatim match with its
place. The shards never leave their tasks; the training texts aren't shuffled.

The benchmark is a given query set. It is sent to the tasks in blocks of at most ``BLOCK`` bytes of text,
and the documents pass through one search for each block.

Words are compared in lower case (A to Z) and without punctuation. A match counts from ``WIDTH`` words on, or as a
whole item if that is shorter.

Defined cases: null and empty texts have no words and match nothing; an item without words is ignored; an item
without an id counts as a leak, but has no name to list; items with equal ids count once; an empty table gives an empty table; columns named like
the results give way to them, others pass through.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railboard.llm import blocks as b

WIDTH = 10
#: Words whose 16-bit codes make up the key by which the suffixes are sorted.
DEPTH = 4
BLOCK = 32_000_000
#: Pairs of an item's and a document's suffix that are compared at a time.
PORTION = 1_000_000

_APART = np.ones(256, bool)
_APART[48:58] = _APART[97:123] = _APART[128:] = False
_MATCHES = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("words", T.LongType()), T.StructField("item", T.StringType())]))
_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64()), ("item", pa.string())]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text: str = "text", width: int = WIDTH) -> DataFrame:
    """docs with n_words, n_hit (words inside matches), items (sorted ids) and matches (start, words, item)."""
    docs = docs.drop("n_words", "n_hit", "items", "matches")
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK + 1
    out = docs
    for k in range(count):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k).toArrow()
        sent = docs.sparkSession.sparkContext.broadcast(_suffixes(block, width))
        out = _search(out, sent, text_col, k == 0)
    hit = F.aggregate(
        F.array_sort("matches"),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda acc, m: F.struct(
            F.greatest(acc["end"], m["start"] + m["words"]).alias("end"),
            (acc["hit"] + F.greatest(F.lit(0).cast("long"), m["start"] + m["words"] - F.greatest(acc["end"], m["start"]))).alias("hit"),
        ),
        lambda acc: acc["hit"],
    )
    names = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item"]))))
    return out.select(*(F.col(f"`{c}`") for c in docs.columns), "n_words", hit.alias("n_hit"), names.alias("items"), "matches")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat nothing of the benchmark."""
    return find_leaks(docs, benchmark).where("n_hit = 0").select(docs.columns)


def words_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and each text's first word."""
    data, offsets = b.text_bytes(texts)
    data += (data - np.uint8(65) < 26).astype(np.uint8) * np.uint8(32)
    starts, ends, words = b.split_words(data, offsets, _APART[data])
    return b.word_hashes(data, starts, ends), words


def _codes(hashes: np.ndarray) -> np.ndarray:
    """The first words of each suffix as one number, in whose order suffixes are sorted."""
    short = np.concatenate([hashes >> np.uint64(48), np.zeros(DEPTH, np.uint64)])
    return sum((short[k : k + len(hashes)] << np.uint64(16 * (DEPTH - 1 - k)) for k in range(DEPTH)), np.zeros(len(hashes), np.uint64))


def _suffixes(items: pa.Table, width: int) -> tuple:
    """The items' words, and of each suffix that holds a window: its place, item, end, and range of codes."""
    hashes, words = words_of(items["text"])
    count = np.diff(words)
    need = np.minimum(count, width)
    item = np.repeat(np.arange(len(count)), np.where(count > 0, count - need + 1, 0))
    place = np.flatnonzero(np.arange(len(hashes)) + np.repeat(need, count) <= np.repeat(words[1:], count))
    known = np.minimum(need[item], DEPTH)
    below = (np.uint64(1) << (16 * (DEPTH - known)).astype(np.uint64)) - np.uint64(1)
    below[known == 0] = 0
    low = _codes(hashes)[place] & ~below
    return hashes, words, place, item, need[item], low, low | below, items["item"].to_pylist()


def _search(docs: DataFrame, sent, text_col: str, first: bool) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in b.slices(batch, text_col):
                counts, found = matches_in(pa.chunked_array([part[text_col]]), sent.value)
                if not first:
                    found = [[*a, *c] for a, c in zip(part["matches"].to_pylist(), found, strict=True)]
                    part = part.drop_columns(["n_words", "matches"])
                yield part.append_column("n_words", pa.array(counts, pa.int64())).append_column("matches", pa.array(found, _ARROW))

    own = [x for x in docs.schema if x.name not in ("n_words", "matches")]
    schema = T.StructType([*own, T.StructField("n_words", T.LongType()), T.StructField("matches", _MATCHES)])
    return docs.mapInArrow(search, schema)


def matches_in(texts: pa.ChunkedArray, suffixes: tuple) -> tuple[np.ndarray, list[list[dict]]]:
    """The number of words of each text, and its longest matches."""
    items, ends, place, item, need, low, high, names = suffixes
    hashes, words = words_of(texts)
    codes = _codes(hashes)
    array = np.argsort(codes)
    codes = codes[array]
    lo, hi = np.searchsorted(codes, low, "left"), np.searchsorted(codes, high, "right")
    count = hi - lo
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    # A word that both sides repeat at length has very many candidates; they are looked at in portions.
    portion = np.cumsum(count) // PORTION
    for first, last in itertools.pairwise([0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(count)]):
        own = slice(first, last)
        which = np.repeat(np.arange(first, last), count[own])
        at = array[np.arange(len(which)) + np.repeat(lo[own] - np.cumsum(count[own]) + count[own], count[own])]
        doc = np.searchsorted(words, at, "right") - 1
        start, room = place[which], np.minimum(words[doc + 1] - at, ends[item[which] + 1] - place[which])
        before = (at > words[doc]) & (start > ends[item[which]])
        before[before] = hashes[at[before] - 1] == items[start[before] - 1]
        alive = np.flatnonzero(~before & (room >= need[which]))
        length, step = np.zeros(len(at), np.int64), 0
        while len(alive):
            alive = alive[hashes[at[alive] + step] == items[start[alive] + step]]
            step += 1
            length[alive] = step
            alive = alive[room[alive] > step]
        for k in np.flatnonzero((length >= need[which]) & (length > 0)):
            found[doc[k]].append({"start": int(at[k] - words[doc[k]]), "words": int(length[k]), "item": names[item[which[k]]]})
    return np.diff(words), found
