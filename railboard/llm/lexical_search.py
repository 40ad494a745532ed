"""Ranked search of all documents for the words of given items, by a length-stratified index.

A document's score sums, over the item's terms, the term's weight times a factor that grows with the term's
occurrences (tf) and falls with the document's length. Length enters as a whole number m alone, so documents
with equal m form a stratum, and in it a term's impact depends on tf only: it is computed once for each tf,
not for each document. The greatest tf of each term bounds what any document of the stratum can score. Strata
are visited from the greatest bound on, until no bound reaches the score of the last document that would be
returned; the result is that of scoring every document.

One pass over the texts counts the documents that hold each term. A second one indexes them a slice at a time
and answers every item from each slice, so the index stays within its task and only each task's best documents
are shuffled. The items are a given query set: they are sent to the tasks in blocks of about ``BLOCK`` bytes of
text, one search for each block, whose result is stored before the next.

Terms are runs of letters and digits; each character beyond ASCII counts as a letter, and only A to Z are
lower-cased. Terms are told apart by 64 bits of hash.

Defined cases: a null or empty text has no terms and is never found; rows of items that share an id, or have
none, form one item with the terms of all; an item without terms finds nothing; equal scores are ranked by
document id, a null id last; empty tables give an empty result; only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railboard.llm import blocks as b
from railboard.llm.components import saved

TOP = 50
BLOCK = 16_000_000
#: Bytes of text in a slice, which is indexed as a whole.
SLICE = 16_000_000

_APART = np.ones(256, bool)
_APART[48:58] = _APART[97:123] = _APART[128:] = False


class Items(NamedTuple):
    """The items' different terms in order, and for each item the places of its own among them."""

    terms: np.ndarray
    names: pa.Array
    own: list[np.ndarray]


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and the weight of each of the items' terms."""

    documents: int
    terms: int
    weights: np.ndarray


class Index(NamedTuple):
    """A slice of documents. Entries hold one term in one stratum: the entries of term t are from_term[t] to
    from_term[t + 1], the postings (document, impact) of entry e are from_entry[e] to from_entry[e + 1]."""

    ids: np.ndarray
    strata: int
    from_term: np.ndarray
    from_entry: np.ndarray
    stratum: np.ndarray
    bound: np.ndarray
    document: np.ndarray
    impact: np.ndarray
    size: np.ndarray


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """Columns item, rank, id and score: for each item the ``top`` documents with the highest scores above 0."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text).alias("text"))
    count = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1
    context, out = docs.sparkSession.sparkContext, None
    for k in range(count):
        block = read_items(items.where(F.pmod(F.xxhash64("item"), F.lit(count)) == k).toArrow())
        sent = context.broadcast((block, corpus_figures(docs, block.terms)))
        best = saved(_best(docs, sent, items.schema["item"].dataType, top))
        sent.destroy()
        out = best if out is None else out.union(best)
    return out


def read_items(table: pa.Table) -> Items:
    hashes, words = terms_of(table["text"])
    places: dict = {}
    item = np.array([places.setdefault(x, len(places)) for x in table["item"].to_pylist()], np.int64)
    terms, at = np.unique(hashes, return_inverse=True)
    pairs = np.unique(np.repeat(item, np.diff(words)) * max(1, len(terms)) + at)
    edges = np.searchsorted(pairs, np.arange(len(places) + 1) * max(1, len(terms)))
    return Items(terms, pa.array(places, table.schema.field("item").type), [pairs[lo:hi] % max(1, len(terms)) for lo, hi in zip(edges, edges[1:])])


def terms_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term, and each text's first one."""
    data, offsets = b.text_bytes(texts)
    data += (data - np.uint8(65) < 26).astype(np.uint8) * np.uint8(32)
    starts, ends, words = b.split_words(data, offsets, _APART[data])
    return b.word_hashes(data, starts, ends), words


def known_terms(hashes: np.ndarray, words: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, place in terms and number of occurrences, for each document and each of the terms in it."""
    width = max(1, len(terms))
    at = np.minimum(np.searchsorted(terms, hashes), width - 1)
    known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
    pairs, tf = np.unique(np.repeat(np.arange(len(words) - 1), np.diff(words))[known] * width + at[known], return_counts=True)
    return pairs // width, pairs % width, tf


def corpus_figures(docs: DataFrame, terms: np.ndarray) -> Corpus:
    """How many documents hold each of the terms, over the whole corpus, and the corpus's size."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places are for the documents and for all their terms.
        total = np.zeros(len(sent.value) + 2, np.int64)
        for part in (x for batch in batches for x in b.slices(batch, "text", SLICE)):
            hashes, words = terms_of(pa.chunked_array([part["text"]]))
            total[:-2] += np.bincount(known_terms(hashes, words, sent.value)[1], minlength=len(sent.value))
            total[-2:] += np.count_nonzero(np.diff(words)), len(hashes)
        at = np.flatnonzero(total)
        yield pa.record_batch({"place": at, "n": total[at]})

    found = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    sent.destroy()
    total = np.zeros(len(terms) + 2, np.int64)
    total[found["place"].to_numpy()] = found["n"].to_numpy()
    documents = int(total[-2])
    return Corpus(documents, int(total[-1]), np.floor(1000 * np.log((2 * documents + 2) / (2 * total[:-2] + 1))).astype(np.int64))


def _best(docs: DataFrame, sent, item_type: T.DataType, top: int) -> DataFrame:
    """The best documents of all, from the best ones of each task."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, corpus = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.own]
        for part in (x for batch in batches for x in b.slices(batch, "text", SLICE)):
            index = build_index(part, items.terms, corpus)
            best = [find(index, own, before, top) for own, before in zip(items.own, best, strict=True)]
        place = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([x[k] for x in best] or [np.zeros(0, np.int64)]) for k in range(2))
        yield pa.record_batch({"place": place, "item": items.names.take(pa.array(place)), "id": pa.array(ids, mask=ids == _NO_ID), "score": scores})

    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    schema = T.StructType().add("place", "long").add("item", item_type).add("id", "long").add("score", "long")
    return docs.mapInArrow(answer, schema).select("place", "item", rank.alias("rank"), "id", "score").where(F.col("rank") <= top).drop("place")


_NO_ID = np.iinfo(np.int64).max


def build_index(part: pa.RecordBatch, terms: np.ndarray, corpus: Corpus) -> Index:
    hashes, words = terms_of(pa.chunked_array([part["text"]]))
    document, term, tf = known_terms(hashes, words, terms)
    m = 50 + (50 * np.diff(words) * corpus.documents) // max(1, corpus.terms)
    lengths, stratum = np.unique(m, return_inverse=True)
    order = np.lexsort((tf, stratum[document], term))
    document, term, tf = document[order], term[order], tf[order]
    stratum_of = stratum[document]
    # One impact for each tf of a term in a stratum.
    entry_edge = np.diff(term, prepend=-1).astype(bool) | np.diff(stratum_of, prepend=-1).astype(bool)
    tf_edge = entry_edge | np.diff(tf, prepend=0).astype(bool)
    at = np.flatnonzero(tf_edge)
    impacts = corpus.weights[term[at]] * ((1_000_000_000 * tf[at]) // (1000 * tf[at] + 20 * lengths[stratum_of[at]]))
    impact = impacts[np.cumsum(tf_edge) - 1]
    entries = np.flatnonzero(entry_edge)
    from_entry = np.append(entries, len(document))
    return Index(
        b.ids_of(pa.table({"id": part["id"]})),
        len(lengths),
        np.searchsorted(term[entries], np.arange(len(terms) + 1)),
        from_entry,
        stratum_of[entries],
        impact[from_entry[1:] - 1],
        document,
        impact,
        np.bincount(stratum, minlength=len(lengths)),
    )


def find(index: Index, own: np.ndarray, before: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best documents for the terms, among those of the index and those found before."""
    entries = ranges(index.from_term[own], index.from_term[own + 1])
    bounds = sums(index.stratum[entries], index.bound[entries], index.strata)
    order = np.argsort(-bounds, kind="stable")
    order = order[bounds[order] > 0]
    # First as many of the most promising strata as fill the list, then all that can still enter it.
    first = int(np.searchsorted(np.cumsum(index.size[order]), top)) + 1
    for visit in (slice(0, first), slice(first, None)):
        least = before[1][-1] if len(before[1]) >= top else 1
        open_strata = np.zeros(index.strata, bool)
        open_strata[order[visit]] = True
        open_strata &= bounds >= least
        chosen = entries[open_strata[index.stratum[entries]]]
        if len(chosen):
            postings = ranges(index.from_entry[chosen], index.from_entry[chosen + 1])
            scores = sums(index.document[postings], index.impact[postings], len(index.ids))
            found = np.flatnonzero(scores >= least)
            ids, scores = np.append(before[0], index.ids[found]), np.append(before[1], scores[found])
            best = np.lexsort((ids, -scores))[:top]
            before = ids[best], scores[best]
    return before


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    count = ends - starts
    return np.arange(count.sum()) + np.repeat(starts - np.cumsum(count) + count, count)


def sums(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values of each place; in two halves, as floating point is exact for small numbers only."""
    high = np.bincount(places, values >> 20, size).astype(np.int64)
    return (high << 20) + np.bincount(places, values & 0xFFFFF, size).astype(np.int64)
