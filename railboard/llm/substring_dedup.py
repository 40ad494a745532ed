"""Removal of passages that already stand earlier in the corpus.

A window is ``width`` consecutive words of one document. Every word covered by a window whose word
sequence also starts earlier (in a document with a smaller id, or earlier in the same one) is removed;
windows are judged on the input, not on what is left.

1. Each block of documents sends a count-min sketch of its windows. The merged sketches overestimate
   how often a window occurs, so a window with an estimate of 1 is unique for certain.
2. Only windows estimated as repeated are grouped exactly, by 96 bits of hash. A block sends the first
   of its equal windows alone, so a passage found in a third of all documents adds no more than one
   entry for each block.
3. Each block removes the words that repeated windows cover.

The text is shuffled once; all three steps read the same shuffle.

Defined cases: a null text stays null and has no words; documents shorter than the window stay whole; rows with equal ids are ordered by their text;
a null id comes last; an empty table gives an empty table; other columns pass through, whatever their names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railboard.llm import blocks as b

WIDTH = 20
BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """The rows of docs with repeated passages cut from the text, and the counts n_words and n_removed.

    A run of removed words is cut from its first byte to its last; all other bytes stay, line breaks and the
    white space around the run among them. ``joined_words`` gives the kept words alone. The columns keep their order; a column of docs named like a
    count gives way to it.
    """
    docs = docs.drop("n_words", "n_removed")
    shards = b.shard_count(docs)
    dealt = b.in_blocks(docs, id_col, text_col, shards)

    def ask_estimates(table: pa.Table) -> pa.Table:
        keys = window_keys(table["text"], width, BASES[:1])[0]
        return b.payloads(b.sketch(table["block"][0].as_py(), keys, shards))

    def ask_firsts(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return b.payloads([])
        table = b.in_order(table)
        (key, check), at, word_offsets, _ = window_keys(table["text"], width, BASES, places=True)
        maybe = np.flatnonzero(b.levels(key, answers, shards))
        first = maybe[~_later_copies(key[maybe], check[maybe])]
        shard = b.shard_of(key[first], shards)
        order = np.argsort(shard, kind="stable")
        first, shard = first[order], shard[order]
        doc = np.searchsorted(word_offsets, at[first], "right") - 1
        place = (at[first] - word_offsets[doc]).astype(np.uint32)
        ids, block = b.ids_of(table), table["block"][0].as_py()
        short = (check >> np.uint64(32)).astype(np.uint32)
        return b.payloads(
            [
                (k, block, b.pack(key[first[s]], short[first[s]], ids[doc[s]], doc[s].astype(np.uint32), place[s]))
                for k, s in b.by_shard(shard, shards)
            ]
        )

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({n: pa.array([], k) for n, k in zip(out_names, out_kinds(table), strict=True)})
        table = b.in_order(table)
        (key, check), at, word_offsets, (starts, ends, offsets) = window_keys(table["text"], width, BASES, places=True)
        repeated = [at[_later_copies(key, check)]]
        for data in answers["data"]:
            doc, place = b.unpack(data.as_buffer())
            repeated.append(word_offsets[doc] + place)
        removed = covered(np.concatenate(repeated), width, int(word_offsets[-1]))
        texts, counts = [], np.add.reduceat(np.append(removed, False), word_offsets[:-1]) * (np.diff(word_offsets) > 0)
        for text, first, lo, hi, n in zip(table["text"].cast(pa.binary()), offsets[:-1], word_offsets[:-1], word_offsets[1:], counts, strict=True):
            text = text.as_py()
            if n:
                edges = np.flatnonzero(np.diff(removed[lo:hi], prepend=False, append=False)) + lo
                cuts = zip([0, *(ends[edges[1::2] - 1] - first)], [*(starts[edges[::2]] - first), len(text)], strict=True)
                text = b"".join(text[x:y] for x, y in cuts)
            texts.append(text)
        columns = [table["id"], pa.array(texts, pa.binary()).cast(pa.string())]
        columns += [table["rest"]] if "rest" in table.column_names else []
        return pa.table(dict(zip(out_names, [*columns, np.diff(word_offsets), counts.astype(np.int64)], strict=True)))

    rest = [c for c in dealt.schema.fields if c.name == "rest"]
    out_names = ["id", "text", *(c.name for c in rest), "n_words", "n_removed"]

    def out_kinds(table: pa.Table) -> list[pa.DataType]:
        return [pa.int64(), pa.string(), *(table.schema.field(c.name).type for c in rest), pa.int64(), pa.int64()]

    schema = T.StructType().add("id", "long").add("text", "string")
    for c in rest:
        schema = schema.add("rest", c.dataType)
    schema = schema.add("n_words", "long").add("n_removed", "long")
    grouped = dealt.groupBy("block")
    estimates = b.ask_shards(grouped.applyInArrow(ask_estimates, b.PAYLOAD), b.merge_sketches)
    firsts = grouped.cogroup(estimates.groupBy("block")).applyInArrow(ask_firsts, b.PAYLOAD)
    answers = b.ask_shards(firsts, _not_first)
    out = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
    return b.restore(out, docs, id_col, text_col, ["n_words", "n_removed"])


def joined_words(text: Column) -> Column:
    """The words of text, joined by one space."""
    return F.trim(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", " "))


def window_keys(texts: pa.ChunkedArray, width: int, bases: tuple[int, ...], places: bool = False):
    """One hash array for each base, for all windows in text order; with places also their first words,
    each text's first word, and the first byte and end of each word and the first byte of each text."""
    data, offsets = b.text_bytes(texts)
    starts, ends, word_offsets = b.split_words(data, offsets, b.is_space(data))
    hashes = b.word_hashes(data, starts, ends)
    at = b.whole_windows(word_offsets, width)
    keys = [b.window_hashes(hashes, width, base)[at] for base in bases]
    return (keys, at, word_offsets, (starts, ends, offsets)) if places else keys


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of size places lie in a run of width places from one of the starts."""
    change = np.bincount(starts, minlength=size + width + 1)
    return np.cumsum(change[:size] - np.concatenate([np.zeros(width, np.int64), change[: max(0, size - width)]])[:size]) > 0


def _later_copies(key: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Which entries equal one before them."""
    order = np.argsort(key, kind="stable")
    same = (key[order[1:]] == key[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
    out = np.zeros(len(key), bool)
    out[order[1:]] = same
    return out


def _not_first(asked: list[bytes]) -> list[bytes]:
    """For each block the windows that start earlier in the corpus, as document and place."""
    parts = [b.unpack(x) for x in asked]
    key, check, ids, _, place = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((place, ids, check, key))
    later = np.zeros(len(key), bool)
    later[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
    out, done = [], 0
    for *_, doc, at in parts:
        mine = later[done : done + len(at)]
        done += len(at)
        out.append(b.pack(doc[mine], at[mine]) if mine.any() else b"")
    return out
