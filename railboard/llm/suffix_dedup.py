"""Removal of byte strings that already stand earlier in the corpus, by prefix-free parsing.

Every byte covered by a string of ``WIDTH`` bytes that also starts earlier (in a document with a smaller
id, or earlier in the same one) is removed. Strings never cross documents; overlaps count.

1. Parse. A rolling hash of eight bytes triggers a phrase boundary where it is least among 50 positions,
   so equal texts are cut alike, and each string of 100 bytes has a trigger of its own in its first half.
   A phrase holds the strings that share a trigger. In repetitive text the same phrases come again and
   again: the parse is short and the dictionary of distinct phrases is small.
2. A count-min sketch over the 51 bytes that follow each trigger sets aside phrases that share no
   string with any other. The others meet in the shard of those bytes, one copy from each block.
3. Each shard puts the suffixes of its dictionary in order, to a depth of 100 bytes, by prefix doubling.
   Suffixes that are equal to this depth stand together; with the places of the phrases in the parse
   this gives the first one in corpus order. All others are repeats.

A passage in very many documents meets each one's own text, which gives as many distinct phrases with the same
51 bytes. Phrases with such bytes are split into their strings. A block sends the first of each, by its hash, and
the strings are dealt out one by one, so that no shard gets all of them.

The order of all suffixes is never gathered in one place: a shard orders those that can be equal.

Defined cases: a null text stays null; texts under 100 bytes stay whole; rows with equal ids are ordered
by their text; a null id comes last; an empty table gives an empty table; other columns pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railboard.llm import blocks as b

WIDTH = 100
#: Triggers are the least hashes among this many positions. A phrase then holds at most as many strings.
REACH = 50
#: Bytes after a trigger that every string with this trigger holds.
SHARED = WIDTH - REACH + 1
#: Phrases are split from this level of their estimated count on: 2**12.
HOT = 8 * 12
#: Bytes that are parsed at a time; longer documents are parsed whole.
CHUNK = 2_000_000


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs with the text replaced by its remaining bytes, and n_bytes, n_removed and n_spans.

    The text column becomes binary, because a repeat may begin or end inside a character. A column of
    docs named like a count gives way to it.
    """
    counts = ["n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*counts)
    shards = b.shard_count(docs)
    dealt = b.in_blocks(docs, id_col, text_col, shards)

    def ask_estimates(table: pa.Table) -> pa.Table:
        data, offsets = b.text_bytes(table["text"])
        return b.payloads(b.sketch(table["block"][0].as_py(), parse(data, offsets)[2], shards))

    def ask_firsts(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return b.payloads([])
        table = b.in_order(table)
        data, offsets = b.text_bytes(table["text"])
        start, strings, key = parse(data, offsets)
        level = b.levels(key, answers, shards)
        maybe = np.flatnonzero(level)
        start, strings, key, level = start[maybe], strings[maybe], key[maybe], level[maybe]
        new = ~_later_copies(b.word_hashes(data, start, start + strings + WIDTH - 1))
        hot, first = new & (level >= HOT), np.flatnonzero(new & (level < HOT))
        ids, block = b.ids_of(table), table["block"][0].as_py()
        rows = split_phrases(data, offsets, start[hot], strings[hot], key[hot], ids, block, shards)
        shard = b.shard_of(key[first], shards)
        order = np.argsort(shard, kind="stable")
        first, shard = first[order], shard[order]
        start, strings, key = start[first], strings[first], key[first]
        doc = np.searchsorted(offsets, start, "right") - 1
        for k, s in b.by_shard(shard, shards):
            place = (start[s] - offsets[doc[s]]).astype(np.uint32)
            phrases = data[_ranges(start[s], strings[s] + WIDTH - 1)]
            rows.append((k, block, b.pack(phrases, strings[s].astype(np.uint8), key[s], ids[doc[s]], place, doc[s].astype(np.uint32))))
        return b.payloads(rows)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        kinds = [pa.int64(), pa.binary(), *(table.schema.field(n).type for n in rest), *[pa.int64()] * 3]
        if not table.num_rows:
            return pa.table({n: pa.array([], k) for n, k in zip(names, kinds, strict=True)})
        table = b.in_order(table)
        data, offsets = b.text_bytes(table["text"])
        start, strings, _ = parse(data, offsets)
        copies = _later_copies(b.word_hashes(data, start, start + strings + WIDTH - 1))
        repeated = [_ranges(start[copies], strings[copies])]
        for x in answers["data"]:
            doc, place, marks = b.unpack(x.as_buffer())
            at, bit = _marked(marks)
            repeated.append((offsets[doc] + place)[at] + bit)
        doc, lo, hi = spans(np.unique(np.concatenate(repeated)), offsets)
        edges, kept = np.searchsorted(doc, np.arange(table.num_rows + 1)), []
        whole, raw = table["text"].is_null().to_pylist(), data.tobytes()
        for k, missing in enumerate(whole):
            mine = slice(edges[k], edges[k + 1])
            cuts = zip([offsets[k], *hi[mine]], [*lo[mine], offsets[k + 1]], strict=True)
            kept.append(None if missing else b"".join(raw[x:y] for x, y in cuts))
        removed = np.bincount(doc, hi - lo, table.num_rows).astype(np.int64)
        columns = [table["id"], pa.array(kept, pa.binary()), *(table[n] for n in rest)]
        return pa.table(dict(zip(names, [*columns, np.diff(offsets), removed, np.diff(edges)], strict=True)))

    rest = [c for c in dealt.columns if c == "rest"]
    names = ["id", "text", *rest, *counts]
    types = [f"rest {dealt.schema[n].dataType.simpleString()}" for n in rest]
    schema = ", ".join(["id long", "text binary", *types, *(f"{n} long" for n in counts)])
    grouped = dealt.groupBy("block")
    estimates = b.ask_shards(grouped.applyInArrow(ask_estimates, b.PAYLOAD), b.merge_sketches)
    firsts = grouped.cogroup(estimates.groupBy("block")).applyInArrow(ask_firsts, b.PAYLOAD)
    answers = b.ask_shards(firsts, repeats_in_shard)
    out = grouped.cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
    return b.restore(out, docs, id_col, text_col, counts)


def parse(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each phrase its first byte, how many strings of WIDTH bytes start in it, and a hash of what they share.

    The phrase reaches to the end of its last string.
    """
    out = []
    edges = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1] + CHUNK, CHUNK)).clip(0, len(offsets) - 1))
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        first, size = offsets[lo], int(offsets[hi] - offsets[lo])
        if size < WIDTH:
            continue
        grams = b.eight_bytes(data[first : first + size + 8])[:size]
        least = (b.mix(grams * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000)) | np.arange(size, dtype=np.uint64)
        reach = 1
        while reach < REACH:
            step = min(reach, REACH - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        at = b.whole_windows(offsets[lo : hi + 1] - first, WIDTH)
        trigger = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(trigger, prepend=-1))
        trigger = trigger[new] + first
        out.append((at[new] + first, np.diff(new, append=len(at)), b.word_hashes(data, trigger, trigger + SHARED)))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def split_phrases(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, strings: np.ndarray, key: np.ndarray, ids: np.ndarray, block: int, shards: int) -> list[tuple[int, int, bytes]]:
    """The first of each string in the phrases, for the shard of its hash; the block's other ones are marked already."""
    if not len(start):
        return []
    at, of = _ranges(start, strings), np.repeat(np.arange(len(start)), strings)
    whole = b.word_hashes(data, at, at + WIDTH)
    again = _later_copies(whole)
    marks = np.zeros(len(start), np.uint64)
    np.bitwise_or.at(marks, of[again], np.uint64(1) << (at - start[of])[again].astype(np.uint64))
    doc = np.searchsorted(offsets, start, "right") - 1
    some = marks > 0
    rows = [(block, block, b.pack(doc[some].astype(np.uint32), (start - offsets[doc])[some].astype(np.uint32), marks[some]))]
    first = np.flatnonzero(~again)
    first = first[np.argsort(whole[first], kind="stable")]
    at, of, whole = at[first], of[first], whole[first]
    doc, short = doc[of], (key[of] >> np.uint64(32)).astype(np.uint32)
    place = (at - offsets[doc]).astype(np.uint32)
    for k, s in b.by_shard(b.shard_of(whole, shards), shards):
        rows.append((k, block, b.pack(whole[s], short[s], ids[doc[s]], place[s], doc[s].astype(np.uint32))))
    return rows


def suffix_classes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The rank of the suffix at each place of at among those of text, to a depth of WIDTH bytes.

    text has eight bytes more than the suffixes use. Equal ranks mean equal strings.
    """
    rank, depth = np.unique(b.eight_bytes(text).byteswap(), return_inverse=True)[1].astype(np.uint64), 8
    while 2 * depth < WIDTH:
        both = rank[:-depth] << np.uint64(32) | rank[depth:]
        rank, depth = np.unique(both, return_inverse=True)[1].astype(np.uint64), 2 * depth
    return np.unique(rank[at] << np.uint64(32) | rank[at + WIDTH - depth], return_inverse=True)[1]


def repeats_in_shard(asked: list[bytes]) -> list[bytes]:
    """Answers to phrases (six arrays), to single strings (five), and to marks (three), which go back as they are."""
    kinds, out = [len(b.unpack(x)) for x in asked], [bytes(memoryview(x)) if len(b.unpack(x)) == 3 else b"" for x in asked]
    for kind, answer in ((6, repeats_in_dictionary), (5, repeated_strings)):
        mine = [k for k, x in enumerate(kinds) if x == kind]
        for k, data in zip(mine, answer([asked[k] for k in mine]) if mine else [], strict=True):
            out[k] = data
    return out


def repeated_strings(asked: list[bytes]) -> list[bytes]:
    """For each block its strings that start earlier in the corpus: document, place, and one bit."""
    parts = [b.unpack(x) for x in asked]
    whole, short, ids, place, _ = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((place, ids, short, whole))
    later = np.zeros(len(order), bool)
    later[order[1:]] = (whole[order[1:]] == whole[order[:-1]]) & (short[order[1:]] == short[order[:-1]])
    out, done = [], 0
    for *_, at, doc in parts:
        mine = later[done : done + len(at)]
        done += len(at)
        out.append(b.pack(doc[mine], at[mine], np.ones(mine.sum(), np.uint64)) if mine.any() else b"")
    return out


def repeats_in_dictionary(asked: list[bytes]) -> list[bytes]:
    """For each block its phrases that hold repeats: document, place, and a bit for each string."""
    parts = [b.unpack(x) for x in asked]
    data, strings, key, ids, place, _ = (np.concatenate(x) for x in zip(*parts, strict=True))
    data, strings = np.concatenate([data, np.zeros(8, np.uint8)]), strings.astype(np.int64)
    length = strings + WIDTH - 1
    start = np.cumsum(length) - length
    full = (np.uint64(1) << strings.astype(np.uint64)) - np.uint64(1)

    # The parse: the occurrences of each phrase in corpus order; after the first, all is repeated.
    phrase = b.word_hashes(data, start, start + length)
    order = np.lexsort((place, ids, phrase))
    later = np.zeros(len(order), bool)
    later[order[1:]] = phrase[order[1:]] == phrase[order[:-1]]
    marks = np.where(later, full, np.uint64(0))

    # The dictionary: distinct phrases that share their trigger's bytes with another one.
    distinct = np.flatnonzero(~later)
    _, group, size = np.unique(key[distinct], return_inverse=True, return_counts=True)
    distinct = distinct[size[group] > 1]
    if len(distinct):
        n, count = length[distinct], strings[distinct]
        text = np.concatenate([data[_ranges(start[distinct], n)], np.zeros(8, np.uint8)])
        at, of = _ranges(np.cumsum(n) - n, count), np.repeat(np.arange(len(distinct)), count)
        bit = at - (np.cumsum(n) - n)[of]
        rank = suffix_classes(text, at)
        order = np.lexsort((place[distinct][of] + bit, ids[distinct][of], rank))
        again = order[1:][rank[order[1:]] == rank[order[:-1]]]
        np.bitwise_or.at(marks, distinct[of[again]], np.uint64(1) << bit[again].astype(np.uint64))

    out, done = [], 0
    for *_, at, doc in parts:
        mine = marks[done : done + len(at)]
        done += len(at)
        some = mine > 0
        out.append(b.pack(doc[some], at[some], mine[some]) if some.any() else b"")
    return out


def spans(starts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first byte and end of each maximal run covered by strings from the ascending starts."""
    doc = np.searchsorted(offsets, starts, "right") - 1
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > WIDTH) | (np.diff(doc) > 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(starts) else first
    return doc[first], starts[first], starts[last] + WIDTH


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for counts[0] numbers, and so on."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _marked(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and bit number of every bit that is set."""
    bits = np.unpackbits(marks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.nonzero(bits)


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """Which keys equal one before them."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out
