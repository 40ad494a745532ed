"""Documents in blocks, and the exchange of packed arrays between blocks and shards.

Corpus-wide questions such as "does this passage occur elsewhere?" need every position of every text,
far too many for one row each. Here documents are dealt into blocks by their id. Each block packs what
it asks into one binary value for each shard of the hash space, the shard answers each block, and the
block applies the answers. Blocks and shards are as many as Spark's shuffle partitions, so the work of
a task stays the same while the corpus grows, and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD = "shard int, block int, data binary"
#: Bits of the hash space that each shard's sketch tells apart: 2**28 cells.
CELL_BITS = 28

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)


def shard_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(df: DataFrame, id_col: str, text_col: str, blocks: int) -> DataFrame:
    """Columns block, id, text and rest (a struct of the other columns, if there are any)."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in (id_col, text_col)]
    key = F.col(f"`{id_col}`").cast("long")
    rest = [F.struct(*others).alias("rest")] if others else []
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    return df.select(block.alias("block"), key.alias("id"), F.col(f"`{text_col}`").alias("text"), *rest)


def in_order(table: pa.Table) -> pa.Table:
    """Rows by id, null ids last, equal ids by text, so that every pass sees the same order."""
    return table.take(pc.sort_indices(table, [("id", "ascending"), ("text", "ascending")])).combine_chunks()


def ids_of(table: pa.Table) -> np.ndarray:
    """Ids as numbers; a null id counts as the largest."""
    return pc.fill_null(table["id"], np.iinfo(np.int64).max).to_numpy()


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, eight zero bytes after them, and each text's offset; null is empty."""
    texts = pc.fill_null(column, "").cast(pa.large_binary()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0) if texts.num_chunks else pa.array([], pa.large_binary())
    if not len(texts):
        return np.zeros(8, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return np.concatenate([raw, np.zeros(8, np.uint8)]), at - at[0]


def slices(batch: pa.RecordBatch, text_col: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of batch in parts of about size bytes of text; a longer text is a part by itself."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = np.flatnonzero(np.diff(total // size)) + 1
    for lo, hi in zip([0, *edges], [*edges, len(total)], strict=True):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, without a copy."""
    return np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))


def mix(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> _HALF)) * _MIX
    return keys ^ (keys >> np.uint64(29))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


def split_words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes not marked in apart, and each text's first word.

    Words never cross from one text to the next.
    """
    size = int(offsets[-1])
    inside = ~apart[:size]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    view, length = eight_bytes(data), ends - starts
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    hashes = length.astype(np.uint64) * _SPREAD
    active, done = slice(None), 0
    while len(at := starts[active]):
        left = np.minimum(length[active] - done, 8)
        hashes[active] = mix((hashes[active] ^ (view[at + done] & masks[left])) * _SPREAD)
        done += 8
        active = np.flatnonzero(length > done)
    return hashes


def window_hashes(hashes: np.ndarray, width: int, base: int) -> np.ndarray:
    """A hash of each run of width items, from those of its halves; base selects the hash function."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    part, part_width, out, out_width, rest = hashes, 1, None, 0, width
    while True:
        power = np.uint64(pow(base, part_width, 1 << 64))
        if rest & 1:
            if out is None:
                out = part
            else:
                n = len(hashes) - out_width - part_width + 1
                out = out[:n] * power + part[out_width : out_width + n]
            out_width += part_width
        rest >>= 1
        if not rest:
            return mix(out)
        part = part[:-part_width] * power + part[part_width:]
        part_width *= 2


def whole_windows(word_offsets: np.ndarray, width: int) -> np.ndarray:
    """Index of each word that starts a window of width words inside its text."""
    counts = np.diff(word_offsets)
    room = np.maximum(counts - width + 1, 0)
    return np.arange(room.sum()) + np.repeat(word_offsets[:-1] - np.cumsum(room) + room, room)


def pack(*arrays: np.ndarray) -> bytes:
    out = []
    for x in arrays:
        out += [x.dtype.str[1:].encode().ljust(4), len(x).to_bytes(8, "little"), np.ascontiguousarray(x).tobytes()]
    return b"".join(out)


def unpack(data: bytes | pa.Buffer) -> list[np.ndarray]:
    out, at, data = [], 0, memoryview(data)
    while at < len(data):
        kind, n = np.dtype(bytes(data[at : at + 4]).decode().strip()), int.from_bytes(data[at + 4 : at + 12], "little")
        out.append(np.frombuffer(data, kind, n, at + 12))
        at += 12 + n * kind.itemsize
    return out


def pack_sorted(values: np.ndarray) -> np.ndarray:
    """Gaps between ascending numbers in the smallest type that holds them."""
    gaps = np.diff(values, prepend=np.uint64(0))
    most = int(gaps[1:].max(initial=0))
    kind = np.uint16 if most < 1 << 16 else np.uint32 if most < 1 << 32 else np.uint64
    return gaps[:1], gaps[1:].astype(kind)


def unpack_sorted(first: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([first, gaps.astype(np.uint64)]), dtype=np.uint64)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key; ascending keys have ascending shards."""
    return ((keys >> _HALF) * np.uint64(shards) >> _HALF).astype(np.int64)


def by_shard(sorted_shards: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    edges = np.searchsorted(sorted_shards, np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), slice(int(edges[k]), int(edges[k + 1]))


def payloads(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    kinds = (pa.int32(), pa.int32(), pa.binary())
    return pa.table({n: pa.array(c, k) for n, c, k in zip(("shard", "block", "data"), columns, kinds, strict=True)})


def ask_shards(df: DataFrame, answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Rows (shard, block, data) with each shard's answers to the data that the blocks sent it."""

    def resolve(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table["block"])
        table = table.take(order)
        shard, asked = table["shard"][0].as_py(), table["block"].to_pylist()
        answers = answer([x.as_buffer() for x in table["data"]])
        return payloads([(shard, b, x) for b, x in zip(asked, answers, strict=True) if x])

    return df.groupBy("shard").applyInArrow(resolve, PAYLOAD)


# ---- a count-min sketch of the whole corpus, kept in pieces ----


def _cells(keys: np.ndarray, shards: int) -> np.ndarray:
    return keys >> np.uint64(max(0, 64 - CELL_BITS - max(1, shards - 1).bit_length()))


def sketch(block: int, keys: np.ndarray, shards: int) -> list[tuple[int, int, bytes]]:
    """The count-min sketch of a block's keys, by shard: its cells that are not zero, and their counts."""
    cells, counts = np.unique(_cells(keys, shards), return_counts=True)
    shift = np.uint64(max(0, 64 - CELL_BITS - max(1, shards - 1).bit_length()))
    counts = np.minimum(counts, 65535).astype(np.uint16)
    return [(k, block, pack(*pack_sorted(cells[s]), counts[s])) for k, s in by_shard(shard_of(cells << shift, shards), shards)]


def merge_sketches(sketches: list[bytes]) -> list[bytes]:
    """For each block its cells with a merged count over 1, with the counts' logarithms in 1/8 powers of 2."""
    parts = [unpack(x) for x in sketches]
    cells = [unpack_sorted(first, gaps) for first, gaps, _ in parts]
    every, at = np.unique(np.concatenate(cells), return_inverse=True)
    total = np.bincount(at, np.concatenate([c for *_, c in parts]), len(every))
    level = np.minimum(np.round(8 * np.log2(total)), 255).astype(np.uint8)[at]
    out, done = [], 0
    for own in cells:
        mine = level[done : done + len(own)]
        done += len(own)
        more = mine > 0
        out.append(pack(*pack_sorted(own[more]), mine[more]) if more.any() else b"")
    return out


def levels(keys: np.ndarray, answers: pa.Table, shards: int) -> np.ndarray:
    """For each key 0 if it occurs once in the corpus for certain, else the level of its estimated count."""
    parts = [unpack(x.as_buffer()) for x in answers.take(pc.sort_indices(answers["shard"]))["data"]]
    if not parts or not len(keys):
        return np.zeros(len(keys), np.uint8)
    cells = np.concatenate([unpack_sorted(first, gaps) for first, gaps, _ in parts])
    found = np.concatenate([x for *_, x in parts])
    own, inverse = np.unique(_cells(keys, shards), return_inverse=True)
    at = np.minimum(np.searchsorted(cells, own), len(cells) - 1)
    return np.where(cells[at] == own, found[at], 0).astype(np.uint8)[inverse]


def restore(out: DataFrame, docs: DataFrame, id_col: str, text_col: str, more: list[str]) -> DataFrame:
    """The columns of docs in their order and with their types, from id, text and rest; then more."""
    own = {id_col: F.col("id").cast(docs.schema[id_col].dataType), text_col: F.col("text")}
    columns = [own.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns]
    return out.select(*columns, *more)
