"""Spelling variants: words of a corpus that differ by one letter, led by the far more frequent one.

Every word is compared with the whole vocabulary by a bit-sliced position index. For each position and
letter it holds a set of bits, one for each word that has this letter there. A word is looked up letter by
letter: one set tracks the words that agree so far, three more those with one letter replaced, inserted or
deleted, for which the position is shifted by one. One operation on a machine word moves 64 words on.

Words that differ by one letter share their first three letters or their last three, as both have
``SHORTEST`` letters or more. So the index is built apart for each beginning and each ending, and a pair that
shares both is taken from its beginning. A beginning or ending with more than ``PART`` words is dealt into
parts, and each part of the words meets each part of the index in a task of its own.

Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are lower-cased.

Defined cases: a null or empty text has no words; rows with equal ids or texts count each time; of equally
frequent near words the first in code-point order leads; an empty table gives an empty table; only the text
column is read, so other columns cannot clash.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.llm.blocks import shard_count
from railboard.llm.components import saved

SHORTEST = 6
RAREST = 5
#: A near word leads if it is this many times as frequent.
LEAD = 5
#: Letters at the beginning or the end by which words are brought together.
EDGE = 3
#: Words of one beginning or ending that a task indexes at a time.
PART = 16_384
#: Different words that a task counts before it passes them on.
COUNTED = 1_000_000
#: Machine words in a set of bits that is held for several looked-up words at a time.
BITS = 1 << 17

LETTERS = re.compile(rb"[a-z\xC0-\xFF]+")


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """Columns word and n: the words with enough letters and occurrences, and how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # One byte for each character: those beyond U+00FF become question marks, which are no letters.
                total.update(LETTERS.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(total) > COUNTED:
                    yield counted(total)
                    total.clear()
        yield counted(total)

    def counted(total: Counter[bytes]) -> pa.RecordBatch:
        found = [(w.decode("latin-1"), n) for w, n in total.items() if len(w) >= shortest]
        return pa.record_batch({"word": pa.array([w for w, _ in found], pa.string()), "n": pa.array([n for _, n in found], pa.int64())})

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def spelling_variants(words: DataFrame, lead: int = LEAD) -> DataFrame:
    """For each of words (word, n): form, root, n, n_near and form_n.

    ``form`` is the most frequent near word if it is ``lead`` times as frequent, ``root`` where the forms end.
    Words need ``SHORTEST`` letters.
    """
    words = saved(words.select("word", "n"))
    near = _near_words(words).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    leads = -F.col("best.n") >= lead * F.col("n")
    found = saved(
        words.join(near, "word", "left").select(
            "word",
            F.when(leads, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _ends(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends(links: DataFrame) -> DataFrame:
    """Where the chains of links (word, root) end; each step doubles how far a link reaches.

    Each link leads to a more frequent word, so there are no circles.
    """
    links = saved(links)
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = saved(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        links = longer.select("word", "root")
        if longer.where("further IS NOT NULL").isEmpty():
            return links


def _near_words(words: DataFrame) -> DataFrame:
    """For each word and each part of the index that holds near words: how many, and the most frequent."""
    cells = 4 * shard_count(words)
    edges = F.create_map(F.lit(False), F.left("word", F.lit(EDGE)), F.lit(True), F.right("word", F.lit(EDGE)))
    sides = words.select("word", "n", F.explode(edges).alias("end", "edge"))
    parts = sides.groupBy("end", "edge").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    meetings = F.explode(F.expr("sequence(0, parts - 1)")).alias("other")
    dealt = sides.join(parts, ["end", "edge"]).select("word", "n", "end", "edge", own.alias("own"), meetings)
    place = ["end", "edge", "part", "asked"]
    index = dealt.select("word", "n", "end", "edge", F.col("own").alias("part"), F.col("other").alias("asked"), F.lit(False).alias("asks"))
    queries = dealt.select("word", "n", "end", "edge", F.col("other").alias("part"), F.col("own").alias("asked"), F.lit(True).alias("asks"))

    def look_up(table: pa.Table) -> pa.Table:
        order = [(c, "ascending") for c in place]
        table = table.sort_by([*order, ("asks", "ascending"), ("word", "ascending")]).combine_chunks()
        groups = table.group_by(place).aggregate([("asks", "sum"), ("asks", "count")]).sort_by(order)
        out: list[pa.Table] = []
        at = 0
        for end, asking, size in zip(groups["end"].to_pylist(), groups["asks_sum"].to_pylist(), groups["asks_count"].to_pylist(), strict=True):
            rows, at = table.slice(at, size), at + size
            index = rows.slice(0, size - asking)
            asked = rows["word"].slice(size - asking).to_pylist()
            if asked and index.num_rows:
                out.append(best_near(index["word"].to_pylist(), index["n"].to_numpy(), asked, EDGE if end else 0))
        return pa.concat_tables(out) if out else best_near([], np.zeros(0, np.int64), [], 0)

    cell = F.pmod(F.xxhash64(*place), F.lit(cells)).alias("cell")
    return index.union(queries).select("*", cell).groupBy("cell").applyInArrow(look_up, "word string, n_near long, near string, near_n long")


def best_near(index: list[str], counts: np.ndarray, asked: list[str], differ: int) -> pa.Table:
    """For each asked word with near words in the index (in order): how many, and the first of the most frequent."""
    word, near = near_pairs(index, asked, differ)
    order = np.lexsort((near, -counts[near], word))
    word, near = word[order], near[order]
    at = np.flatnonzero(np.diff(word, prepend=-1))
    return pa.table(
        {
            "word": pa.array([asked[k] for k in word[at]], pa.string()),
            "n_near": np.diff(at, append=len(word)).astype(np.int64),
            "near": pa.array([index[k] for k in near[at]], pa.string()),
            "near_n": counts[near[at]].astype(np.int64),
        }
    )


def near_pairs(index: list[str], asked: list[str], differ: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places in asked and in index of all words that differ by exactly one inserted, deleted or replaced letter.

    With ``differ``, pairs that share as many first letters are left out.
    """
    lengths, asked_lengths = np.array([len(w) for w in index], np.int64), np.array([len(w) for w in asked], np.int64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    # Words of other lengths can't be near, so that a very long word makes no large index.
    for length in np.unique(asked_lengths).tolist():
        near, ask = np.flatnonzero(np.abs(lengths - length) <= 1), np.flatnonzero(asked_lengths == length)
        if len(near):
            found += [(ask[a], near[b]) for a, b in _look_up([index[k] for k in near], lengths[near], [asked[k] for k in ask], length, differ)]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _look_up(index: list[str], lengths: np.ndarray, asked: list[str], length: int, differ: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    points = np.frombuffer("".join(index).encode("utf-32-le"), np.uint32)
    queries = np.frombuffer("".join(asked).encode("utf-32-le"), np.uint32)
    alphabet = np.unique(queries)
    letters = np.searchsorted(alphabet, queries).reshape(len(asked), length)
    table = np.zeros((len(index), length + 1), np.uint32)
    table[np.arange(length + 1) < lengths[:, None]] = points
    # holds[i, c]: the words whose letter at place i is c.
    holds = np.stack([_bits(table[:, i] == alphabet[:, None]) for i in range(length + 1)])
    longer, same, shorter = (_bits((lengths == length + k)[None])[0] for k in (1, 0, -1))
    every = _bits(np.ones((1, len(index)), bool))
    size = max(1, BITS // every.shape[1])
    for first in range(0, len(asked), size):
        part = letters[first : first + size]
        agree = np.repeat(every, len(part), axis=0)
        replaced, inserted, deleted = (np.zeros_like(agree) for _ in range(3))
        for i in range(length):
            here, after = holds[i, part[:, i]], holds[i + 1, part[:, i]]
            replaced = (replaced & here) | (agree & ~here)
            inserted = (inserted | agree) & after
            deleted = (deleted & holds[i - 1, part[:, i]]) | agree if i else agree
            agree = agree & here
            if i + 1 == differ:
                alike = agree
        near = (replaced & same) | ((inserted | agree) & longer) | (deleted & shorter)
        if differ:
            near &= ~alike
        word, at = np.nonzero(near)
        hit, bit = np.nonzero(np.unpackbits(near[word, at].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield first + word[hit], at[hit] * 64 + bit


def _bits(rows: np.ndarray) -> np.ndarray:
    """Each row of booleans as a set of bits in whole machine words."""
    packed = np.packbits(rows, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
