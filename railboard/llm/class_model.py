"""Log probability of each text under a class-based language model, learnt from the texts marked for training.

Every word belongs to one class. A text's probability is the product, over its words and its end, of the
probability that a class follows the one before it and that the class emits the word (Brown's model).

1. The ``CORE`` most frequent words are put into classes by exchange: each in turn moves to the class that
   makes the training text most probable, until none moves. Their neighbours' counts, over all training
   texts, are a table of fixed size, so the driver can do it.
2. Every other word that occurs twice or more joins the class that suits its neighbours best, as one more
   exchange step. Words seen once or never share a class. Words are dealt to shards by hash; each block of
   documents sends its words' counts and neighbours, and gets back their counts and classes. So the vocabulary
   may grow with the corpus, and no machine holds all of it.
3. Transitions between classes are counted over all training texts, and every text is scored.

The text is shuffled once; its blocks are read three times.

Words are runs of other characters than white space; only A to Z are lower-cased. They are told apart by 64 bits of hash.

Defined cases: a null or empty text is an end alone; a null mark counts as training; rows with equal ids are
scored apart; without any training text the counts are 0 and every word is unseen; an empty table gives an
empty table; columns other than the text pass through, those named like a result give way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railboard.llm import blocks as b

#: Words whose classes are found by exchange.
CORE = 1024
CLASSES = 64
#: The class of the end of a text, that of words seen once or never, and, as a neighbour only, all words outside the core.
END, RARE, OTHER = 0, 1, CLASSES
SWEEPS = 20
#: Added to each count, so that nothing is impossible.
ADDED = 0.1
#: Bytes of text whose words are counted at a time, and words that get a class at a time.
SLICE = 16_000_000
WORDS = 50_000
#: Blocks whose transitions are added up by one task, before the sums of all are.
TOGETHER = 64

RESULTS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without the text, with n_tokens, n_known (seen in training), train_tokens, base_score and score.

    The model learns from the rows where ``held_out`` is not true. Scores are log10 probabilities, ``base_score`` that
    of the single words' frequencies.
    """
    docs = docs.select("*", (~F.coalesce(held_out, F.lit(False))).alias("_trains")).drop(*RESULTS)
    texts = docs.where("_trains").select(F.col(text_col).alias("text"))
    core = frequent_words(texts)
    classes, fits = exchange(core_pairs(texts, core))
    shards = b.shard_count(docs)
    # The mark comes first among the other columns, so that tasks find it whatever those are called.
    others = [c for c in docs.columns if c not in (id_col, text_col, "_trains")]
    dealt = b.in_blocks(docs.select("_trains", id_col, text_col, *(F.col(f"`{c}`") for c in others)), id_col, text_col, shards)

    def ask(table: pa.Table) -> pa.Table:
        return b.payloads(questions(table, core, classes, shards))

    def answer(asked: list[bytes]) -> list[bytes]:
        return word_classes(asked, core, classes, fits)

    def count(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return b.payloads([])
        block = table["block"][0].as_py()
        return b.payloads([(block // TOGETHER, block, b.pack(transitions(table, answers)))])

    def add(table: pa.Table) -> pa.Table:
        return b.payloads([(0, 0, b.pack(_sum(table)))])

    def send(table: pa.Table) -> pa.Table:
        total = b.pack(_sum(table))
        return b.payloads([(shards, block, total) for block in range(shards)])

    def rate(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({c.name: pa.array([], k) for c, k in zip(schema, [pa.int64(), table.schema.field("rest").type, *_KINDS], strict=True)})
        return pa.table({"id": table["id"], "rest": table["rest"], **dict(zip(RESULTS, rates(table, answers), strict=True))})

    schema = T.StructType().add("id", "long").add("rest", dealt.schema["rest"].dataType)
    for name, kind in zip(RESULTS, ("long", "long", "long", "double", "double"), strict=True):
        schema = schema.add(name, kind)
    # Dealt out at once, as two steps read the answers and the shards should work them out only once.
    answers = b.ask_shards(dealt.groupBy("block").applyInArrow(ask, b.PAYLOAD), answer).repartition(shards, "block")
    counted = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(count, b.PAYLOAD)
    model = counted.groupBy("shard").applyInArrow(add, b.PAYLOAD).groupBy("shard").applyInArrow(send, b.PAYLOAD)
    out = dealt.groupBy("block").cogroup(answers.union(model).groupBy("block")).applyInArrow(rate, schema)
    return out.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *(F.col("rest").getField(c).alias(c) for c in others), *RESULTS)


def _sum(table: pa.Table) -> np.ndarray:
    return sum(b.unpack(x.as_buffer())[0] for x in table["data"])


_KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]


# ---- the core: frequent words and the exchange ----


def words_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and each text's first one."""
    data, offsets = b.text_bytes(texts)
    data += (data - np.uint8(65) < 26).astype(np.uint8) * np.uint8(32)
    starts, ends, words = b.split_words(data, offsets, b.is_space(data))
    return b.word_hashes(data, starts, ends), words


def frequent_words(texts: DataFrame) -> np.ndarray:
    """The hashes of the most frequent words, in order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for part in (x for batch in batches for x in b.slices(batch, "text", SLICE)):
            found, n = np.unique(words_of(pa.chunked_array([part["text"]]))[0], return_counts=True)
            words, at = np.unique(np.concatenate([words, found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(words)).astype(np.int64)
        yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    top = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(CORE)
    return np.sort(top.toArrow()["word"].to_numpy().view(np.uint64))


def places(words: np.ndarray, core: np.ndarray) -> np.ndarray:
    """The place of each word in the core, or its length for others."""
    if not len(core):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(core, words), len(core) - 1)
    return np.where(core[at] == words, at, len(core))


def with_ends(codes: np.ndarray, words: np.ndarray, end: int) -> np.ndarray:
    """The codes of all texts in a row, an end before the first and after each."""
    return np.concatenate([np.array([end], codes.dtype), np.insert(codes, words[1:], end)])


def core_pairs(texts: DataFrame, core: np.ndarray) -> np.ndarray:
    """How often each word of the core follows each; the last two places are all other words, and ends."""
    size = len(core) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for part in (x for batch in batches for x in b.slices(batch, "text", SLICE)):
            hashes, words = words_of(pa.chunked_array([part["text"]]))
            row = with_ends(places(hashes, core), words, len(core) + 1)
            pairs += np.bincount(row[:-1] * size + row[1:], minlength=size * size)
        at = np.flatnonzero(pairs)
        yield pa.record_batch({"pair": at, "n": pairs[at]})

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size, np.int64)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each place in ``pairs``, and how well a word of each class suits each neighbour.

    The second result has a row for each class of the word before and then for each of the word after.
    """
    pairs = pairs.astype(np.float64)
    size = len(pairs)
    classes = np.append(2 + np.argsort(np.argsort(-pairs[:-2].sum(1), kind="stable")) % (CLASSES - 2), [OTHER, END]).astype(np.int64)
    member = np.eye(CLASSES + 1)[classes]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    for _ in range(SWEEPS):
        moved = False
        for word in np.argsort(-pairs[:-2].sum(1), kind="stable"):
            own, itself = classes[word], pairs[word, word]
            right, left = after[word].copy(), before[word].copy()
            right[own] -= itself
            left[own] -= itself
            table[own] -= right
            table[:, own] -= left
            table[own, own] -= itself
            known, corner = _entropy(table), np.diag(table)
            gain_right, gain_left = _entropy(table + right) - known, _entropy(table + left[:, None]) - known
            gain = gain_right.sum(1) - np.diag(gain_right) + gain_left.sum(0) - np.diag(gain_left)
            gain += _entropy(corner + right + left + itself) - _entropy(corner)
            for total, more in ((table.sum(1), right.sum()), (table.sum(0), left.sum())):
                gain -= _entropy(total + more + itself) - _entropy(total)
            best = 2 + int(gain[2:CLASSES].argmax())
            if gain[best] <= gain[own] + 1e-6:
                best = own
            table[best] += right
            table[:, best] += left
            table[best, best] += itself
            if best != own:
                moved, classes[word] = True, best
                after[:, own] -= pairs[:, word]
                after[:, best] += pairs[:, word]
                before[:, own] -= pairs[word]
                before[:, best] += pairs[word]
        if not moved:
            break
    table += ADDED
    fits = np.log(np.concatenate([table / table.sum(0), table.T / table.sum(1)]))
    return classes[: size - 1], fits


# ---- all words: counts and classes ----


def questions(table: pa.Table, core: np.ndarray, classes: np.ndarray, shards: int) -> list[tuple[int, int, bytes]]:
    """For each shard the block's words, their training counts, and the neighbours of those outside the core."""
    hashes, words = words_of(table["text"])
    every, at = np.unique(hashes, return_inverse=True)
    trains = np.repeat(_trains(table), np.diff(words))
    known = places(every, core)
    row = with_ends(classes[known].astype(np.uint8)[at], words, END)
    # Word k stands at this place of the row.
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(words) - 1), np.diff(words)) + 1
    asks = np.flatnonzero(trains & (known == len(core))[at])
    asks = asks[np.argsort(at[asks], kind="stable")]
    counts = np.bincount(at[trains], minlength=len(every))
    left, right, block = row[place[asks] - 1], row[place[asks] + 1], table["block"][0].as_py()
    edges = np.append(0, np.cumsum(np.where(known == len(core), counts, 0)))
    out = []
    for k, s in b.by_shard(b.shard_of(every, shards), shards):
        near = slice(edges[s.start], edges[s.stop])
        out.append((k, block, b.pack(*b.pack_sorted(every[s]), _small(counts[s]), left[near], right[near])))
    return out


def _trains(table: pa.Table) -> np.ndarray:
    return table["rest"].combine_chunks().field(0).to_numpy(zero_copy_only=False).astype(bool)


def _small(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.uint16 if counts.max(initial=0) < 1 << 16 else np.uint64)


def word_classes(asked: list[bytes], core: np.ndarray, classes: np.ndarray, fits: np.ndarray) -> list[bytes]:
    """For each block its words' counts and classes; the first one also gets how many words each class has."""
    parts = [b.unpack(x) for x in asked]
    hashes = [b.unpack_sorted(first, gaps) for first, gaps, *_ in parts]
    every, at = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.concatenate([x[2] for x in parts]).astype(np.int64)
    total = np.bincount(at, counts, len(every)).astype(np.int64)
    known = places(every, core)
    word = np.repeat(at, np.where((known == len(core))[at], counts, 0))
    order = np.argsort(word, kind="stable")
    word = word[order]
    near = [np.concatenate([x[k] for x in parts])[order] for k in (3, 4)]
    out = np.full(len(every), RARE, np.uint8)
    for first in range(0, len(every), WORDS):
        size = min(WORDS, len(every) - first)
        lo, hi = np.searchsorted(word, [first, first + size])
        suits = np.zeros((size, CLASSES + 1))
        for side, part in enumerate(near):
            cells = np.bincount((word[lo:hi] - first) * (CLASSES + 1) + part[lo:hi], minlength=size * (CLASSES + 1))
            suits += cells.reshape(size, -1) @ fits[side * (CLASSES + 1) : (side + 1) * (CLASSES + 1)]
        out[first : first + size] = 2 + suits[:, 2:CLASSES].argmax(1)
    out[total < 2] = RARE
    out[known < len(core)] = classes[known[known < len(core)]]
    kinds, answers, done = np.bincount(out[total > 0], minlength=CLASSES), [], 0
    for own in hashes:
        mine = at[done : done + len(own)]
        done += len(own)
        answers.append(b.pack(total[mine], out[mine], kinds))
        kinds = np.zeros(CLASSES, np.int64)
    return answers


# ---- transitions and scores ----


def _known(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count and class of each word of the block, each text's first word, and the kinds of words of each class."""
    hashes, words = words_of(table["text"])
    at = np.unique(hashes, return_inverse=True)[1]
    parts = [b.unpack(x.as_buffer()) for x in answers.take(pa.compute.sort_indices(answers["shard"]))["data"]]
    counts, classes = (np.concatenate([x[k] for x in parts] or [np.zeros(0, np.uint8)]) for k in range(2))
    return counts[at], classes[at], words, sum((x[2] for x in parts), np.zeros(CLASSES, np.int64))


def transitions(table: pa.Table, answers: pa.Table) -> np.ndarray:
    """How often each class follows each in the block's training texts, then how many words each class has."""
    _, classes, words, kinds = _known(table, answers)
    row = with_ends(classes, words, END).astype(np.int64)
    trains = np.repeat(_trains(table), np.diff(words) + 1)
    pairs = np.bincount((row[:-1] * CLASSES + row[1:])[trains], minlength=CLASSES * CLASSES)
    return np.append(pairs, kinds)


def rates(table: pa.Table, answers: pa.Table) -> list[np.ndarray]:
    """The results of each text of the block, in the order of ``RESULTS``."""
    model = answers.filter(pa.compute.equal(answers["shard"], pa.compute.max(answers["shard"])))
    cells = b.unpack(model["data"][0].as_buffer())[0]
    counts, classes, words, _ = _known(table, answers.filter(pa.compute.less(answers["shard"], pa.compute.max(answers["shard"]))))
    pairs, kinds = cells[: CLASSES * CLASSES].reshape(CLASSES, CLASSES).astype(np.float64), cells[CLASSES * CLASSES :]
    each = pairs.sum(0)
    total, texts = int(each.sum()), int(each[END])
    share = (each + ADDED) / (total + ADDED * CLASSES)
    follows = np.log10((pairs + CLASSES * share) / (pairs.sum(1) + CLASSES)[:, None])
    room = each + ADDED * (kinds + (np.arange(CLASSES) == RARE))

    row = with_ends(classes, words, END)
    seen = with_ends(counts.astype(np.int64), words, texts)[1:]
    emits = np.where(row[1:] == END, 0, np.log10((seen + ADDED) / np.maximum(room, ADDED)[row[1:]]))
    base = np.log10((seen + ADDED) / (total + ADDED * (kinds.sum() + (texts > 0) + 1)))
    first = words[:-1] + np.arange(len(words) - 1)
    known, base, full = (np.add.reduceat(x, first) for x in ((seen > 0).astype(np.int64), base, follows[row[:-1], row[1:]] + emits))
    return [np.diff(words) + 1, known, np.full(len(first), total), base, full]
