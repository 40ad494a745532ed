"""A quality scorer that needs no labelled documents.

The heuristic rules of ``quality_rules``, and one that counts insults, overlap and err. Expectation-maximisation
estimates how accurate each one is; the resulting probabilities label a sample, on which a linear scorer over hashed
word features and the insults is trained. It scores every document in one pass without running the rules.

The sample is the ``SAMPLE`` documents with the least hash of their id, or all if there are fewer.

Defined cases: a null text or one without words scores 0; an empty table gives an empty table; a column
named score gives way, others pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railboard.llm import blocks as b
from railboard.llm import quality_rules

SAMPLE = 5000
BUCKETS = 1024
#: Words that are mostly said to hurt someone.
INSULTS = "bastard clown cretin disgusting idiot imbecile jerk loser lowlife moron pathetic scum scumbag stupid trash vermin worthless".split()
#: A text is abusive with so many of them, and one for so many words.
ABUSIVE, SPREAD = 2, 1000
_INSULT = rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b"

#: Small letters and all letters outside ASCII are alike, as are capitals and digits; the rest stays.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = 97
_SHAPE[65:91] = 65
_SHAPE[48:58] = 48


def features(texts: pa.ChunkedArray) -> np.ndarray:
    """For each text the shares of its words by hashed shape (first and last two characters, and if it repeats), and if it is abusive."""
    data, offsets = b.text_bytes(texts)
    starts, ends, words = b.split_words(data, offsets, b.is_space(data))
    shape, hashes = _SHAPE[data].astype(np.uint64), b.word_hashes(data, starts, ends)
    again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)].astype(np.uint64)
    key = shape[starts] << np.uint64(24) | shape[np.maximum(ends - 2, starts)] << np.uint64(16) | shape[ends - 1] << np.uint64(8) | again
    bucket = (b.mix(key * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(BUCKETS)).astype(np.int64)
    count = np.diff(words)
    doc = np.repeat(np.arange(len(count)), count)
    out = np.bincount(doc * BUCKETS + bucket, minlength=len(count) * BUCKETS).reshape(len(count), BUCKETS)
    insults = pc.fill_null(pc.count_substring_regex(texts, _INSULT), 0).to_numpy()
    abusive = (insults >= ABUSIVE) & (insults * SPREAD >= count)
    return np.hstack([np.sqrt(out / np.maximum(count, 1)[:, None]), abusive[:, None]])


def votes() -> dict[str, Column]:
    """The quality rules, and one against abusive texts; what passes that may be anything."""
    abusive = (F.col("n_insults") >= ABUSIVE) & (F.col("n_insults") * SPREAD >= F.col("n_words"))
    return {**quality_rules.votes(), "insults": F.when(abusive, 0)}


def measure(docs: DataFrame) -> DataFrame:
    return quality_rules.measure(docs.withColumn("n_insults", F.coalesce(F.regexp_count("text", F.lit(_INSULT)), F.lit(0))))


def probability_good(known: quality_rules.Estimates, row: dict) -> float:
    """How likely a text with these votes is good."""
    likely = {kind: share * prod(rate if row[k] else 1 - rate for k, rate in rates.items() if row[k] is not None) for kind, (share, rates) in known.items()}
    return likely[quality_rules.GOOD] / sum(likely.values())


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE, rounds: int = 300) -> np.ndarray:
    """The weights of the scorer, the constant last."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rules = votes()
    known = quality_rules.estimate(measure(docs), rules)
    chosen = docs.select("id").orderBy(F.xxhash64("id"), "id").limit(sample)
    some = docs.join(F.broadcast(chosen), "id", "left_semi")  # no more than the sample's ids
    some = measure(some).select("text", *(v.alias(k) for k, v in rules.items())).toArrow()
    weights = np.zeros(BUCKETS + 2)
    if some.num_rows:
        x = np.hstack([features(some["text"]), np.ones((some.num_rows, 1))])
        wanted = np.array([probability_good(known, row) for row in some.drop_columns("text").to_pylist()])
        for _ in range(rounds):
            error = wanted - 1 / (1 + np.exp(-x @ weights))
            weights += 4 * (x.T @ error / len(x) - 1e-5 * weights)
    return weights


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """docs with score, the probability that the text is good."""
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for y in b.slices(batch, text_col) for x in (y.slice(k, 1000) for k in range(0, len(y), 1000))):
            x = features(pa.chunked_array([part[text_col]]))
            found = np.where(x.any(axis=1), 1 / (1 + np.exp(-x @ weights[:-1] - weights[-1])), 0.0)
            yield part.append_column("score", pa.array(found))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))
