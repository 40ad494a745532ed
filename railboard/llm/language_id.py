"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams in order. A text's own list is compared
with each profile: every n-gram counts by how far it is out of place, or by the profile's length if it is
missing there. The profile with the least total wins.

Profiles are learnt from all labelled texts: tasks count n-grams, Spark adds the counts up, and only the
top of each list reaches the driver, ``PROFILE`` n-grams for each language.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; ties go to the language that
comes first in the alphabet; rows with a null language teach nothing; without any profile every text is
``und``; an empty table gives an empty table; other columns pass through, and one named lang_pred or score gives way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railboard.llm.blocks import slices

PROFILE = 400
UNKNOWN = "und"
#: Bits of a code point; three of them fit into one number.
POINT = 21
#: Bytes of text whose n-grams are counted at a time.
SLICE = 1_000_000


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """The most frequent n-grams of each language, the commonest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in (x for batch in batches for x in slices(batch, "text", SLICE)):
            langs = np.array(part["lang"].to_pylist(), object)
            for name in set(langs):
                texts = part["text"].filter(pa.array(langs == name)).to_pylist()
                new = np.unique(np.concatenate([ngrams(x, letters) for x in texts]), return_counts=True)
                total[name] = _added(total[name], new) if name in total else new
        for name, (grams, counts) in total.items():
            yield pa.record_batch({"lang": pa.array([name] * len(grams)), "gram": grams.view(np.int64), "n": counts.astype(np.int64)})

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    total = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = total.select("lang", "gram", rank.alias("rank")).where(F.col("rank") <= PROFILE)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda x: (x.lang, x.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text") -> DataFrame:
    """docs with lang_pred and score, the share of the greatest possible distance that was not needed."""
    docs = docs.drop("lang_pred", "score")
    names = sorted(profiles)
    grams = np.unique(np.array([g for x in names for g in profiles[x]], np.int64).view(np.uint64))
    place = np.full((len(grams) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        place[np.searchsorted(grams, np.array(profiles[name], np.int64).view(np.uint64)), k] = np.arange(len(profiles[name]))

    def predict(text: str | None, letters: np.ndarray) -> tuple[str, float]:
        found, counts = np.unique(ngrams(text or "", letters), return_counts=True)
        if not len(found) or not names:
            return UNKNOWN, 0.0
        top = found[np.lexsort((found, -counts))[:PROFILE]]
        at = np.searchsorted(grams, top)
        at[at < len(grams)] = np.where(grams[at[at < len(grams)]] == top[at < len(grams)], at[at < len(grams)], len(grams))
        there = place[at]
        apart = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return names[best], float(1 - apart[best] / (PROFILE * len(top)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for part in (x for batch in batches for x in slices(batch, text_col)):
            found = [predict(x.as_py(), letters) for x in part[text_col]]
            langs, scores = ([x[k] for x in found] for k in range(2))
            yield part.append_column("lang_pred", pa.array(langs, pa.string())).append_column("score", pa.array(scores, pa.float64()))

    more = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema, *more]))


def _added(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of both and the sums of their counts."""
    grams, at = np.unique(np.concatenate([one[0], two[0]]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([one[1], two[1]]), len(grams)).astype(np.int64)


def letter_table() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.array([k if chr(k).isalpha() else 32 for k in range(0x110000)], np.uint32)


def ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """All n-grams of one to three characters within words, a space at each end; none without a letter."""
    points = letters[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.uint64)
    space = points == 32
    keep = np.append(True, ~(space[1:] & space[:-1]))
    points, space = points[keep], space[keep]
    if len(points) < 3:
        return np.zeros(0, np.uint64)
    two = points[:-1] << np.uint64(POINT) | points[1:]
    three = two[:-1] << np.uint64(POINT) | points[2:]
    return np.concatenate([points[~space], two, three[~space[1:-1]]])
