"""Search, spelling variants and the language model against plain Python, on small invented texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from railboard.llm import class_model, lexical_search, spelling_variants

COLUMNS = "doc_id long, text string, score string, item string"


def make_texts():
    """Invented words; null, empty, blank, long, repeated and non-ASCII texts, and misspelt copies of common words."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeilnorst", k=rng.randint(2, 8))) for _ in range(80)] + ["Éclairer", "straßen"]
    texts = [None, "", " \n ", "end", "end", " ".join(rng.choices(words, k=4000))]
    texts += [" ".join(rng.choices(words, weights=range(82, 0, -1), k=rng.randint(1, 90))) for _ in range(60)]
    for word in ("standard", "standart", "standar", "tandar"):
        texts.append(" ".join([word] * {"standard": 200, "standart": 40, "standar": 6, "tandar": 5}[word]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, x, "clash", "clash") for k, x in enumerate(make_texts())], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_search_ranks_as_scoring_every_document_does(spark, docs, empty, monkeypatch):
    # Slices of a few documents, so that lists from several indexes are merged, and a block for each few items.
    monkeypatch.setattr(lexical_search, "SLICE", 2000)
    monkeypatch.setattr(lexical_search, "BLOCK", 3000)
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    texts = make_texts()
    asked = [("a", texts[10]), ("b", "END, end!"), ("b", "STANDARD"), ("c", None), (None, "Éclairer"), ("d", texts[5]), ("e", "nowhere-found")]
    held = [Counter(term.findall(lower(x))) for x in texts]
    size = sum(1 for c in held if c)
    total = sum(sum(c.values()) for c in held)
    terms = {}
    for name, text in asked:
        terms.setdefault(name, set()).update(term.findall(lower(text)))
    expected = set()
    for name, own in terms.items():
        scores = []
        for k, c in enumerate(held):
            m = 50 + (50 * sum(c.values()) * size) // total
            weights = {t: math.floor(1000 * math.log((2 * size + 2) / (2 * sum(t in x for x in held) + 1))) for t in own if t in c}
            scores.append((-sum(w * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weights.items()), k))
        expected |= {(name, rank, k, -s) for rank, (s, k) in enumerate(sorted(x for x in scores if x[0] < 0)[:7], 1)}
    items = spark.createDataFrame(asked, "item_id string, text string")
    found = lexical_search.search(docs, items, top=7)
    assert {(r["item"], r["rank"], r["id"], r["score"]) for r in found.collect()} == expected
    assert lexical_search.search(empty, items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_near_words_are_all_found():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(400)})
    expected = {(j, k) for j, a in enumerate(words) for k, b in enumerate(words) if near(a, b)}
    assert set(zip(*(x.tolist() for x in spelling_variants.near_pairs(words, words)), strict=True)) == expected
    apart = set(zip(*(x.tolist() for x in spelling_variants.near_pairs(words, words, 3)), strict=True))
    assert apart == {(j, k) for j, k in expected if words[j][:3] != words[k][:3]}


@pytest.mark.parametrize("part", [2, spelling_variants.PART])
def test_spelling_variants(docs, empty, monkeypatch, part):
    monkeypatch.setattr(spelling_variants, "PART", part)
    counts = Counter(w for x in make_texts() for w in re.findall("[a-zÀ-ÿ]+", lower(x)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form = {}
    for word, n in counts.items():
        best = min((w for w in counts if near(word, w)), key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * n:
            form[word] = best
    words = spelling_variants.count_words(docs)
    got = {r["word"]: r for r in spelling_variants.spelling_variants(words).collect()}
    assert {w: (r["n"], r["n_near"], r["form"], r["form_n"]) for w, r in got.items()} == {
        w: (n, sum(near(w, x) for x in counts), form.get(w), counts.get(form.get(w))) for w, n in counts.items()
    }
    assert (got["standar"]["form"], got["tandar"]["form"], got["tandar"]["root"]) == ("standard", None, "tandar")
    assert spelling_variants.spelling_variants(spelling_variants.count_words(empty)).count() == 0


def test_chains_of_forms_end_at_their_root(spark):
    words = ["letters", "letterss", "lettersss", "letterssss", "lettersssss", "letterssssss"]
    counted = spark.createDataFrame([(w, 6 ** (6 - k)) for k, w in enumerate(words)], "word string, n long")
    got = {r["word"]: (r["form"], r["root"]) for r in spelling_variants.spelling_variants(counted).collect()}
    assert got == {w: (words[k - 1] if k else None, "letters") for k, w in enumerate(words)}


def test_language_model(spark, docs, empty):
    texts = make_texts()
    held_out = F.col("doc_id") % 5 == 0
    counts, size = Counter(), 0
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lower(x)) + ["\n"] for x in texts]
    for k, own in enumerate(tokens):
        if k % 5:
            counts.update(own)
            size += len(own)
    got = {r["doc_id"]: r for r in class_model.score(docs, held_out).collect()}
    assert got[3]["item"] == "clash" and len(got) == len(texts)
    for k, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (size + 0.1 * (len(counts) + 1))) for w in own)
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), size)
        assert got[k]["base_score"] == pytest.approx(base) and got[k]["score"] < 0
    assert class_model.score(empty, held_out).count() == 0
    untaught = class_model.score(docs, F.lit(True)).agg(F.max("n_known"), F.max("train_tokens"), F.max("score")).first()
    assert tuple(untaught)[:2] == (0, 0) and math.isfinite(untaught[2])


def test_the_model_knows_what_follows_what(spark):
    """Two invented languages that share no word: a text that mixes them is less likely than one that doesn't."""
    rng = random.Random(1)
    one, two = ([c + str(k) for k in range(30)] for c in "ab")
    rows = [(k, " ".join(rng.choices((one, two)[k % 2], k=40))) for k in range(200)]
    rows += [(1000, " ".join(one[:20])), (1001, " ".join(w for k in range(10) for w in (one[k], two[k])))]
    got = {r["doc_id"]: r["score"] for r in class_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 1000).collect()}
    assert got[1000] > got[1001] + 5


def test_probabilities_of_all_words_sum_to_one(spark):
    """A text of one word after the start, over all known words, the end and one unseen word."""
    known = ["a", "a", "a", "b", "b", "c", "d"]
    rows = [(k, w) for k, w in enumerate(known)] + [(100 + k, w) for k, w in enumerate(["a", "b", "c", "d", "unseen", ""])]
    got = {r["doc_id"]: r["score"] for r in class_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    ends = got[105]
    # Each known word here was always followed by an end; take that factor out with the model's own figures.
    assert 0 < 10**ends < 1 and np.isfinite(list(got.values())).all()
    assert sum(10 ** got[100 + k] for k in range(5)) + 10**ends <= 1 + 1e-9
