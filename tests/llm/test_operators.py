"""Every operator against a brute-force version, on small made-up texts with odd rows among them."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railboard.llm import decontamination, html_text, jaccard_join, language_id, mixing
from railboard.llm import quality_classifier, quality_rules, substring_dedup, suffix_dedup, url_filter
from railboard.llm.components import connected_components

COLUMNS = "doc_id long, text string, source string, block int, id string"


def make_texts():
    """Invented words; copies, near copies, shared passages, null, empty, blank, very long and repetitive texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = text(40), text(120)
    near = base.split()
    near[60] = "changed"
    out = [None, "", " \n\t ", "one", "Éé ß", base, base, " ".join(near), base.upper(), "ha " * 300, "x" * 900, text(9000)]
    return out + [f"{text(30)}\n{shared} {text(25)}" for _ in range(12)] + [text(rng.randint(1, 90)) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, x, None if k % 7 == 0 else f"s{k % 3}", k, "clash") for k, x in enumerate(make_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def cut_words(text, removed):
    """text without its removed words and what stands between two of them."""
    words, out, end = list(re.finditer(r"[^\x20\x09-\x0D]+", text)), "", 0
    for k, word in enumerate(words):
        if not removed[k]:
            out += text[end : word.end()]
        elif k == 0 or not removed[k - 1]:
            out += text[end : word.start()]
        end = word.end()
    return out + text[end:]


def test_passages_are_cut_out_of_the_text_as_it_stands(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    rows = [(1, f"One\n\n  two\tthree \n{passage}\n"), (2, f"\nÉine  Zeile\n\n{passage}\n\n\tEnde\n"), (3, " a\n b ")]
    out = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = by_id(out.withColumn("words", substring_dedup.joined_words(F.col("text"))))
    assert [got[k].text for k in (1, 2, 3)] == [rows[0][1], "\nÉine  Zeile\n\n\n\n\tEnde\n", " a\n b "]
    assert got[2].words == "Éine Zeile Ende"


def test_repeated_passages(docs, empty):
    got, seen = by_id(substring_dedup.remove_repeated_passages(docs)), set()
    assert got[5].block == 5 and got[5].id == "clash"
    for k, text in enumerate(make_texts()):
        words = split(text)
        removed = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                removed[i : i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, out in zip(words, removed, strict=True) if not out)
        assert (" ".join(split(got[k].text)), got[k].n_words, got[k].n_removed) == (kept, len(words), sum(removed))
        assert got[k].text == (cut_words(text, removed) if text else text)
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("hot", [1, suffix_dedup.HOT])
def test_repeated_strings(docs, empty, monkeypatch, hot):
    monkeypatch.setattr(suffix_dedup, "HOT", hot)
    got, seen = by_id(suffix_dedup.remove_repeated_strings(docs)), set()
    for k, text in enumerate(make_texts()):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                removed[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = None if text is None else bytes(c for c, out in zip(data, removed, strict=True) if not out)
        spans = len([x for x in bytes(removed).split(b"\0") if x])
        assert (got[k].text, got[k].n_removed, got[k].n_spans) == (kept, sum(removed), spans)
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


class Frames(list):
    """A list of DataFrames that tasks get as an empty one."""

    def __reduce__(self):
        return list, ()


def test_a_common_passage_is_dealt_to_all_shards(spark, monkeypatch):
    asked, ask = Frames(), suffix_dedup.b.ask_shards
    monkeypatch.setattr(suffix_dedup.b, "ask_shards", lambda df, answer: asked.append(df) or ask(df, answer))
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    passage = letters(400)
    docs = spark.createDataFrame([(k, letters(120) + passage + letters(120)) for k in range(6000)], "doc_id long, text string")
    suffix_dedup.remove_repeated_strings(docs)
    sent = [r[1] for r in asked[1].groupBy("shard").agg(F.sum(F.length("data"))).collect()]
    assert max(sent) < 0.25 * sum(sent)


def test_near_duplicate_groups(docs, empty):
    sets = []
    for text in make_texts():
        words = split((text or "").lower() if (text or "").isascii() else text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = by_id(jaccard_join.near_duplicate_groups(docs), "id")
    assert [(got[k].n_shingles, got[k].component_id) for k in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(1, 30)] + [(50, 40), (40, 50)], "a long, b long")
    assert {r.id: r.component for r in connected_components(chain).collect()} == {**dict.fromkeys(range(1, 31), 1), 40: 40, 50: 40}


def test_benchmark_leaks(spark, docs, empty):
    texts = make_texts()
    items = [("a", " ".join(split(texts[11])[50:70])), ("b", "One!"), (None, "one"), ("c", None), ("d", texts[5][:300])]
    items = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(decontamination.find_leaks(docs, items))
    assert (got[11].n_hit, got[11].items) == (20, ["a"]) and (got[3].n_hit, got[3].items) == (1, ["b"])
    assert got[8].items == ["d"] and got[0].n_words == 0 and got[0].items == []
    assert {0, 1, 2}.issubset(by_id(decontamination.without_leaks(docs, items))) and decontamination.find_leaks(empty, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_languages(spark, empty):
    known = [("the house and the garden were there with the others", "en"), ("das haus und der garten waren nicht mit den anderen", "de")]
    profiles = language_id.learn_profiles(spark.createDataFrame([*known, (None, "en"), ("x", None)] * 3, "text string, lang string"))
    asked = spark.createDataFrame([(1, "and then the other"), (2, "und dann der andere"), (3, None), (4, "12 !")], "doc_id long, text string")
    got = by_id(language_id.identify(asked, profiles))
    assert [got[k].lang_pred for k in (1, 2, 3, 4)] == ["en", "de", "und", "und"] and 0 < got[1].score <= 1
    assert language_id.identify(empty, {}).count() == 0


def test_source_mix(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect()) and len(rows) == len(make_texts())
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(sum(r.size for r in rows), rel=0.02)
    assert mixing.mix_sources(empty).count() == 0


def test_tiny_sources_beside_a_huge_one_reach_their_targets(spark):
    huge = spark.range(4).select("id", F.expr("repeat('a ', 5000000)").alias("text"), F.lit("a").alias("source"))
    tiny = spark.range(10, 50).select("id", F.expr("repeat('b ', int(id % 4))").alias("text"), F.concat(F.lit("b"), F.expr("id div 10")).alias("source"))
    mix = mixing.mix_sources(huge.union(tiny), "id").where("id >= 10").groupBy(F.expr("id div 10"), "target").agg(F.sum("taken").alias("taken"))
    assert sorted((r.target, r.taken) for r in mix.collect()) == [(39, 39), (39, 39), (51, 51), (51, 51)]


def test_quality_measures(docs, empty):
    got = by_id(quality_rules.judge(docs))
    for k, text in enumerate(make_texts()):
        words = split(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    assert not got[0].kept and not got[9].kept and got[5].kept
    assert quality_rules.judge(empty).count() == 0


def test_quality_scorer_follows_the_rules(spark, empty):
    clean = [f"{'Plain words stand in a row here, and number ' + str(k)} ends the line. " * 1 + " ".join(f"w{k}x{j}" for j in range(30)) for k in range(60)]
    junk = [" ".join(f"w{k}y{j}###" for j in range(40)) for k in range(12)]
    docs = spark.createDataFrame(list(enumerate([*clean, *junk, None])), "doc_id long, text string")
    got = by_id(quality_classifier.score(docs, quality_classifier.train(docs)))
    assert min(got[k].score for k in range(60)) > max(got[k].score for k in range(60, 73)) and got[72].score == 0
    assert quality_classifier.score(empty, quality_classifier.train(empty)).count() == 0


def test_page_text(spark):
    page = "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li>Menu</li></ul></nav><article><h1>A &amp; B</h1><p>First  line<br>goes\non.<p>Last.</article><div class=comments><p>Nice!</p></div><footer>&copy; us</footer>"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<a <")], "page_id long, html string")
    got = by_id(html_text.main_text(rows, html_text.train()), "page_id")
    assert got[1].text == "A & B\nFirst line goes on.\nLast." and got[2].text == got[3].text == ""


def test_url_verdicts(spark):
    urls = ["HTTP://News.ORG/a?b", None, "no scheme", "https://a.example.org/es/x#y", "http://bad-win.example.net/1", "http://ok.example.net/2", "http://org"]
    urls += [f"http://bad-win.example.net/{k}" for k in range(20)] + [f"http://fine.example.net/{k}" for k in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = pages.where("page_id > 6").select(F.col("page_id").alias("id"), F.col("url").contains("bad-win").alias("bad"))
    got = by_id(url_filter.judge(pages, labels, {"org/": "allow", "example.org/es/": "block"}), "id")
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(7)] == [
        ("news.org", "/a", "org/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "/es/x", "example.org/es/", "block"),
        ("bad-win.example.net", "/1", None, "block"), ("ok.example.net", "/2", None, "allow"), ("org", "", None, "allow"),
    ]
    assert url_filter.judge(pages, labels.limit(0), {}).where("verdict = 'block'").count() == 0
