"""Very long and broken texts, items without an id, and labels from single pages (all made up for the tests)."""

import time

import pyarrow as pa
import pytest

from railboard.llm import decontamination, html_text, quality_classifier, url_filter


@pytest.fixture(scope="module")
def field():
    return html_text.train()


@pytest.mark.parametrize(
    "page",
    [
        "<a " * 350_000,
        "<a '" * 250_000 + ">",
        "<div>x" * 170_000,
        "".join(f"<div class='name{k}'>x" for k in range(40_000)),
        "<script></script " * 60_000,
        "<!--" * 250_000,
        "<div>" * 5_000 + "</b></q>" * 100_000,
    ],
    ids=["unclosed tags", "unclosed quotes", "unclosed elements", "many classes", "unclosed script", "unclosed comments", "ends without a start"],
)
def test_a_megabyte_of_broken_markup_takes_seconds(field, page):
    start = time.monotonic()
    html_text.decode(html_text.blocks(page, field[0]), field)
    assert time.monotonic() - start < 30


def test_text_after_broken_markup_is_read(field):
    assert [text for text, _ in html_text.blocks("<p>One<p>two > three<!-- four")] == ["One", "two > three"]
    assert [text for text, _ in html_text.blocks("<p title='x>One</p><p>Two</p> <b")] == ["One", "Two", "<b"]


def test_runs_of_one_word_are_compared_in_portions(monkeypatch):
    item = decontamination._suffixes(pa.table({"item": ["a"], "text": ["0 " * 40]}), 10)
    texts = pa.chunked_array([["0 " * 300, "1 " + "0 " * 12, "0 0 0"]])
    whole = decontamination.matches_in(texts, item)[1]
    monkeypatch.setattr(decontamination, "PORTION", 50)
    order = lambda found: [sorted(m.items()) for m in sorted(found, key=lambda m: (m["start"], m["words"]))]
    assert [order(x) for x in decontamination.matches_in(texts, item)[1]] == [order(x) for x in whole]
    assert max(m["words"] for m in whole[0]) == 40 and max(m["words"] for m in whole[1]) == 12 and not whole[2]


def test_an_item_without_an_id_is_a_leak_too(spark):
    docs = spark.createDataFrame([(1, "so the secret answer is here"), (2, "nothing of it")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "Secret answer"), ("a", None)], "item_id string, text string")
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {1: (2, []), 2: (0, [])}


def test_a_url_rule_needs_several_bad_pages(spark):
    urls = [(k, f"http://site{k}.example/{'spam' if k < 9 else 'news'}/{'once' if k == 9 else 'page'}") for k in range(60)]
    pages = spark.createDataFrame([*urls, (98, "http://new.example/spam/x"), (99, "http://new.example/once/x")], "page_id long, url string")
    labels = spark.createDataFrame([(k, k < 10) for k in range(60)], "id long, bad boolean")
    got = {r["id"]: r["verdict"] for r in url_filter.judge(pages, labels, {}).collect()}
    assert (got[98], got[99], got[9]) == ("block", "allow", "allow")


def test_the_scorer_learns_to_reject_abuse(spark):
    plain = [" ".join(f"w{k}x{j}" for j in range(30)) for k in range(80)]
    abuse = [f"{x} you idiot, you {word}" for x, word in zip(plain, ["moron", "Clown", "losers"] * 6)]
    mild = ["the clown went home " + plain[0]]
    docs = spark.createDataFrame(list(enumerate([*plain, *abuse, *mild])), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in quality_classifier.score(docs, quality_classifier.train(docs)).collect()}
    assert max(got[k] for k in range(80, 98)) < 0.5 < min([*(got[k] for k in range(80)), got[98]])
