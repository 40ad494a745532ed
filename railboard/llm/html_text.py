"""The main text of web pages, by a conditional random field over their blocks of text.

A page is cut into its leaf blocks. Whether a block belongs to the article depends on the tags and class
names it stands in, on its text, and on the block before it: a linear-chain conditional random field
weighs all three, and the Viterbi algorithm finds the best labelling of the whole page.

The field is trained on labelled pages. ``labelled_pages`` lays out small ones in the usual ways, with made-up
text; pages labelled by hand can be added.

Defined cases: a null or empty page has an empty text; markup that never ends or never began is read as
browsers do, as far as this matters for text; an empty table gives an empty table; other columns pass through.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from itertools import product
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style template noscript title textarea select svg iframe object".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

Block = tuple[str, frozenset[str]]


def blocks(page: str, known: Container[str] | None = None) -> list[Block]:
    """Text and features of each block, in page order; only ``known`` features, if given.

    The work grows with the page's length, however broken its markup: no tag is looked for after the last ``>``,
    and the features of the open elements are counted up and down, not gathered for each block.
    """
    out: list[Block] = []
    opened: list[tuple[str, tuple[str, ...]]] = []
    open_names: Counter[str] = Counter()
    around: dict[str, int] = {}
    parts: list[str] = []
    linked = [0, 0]

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            size = len(text)
            own = {"long" if size > 80 else "short", "links" if 2 * linked[1] > size else "plain"}
            out.append((text, frozenset(own.union(around))))
        parts.clear()
        linked[:] = [0, 0]

    def add(text: str) -> None:
        parts.append(text)
        linked[1] += len(text) * (linked[0] > 0)

    def open_element(name: str, features: tuple[str, ...]) -> None:
        opened.append((name, features))
        open_names[name] += 1
        for x in features:
            around[x] = around.get(x, 0) + 1

    def close_element() -> str:
        name, features = opened.pop()
        open_names[name] -= 1
        for x in features:
            around[x] -= 1
            if not around[x]:
                del around[x]
        return name

    at, last = 0, page.rfind(">") + 1
    while found := TAG.search(page, at, last):
        if found.start() > at:
            add(page[at : found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(page)
            continue
        if name in HIDDEN and not found[1]:
            end = re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at, last)
            at = end.end() if end else len(page)
        elif name in INLINE:
            if name == "a":
                linked[0] = not found[1]
            elif name == "br":
                add(" ")
        elif found[1]:
            end_block()
            while open_names[name] and close_element() != name:
                pass
        else:
            end_block()
            if opened and opened[-1][0] == name and name in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                close_element()
            elif opened and opened[-1][0] == "p":
                close_element()
            if name not in VOID:
                words = re.findall("[a-z]+", " ".join("".join(x) for x in NAMES.findall(found[3])).lower())
                features = (f"in:{name}", *(f"class:{x.removesuffix('s')}" for x in words))
                open_element(name, tuple(x for x in features if known is None or x in known))
    add(page[at:].partition("<!--")[0])
    end_block()
    return out


BOILERPLATE = (
    "nav header footer aside form menu dialog div.ad div.ads div.advert div.advertisement div.banner div.promo div.sponsored div.cookie div.consent "
    "div.notice div.alert div.popup div.modal div.newsletter div.subscribe div.signup div.login div.share div.social div.related div.recommended "
    "div.sidebar div.widget div.menu div.navigation div.breadcrumb div.pagination div.comments div.comment section.comments div.reply div.replies "
    "div.discussion div.footer div.header div.copyright div.disclaimer ul.menu div.toolbar div.search div.tags div.author-box ol.commentlist"
).split()
CONTENT = ["article", "main", "div.content", "div.post", "div.entry", "div.article", "section.story", "div.text"]


def labelled_pages() -> Iterator[tuple[str, list[int]]]:
    """Made-up pages, and for each of their blocks 1 if it belongs to the article."""
    short, long = "more of this here", "this is a longer line of text that goes on for a while and then comes to its end. " * 2

    def element(kind: str, inner: str) -> str:
        tag, _, name = kind.partition(".")
        return f"<{tag} class='{name}'>{inner}</{tag}>" if name else f"<{tag}>{inner}</{tag}>"

    for (k, junk), main in product(enumerate(BOILERPLATE), CONTENT):
        other = BOILERPLATE[(7 * k + 3) % len(BOILERPLATE)]
        text = (short, long)[k % 2]
        inside = (f"<p>{text}</p><p><a href='#'>{short}</a></p>", f"<ul><li>{short}</li><li><a href='#'>{short}</a></li></ul>", f"{text}<div>{short}</div>")
        around = element(junk, inside[(k + len(main)) % 3])
        article = f"<h1>{short}</h1><p>{long}</p><p>{short}</p>" + (f"<ul><li>{short}</ul>" if k % 3 == 0 else f"<p>{short}")
        yield around + element(main, article) + element(other, long), [0, 0, 1, 1, 1, 1, 0]
        yield element(other, text) + element(main, f"{article}{around}<p>{long}</p>") + element(junk, text), [0, 1, 1, 1, 1, 0, 0, 1, 0]


Field = tuple[dict[str, float], list[list[float]]]


def train(pages: Iterator[tuple[str, list[int]]] | None = None, rounds: int = 20, rate: float = 0.2) -> Field:
    """Weights of the features for label 1 against 0, and of each step from one label to the next.

    Climbs the likelihood of the labels, page by page; the expected counts come from forward and backward sums.
    """
    known = [([x for _, x in blocks(page)], labels) for page, labels in pages or labelled_pages()]
    weights: dict[str, float] = {}
    steps = np.zeros((2, 2))
    for turn in range(rounds):
        pace = rate / (1 + turn / 4)
        for found, labels in known:
            n = len(found)
            score = np.array([[0.0, sum(weights.get(f, 0.0) for f in x)] for x in found])
            forward, backward = score.copy(), np.zeros((n, 2))
            for k in range(1, n):
                forward[k] += np.logaddexp.reduce(forward[k - 1][:, None] + steps, axis=0)
            for k in range(n - 2, -1, -1):
                backward[k] = np.logaddexp.reduce(steps + score[k + 1] + backward[k + 1], axis=1)
            total = np.logaddexp.reduce(forward[-1])
            change = np.zeros((2, 2))
            for k, x in enumerate(found):
                error = labels[k] - exp(forward[k][1] + backward[k][1] - total)
                for f in x:
                    weights[f] = weights.get(f, 0.0) + pace * error
                if k:
                    change[labels[k - 1], labels[k]] += 1
                    change -= np.exp(forward[k - 1][:, None] + steps + score[k] + backward[k] - total)
            steps += pace * change
    return weights, steps.tolist()


def decode(found: list[Block], field: Field) -> list[str]:
    """The texts of the blocks that the likeliest labelling gives to the article."""
    weights, ((stay_out, enter), (leave, stay_in)) = field
    out, inside, back = 0.0, 0.0, []
    for k, (_, x) in enumerate(found):
        score = sum(weights.get(f, 0.0) for f in x)
        if k:
            from_in = (out + stay_out < inside + leave, out + enter < inside + stay_in)
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
            back.append(from_in)
        inside += score
    label, kept = int(inside > out), []
    for k in range(len(found) - 1, -1, -1):
        if label:
            kept.append(found[k][0])
        if k:
            label = back[k - 1][label]
    return kept[::-1]


def main_text(pages: DataFrame, field: Field, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """pages with the article's blocks, one to a line; a column named like the result gives way to it."""
    pages = pages.drop(out_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(decode(blocks(x.as_py() or "", field[0]), field)) for x in batch[html_col]]
            yield batch.append_column(out_col, pa.array(texts, pa.string()))

    return pages.mapInArrow(run, T.StructType([*pages.schema, T.StructField(out_col, T.StringType())]))
