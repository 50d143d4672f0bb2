"""Main-text extraction from web pages with a linear-chain conditional random field.

The leaf blocks of a page form a chain; each is main text or not. Features describe a
block's ancestors (tags, class and id words) and its text (length, share of links,
punctuation); a transition weight ties neighbours together. Weights are trained by gradient
ascent on labelled pages, and Viterbi decoding finds the best labelling of a new page.
"""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.html_blocks import Block, Element, parse_page
from tallyframe.session import read_table

_WORD = re.compile(r"[a-z]+")


@cache
def _names(tag: str, classes: str, ident: str, role: str) -> tuple[str, ...]:
    return (f"<{tag}>", *sorted({f".{w}" for w in _WORD.findall(f"{classes} {ident} {role}".lower())}))


def _around(element: Element | None) -> frozenset[str]:
    """Features of an element and all around it, worked out once for each element."""
    open_ones = []
    while element and element.derived is None:
        open_ones.append(element)
        element = element.parent
    found = element.derived if element else frozenset({"any"})
    for e in reversed(open_ones):
        a = e.attributes
        own = _names(e.tag, a.get("class", ""), a.get("id", ""), a.get("role", "") + " " + a.get("itemprop", ""))
        found = found if found.issuperset(own) else found.union(own)
        e.derived = found
    return found


def features(block: Block) -> list[str]:
    """Names of the features that hold for one block."""
    found = set(_around(block.element))
    text, words = block.text, block.text.count(" ") + 1
    found.add(f"words {min(words.bit_length(), 7)}")
    found.add(f"links {round(3 * block.link_chars / len(text))}")
    found.add("sentence end" if text[-1] in ".!?。！？:;\"'”»" else "open end")
    if "©" in text:
        found.add("copyright sign")
    return list(found)


class ChainModel:
    """Weights of the field: per feature a score for main text, and a 2 x 2 transition table."""

    def __init__(self, weights: dict[str, float], moves: np.ndarray):
        self.weights, self.moves = weights, moves.tolist()

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels (Viterbi)."""
        (stay_out, enter), (leave, stay_in) = self.moves
        out = inside = 0.0
        back = []
        for block in blocks:
            score = sum(self.weights.get(f, 0.0) for f in features(block))
            from_out = (out + stay_out >= inside + leave, out + enter >= inside + stay_in)
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + score
            back.append(from_out)
        labels, main = [], inside > out
        for from_out in reversed(back):
            labels.append(main)
            main = not from_out[main]
        return labels[::-1]


def train(pages: list[tuple[list[Block], list[bool]]], rounds: int = 40, penalty: float = 0.01) -> ChainModel:
    """Fit the field to labelled pages by full-batch gradient ascent on the log likelihood."""
    ids: dict[str, int] = {}
    chains = [
        ([[ids.setdefault(f, len(ids)) for f in features(b)] for b in blocks], np.array(labels, int))
        for blocks, labels in pages
        if blocks
    ]
    weights, moves = np.zeros(len(ids)), np.zeros((2, 2))
    squares, move_squares = np.full(len(ids), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        slope, move_slope = -penalty * weights, -penalty * moves
        for rows, labels in chains:
            n = len(rows)
            score = np.array([[0.0, weights[r].sum()] for r in rows])
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            for i in range(n):
                before = ahead[i - 1] if i else np.array([0.0, -np.inf])
                ahead[i] = score[i] + np.logaddexp(before[0] + moves[0], before[1] + moves[1])
            for i in range(n - 2, -1, -1):
                after = score[i + 1] + behind[i + 1]
                behind[i] = np.logaddexp(moves[:, 0] + after[0], moves[:, 1] + after[1])
            total = np.logaddexp(*ahead[-1])
            error = labels - np.exp(ahead[:, 1] + behind[:, 1] - total)
            for r, e in zip(rows, error):
                slope[r] += e
            for i in range(n):
                before = ahead[i - 1] if i else np.array([0.0, -np.inf])
                move_slope -= np.exp(before[:, None] + moves + score[i] + behind[i] - total)
                move_slope[labels[i - 1] if i else 0, labels[i]] += 1
        squares += slope**2
        move_squares += move_slope**2
        weights += 0.5 * slope / np.sqrt(squares)
        moves += 0.5 * move_slope / np.sqrt(move_squares)
    return ChainModel({f: float(weights[i]) for f, i in ids.items()}, moves)


def labelled(html: str) -> tuple[list[Block], list[bool]]:
    """Blocks and labels of a page whose elements carry ``data-main="yes"`` or ``"no"``; the
    innermost mark counts."""
    blocks = parse_page(html).blocks
    marks = [[e.attributes["data-main"] for e in b.ancestors() if "data-main" in e.attributes] for b in blocks]
    return blocks, [bool(m) and m[0] == "yes" for m in marks]


# Page parts for training, written for this purpose. {w} stands for a few made-up words,
# {s} for made-up sentences.
_MAIN = [
    "<article data-main=yes><h1>{w}</h1><p>{s}</p>#<p>{s}</p><p>{w}</p></article>",
    "<main data-main=yes><h1>{w}</h1><p>{s}</p>#<ul><li>{s}</li><li>{w}</li></ul><p>{s}</p></main>",
    '<div id="content" data-main=yes><h2>{w}</h2><p>{s}</p><blockquote>{s}</blockquote>#<p>{s}</p></div>',
    '<div class="post-body entry" data-main=yes><p>{s}</p>#<h3>{w}</h3><p>{s}<p>{s}</div>',
    '<section itemprop="articleBody" data-main=yes><p>{s}</p>#<table><tr><td>{w}</td><td>{w}</td></tr></table><p>{s}</p></section>',
    '<div data-main=yes><h1>{w}</h1><p>{s}</p><p>{s}</p>#<p>{s}</p></div>',
]
_AROUND = [
    '<nav><ul><li><a href="#">{w}</a></li><li><a href="#">{w}</a></li><li><a href="#">{w}</a></li></ul></nav>',
    '<div class="menu navbar"><a href="#">{w}</a> <a href="#">{w}</a></div>',
    "<header><p>{w}</p><p>{s}</p></header>",
    '<div id="header" class="banner masthead"><h2>{w}</h2></div>',
    "<aside><h3>{w}</h3><p>{s}</p></aside>",
    '<div class="sidebar widget related"><h4>{w}</h4><p>{s}</p><ul><li><a href="#">{w}</a></li></ul></div>',
    '<div class="widget-area"><section class="widget"><h2>{w}</h2><p>{s}</p></section></div>',
    '<div id="secondary" class="column rail"><h4>{w}</h4><p>{s}</p></div>',
    '<div class="breadcrumbs pagination"><a href="#">{w}</a> {w}</div>',
    '<div class="author-bio"><p>{s}</p></div>',
    '<div class="alert announcement"><p>{s}</p></div>',
    '<div class="ad">{s}</div>',
    '<div class="ads advert sponsored promo banner"><p>{s}</p></div>',
    '<div class="cookie notice consent" role="dialog"><p>{s}</p><button>{w}</button></div>',
    '<div class="newsletter subscribe share social"><p>{s}</p></div>',
    "<form><label>{w}</label><p>{s}</p><select><option>{w}</option></select><button>{w}</button></form>",
]
_BELOW = [
    '<section id="comments" class="comment list"><h3>{w}</h3><div class="comment"><p>{s}</p></div><div class="comment reply"><p>{s}</p></div></section>',
    '<div id="disqus_thread"><div class="post-message"><p>{s}</p></div><p>{s}</p></div>',
    '<div class="comments-area"><ol><li><p>{s}</p></li><li><p>{s}</p></li></ol></div>',
    '<div id="respond" class="discussion responses"><h3>{w}</h3><p>{s}</p></div>',
    "<footer>© {w} · {s}</footer>",
    '<div class="footer copyright legal"><p>© {w}</p><p>{s}</p></div>',
]


def training_pages(n: int = 120, seed: int = 5) -> list[str]:
    """Labelled pages that combine the parts above in random order, with boxes inside the main text too."""
    pick = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(pick.choices("aeiourstln", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high)))

    def fill(part: str) -> str:
        part = re.sub(r"\{w\}", lambda _: words(1, 6), part)
        return re.sub(r"\{s\}", lambda _: words(3, 60).capitalize() + ".", part)

    pages = []
    for _ in range(n):
        box = pick.choice(_AROUND + _BELOW[:4]) if pick.random() < 0.4 else ""
        main = pick.choice(_MAIN).replace("#", f"<div data-main=no>{box}</div>" if box else "")
        parts = [*pick.sample(_AROUND, 3), main, *pick.sample(_AROUND, 1), *pick.sample(_BELOW, 2)]
        pages.append(f"<html><body>{''.join(map(fill, parts))}</body></html>")
    return pages


def main_text(html: str | None, model: ChainModel) -> str:
    """Main-text blocks of a page in order, one per line."""
    blocks = parse_page(html).blocks
    return "\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main)


def extract(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """``pages`` plus ``_text``, the main text of column ``html``; empty for a NULL or empty page."""
    fitted = model or train([labelled(p) for p in training_pages()])

    @F.arrow_udf("string")
    def texts(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h, fitted) for h in html.to_pylist()], pa.string())

    return pages.withColumn("_text", texts("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every stored page."""
    found = extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars"))
