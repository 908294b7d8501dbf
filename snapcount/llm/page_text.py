"""Main text of web pages by a conditional random field over their blocks.

A page is cut into leaf blocks of text.  Each block is described by the tags,
classes and ids around it and by its text.  A linear-chain conditional random
field, trained on labelled pages, weighs these features and how labels follow
each other, and the Viterbi algorithm finds the likeliest labelling of the page.
"""

from __future__ import annotations

import re
from functools import partial
from html.parser import HTMLParser
from typing import Iterable, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Attribute that marks the main text on labelled pages; never a feature.
MARK = "data-main"

#: Elements that may be open at once; deeper ones add their text to the last one, as in browsers.
DEPTH = 512

_BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
              "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_UNSEEN = {"script", "style", "title", "template", "noscript", "svg", "head"}
#: Tags that end an open element of the same group when they start.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    main: bool


class _Page(HTMLParser):
    """Collects a page's blocks; unclosed and stray tags are taken as browsers take them, roughly."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def handle_starttag(self, tag, attrs):
        if tag == "br" or tag in _BLOCKS:
            self.parts.append(" ")
        if tag in _BLOCKS:
            self._end_block()
            if self.open and any(t == "p" for t, _, _ in self.open) and tag not in ("td", "th", "tr", "li"):
                self._close("p")        # a paragraph holds no other block
        for other in _ENDS.get(tag, ()):
            if self.open and self._depth(other, {"ul", "ol", "table", "dl"}) >= 0:
                self._close(other)
        if tag == "body":               # whatever the head left open ends here
            self.open = [o for o in self.open if o[0] == "html"]
        if tag not in _VOID and len(self.open) < DEPTH:
            values = dict(attrs)
            names = re.findall(r"[a-z]+", f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower())
            self.open.append((tag, tuple(dict.fromkeys(names)), MARK in values))

    def _depth(self, tag, walls=frozenset()):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                return i
            if self.open[i][0] in walls:
                break
        return -1

    def _close(self, tag):
        at = self._depth(tag)
        if at >= 0:
            if any(t in _BLOCKS for t, _, _ in self.open[at:]):
                self._end_block()
            del self.open[at:]

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if not any(t in _UNSEEN for t, _, _ in self.open):
            self.parts.append(data)
            if any(t == "a" for t, _, _ in self.open):
                self.linked += len(data.strip())

    def _end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            around = [o for o in self.open if o[0] not in ("html", "body")]
            self.blocks.append(Block(text, tuple(self._features(text, around)), any(o[2] for o in around)))
        self.parts, self.linked = [], 0

    def _features(self, text, around):
        yield "any"
        yield from {f"in {tag}" for tag, _, _ in around if tag in _BLOCKS or tag in ("a", "button", "label")}
        yield from {f"named {name}" for _, names, _ in around for name in names}
        leaf = next((tag for tag, _, _ in reversed(around) if tag in _BLOCKS), "none")
        yield f"leaf {leaf}"
        yield f"size {min(len(text).bit_length(), 10)}"
        yield f"links {min(4 * self.linked // len(text), 4)}"
        yield f"sentence {text[-1] in '.!?…:;\"”'}"
        if "©" in text:
            yield "copyright"

    def done(self):
        self.close()
        self._end_block()
        return self.blocks


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order; none for a null page."""
    page = _Page()
    page.feed(html or "")
    return page.done()


class Tagger(NamedTuple):
    """Weights of each feature for the main text, and of each label (0 other, 1 main) after each other."""

    weights: dict[str, float]
    steps: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks])

    def main(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labelling, by the Viterbi algorithm."""
        best, back = np.zeros(2), []
        for score in self.scores(blocks):
            ways = best[:, None] + self.steps
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + (0.0, score)
        labels = [int(best.argmax())]
        for ways in reversed(back[1:]):
            labels.append(int(ways[labels[-1]]))
        return [bool(x) for x in reversed(labels)] if blocks else []


def train(pages: Iterable[str], rounds: int = 12, rate: float = 0.3, shrink: float = 1e-3) -> Tagger:
    """Fit the field to pages whose main text lies in elements with the attribute ``data-main``.

    Climbs the likelihood page by page; each weight's steps get smaller the more it has moved.
    """
    pages = [blocks for blocks in map(page_blocks, pages) if blocks]
    names = {f: i for i, f in enumerate(sorted({f for blocks in pages for b in blocks for f in b.features}))}
    coded = [([np.array([names[f] for f in b.features]) for b in blocks], np.array([b.main for b in blocks], int)) for blocks in pages]
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    moved, steps_moved = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for at in order.permutation(len(coded)):
            features, labels = coded[at]
            scores = np.array([(0.0, weights[f].sum()) for f in features])
            n = len(scores)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = scores[0]
            for i in range(1, n):
                ahead[i] = np.logaddexp(*(ahead[i - 1][:, None] + steps)) + scores[i]
            for i in range(n - 2, -1, -1):
                behind[i] = np.logaddexp(*(steps + scores[i + 1] + behind[i + 1]).T)
            total = np.logaddexp(*ahead[-1])
            chance = np.exp(ahead[:, 1] + behind[:, 1] - total)
            slope = -shrink * weights
            for f, push in zip(features, labels - chance):
                slope[f] += push
            turn = -shrink * steps
            for i in range(1, n):
                turn -= np.exp(ahead[i - 1][:, None] + steps + scores[i] + behind[i] - total)
                turn[labels[i - 1], labels[i]] += 1
            moved += slope ** 2
            steps_moved += turn ** 2
            weights += rate * slope / np.sqrt(moved)
            steps += rate * turn / np.sqrt(steps_moved)
    return Tagger({f: float(weights[i]) for f, i in names.items()}, steps)


def _extract(batches: Iterator[pa.RecordBatch], tagger: Tagger) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html in batch.column(2):
            blocks = page_blocks(html.as_py())
            texts.append("\n\n".join(b.text for b, main in zip(blocks, tagger.main(blocks)) if main))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame, tagger: Tagger) -> DataFrame:
    """The main text of each page.

    ``pages``: page_id, url, html; other columns are ignored.  Returns one row per
    page: ``page_id``, ``url``, ``text`` (blocks joined by an empty line, white space
    within them made single blanks) and ``n_chars``.  A null page, or one without
    main text, gives an empty text.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    fields = f"page_id {dict(rows.dtypes)['page_id']}, url string, text string, n_chars long"
    return rows.mapInArrow(partial(_extract, tagger=tagger), fields)
