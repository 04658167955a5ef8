"""Main-text extraction with a linear-chain conditional random field.

A page is cut into its leaf blocks, the stretches of text between block-level
tags. Each block has features from the tags, classes and ids around it and from
the shape of its text. The model labels the whole sequence of blocks at once,
so that a block's neighbours count, and the likeliest labelling is found by the
Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.labelled_pages import labelled_pages

TRAINING_PAGES = 300
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
#: Tags whose content is never text of the page.
SILENT_TAGS = frozenset("iframe noscript object script style svg template textarea title".split())
#: Of these, the ones whose end tag may be missing: what follows is text again.
OPTIONAL_END = frozenset("object svg template".split())
#: A comment, a tag, a tag with an unclosed quote or end, or a declaration.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<ending>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|/?(?P<broken>[a-zA-Z][^\s/>]*+)[^>]*+(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.S,
)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Opening one of these ends an open one of the same kind.
SELF_CLOSING_PEERS = frozenset("dd dt li option p td th tr".split())
#: Tags that say what their content is for, as hints do.
ROLE_TAGS = frozenset("article aside footer form header main nav".split())
#: Words in class and id attributes that hint at what an element is for.
HINTS = {
    "advert": "ad ads advert advertisement banner promo sponsor sponsored",
    "chrome": "breadcrumb breadcrumbs header masthead menu nav navbar navigation toolbar topbar",
    "comment": "comment comments disqus replies reply",
    "content": "article body content entry main post story text",
    "footer": "copyright foot footer legal",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice popup subscribe",
    "form": "form login search signup",
    "side": "also more recommended related rail share sidebar social widget",
}
HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}


@dataclass
class Block:
    text: str
    features: set[str]


class BlockReader:
    """Collects the leaf blocks of one page, in one pass over its markup."""

    def __init__(self):
        self.open: list[tuple[str, list[str]]] = []
        self.parts: list[str] = []
        self.in_link = False
        self.linked = 0
        self.blocks: list[Block] = []

    def read(self, html: str) -> list[Block]:
        at = 0
        while markup := MARKUP.search(html, at):
            self.add_text(html[at : markup.start()])
            at = markup.end()
            ending, tag, attributes = markup["ending"], (markup["tag"] or markup["broken"] or "").lower(), markup["attributes"]
            if tag in SILENT_TAGS and not ending:
                self.end_block()
                if tag == "svg" and markup[0].endswith("/>"):  # has no content; the other tags ignore the slash
                    continue
                close = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
                at = close.end() if close else at if tag in OPTIONAL_END else len(html)
            elif tag == "a":
                self.in_link = not ending
            elif tag == "br":
                self.parts.append(" ")
            elif tag in BLOCK_TAGS:
                self.end_block()
                self.leave(tag) if ending else self.enter(tag, attributes)
        self.add_text(html[at:])
        self.end_block()
        return self.blocks

    def enter(self, tag: str, attributes: str | None) -> None:
        if tag in SELF_CLOSING_PEERS and self.open and self.open[-1][0] == tag:
            self.open.pop()
        # The classes of the whole page say what it has, not what a block is for.
        named = attributes and tag not in ("html", "body")
        names = " ".join(NAMING.findall(attributes)).lower() if named else ""
        hints = {f"hint {HINT_OF[word]}" for word in re.findall(r"[a-z]+", names) if word in HINT_OF} if names else ()
        if tag != "hr":
            self.open.append((tag, [f"in {tag}", *hints]))

    def leave(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def add_text(self, text: str) -> None:
        if text:
            self.parts.append(text)
            self.linked += len(text) if self.in_link else 0

    def end_block(self) -> None:
        if self.parts:
            text = "".join(self.parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                self.blocks.append(Block(text, self.describe(text)))
            self.parts, self.linked = [], 0
        self.in_link = False

    def describe(self, text: str) -> set[str]:
        words = text.count(" ", 0, 200) + 1
        features = {feature for _, around in self.open for feature in around}
        nearest = next((around for tag, around in reversed(self.open) if tag in ROLE_TAGS or len(around) > 1), ())
        features.update("nearest " + feature for feature in nearest)
        features.add("tag " + (self.open[-1][0] if self.open else "none"))
        features.add("words 1-2" if words < 3 else "words 3-9" if words < 10 else "words 10-")
        features.add("linked" if self.linked * 2 > len(text) else "not linked")
        features.add("sentence" if text[-1] in ".!?:;…\"'”»" else "no sentence")
        if "©" in text:
            features.add("copyright sign")
        return features


def read_blocks(html: str | None) -> list[Block]:
    return BlockReader().read(html or "")


@dataclass
class ChainModel:
    """Weights in favour of main text per feature, and for each pair of labels
    (0 other, 1 main) of neighbouring blocks."""

    weights: dict[str, float]
    steps: list[list[float]]

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labelling, by the Viterbi algorithm."""
        other, main, came_from = 0.0, 0.0, []
        for at, block in enumerate(blocks):
            own = sum(self.weights.get(feature, 0.0) for feature in block.features)
            if at:
                to_other = (other + self.steps[0][0], main + self.steps[1][0])
                to_main = (other + self.steps[0][1], main + self.steps[1][1])
                came_from.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
                other, main = max(to_other), max(to_main)
            main += own
        labels = [main > other] if blocks else []
        for before in reversed(came_from):
            labels.append(before[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[list[set[str]], list[bool]]], rounds: int = 300, penalty: float = 0.0005) -> ChainModel:
    """Maximise the likelihood of the labels of all pages, given as the features
    and labels of their blocks, with gradients from forward-backward sums."""
    pages = [page for page in pages if page[0]]
    names = {name: n for n, name in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in b}))}
    longest = max(len(blocks) for blocks, _ in pages)
    x = np.zeros((len(pages), longest, len(names)))
    y = np.zeros((len(pages), longest), int)
    there = np.zeros((len(pages), longest), bool)
    for p, (blocks, labels) in enumerate(pages):
        y[p, : len(labels)], there[p, : len(labels)] = labels, True
        for b, features in enumerate(blocks):
            x[p, b, [names[f] for f in features]] = 1
    pairs = there[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    theta = np.zeros(len(names) + 4)
    momentum, scale = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, rounds + 1):
        own = np.stack([np.zeros(there.shape), x @ theta[:-4]], axis=2) * there[..., None]
        steps = theta[-4:].reshape(2, 2)
        forward, backward = np.zeros_like(own), np.zeros_like(own)
        forward[:, 0] = own[:, 0]
        for t in range(1, longest):
            reached = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + own[:, t]
            forward[:, t] = np.where(there[:, t, None], reached, forward[:, t - 1])
            back = longest - 1 - t
            left = np.logaddexp.reduce(steps + (own + backward)[:, back + 1, None, :], axis=2)
            backward[:, back] = np.where(there[:, back + 1, None], left, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        likely = np.exp(forward[..., 1] + backward[..., 1] - total) * there
        joint = forward[:, :-1, :, None] + steps + (own + backward)[:, 1:, None, :] - total[..., None, None]
        expected = (np.exp(np.where(pairs[..., None, None], joint, -np.inf))).sum(axis=(0, 1))
        gradient = np.append(np.einsum("pb,pbf->f", y * there - likely, x), seen - expected) / len(pages)
        gradient -= penalty * theta
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        theta += 0.1 * (momentum / (1 - 0.9**turn)) / (np.sqrt(scale / (1 - 0.99**turn)) + 1e-8)
    return ChainModel({name: float(theta[n]) for name, n in names.items()}, theta[-4:].reshape(2, 2).tolist())


def train_on_labelled_pages(count: int = TRAINING_PAGES, seed: int = 5) -> ChainModel:
    pages = []
    for html, main in labelled_pages(count, seed):
        texts = {block.text for part in main for block in read_blocks(part)}
        blocks = read_blocks(html)
        pages.append(([block.features for block in blocks], [block.text in texts for block in blocks]))
    return train(pages)


def extract(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Add ``text``, the main blocks of ``html`` in page order, one per line.

    Character references are decoded and white space within a block becomes one
    space; nothing else is changed or cut. The text of a page that is null,
    empty or has no main block is empty. Broken markup is read as far as it goes.
    """
    model = model or train_on_labelled_pages()

    def main_text(html: str | None) -> str:
        blocks = read_blocks(html)
        return "\n".join(block.text for block, main in zip(blocks, model.main_blocks(blocks)) if main)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_html in batches:
            yield pages_html.map(main_text, na_action=None)

    return pages.withColumn("text", F.pandas_udf(of, "string").asNondeterministic()("html"))
