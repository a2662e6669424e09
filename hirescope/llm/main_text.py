"""The main text of web pages, by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text without a block-level tag inside.
Each block is described by its ancestors' tags, classes and ids and by its
text, and neighbouring blocks tend to share their label, so the best sequence
of labels (article or not) is found for the whole page at once with the Viterbi
algorithm.  The model is trained on labelled pages.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.labelled_pages import labelled_pages
from hirescope.sources.feed import read_table

#: Comments, declarations, and tags whose quoted values may hold ">"; a quote that doesn't follow "=" is a plain character.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*)>?", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: Elements whose content is no text of the page.  Browsers read that of RAW ones as plain characters up to the end tag,
#: or to the end of the page without one; NESTED ones hold markup.
RAW = frozenset("script style iframe textarea title".split())
NESTED = frozenset("template noscript svg object canvas select annotation annotation-xml".split())
#: Tags of NESTED elements, and whole comments and RAW elements, whose content may look like such tags.
NESTED_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(RAW))})(?=[\s/>]).*?(?:</\1\b|\Z)|"
                        rf"<(/?)({'|'.join(sorted(NESTED))})(?=[\s/>])((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*)>?", re.S | re.I)
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow "
                   "ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag ends these open elements, as HTML lets authors leave out their end tags.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
HEADING = re.compile(r"h[1-6]")


@dataclass
class Block:
    """One leaf block: its text, the names around it from the outside in, and its share of link text."""

    text: str
    around: tuple[str, ...]
    link_share: float


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words of its class, id and role."""
    if not attributes or attributes.isspace():
        return (tag,)
    found = [tag]
    for kind, value in ATTRIBUTE.findall(attributes):
        if kind.lower() == "hidden":
            found.append(".hidden")
        else:
            found += ["." + part.lower() for part in NAME_PART.findall(value)]
    return tuple(found)


def nested_ends(page: str) -> dict[int, int]:
    """Where each NESTED element of a page starts and ends; those without an end tag are left out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in NESTED}
    for match in NESTED_TAG.finditer(page):
        if match[3] is None:
            continue
        starts = opened[match[3].lower()]
        if not match[2] and not match[4].endswith("/"):
            starts.append(match.start())
        elif match[2] and starts:
            ends[starts.pop()] = match.end()
    return ends


def leaf_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in their order, white space collapsed; unclosed and stray tags are allowed."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, links, at = 0, 0, 0
    ends: dict[int, int] | None = None

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            around = tuple(name for _, names in stack for name in names)
            blocks.append(Block(text, around, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while at < len(page):
        match = MARKUP.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if match is None:
            break
        at = match.end()
        if match[2] is None:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag in NESTED:
            if not closing:
                ends = nested_ends(page) if ends is None else ends
                at = ends.get(match.start(), at)  # an unclosed one hides nothing
            continue
        if tag in RAW and not closing:
            if not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            continue
        close_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        ended = CLOSED_BY.get(tag, ())
        while stack and (stack[-1][0] in ended or stack[-1][0] == "p" or HEADING.fullmatch(stack[-1][0])):
            stack.pop()
        if tag not in EMPTY:
            stack.append((tag, _names(tag, match[3])))
    close_block()
    return blocks


def _sized(value: float, *bounds: float) -> int:
    return sum(value >= b for b in bounds)


def features(block: Block, place: int, count: int) -> list[str]:
    """What the model sees of one block."""
    text, words = block.text, block.text.count(" ") + 1
    found = {"in:" + name for name in block.around}
    found.add("tag:" + next((n for n in reversed(block.around) if n[0] != "."), "none"))
    found.add(f"words:{_sized(words, 3, 6, 12, 25, 60)}")
    found.add(f"links:{_sized(block.link_share, 0.1, 0.5, 0.9)}")
    found.add("ends:" + ("stop" if text[-1] in ".!?…:;\"'”»)" else "open"))
    if "©" in text or "(c)" in text.lower():
        found.add("copyright")
    if place == 0 or place == count - 1:
        found.add("first" if place == 0 else "last")
    found.add("always")
    return sorted(found)


@dataclass(frozen=True)
class BlockModel:
    """Weights of a two-label chain: ``emit`` by feature, ``move`` from label to label.

    Label 1 is article text.  A feature never seen in training says nothing.
    """

    emit: dict[str, tuple[float, float]]
    move: tuple[tuple[float, float], tuple[float, float]]

    def scores(self, blocks: list[Block]) -> list[tuple[float, float]]:
        found = []
        for place, block in enumerate(blocks):
            known = [self.emit[f] for f in features(block, place, len(blocks)) if f in self.emit]
            found.append((sum(k[0] for k in known), sum(k[1] for k in known)))
        return found

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of all blocks together (Viterbi)."""
        if not blocks:
            return []
        (other, article), *rest = self.scores(blocks)
        (stay, enter), (leave, keep) = self.move
        came_from = []
        for zero, one in rest:
            to_zero = (other + stay, article + leave)
            to_one = (other + enter, article + keep)
            came_from.append((int(to_zero[1] > to_zero[0]), int(to_one[1] > to_one[0])))
            other, article = max(to_zero) + zero, max(to_one) + one
        label = int(article > other)
        found = [label]
        for step in reversed(came_from):
            label = step[label]
            found.append(label)
        return found[::-1]

    def main_text(self, page: str | None) -> str:
        blocks = leaf_blocks(page or "")
        return " ".join(b.text for b, label in zip(blocks, self.labels(blocks)) if label)


def train(pages: Iterable[tuple[list[Block], list[int]]], passes: int = 40, ridge: float = 1e-4,
          rate: float = 0.5) -> BlockModel:
    """Fit the chain to labelled pages by the gradient of their likelihood (forward-backward, AdaGrad)."""
    pages = [(blocks, labels) for blocks, labels in pages if blocks]
    number: dict[str, int] = {}
    encoded = [([np.array([number.setdefault(f, len(number)) for f in features(b, i, len(blocks))])
                 for i, b in enumerate(blocks)], labels) for blocks, labels in pages]
    emit, move = np.zeros((len(number), 2)), np.zeros((2, 2))
    emit_seen, move_seen = np.full(emit.shape, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(passes):
        emit_slope, move_slope = -ridge * len(pages) * emit, -ridge * len(pages) * move
        for rows, labels in encoded:
            score = np.array([emit[r].sum(axis=0) for r in rows])
            n = len(rows)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = score[0]
            for i in range(1, n):
                ahead[i] = score[i] + np.logaddexp(ahead[i - 1, 0] + move[0], ahead[i - 1, 1] + move[1])
            for i in range(n - 2, -1, -1):
                onward = score[i + 1] + behind[i + 1]
                behind[i] = np.logaddexp(move[:, 0] + onward[0], move[:, 1] + onward[1])
            total = np.logaddexp(*ahead[-1])
            belief = np.exp(ahead + behind - total)
            for i, row in enumerate(rows):
                miss = -belief[i]
                miss[labels[i]] += 1
                emit_slope[row] += miss
                if i:
                    pair = np.exp(ahead[i - 1][:, None] + move + score[i] + behind[i] - total)
                    move_slope -= pair
                    move_slope[labels[i - 1], labels[i]] += 1
        emit_seen += emit_slope ** 2
        move_seen += move_slope ** 2
        emit += rate * emit_slope / np.sqrt(emit_seen)
        move += rate * move_slope / np.sqrt(move_seen)
    return BlockModel({f: (float(emit[i, 0]), float(emit[i, 1])) for f, i in number.items()},
                      tuple(tuple(map(float, row)) for row in move))


def label_blocks(page: str, article: str) -> tuple[list[Block], list[int]]:
    """The blocks of a labelled page; those inside the element marked ``article`` have label 1.

    The mark is an attribute that labelled pages carry on every element of the
    main text, and that is removed before the model sees the page.
    """
    blocks = leaf_blocks(page)
    return ([Block(b.text, tuple(n for n in b.around if n != article), b.link_share) for b in blocks],
            [int(article in b.around) for b in blocks])


@functools.cache
def default_model() -> BlockModel:
    """The model of the labelled layouts that come with this library; trained once in a process."""
    return train(label_blocks(page, ".maintext") for page in labelled_pages())


def main_text(page: Column, model: BlockModel | None = None) -> Column:
    """The main text of an HTML column; empty if there is none or the page is null."""
    model = model or default_model()

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([model.main_text(p.as_py()) for p in pages], pa.string())

    return texts.asNondeterministic()(page)  # so that the planner does not run it once for each use


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
