"""The main text of web pages, separated from what surrounds it by a minimum cut.

A page is read as blocks of text. A classifier, a logistic regression over where
a block stands and how it looks, gives each the log-odds of being content: above 0
it seems to be, below 0 it seems a menu, a notice or the like. ``fit_weights`` fits
it on pages that mark their article themselves. The log-odds become capacities to
two terminals. Blocks that follow each
other, and blocks of the same parent, are joined by edges that cost something to
cut, so that a doubtful block goes with its surroundings. The minimum cut, found
by maximum flow, labels all blocks at once.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict, deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.session import materialize

#: A comment, an element without readable text, a tag, or text. Of the elements without text, only svg can close itself.
PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>"
    r"|<(?P<skipped>script|style|title|noscript|template|svg|iframe|textarea|select|button|object)(?=[\s/>]).*?(?:</(?P=skipped)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*(?:[-.:_][a-z0-9]*)*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z|(?=<))"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table blockquote figure details".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements, and words in class, id or role, that hold something beside the text.
ASIDE_TAGS = frozenset("nav footer aside form".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|sidebar|widget|menu|nav\w*|breadcrumbs?|cookies?|consent|gdpr"
    r"|notices?|alert|popup|modal|overlay|comments?|disqus|repl(?:y|ies)|related|recommended|shar(?:e|ing)|social|newsletter"
    r"|subscribe|footer|toolbar|pagination|pager|copyright|login|signup|search|contentinfo|complementary)(?:$|[^a-z])",
    re.I,
)
HEADER_NAMES = re.compile(r"(?:^|[^a-z])(?:header|masthead)(?:$|[^a-z])", re.I)
MAIN_TAGS = frozenset(("article", "main"))
MAIN_NAMES = re.compile(r"(?:^|[^a-z])(?:article|content|post|entry|story|main)(?:$|[^a-z])", re.I)
#: What the classifier sees of a block: how much its place speaks for being beside the text, and for holding it; its
#: length against 100 characters (or the longest block, if that is shorter), up to 2; the share of it in links.
FEATURES = ("beside", "main", "length", "links")
#: Weights of the features and the constant, as ``fit_weights`` found them on 2,500 pages.
WEIGHTS = (-3.875, 3.035, 1.424, -4.004, 0.271)
PENALTY = 0.001
#: A tag's attributes, and elements that tell what they hold: left out to learn from plain pages.
ATTRIBUTES = re.compile(r"<(/?[a-z][a-z0-9]*)\s(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>", re.I)
TELLING = re.compile(r"<(/?)(?:article|main|section|nav|header|footer|aside|form)>", re.I)
#: How much text elsewhere, against that inside, makes a name count, and the share that counts if another name speaks for content.
ELSEWHERE, MIXED = 3.0, 0.3
#: What it costs to part blocks in a row, and blocks of one parent.
NEIGHBOURS, SIBLINGS = 0.3, 0.5


@dataclass
class Block:
    text: str
    parent: int
    linked: float  # share of it that is in links
    features: tuple[float, ...] = ()  # in the order of FEATURES


@dataclass
class Container:
    tag: str
    attributes: str
    parent: int
    size: int = 0  # characters in it, without links and elements beside the text


def read_blocks(page: str) -> tuple[list[Block], list[Container]]:
    """The blocks of a page in order, with their features, and the containers that they are in."""
    blocks: list[Block] = []
    containers = [Container("", "", 0)]
    stack = [0]  # numbers of open containers
    n_open = Counter({"": 1})  # how many of them each tag has
    pieces: list[str] = []
    linked = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, stack[-1], min(1.0, linked / len(text))))
            containers[stack[-1]].size += max(0, len(text) - linked)
        pieces.clear()
        linked = 0

    for part in PART.finditer(page):
        if part["text"]:
            pieces.append(part["text"])
            linked += len(part["text"]) * in_link
        elif part["tag"]:
            tag = part["tag"].lower()
            if tag in INLINE:
                in_link = not part["close"] if tag == "a" else in_link
                if tag == "br":
                    pieces.append(" ")
                continue
            close_block()
            in_link = False
            if tag not in CONTAINERS:
                continue
            if not part["close"]:
                containers.append(Container(tag, part["attributes"], stack[-1]))
                stack.append(len(containers) - 1)
                n_open[tag] += 1
            elif n_open[tag]:
                closed = None
                while closed != tag:
                    closed = containers[stack.pop()].tag
                    n_open[closed] -= 1
    close_block()
    places = _places(containers)
    # A page of short lines, or of links, is judged by what it has.
    likely = [b for b in blocks if places[b.parent][1] >= 2 * places[b.parent][0]]
    long = min(100, max((len(b.text) for b in likely), default=100))
    links_tell = any(b.linked < 1 for b in likely)
    for block in blocks:
        beside, main = places[block.parent]
        # An article beside the text is a comment or a teaser, so it speaks for content no more.
        block.features = (beside, main * (1 - beside), min(len(block.text) / long, 2.0), block.linked * links_tell)
    return blocks, containers


def _places(containers: list[Container]) -> list[tuple[float, float]]:
    """How much speaks for each container to be beside the text, and to hold it: 0 to 1 each.

    What is in an element beside the text stays so. A name only hints at that: it
    counts in full if a good part of the page's text is elsewhere, and hardly if
    the container holds nearly all of it. An article or main element in it, or
    another name that speaks for content, weighs against it.
    """
    for c in reversed(containers[1:]):  # a container follows the one that it is in
        containers[c.parent].size += c.size * (c.tag not in ASIDE_TAGS)
    places = [(0.0, 0.0)]
    for c in containers[1:]:
        beside, main = places[c.parent]
        names = " ".join(filter(None, (n for found in NAMES.findall(c.attributes) for n in found))) if c.attributes else ""
        named = c.tag not in ("html", "body") and bool(ASIDE_NAMES.search(names))
        stays = beside >= 1 and not main and c.tag not in MAIN_TAGS
        if stays or c.tag in ASIDE_TAGS or (c.tag == "header" and not main):  # a header of the page, not of the article
            beside, main = 1.0, 0.0
        elif named or not main and HEADER_NAMES.search(names):
            doubt = min(1.0, ELSEWHERE * max(0, containers[0].size - c.size) / max(1, c.size))
            content = c.tag in MAIN_TAGS or any(MAIN_NAMES.search(n) and not ASIDE_NAMES.search(n) for n in names.split())
            if content:
                main, doubt = 1.0, doubt * MIXED
            beside, main = beside + doubt * (1 - beside), main * (1 - doubt)
        elif c.tag in MAIN_TAGS or MAIN_NAMES.search(names):
            main = 1.0
        places.append((beside, main))
    return places


def examples(page: str) -> list[tuple[float, list[float]]]:
    """Labels (1: content) and features of the blocks of a page that marks its article; of others, none.

    Each block comes twice: as it is, and from the page without attributes and with
    plain ``div`` elements, so that the classifier also learns to do without them.
    """
    blocks, containers = read_blocks(page)
    inside = [False]
    for c in containers[1:]:
        inside.append(c.tag in MAIN_TAGS or inside[c.parent] and c.tag not in ASIDE_TAGS)
    if not any(inside):
        return []
    plain, _ = read_blocks(TELLING.sub(r"<\1div>", ATTRIBUTES.sub(r"<\1>", page)))
    labels = [float(inside[b.parent]) for b in blocks]
    pairs = [*zip(labels, blocks), *(zip(labels, plain) if len(plain) == len(blocks) else ())]
    return [(label, list(b.features)) for label, b in pairs]


def fit_weights(pages: DataFrame, max_pages: int = 2000) -> tuple[float, ...]:
    """Weights for ``extract_text``, fitted on the column html: one for each of FEATURES, then the constant.

    About ``max_pages`` pages take part, chosen by a hash of their text. Pages without an
    article or main element teach nothing. If no page has one, or all text is in
    them, the result is ``WEIGHTS``.
    """

    @F.arrow_udf("array<struct<label: double, features: array<double>>>")
    def examples_of(some: pa.Array) -> pa.Array:
        found = [[{"label": label, "features": f} for label, f in examples(p.as_py())] for p in some]
        return pa.array(found, pa.list_(pa.struct([("label", pa.float64()), ("features", pa.list_(pa.float64()))])))

    pages = pages.select("html").where("html is not null")
    chosen = pages.where(F.pmod(F.xxhash64("html"), F.lit(max(1, pages.count()))) < max_pages)
    blocks = chosen.select(F.explode(examples_of("html")).alias("block")).select("block.label", array_to_vector("block.features").alias("features"))
    blocks = materialize(blocks)
    if blocks.select("label").distinct().count() < 2:
        return WEIGHTS
    model = LogisticRegression(regParam=PENALTY, standardization=False).fit(blocks)
    return (*map(float, model.coefficients), float(model.intercept))


def content_side(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes a minimum cut leaves with the content terminal.

    Positive scores are capacities from that terminal, negative ones to the
    other. Each positive node sends its flow along shortest open paths. If some
    is left, everything it still reaches is cut off from the other terminal for
    good, so later searches stay out of there.
    """
    room: list[dict[int, float]] = [defaultdict(float) for _ in scores]
    for (a, b), capacity in edges.items():
        room[a][b] += capacity
        room[b][a] += capacity
    left, content = list(scores), [False] * len(scores)
    for start, score in enumerate(scores):
        while left[start] > 1e-9 and score > 0 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                i = queue.popleft()
                for j, capacity in room[i].items():
                    if capacity > 1e-9 and j not in came and not content[j]:
                        came[j] = i
                        queue.append(j)
                        if left[j] < -1e-9:
                            end = j
                            break
            if end is None:
                for i in came:
                    content[i] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[start], -left[end], *(room[i][j] for i, j in steps))
            left[start] -= flow
            left[end] += flow
            for i, j in steps:
                room[i][j] -= flow
                room[j][i] += flow
    return content


def main_text(page: str, weights: tuple[float, ...] = WEIGHTS) -> str:
    """The content blocks of a page, one a line."""
    blocks, _ = read_blocks(page)
    # Blocks in a row with one parent and the same leaning are one node.
    node, scores, parents = [], [], []
    for block in blocks:
        score = weights[-1] + sum(w * f for w, f in zip(weights, block.features))
        if not scores or block.parent != parents[-1] or (score > 0) != (scores[-1] > 0):
            scores.append(0.0)
            parents.append(block.parent)
        scores[-1] += score
        node.append(len(scores) - 1)
    edges: dict[tuple[int, int], float] = defaultdict(float)
    latest: dict[int, int] = {}
    for i, parent in enumerate(parents):
        if i:
            edges[i - 1, i] += NEIGHBOURS
        if parent in latest:
            edges[latest[parent], i] += SIBLINGS
        latest[parent] = i
    kept = content_side(scores, edges)
    return "\n".join(b.text for b, i in zip(blocks, node) if kept[i])


def extract_text(page: Column, weights: tuple[float, ...] = WEIGHTS) -> Column:
    """The main text of each page; empty for null, empty and text-free pages."""

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())

    return extract_main_text(page)
