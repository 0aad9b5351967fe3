"""The main text of web pages.

Every page is read into its tree of block elements. Gradient-boosted trees judge
each element by its tag, the learned weights of its attribute tokens, depth, text and link density, and how it
compares to its siblings. The choices are then made together: dropping an element
drops all inside it, so no kept text stands in a dropped part.
"""

from __future__ import annotations

import html as references
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.training_pages import MARK, made_page

TRAINING_PAGES = 1000
TREES, DEPTH = 28, 5
#: An element by itself is kept from this probability on: a lost paragraph is worse than a line too many.
KEEP_FROM = 0.4
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr input link meta param source track".split())
#: A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TAGS = ["p", "div", "li", "ul", "section", "article", "main", "nav", "header", "footer", "aside", "form", "h1", "h2", "h3", "table", "td", "blockquote", "button", "select"]
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: A token of an attribute counts if it stood on so many elements of the pages that were learned from.
LEAST_ELEMENTS = 5


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    names: tuple[str, ...] = ()  # whole tokens of class, id and role
    end: int = 0
    texts: int = 0
    chars: int = 0
    linked: int = 0
    stops: int = 0
    marked: bool = False


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, 0)])
    #: (element, text) in page order
    blocks: list[tuple[int, str]] = field(default_factory=list)


def read_page(source: str) -> Page:
    """Elements in page order, and the text blocks that stand in them.

    Inline elements don't end a block. Paragraphs, list items and cells may lack end
    tags; end tags without a start are ignored. White space in a block becomes one
    space and character references are decoded.
    """
    page, open_, link, parts, linked, at = Page(), [0], False, [], 0, 0
    still_open: Counter[str] = Counter()  # by tag, so that stray end tags cost nothing
    elements = page.elements

    def flush() -> None:
        nonlocal linked
        text = " ".join(references.unescape("".join(parts)).split())
        parts.clear()
        if text:
            own = elements[open_[-1]]
            own.marked |= MARK in text
            own.texts += 1
            own.chars += len(text)
            own.linked += min(linked, len(text))
            own.stops += text.count(".") + text.count(",")
            page.blocks.append((open_[-1], text))
        linked = 0

    def close(position: int) -> None:
        for k in open_[position:]:
            elements[k].end = len(elements)
            still_open[elements[k].tag] -= 1
        del open_[position:]

    # no tag ends after the last '>'
    for token in TOKEN.finditer(source, 0, source.rfind(">") + 1):
        if token.start() > at:
            piece = source[at : token.start()]
            parts.append(piece)
            linked += len(piece) if link else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in INLINE:
            link = not token[2] if tag == "a" else link
            if tag == "br":
                parts.append(" ")
            continue
        if not tag:
            continue
        flush()
        if token[2]:
            if still_open[tag] > 0:
                close(next(k for k in range(len(open_) - 1, 0, -1) if elements[open_[k]].tag == tag))
            continue
        if elements[open_[-1]].tag == "p" or elements[open_[-1]].tag in ENDS.get(tag, ()):
            close(len(open_) - 1)
        if tag not in EMPTY and tag not in ("html", "body", "head"):
            names = " ".join(map("".join, NAMES.findall(token[4]))).lower().split() if token[4] else ()
            elements.append(Element(tag, open_[-1], len(open_), tuple(names)))
            open_.append(len(elements) - 1)
            still_open[tag] += 1
    parts.append(source[at:])
    flush()
    close(0)
    return page


def learn_names(pages: list[Page]) -> dict[str, float]:
    """How much each whole attribute token speaks for main text: the log of main text to other text inside.

    A name on an element around a whole page thus says little.
    """
    seen: dict[str, np.ndarray] = {}
    for page in pages:
        text = np.cumsum([[0, 0], *([x.chars * (not x.marked), x.chars * x.marked] for x in page.elements)], axis=0)
        for k, element in enumerate(page.elements):
            inside = text[element.end] - text[k]
            for name in element.names if inside.any() else ():
                seen[name] = seen.get(name, 0) + np.array([*inside / inside.sum(), 1])
    return {name: float(np.log((good + 1) / (bad + 1))) for name, (bad, good, elements) in seen.items() if elements >= LEAST_ELEMENTS}


def page_features(page: Page, weights: dict[str, float]) -> np.ndarray:
    """A row for each element."""
    e = page.elements
    n = len(e)
    parent = np.array([x.parent for x in e])
    end = np.array([x.end for x in e])
    own = np.array([(x.chars, x.linked, x.stops, x.texts) for x in e], float)
    total = np.vstack([np.zeros(4), own.cumsum(0)])
    chars, linked, stops, texts = (total[end] - total[:-1]).T
    tag = np.array([[x.tag == t for t in TAGS] for x in e], float)
    known = [[weights.get(name, 0.0) for name in x.names] or [0.0] for x in e]
    names = np.array([(max(0.0, max(own)), max(0.0, -min(own))) for own in known])
    up = np.maximum(parent, 0)
    children = np.bincount(up[1:], minlength=n)
    alike = np.bincount(up[1:], weights=chars[1:] > 80, minlength=n)
    above = np.hstack([names, tag[:, [TAGS.index(t) for t in ("article", "main", "nav", "header", "footer", "aside", "form")]]])
    for k in range(1, n):  # parents come first
        above[k] = np.maximum(above[k], above[parent[k]]) if e[k].parent else above[k]
    size = np.maximum(1, chars)
    rest = [
        [x.depth for x in e], np.log1p(chars), np.log1p(own[:, 0]), linked / size, stops / size * 100, chars / np.maximum(1, texts), chars / max(1, chars[0]),
        end - np.arange(n), children, children[up], alike[up], chars / np.maximum(1, chars[up]), np.arange(n) / n, linked[up] / np.maximum(1, chars[up]),
    ]
    return np.hstack([tag, tag[up], names, names[up], above, np.array(rest, float).T])


def kept_elements(page: Page, p: np.ndarray) -> np.ndarray:
    """The likeliest choice in which everything inside a dropped element is dropped."""
    p = np.clip(p, 1e-4, 1 - 1e-4)
    keep, drop = np.log(p / KEEP_FROM).tolist(), np.log((1 - p) / (1 - KEEP_FROM)).tolist()
    parents = [x.parent for x in page.elements]
    wanted = [True] * len(parents)
    best = keep
    for k in range(len(parents) - 1, 0, -1):  # best[k] by now holds k's own and its children's best choices
        wanted[k] = best[k] > drop[k]
        best[parents[k]] += max(best[k], drop[k])
        drop[parents[k]] += drop[k]
    for k in range(1, len(parents)):
        wanted[k] &= wanted[parents[k]]
    return np.array(wanted)


@dataclass
class TreeModel:
    """Boosted trees as arrays: for each tree its weight, and its nodes' feature, threshold, children and value."""

    trees: list[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    #: What each known attribute token speaks for.
    names: dict[str, float]

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin, rows = np.zeros(len(x)), np.arange(len(x))
        for weight, feature, threshold, children, value in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(DEPTH):
                at = children[at, (x[rows, feature[at]] > threshold[at]).astype(int)]
            margin += weight * value[at]
        return 1 / (1 + np.exp(-2 * margin))


def read_trees(model, names: dict[str, float]) -> TreeModel:
    """Take the splits from the fitted model's printed trees."""
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        feature, threshold, children, value, waiting = [], [], [], [], []
        for line in tree.toDebugString.splitlines()[1:]:
            if line.strip().startswith("Else"):
                continue
            node = len(feature)
            if waiting:
                above = waiting.pop()
                children[above[0]][above[1]] = node
            feature.append(0), threshold.append(np.inf), children.append([node, node]), value.append(0.0)
            if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
                feature[node], threshold[node] = int(split[1]), float(split[2])
                waiting += [(node, 1), (node, 0)]
            elif found := re.search(r"Predict: (\S+)", line):
                value[node] = float(found[1])
        trees.append((weight, *map(np.array, (feature, threshold, children, value))))
    return TreeModel(trees, names)


def fit_elements(spark: SparkSession, pages: int = TRAINING_PAGES) -> TreeModel:
    """Learn from invented pages which elements hold main text."""
    rng = random.Random(11)
    read, kept = [], []
    for _ in range(2 * pages):
        page = read_page(made_page(rng))
        marked = np.cumsum([0, *(x.marked for x in page.elements)])
        read.append(page)
        kept.append([bool(marked[x.end] > marked[k]) for k, x in enumerate(page.elements)])
    names = learn_names(read[pages:])  # from other pages than the trees, which would trust them too much
    x, y = np.vstack([page_features(page, names) for page in read[:pages]]), np.concatenate(kept[:pages]).astype(float)
    table = pa.table({"x": pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64())), "label": y})
    nodes = spark.createDataFrame(table).select(array_to_vector("x").alias("features"), "label").coalesce(2)
    return read_trees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, maxBins=32, seed=1).fit(nodes), names)


def main_text(page: Page, p: np.ndarray) -> str:
    kept = kept_elements(page, p)
    return "\n".join(text for k, text in page.blocks if kept[k])


def extract_main_text(pages: DataFrame, model: TreeModel, keep: list[str], html: str = "html") -> DataFrame:
    """The columns `keep` and `text`, the main text of each row's whole `html`.

    Blocks stand in page order, one to a line. The text is empty for null and empty
    pages and for those without main text. Repeated rows are read one by one.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                read = [read_page(x or "") for x in part.column(len(keep)).to_pylist()]
                p = model.probability(np.vstack([page_features(x, model.names) for x in read]))
                ends = np.cumsum([len(x.elements) for x in read])[:-1]
                texts = [main_text(x, own) for x, own in zip(read, np.split(p, ends), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(texts, pa.string())], [*keep, "text"])

    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(*keep, html).mapInArrow(extract, f"{schema}, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """page_id, url, main text and its length of every crawled page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    texts = extract_main_text(pages, fit_elements(spark), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))
