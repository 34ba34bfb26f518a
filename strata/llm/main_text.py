"""Main text of web pages: flat text blocks, kept or dropped by a decision tree.

A page becomes a flat list of text blocks. Each block is described by its words,
its share of linked words, the same two figures of the blocks before and after
it, and the kind of element around it. A decision tree trained on a small table
of labelled pages tells main text from the rest; it is applied as a Column
expression, so Python only splits pages into blocks.

Defined cases: a null or empty page has the text ``''``; a tag, comment or script
that never ends reaches to the end of the page; elements left open end with the
element around them; a page is handled alone, so repeated pages and keys keep
their rows.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

# Labelled pages, one a line, one entry a block: where it stands (a: in an article or main element, x: in a
# menu, sidebar, notice, comment or the like, o: elsewhere), words/linked words, and + for main text.
LABELLED_PAGES = """
x1/1- x1/1- x2/2- x9/0- a11/0+ a84/0+ a61/3+ a5/0+ a112/0+ x12/2-
x1/1- x1/1- x3/3- a7/0+ a3/0+ a40/0+ a4/4+ a6/6+ a9/1+ x60/0- x45/0- x31/0-
x2/1- x14/0- a1/0+ a12/0+ a25/25+ a2/0+ x8/8- x9/9- x7/0-
o1/1- o2/2- o1/1- o3/3- o9/0+ o95/2+ o70/0+ o44/1+ o6/0+ o130/4+ o52/0+ o7/3-
o2/2- o2/2- o2/2- o8/0+ o33/0+ o18/0+ o27/2+ o5/5- o6/6- o8/8- o9/0-
o3/0- o1/1- o1/1- o1/1- o12/0+ o64/0+ o4/0+ o71/0+ o2/2- o3/3- o6/1-
o4/4- o5/5- o4/4- o6/0+ o21/0+ o48/1+ o9/0+ o88/0+ o39/0+ x22/0- x57/0- x3/3-
o1/1- o1/1- o10/0+ o150/9+ o12/0+ o14/0+ o11/1+ o90/5+ o4/4- o4/4- o4/4-
o6/6- o7/7- o9/9- o30/28- o12/12- o40/36- o8/8- o5/0-
x5/5- x18/0- o10/0+ o55/0+ o63/0+ o7/0+ o29/0+ x41/0- x38/1- x10/4-
o3/0- o2/2- o2/2- o2/2- o7/0+ o51/0+ o6/0+ o90/1+ o5/0+ o3/3- o2/2- o10/1-
o6/0- o3/3- o4/4- o3/3- o15/0+ o58/0+ o8/0+ o2/2- o3/3- o2/2- o11/0-
o2/0- o5/0- o4/4- o3/3- o9/1+ o3/0+ o12/0+ o74/0+ o33/2+ o8/0- o5/5- o6/6-
o240/0+ o3/0+ o180/2+
o14/0+
x30/0- x70/2- x16/16-
"""

FEATURES = ["words", "density", "words_before", "density_before", "words_after", "density_after", "article", "aside"]

BLOCK = "struct<text:string,words:int,linked:int,article:int,aside:int>"

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
EMPTY_TAGS = frozenset(["hr"])
UNREAD_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split())
SIDE_TAGS = frozenset("aside dialog footer menu nav".split())
# Words in a class, id or role that mark what stands beside the main text.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies footer header login "
    "menu modal nav navbar navigation newsletter notice pagination popup promo promotion recommended related search share "
    "sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus discussion replies reply respond".split())
# A class with one of these names a frame around everything, whatever else it says.
FRAME_WORDS = frozenset("container has layout no page with without wrap wrapper".split())

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^'">]++|"[^"]*+"|'[^']*+')*+)>"""
                  r"""|/?[a-zA-Z][^>]*+(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_LINK = re.compile(r"(?<![\w-])href\s*=", re.I)


@functools.lru_cache(1 << 12)
def _aside(tag: str, attributes: str) -> int:
    """How surely an element stands beside the main text: 0 not, 1 by its name, 2 by its kind."""
    names = {w.lower() for v in _NAMES.findall(attributes) for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", v)}
    if tag in SIDE_TAGS or names & COMMENT_WORDS or _HIDDEN.search(attributes):
        return 2
    if tag in ("article", "main"):
        return 0
    return int(tag in ("header", "form") or bool(names & SIDE_WORDS and not names & FRAME_WORDS))


class _Blocks:
    """Collects the text blocks of one page while its tags go by."""

    def __init__(self):
        self.found: list[tuple[str, int, int, int, int]] = []
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]  # name, in an article, how surely aside
        self.names: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked, self.link = 0, 0  # linked words of this block; open elements where the open link began

    def text(self, text: str) -> None:
        text = html.unescape(text) if "&" in text else text
        self.parts.append(text)
        if self.link:
            self.linked += len(text.split())

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            _, article, aside = self.open[-1]
            self.found.append((" ".join(words), len(words), min(self.linked, len(words)), article, min(aside, 1)))
        self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1][0] == "p":
            self.end("p")
        _, article, aside = self.open[-1]
        own = _aside(tag, attributes)
        if tag in ("article", "main") and aside < 2 and not own:
            article, aside = 1, 0
        elif not (article and tag == "header"):  # an article's own header holds its title
            aside = max(aside, own)
        self.open.append((tag, article, aside))
        self.names[tag] += 1

    def end(self, tag: str) -> None:
        while self.names[tag]:
            name = self.open.pop()[0]
            self.names[name] -= 1
            if name == tag:
                break
        if self.link > len(self.open):
            self.link = 0


def page_blocks(page: str | None) -> list[tuple[str, int, int, int, int]]:
    """(text, words, linked words, in an article, beside the main text) of each text block, in page order."""
    page, blocks, at = page or "", _Blocks(), 0
    while tag := _TAG.search(page, at):
        if tag.start() > at:
            blocks.text(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), tag[1]
        if name in BLOCK_TAGS:
            blocks.end_block()
            if closing:
                blocks.end(name)
            elif name not in EMPTY_TAGS:
                blocks.start(name, tag[3])
        elif name == "a":
            blocks.link = len(blocks.open) if not closing and _LINK.search(tag[3]) else 0
        elif name == "br":
            blocks.parts.append(" ")
        elif name in UNREAD_TAGS and not closing and not tag[3].endswith("/"):
            end = _end_of(name).search(page, at)
            at = end.end() if end else len(page)
    blocks.text(page[at:])
    blocks.end_block()
    return blocks.found


@functools.cache
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{name}(?:\s[^>]*)?>", re.I)


def labelled_blocks(pages: str = LABELLED_PAGES) -> list[tuple[float, list[float]]]:
    """(label, FEATURES) of every labelled block."""
    rows = []
    for page in pages.split("\n"):
        blocks = re.findall(r"([aox])(\d+)/(\d+)([+-])", page)
        near = [(0.0, 0.0), *((float(n), int(linked) / int(n)) for _, n, linked, _ in blocks), (0.0, 0.0)]
        for i, (place, _, _, kept) in enumerate(blocks, 1):
            features = [*near[i], *near[i - 1], *near[i + 1], float(place == "a"), float(place == "x")]
            rows.append((float(kept == "+"), features))
    return rows


def fit(spark: SparkSession, rows: list[tuple[float, list[float]]] | None = None) -> DecisionTreeClassificationModel:
    """The tree that tells main text from the rest, trained on ``labelled_blocks`` or rows like them."""
    table = [(label, Vectors.dense(features)) for label, features in rows or labelled_blocks()]
    tree = DecisionTreeClassifier(maxDepth=8, maxBins=256, seed=1)
    return tree.fit(spark.createDataFrame(table, ["label", "features"]).coalesce(1))


def decision(model: DecisionTreeClassificationModel, features: list[Column]) -> Column:
    """The tree's prediction as one expression over ``features``."""
    def at(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction())
        split = node.split()
        return F.when(features[split.featureIndex()] <= split.threshold(), at(node.leftChild())).otherwise(at(node.rightChild()))

    return at(model._java_obj.rootNode())


def with_main_text(pages: DataFrame, model: DecisionTreeClassificationModel, page: str = "html",
                   name: str = "text") -> DataFrame:
    """``pages`` with ``name``: the blocks of main text in page order, one a line; never null.

    All other columns stay as they are; a column already called ``name`` is replaced.
    """
    split = F.pandas_udf(lambda texts: pd.Series([page_blocks(t) for t in texts]), f"array<{BLOCK}>")
    found = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"), split(page).alias("blocks"))

    def kept(block: Column, i: Column) -> Column:
        features = []
        for near in (block, F.get("blocks", i - 1), F.get("blocks", i + 1)):
            features += [F.coalesce(near["words"], F.lit(0)), F.coalesce(near["linked"] / near["words"], F.lit(0.0))]
        return decision(model, [*features, block["article"], block["aside"]]) == 1

    text = F.array_join(F.transform(F.filter("blocks", kept), lambda block: block["text"]), "\n")
    joined = found.select("row", text.alias("text"))
    return joined.select(*(F.col(f"row.`{c}`") for c in pages.columns if c != name), F.col("text").alias(name))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = with_main_text(pages, fit(spark)).drop("html")
    return found.withColumn("n_chars", F.length("text").cast("long"))
