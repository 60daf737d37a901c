"""Main text of web pages, found with a style tree of each site.

Pages of one host are built from the same template, so their trees of elements
merge into one: the site style tree.  Each of its nodes stands for elements with
the same place, tags and class names, and is judged by what varies there:

- *Presentation*: how evenly its pages spread over the layouts of its children.
- *Content*: how few of its pages each text appears on.

Both are entropies relative to the number of pages with the node.  A branch
that looks alike and reads alike all over a site has a low importance and is
removed from every page.  Markup that names its purpose settles its branch
beforehand: navigation, adverts, forms, comments and the like have importance
0; the prose of an article is never judged by repetition, since mirrored pages
repeat it.  Where a page marks an article (or else a main part), text outside
belongs to the frame.

Only counts are shuffled.  The list of removed branches goes to every task if it
is small, which is checked; if not, pages meet the list of their host, each
host's pages spread over many keys.  A host may hold any share of all pages.

A null page is empty and has an empty text.  Pages without a host form one site.
Repeated rows get the same text each.  Other columns are left alone, and an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import prepare_workers, read_table
from marketlens.session import shared_dir

#: Elements that never hold main text.
FRAME_TAGS = frozenset("""
    head title script style noscript template nav header footer aside form button select textarea option dialog menu
    svg canvas iframe object audio video map
""".split())
#: Words in class names, ids and roles that say the same, and beginnings and endings of longer ones.
FRAME_WORDS = """
    ad ads banner promo promotion consent gdpr notice notices alert popup modal overlay signup login paywall menu nav breadcrumbs aside
    widget widgets related recommended share sharing social footer masthead respond replies disqus discussion search toolbar
    pager skip copyright complementary contentinfo
""".split()
FRAME_STEMS = "comment advert sponsor cookie newsletter subscri breadcrumb sidebar navbar navigation pagination".split()
FRAME_NAME = re.compile(rf"(?<![a-z])(?:{'|'.join(FRAME_WORDS)})(?![a-z])|{'|'.join(FRAME_STEMS)}")
#: Names of what a page has or lacks elsewhere, as in "has-sidebar".
ABOUT_OTHERS = re.compile(r"(?<!\S)(?:has|no|with|without)-\S*")
#: Elements that begin a new block of text.
BLOCK_TAGS = frozenset("""
    html body main article section div p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption thead tbody tfoot tr td th
    blockquote pre figure figcaption address details summary fieldset center hr
""".split()) | FRAME_TAGS
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open one of the same kind, within the element that holds them.
SIBLINGS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
            "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
WHOLE_PAGE = ("html", "body", "main")
PROSE_TAGS = frozenset("article main p h1 h2 h3 h4 h5 h6 blockquote pre".split())
HOST = r"^[A-Za-z][^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)"

#: A branch below this importance is removed.
LEAST_IMPORTANCE = 0.2
#: Weight of what lies below a node for each layout that it has.
DEPTH_WEIGHT = 0.9
#: Entropies are taken relative to at least so many pages, since a few alike are no template.
FEWEST_PAGES = 8
#: Elements nested deeper than this share the node of their ancestor at this level.
DEEPEST_LEVEL = 24
#: Up to this size the list of removed branches is sent to all tasks.
SMALL_LIST_BYTES = 16 << 20
KEYS_PER_HOST = 256
FEATURES = "host string, node string, kind int, feature long, pages long"
PAGE, LAYOUT, TEXT, PROSE = range(4)


class Page(HTMLParser):
    """The text blocks of a page, each with the branch it stands on."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, str]] = []  # tag, node, whether it is frame, article or main around it
        self.blocks: list[tuple[str, str, str]] = []
        self.layouts: dict[str, list[str]] = {}
        self.pieces: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text:
            _, node, _, part = self.open[-1] if self.open else ("", "", False, "")
            self.blocks.append((node, part, text))

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "hr":
                self.end_block()
            elif tag in ("br", "img"):
                self.handle_data(" ")
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            self.close_until("p", "td th li div section article table")
        if tag in SIBLINGS:
            for sibling in SIBLINGS[tag][0].split():
                self.close_until(sibling, SIBLINGS[tag][1])
        names = [value for name, value in attributes if name in ("class", "id", "role") and value]
        label = ABOUT_OTHERS.sub("", re.sub("([a-z])([A-Z])", r"\1-\2", " ".join(names)).lower()) if names else ""
        _, node, frame, part = self.open[-1] if self.open else ("", "", False, "")
        frame = frame or tag in FRAME_TAGS and not (part and tag == "header") or (
            label != "" and tag not in WHOLE_PAGE and FRAME_NAME.search(label) is not None)
        if tag in ("article", "main") and not frame and part != "article":
            part = tag
        if tag in BLOCK_TAGS:
            name = ".".join([tag, *sorted(set(re.findall("[a-z]+", label)))])
            if not frame:
                layout = self.layouts.setdefault(node, [])
                if layout[-1:] != [name]:
                    layout.append(name)
            if node.count("/") < DEEPEST_LEVEL:
                node = f"{node}/{name}"
        self.open.append((tag, node, frame, part))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self.close_until(tag, "")

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.pieces.append(data)

    def close_until(self, tag: str, barriers: str) -> None:
        """Close the innermost open element of this name and all within it, unless another stands in between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in barriers.split():
                return


def is_prose(node: str, part: str) -> bool:
    """Whether the markup itself declares the block an article's prose."""
    return bool(part) and node.rsplit("/", 1)[-1] in PROSE_TAGS


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pages of a batch have each node, each layout of its children and each text in it, and its blocks of prose."""
    for batch in batches:
        counts: Counter = Counter()
        for host, html in zip(*(column.to_pylist() for column in batch.columns)):
            page = Page(html)
            features = {(node, LAYOUT, " ".join(layout)) for node, layout in page.layouts.items()}
            features |= {(node, TEXT, text) for node, part, text in page.blocks if not is_prose(node, part)}
            features |= {(node, PAGE, "") for node, _, _ in features}
            counts.update((host, node, kind, xxhash.xxh64_intdigest(text) - (1 << 63)) for node, kind, text in features)
            counts.update((host, node, PROSE, 0) for node, part, _ in page.blocks if is_prose(node, part))
        columns = list(zip(*(feature + (pages,) for feature, pages in counts.items()))) or [()] * 5
        types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "node", "kind", "feature", "pages"])


def style_tree(pages: DataFrame) -> DataFrame:
    """The merged nodes of every host with their importance, from 0 to 1.

    ``pages`` has the columns host and html.
    """
    shared_dir(pages.sparkSession)
    features = pages.mapInArrow(count_features, FEATURES).groupBy("host", "node", "kind", "feature").agg(F.sum("pages").alias("pages"))
    own = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value))
    log = F.log(F.col("pages"))
    nodes = features.groupBy("host", "node").agg(
        own(PAGE, F.col("pages")).alias("pages"), own(LAYOUT, F.col("pages")).alias("uses"), own(LAYOUT, F.lit(1)).alias("layouts"),
        own(LAYOUT, F.col("pages") * log).alias("spread"), own(TEXT, F.lit(1)).alias("texts"), own(TEXT, log).alias("repeats"),
        F.coalesce(own(PROSE, F.col("pages")), F.lit(0)).alias("prose"))
    full = F.log(F.greatest("pages", F.lit(FEWEST_PAGES)))
    nodes = nodes.select(
        "host", "node", F.coalesce("layouts", F.lit(0)).alias("layouts"), (F.coalesce("texts", F.lit(0)) + F.col("prose")).alias("texts"),
        F.coalesce((F.log("uses") - F.col("spread") / F.col("uses")) / full, F.lit(0.0)).alias("presentation"),
        (F.coalesce(F.col("texts") - F.col("repeats") / full, F.lit(0.0)) + F.col("prose")).alias("content")).checkpoint()
    parts = F.split("node", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda size: F.array_join(F.slice(parts, F.lit(1), size), "/"))
    branches = nodes.select("host", F.explode(above).alias("node"), "texts", "content").groupBy("host", "node").agg(
        F.try_divide(F.sum("content"), F.sum("texts")).alias("content"))
    below = F.pow(F.lit(DEPTH_WEIGHT), "layouts")
    return nodes.drop("content").join(branches.where(F.col("content").isNotNull()), ["host", "node"]).select(
        "host", "node", F.greatest(F.lit(0.0), (1 - below) * F.col("presentation") + below * F.col("content")).alias("importance"))


def text_of(html: Column, removed: Column) -> Column:
    """The blocks of each page that stand on no removed branch, one to a line."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array, branches: pa.Array) -> pa.Array:
        found = []
        for html, low in zip(pages.to_pylist(), branches.to_pylist()):
            blocks = Page(html).blocks
            part = "article" if any(b[1] == "article" for b in blocks) else "main" if any(b[1] for b in blocks) else ""
            low = {branch + "/" for branch in low or ()}
            kept = [text for node, around, text in blocks if around == part
                    and (is_prose(node, around) or not low or not any(f"{node}/".startswith(branch) for branch in low))]
            found.append("\n".join(kept))
        return pa.array(found, pa.string())

    return extract(html, removed)


def main_texts(pages: DataFrame) -> DataFrame:
    """The pages with their main text in a column ``text``; needs the columns page_id, url and html."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1))
    sites = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    low = style_tree(sites.select("host", "html")).where(F.col("importance") < LEAST_IMPORTANCE)
    removed = low.groupBy(F.col("host").alias("site")).agg(F.collect_list("node").alias("removed")).checkpoint()
    size = removed.agg(F.sum(F.octet_length("site") + F.octet_length(F.array_join("removed", " ")) + 100)).first()[0] or 0
    same = F.col("host") == F.col("site")
    if size <= SMALL_LIST_BYTES:
        removed = F.broadcast(removed)
    else:
        removed = removed.withColumn("key", F.explode(F.sequence(F.lit(0), F.lit(KEYS_PER_HOST - 1))))
        same &= F.pmod(F.xxhash64("page_id", "html"), F.lit(KEYS_PER_HOST)) == F.col("key")
    return sites.join(removed, same, "left").select("page_id", "url", text_of(F.col("html"), F.col("removed")).alias("text"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    prepare_workers(spark)
    return main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
