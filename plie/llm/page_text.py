"""Extracts the main text of web pages by what the pages of a site have in common.

The pages of each host are merged into one style tree: a node is a path of tags and classes. Text that
repeats from page to page makes a node unimportant, and so does a shape that never changes; varied text and shapes make it important.
A page then loses its branches of low importance, and those that its own markup names as menus, adverts, comments and the like.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plie.llm.corpus import read_table, store

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAG_END = r"""(?:(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))"""
TOKEN = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)(" + TAG_END + r")|<[!?/][^>]*+(?:>|\Z)", re.S)
# Elements whose content is no markup, and whose text no reader sees.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style textarea title iframe xmp noembed noframes".split()}
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|itemprop)(?![\w-])(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# A head has no text of its own, and its end is often left out.
VOID = frozenset("area base head br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
# Start tags that end an open element of these kinds, up to the container named last.
IMPLIED_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
                "option": ("option", "select")}
IMPLIED_ENDS = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in IMPLIED_ENDS.items()}

# Elements, roles and words of class names that mark what isn't the article.
NOISE_TAGS = frozenset("nav header footer aside menu form dialog noscript template svg math object canvas audio video button select datalist fieldset".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
NOISE_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs sidebar
    footer masthead cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup share sharing social related recommended pagination
    pager toolbar skip widget""".split())
# Class names with header are noise, too, but for those of an article's own header.
OWN_HEADER = frozenset("entry post article content story title section".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus respond replies".split())


# What a task has worked out about kinds of elements, and about steps in the style tree.
MEMORY: tuple[dict, dict] = {}, {}


@dataclass
class Page:
    """The elements of a page in order, each with its parent, path, and marks; and its text and block bounds, each with its element."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: [""])
    paths: list[int] = field(default_factory=lambda: [0])
    marks: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, str | None]] = field(default_factory=list)


def remembered(memory: dict, make: Callable, *key):
    """``make(*key)``, computed once while ``memory`` holds it."""
    if key not in memory:
        if len(memory) > 1 << 16:
            memory.clear()
        memory[key] = make(*key)
    return memory[key]


def described(tag: str, attributes: str) -> tuple[str, str]:
    """An element's name in the style tree (tag and class, or id, without long numbers), and its mark: ``main``, ``article``, ``noise``, ``comment`` or none."""
    found = {name.lower(): html.unescape(a or b or c) for name, a, b, c in reversed(ATTRIBUTE.findall(attributes))}
    names = f"{found.get('class', '')} {found.get('id', '')}"
    words = {w.lower() for w in NAME_PART.findall(names)}
    if tag in ("html", "body", "main") or found.get("role", "").lower() == "main":
        mark = "" if tag in ("html", "body") else "main"
    elif words & COMMENT_WORDS:
        mark = "comment"
    elif tag == "article" or "articlebody" in found.get("itemprop", "").lower():
        mark = "article"
    else:
        named = words & NOISE_WORDS or "header" in words and not words & OWN_HEADER
        mark = "noise" if tag in NOISE_TAGS or "hidden" in found or found.get("role", "").lower() in NOISE_ROLES or named else ""
    return f"{tag}.{re.sub('[0-9]{3,}', '', found.get('class') or found.get('id', ''))}", mark


def step(path: int, name: str) -> int:
    return xxh64_intdigest(name, path) >> 1


def parse(source: str) -> Page:
    """The elements and texts of a page; missing end tags are made up for as browsers do."""
    page, at = Page(), 0
    kinds, steps = MEMORY
    tags, texts, open_ = page.tags, page.texts, [0]
    while token := TOKEN.search(source, at):
        if token.start() > at:
            texts.append((open_[-1], source[at:token.start()]))
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            texts.append((open_[-1], None))
        if closing:
            # An end tag without its start tag means nothing.
            for depth in range(len(open_) - 1, 0, -1):
                if tags[open_[depth]] == tag:
                    del open_[depth:]
                    break
            continue
        if tag in RAW:
            end = RAW[tag].search(source, at)
            at = end.start() if end else len(source)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            ended, within = IMPLIED_ENDS.get(tag, ((), None))
            for depth in range(len(open_) - 1, 0, -1):
                other = tags[open_[depth]]
                if other == "p" or other in ended:
                    del open_[depth:]
                elif other in within if within else other not in INLINE:
                    break
        name, mark = remembered(kinds, described, tag, attributes if ATTRIBUTE.search(attributes) else "")
        page.parents.append(open_[-1])
        tags.append(tag)
        page.paths.append(remembered(steps, step, page.paths[open_[-1]], name))
        page.marks.append(mark)
        open_.append(len(tags) - 1)
    if at < len(source):
        texts.append((open_[-1], source[at:]))
    return page


def features(page: Page) -> set[tuple[int, int, int]]:
    """(path, kind, value) of a page: 0 that the path exists, 1 the texts in it, 2 its shapes (the kinds of children in order)."""
    found, shapes = {(p, 0, 0) for p in page.paths}, [0] * len(page.paths)
    last = [0] * len(page.paths)
    for node in range(1, len(page.paths)):
        parent, path = page.parents[node], page.paths[node]
        if last[parent] != path:
            last[parent], shapes[parent] = path, (shapes[parent] * 1000003 ^ path) & 0x7FFFFFFFFFFFFFFF
    found |= {(p, 2, s) for p, s in zip(page.paths, shapes)}
    own: dict[int, list[str]] = {}
    for node, text in page.texts:
        if text and not text.isspace():
            own.setdefault(node, []).append(text)
    return found | {(page.paths[node], 1, xxh64_intdigest("".join(parts)) >> 1) for node, parts in own.items()}


def importance(page: Page, known: dict[int, tuple[float, float, float]]) -> list[float]:
    """The highest importance in each element's branch.

    An element's own is that of its shapes and the mean of its texts' and children's, which counts less the more shapes it has.
    """
    sums, counts = [0.0] * len(page.paths), [0] * len(page.paths)
    for node in {node for node, text in page.texts if text and not text.isspace()}:
        sums[node] += known.get(page.paths[node], (1.0, 1.0, 1.0))[0]
        counts[node] += 1
    values = [1.0] * len(page.paths)
    for node in range(len(page.paths) - 1, -1, -1):
        _, shape, damping = known.get(page.paths[node], (1.0, 1.0, 1.0))
        if counts[node]:
            values[node] = (1 - damping) * shape + damping * sums[node] / counts[node]
            if node:
                sums[page.parents[node]] += values[node]
                counts[page.parents[node]] += 1
        else:
            values[node] = 0.0
    for node in range(len(page.paths) - 1, 0, -1):
        values[page.parents[node]] = max(values[page.parents[node]], values[node])
    return values


def main_text(source: str | None, known: dict[int, tuple[float, float, float]], threshold: float = 0.3) -> str:
    """The text of a page without unimportant and marked branches, in blocks joined by a space."""
    page = parse(source or "")
    parents, marks, size = page.parents, page.marks, len(page.paths)
    holds = [m in ("article", "main") for m in marks]
    for node in range(size - 1, 0, -1):
        holds[parents[node]] |= holds[node]

    def kept(limit: float) -> list[bool]:
        values, out, inside = importance(page, known) if limit else [1.0] * size, [True] * size, [False] * size
        for node in range(1, size):
            mark, parent = marks[node], parents[node]
            inside[node] = inside[parent] or mark == "article"
            # A form or page header around the article is no noise, and neither is the article's own header.
            noise = mark == "comment" or mark == "noise" and not holds[node] and not (inside[parent] and page.tags[node] == "header")
            out[node] = out[parent] and not noise and (holds[node] or values[node] >= limit)
        return out

    def text(shown: list[bool]) -> str:
        # Where a page names its article, the text is that and the headline.
        for scope in ("article", "main", None):
            within = [scope is None] * size
            for node in range(1, size):
                within[node] = within[parents[node]] or marks[node] == scope or page.tags[node] == "h1"
            if scope is None or any(m == scope and s for m, s in zip(marks, shown)):
                break
        return " ".join("".join(" " if t is None else html.unescape(t) for node, t in page.texts if t is None or shown[node] and within[node]).split())

    # A page of which every part repeats on its site keeps all that isn't marked.
    return text(kept(threshold)) or text(kept(0.0))


def host_of(url: Column) -> Column:
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", F.xxhash64(host))


def site_trees(pages: DataFrame, least_pages: int = 8) -> DataFrame:
    """(site, paths, contents, shapes, dampings): the style tree of each host, as far as it tells nodes apart.

    ``pages`` has site and html. Nodes on under ``least_pages`` pages, or under a hundredth of a host's, are no template and stay out, so a tree
    has at most a hundred times as many nodes as a page.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()

        def taken() -> pd.DataFrame:
            rows = np.array([(*key, n) for key, n in found.items()], np.int64).reshape(-1, 5)
            found.clear()
            return pd.DataFrame(rows, columns=["site", "path", "kind", "value", "n"])

        for batch in batches:
            for site, source in zip(batch["site"], batch["html"]):
                found.update((site, *f) for f in features(parse(source or "")))
                if len(found) > 1 << 19:
                    yield taken()
        yield taken()

    counts = (pages.where("site IS NOT NULL").select("site", "html").mapInPandas(gather, "site long, path long, kind long, value long, n long")
              .groupBy("site", "path", "kind", "value").agg(F.sum("n").alias("n")))
    text, shape, n = F.col("kind") == 1, F.col("kind") == 2, F.col("n")
    nodes = counts.groupBy("site", "path").agg(
        F.sum(F.when(F.col("kind") == 0, n)).alias("pages"), F.avg(F.when(text, F.log(n))).alias("spread"),
        F.count(F.when(shape, 1)).alias("shapes"), F.sum(F.when(shape, n)).alias("all"), F.sum(F.when(shape, n * F.log(n))).alias("plain"))
    size = F.log("pages")
    # A text on all pages has entropy 1, one on a single page has 0; shapes matter by how evenly pages spread over them.
    nodes = nodes.where(F.col("pages") >= least_pages).select(
        "site", "path", "pages", (1 - F.coalesce("spread", F.lit(0.0)) / size).alias("content"),
        F.least(F.lit(1.0), (F.log("all") - F.col("plain") / F.col("all")) / size).alias("shape"), F.pow(F.lit(0.9), F.col("shapes")).alias("damping"))
    entry = F.when((F.col("path") != 0), F.struct("pages", "path", "content", "shape", "damping"))
    trees = nodes.groupBy("site").agg(F.max(F.when(F.col("path") == 0, F.col("pages"))).alias("pages"), F.collect_list(entry).alias("nodes"))
    common = F.filter("nodes", lambda x: x["pages"] * 100 >= F.col("pages"))
    return trees.select("site", common.alias("nodes")).select(
        "site", *(F.col(f"nodes.{c}").alias(c + "s") for c in ("path", "content", "shape", "damping")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each page: the article without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    ``pages`` has page_id, url and html. Character references are decoded, white space within a block becomes one space, and blocks are joined by one
    space. The text of a null or empty page is empty. Pages without a host, and hosts with few pages, lose only what their markup names. Rows given twice come
    back twice. The trees are joined by host: Spark sends them to every task only where their stored size is below its limit for that.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("site"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trees, texts = {}, []
            for source, site, *tree in batch[["html", "site", "paths", "contents", "shapes", "dampings"]].itertuples(index=False):
                if tree[0] is None:
                    known = {}
                elif site not in trees:
                    known = trees[site] = dict(zip(tree[0].tolist(), zip(*(values.tolist() for values in tree[1:]))))
                else:
                    known = trees[site]
                texts.append(main_text(source, known))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    trees = store(site_trees(pages), "site-trees")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(trees, "site", "left").mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages"))
