"""Main text of made-up pages, with and without markup that names its parts."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from plie.llm import page_text
from plie.llm.page_text import extract_main_text, main_text

SCHEMA = "page_id long, url string, html string, text string, site string"


def _prose(g, n):
    return " ".join("".join(g.choice("abcdefgh") for _ in range(g.randint(2, 7))) for _ in range(n))


def test_marked_parts_go():
    source = """<!DOCTYPE html><html><head><title>T</title><style>p > b {}</style><script>var a = "</p><p>no";</script><body class="with-comments">
    <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><!-- <p>no</p> --><div class="cookie-notice">Accept</div>
    <form action="/"><article><header><h1>A &amp; B</h1></header><p>One<br>two <b>th</b>ree&nbsp;&lt;3<p>four
    five<div class='ad slot'>Buy</div><ul><li>six<li>seven</ul><table><tr><td>8<td>9</table><aside>More</aside></article></form>
    <section id="comments"><article>First!</article></section><footer>&copy; us</footer>"""
    assert main_text(source, {}) == "A & B One two three <3 four five six seven 8 9"
    assert main_text(None, {}) == main_text("", {}) == main_text("<nav>x</nav>", {}) == ""
    assert main_text("plain & simple", {}) == "plain & simple"
    assert main_text("<p title='a > b'>x</p><p hidden>y</p><p data-id=ad>z <i", {}) == "x z"
    assert main_text("<div>" * 20_000 + "deep", {}) == "deep"


def _site(g, n, host):
    """Pages whose markup names nothing: only repetition tells the menu, the notice and the imprint from the text."""
    pages, texts = [], []
    for i in range(n):
        title, parts = _prose(g, 5), [_prose(g, g.randint(8, 40)) for _ in range(g.randint(1, 6))]
        body = "".join(f"<p>{p}</p>" for p in parts)
        pages.append((f"https://{host}/{i}", f"<body><div class=x1><div><a href=/>Start</a></div><div><a href=/a>About us</a></div></div><div class=x2><h1>{title}</h1>{body}</div>"
                                             f"<div class=x3><span>We value you.</span></div><div class=x4>All rights kept by {host}</div></body>"))
        texts.append(" ".join([title, *parts]))
    return pages, texts


def test_what_repeats_on_a_site_goes(spark):
    g = random.Random(7)
    sites = [_site(g, 30, "one.example"), _site(g, 12, "two.example:80")]
    pages = [p for site, _ in sites for p in site]
    want = [t for _, texts in sites for t in texts]
    # Pages of one host that are all alike keep their text, and so do a host's only page and one without a host.
    pages += [("http://same.example", "<p>Always this</p>")] * 10 + [("http://alone.example/x", "<div>Just one</div>"), (None, "<p>No host</p>"), ("nonsense", None), ("http://one.example/z", "")]
    want += ["Always this"] * 10 + ["Just one", "No host", "", ""]
    rows = spark.createDataFrame([(i, url, source, "own", "own") for i, (url, source) in enumerate(pages)], SCHEMA).repartition(4)
    got = sorted(extract_main_text(rows.unionByName(rows)).collect())
    assert [r.text for r in got[::2]] == [r.text for r in got[1::2]] == want
    assert all(r.n_chars == len(r.text) and r.url == pages[r.page_id][0] for r in got)
    assert extract_main_text(rows.limit(0)).count() == 0


def test_site_trees_equal_plain_entropies(spark):
    g = random.Random(9)
    pages, _ = _site(g, 25, "one.example")
    found = [page_text.features(page_text.parse(source)) for _, source in pages]
    rows = spark.createDataFrame([(i, *p, "", "") for i, p in enumerate(pages)], SCHEMA).withColumn("site", F.lit(5).cast("long"))
    tree = page_text.site_trees(rows).first()
    on, texts, shapes = Counter(), defaultdict(Counter), defaultdict(Counter)
    for page in found:
        for path, kind, value in page:
            (on if kind == 0 else texts[path] if kind == 1 else shapes[path])[path if kind == 0 else value] += 1
    want = {}
    for path, n in on.items():
        if n >= 8 and path:
            entropy = [math.log(c) / math.log(n) for c in texts[path].values()]
            shares = [c / sum(shapes[path].values()) for c in shapes[path].values()]
            want[path] = (1 - sum(entropy) / len(entropy) if entropy else 1, min(1, -sum(p * math.log(p) for p in shares) / math.log(n)), 0.9 ** len(shares))
    got = dict(zip(tree.paths, zip(tree.contents, tree.shapes, tree.dampings)))
    assert got.keys() == want.keys() and all(math.isclose(a, b, abs_tol=1e-9) for k in want for a, b in zip(got[k], want[k]))
