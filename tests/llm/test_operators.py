"""Each corpus operator against a plain computation, on made-up rows that include odd ones."""

import gzip
import json
import math
import os
import random
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from plie.llm import (components, inner_products, licenses, line_spread, packing, quality, rare_features, repeats, shingle_join,
                      web_records)
from plie.llm.components import connected_components
from plie.session import materialize

SCHEMA = "doc_id long, text string, source string, size string"


def _words(generator, n):
    return " ".join("".join(generator.choice("abcdefgh") for _ in range(generator.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Prose, copies, near copies, shared passages and odd rows; the column ``size`` clashes with the operators' own."""
    g = random.Random(4)
    texts = [_words(g, g.randint(3, 300)) for _ in range(60)]
    passage = _words(g, 60)
    for i in range(12):
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts += [texts[i], " ".join(words), f"{_words(g, 20)}\n{passage}\n{_words(g, 20)}"]
    texts += [None, "", "  \n ", "One", "one", "tab\tand\x0bfeed é ß 日本", "aa " * 3000, "x" * 5000, _words(g, 20_000)]
    return [(i, t, [None, "a", "b", "é"][i % 4], "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_equal_union_find(spark):
    g = random.Random(2)
    links = [(g.randrange(200), g.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    parent = list(range(400))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: root(x) for pair in links if pair[0] != pair[1] for x in pair}


def test_each_step_of_the_components_has_a_small_plan(spark, monkeypatch):
    shuffles = []

    def stored(frame):
        shuffles.append(frame._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return materialize(frame)

    monkeypatch.setattr(components, "materialize", stored)
    assert connected_components(spark.createDataFrame([(1, 2), (3, 2), (5, 4)], "a long, b long")).count() == 5
    assert 0 < max(shuffles) <= 3


@pytest.mark.parametrize("percent", [80, 50])
def test_similar_documents_equal_all_pairs(docs, rows, empty, percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    got = sorted(tuple(r) for r in shingle_join.similar_documents(docs, percent).collect())
    assert got == [(i, len(s), component[i]) for i, s in enumerate(sets)]
    assert shingle_join.similar_documents(empty).count() == 0
    with pytest.raises(ValueError):
        shingle_join.similar_documents(docs, 40)
    kept = shingle_join.without_near_copies(docs, percent=percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component)) and kept.columns == docs.columns


def test_repeats_equal_a_scan_of_all_strings(docs, rows, empty):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want[doc_id] = bytes(b for b, c in zip(data, covered) if not c)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert {k: bytes(r.kept) for k, r in got.items()} == want
    assert all(r.n_removed == sum(s.stop - s.start for s in r.spans) for r in got.values())
    assert repeats.remove_repeats(empty).count() == 0
    # A row given twice doesn't remove itself.
    twice = repeats.remove_repeats(docs.where("doc_id = 0").unionByName(docs.where("doc_id = 0"))).collect()
    assert [r.n_removed for r in twice] == [0, 0]
    # Nor does it where both rows lie in one partition.
    long = docs.where("doc_id < 30 AND length(text) >= 100")
    twice = repeats.remove_repeats(long.unionByName(long).coalesce(1)).collect()
    assert len(twice) == 2 * long.count() > 0 and all(r.n_removed == 0 for r in twice)


@pytest.mark.parametrize("partitions", [1, 4])
def test_texts_that_share_an_id_keep_what_is_theirs(spark, partitions):
    g = random.Random(5)
    own, shared, last = (_words(g, 60) for _ in range(3))
    data = [(1, shared), (2, shared + own), (2, own + last), (2, own + last), (2, last), (None, shared), (2, None)]
    got = repeats.remove_repeats(spark.createDataFrame(data, "doc_id long, text string").repartition(partitions)).collect()
    # Between them, the texts of id 2 keep each passage once; the row given twice comes back twice.
    assert len(got) == len(data) and sum(bytes(r.kept) == shared.encode() for r in got) == 2
    left = b"|".join({bytes(r.kept) for r in got if r.doc_id == 2})
    assert all(left.count(p[50:250].encode()) == 1 for p in (own, last)) and left.count(shared[50:250].encode()) == 0


def test_boilerplate_leaves_all_but_its_first_document(spark, empty):
    # Twelve sites carry the menu, nine the footer; the threshold is ten.
    data = [(i, f"Menu \nown {i}\n\n" + ("footer" if i < 9 else "end"), f"s{i}", "1") for i in range(12)] + [(50, None, None, "1"), (51, "", None, "1")]
    got = {r.doc_id: r for r in line_spread.remove_boilerplate(spark.createDataFrame(data, SCHEMA)).collect()}
    assert got[0].text == data[0][1] and got[50].text is None and got[51].text == ""
    assert all(got[i].text == data[i][1].removeprefix("Menu \n") and got[i].lines_removed == 1 for i in range(1, 12))
    assert line_spread.remove_boilerplate(empty).count() == 0


def test_boilerplate_equals_a_plain_count(spark):
    """Made-up lines on 1 to 60 sites each, with repeated rows, a very long text and a column named as the count."""
    g = random.Random(14)
    spread = {f"line {n}": g.sample(range(60), g.choice([1, 5, 28, 29, 30, 31, 32, 60])) for n in range(80)}
    data = [(i, "\n".join([line for line, sites in spread.items() if i % 60 in sites] * (500 if i == 7 else 1)), f"s{i % 60}", "kept") for i in range(240)]
    docs = spark.createDataFrame(data + data[:3], SCHEMA)
    first = {line: min(i for i, *_ in data if i % 60 in sites) for line, sites in spread.items() if len(sites) >= 30}
    want = [(i, "\n".join(line for line in text.split("\n") if first.get(line, i) == i), s, c) for i, text, s, c in data + data[:3]]
    got = line_spread.remove_boilerplate(docs, min_sites=30, count="size").collect()
    assert sorted((r.doc_id, r.text, r.source) for r in got) == sorted(w[:3] for w in want)
    lost = {i: text.count("\n") - kept.count("\n") for (i, text, *_), (_, kept, *_) in zip(data, want) if kept}
    assert all(r.size == lost[r.doc_id] for r in got if r.text)


def test_classifier_on_held_out_rows(spark, docs, empty):
    g = random.Random(3)
    text = lambda good: _words(g, 30) if good else " ".join(w + "!!" for w in _words(g, 30).split())
    marked = spark.createDataFrame([(i, text(i % 3 > 0), i % 3 > 0) for i in range(300)], "doc_id long, text string, good boolean")
    labels = marked.select("doc_id", F.col("good").cast("int").alias("quality"))
    model = quality.train_on_labels(marked, labels)
    scored = quality.score_texts(marked.where(quality.held_out()), model).collect()
    assert scored and all((r.score >= 0.5) == r.good for r in scored)
    assert all(0 <= r.score <= 1 for r in quality.score_texts(docs, model).collect())
    assert not quality.train_on_labels(empty, labels).squares.any()


def test_fitting_needs_less_memory_than_the_sets_themselves():
    g = np.random.default_rng(4)
    sets = [np.flatnonzero(g.random(quality.INDICATORS) < 0.1).astype(np.uint32) for _ in range(300)]
    tracemalloc.start()
    quality.fit(sets, np.arange(300) % 2, passes=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(s.nbytes for s in sets)


def test_word_parts_are_encoded_once_and_as_by_the_tokenizer(monkeypatch):
    """Made-up texts of words with capitals, marks, accents, digits and signs in all places."""
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words, plain = packing.WordTokenizer(file.read()), Tokenizer.from_file(path)
    met, encode = [], words._encode
    monkeypatch.setattr(words, "_encode", lambda word: met.append(word) or encode(word))
    words.ids(["Haus, haus. HAUS!", "Übung\n übung,"])
    words.ids(["haus Haus."])
    assert sorted(met) == sorted(["haus", ",", ".", "!", "übung"])
    odd = ["H\u0331a", "\u1e96a", "\u0130x", "É.", "×a", "a×", "÷", "ß", "ẞ", "ÿ!", "Þorn,", "don't", "'S", "a.b", "(x)", "1a", "a1", "\u00a0", "a\u00a0b", "漢字", "x漢",
           "\x00", "\x1ca", "!'", "A" * 70 + "!!", "ab" * 40, "ba" * 40, "E\u0301", "🙂", "a🙂", "ſ", "\u212a", "\r\n", "\t"]
    g = random.Random(5)
    texts = [None, "", *odd, *("".join(g.choice(odd) + g.choice(["", " ", "\n"]) for _ in range(g.randrange(40))) for _ in range(500))]
    monkeypatch.setattr(packing, "PIECE", 500)
    assert [ids.tolist() for ids in words.ids(texts)] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_is_an_exact_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=256, shard_tokens=3000, shards=2).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found[p.doc_id]) and len(p.ids) == 4 * p.length
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    assert found == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows}
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(empty, path).count() == 0


def test_packing_finds_neighbours_across_the_corpus(spark):
    """Made-up topics of a few rare words each, spread over all rows: windows hold documents of one topic."""
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = sorted(w for w in Tokenizer.from_file(path).get_vocab() if w.isascii() and w.isalpha() and len(w) > 6)
    g = random.Random(12)
    common, *topics = (g.sample(whole, n) for n in [300] + [12] * 40)
    data = [(i, " ".join(g.choices(topics[i % 40], k=20) + g.choices(common, k=20))) for i in range(400)]
    docs = spark.createDataFrame(data, "doc_id long, text string").repartition(4)
    together = defaultdict(set)
    for p in packing.pack(docs, path, window=256, shards=4).collect():
        together[p.sequence_id].add(p.doc_id)
    near = [(a % 40 == b % 40) for own in together.values() for a in own for b in own if a < b]
    # By chance, one pair in forty would match.
    assert sum(near) / len(near) > 0.25


def test_neighbours_equal_plain_bm25():
    g = np.random.default_rng(2)
    documents = [g.zipf(1.5, g.integers(1, 80)) % 300 for _ in range(60)]
    spread = np.bincount(np.concatenate([np.unique(d) for d in documents]), minlength=300)
    weight, mean = packing.rarity(spread, 60), np.mean([len(d) for d in documents])
    index, used = packing.Index(documents, weight, mean), np.zeros(60, bool)
    used[[3, 5]] = True
    for query in documents[:10]:
        scores = {}
        for i, d in enumerate(documents):
            shared = set(query.tolist()) & set(d.tolist())
            if shared and not used[i]:
                tf = {t: int((d == t).sum()) for t in shared}
                scores[i] = sum(math.log(1 + (60 - spread[t] + 0.5) / (spread[t] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t, n in tf.items())
        got = index.neighbours(query, used).tolist()
        assert set(got) == set(scores) and all(scores[a] >= scores[b] - 1e-9 for a, b in zip(got, got[1:]))


def test_fingerprints_tell_edits_from_other_texts(docs, rows, empty):
    got = sorted(rare_features.fingerprints(docs).collect(), key=lambda r: r.doc_id)
    texts = [r[1] or "" for r in rows]
    for r, a, b in zip(got, texts, texts[1:] + texts[:1], strict=True):
        assert r.n_chars == len(a) and r.edited == a[:len(a) - len(a) // 2] + b[:len(a) // 2]
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    prints = {t: r.fingerprint for t, r in zip(texts, got)}
    assert all(r.fingerprint == prints[t] for t, r in zip(texts, got)) and prints[""] == ""
    long = [r for r in got[:60] if r.n_chars > 500]
    assert sum(r.near_edited for r in long) / len(long) > 0.3 > 0.1 > sum(r.near_next for r in long) / len(long)
    assert rare_features.fingerprints(empty).count() == 0


def test_window_entropy():
    data = np.random.default_rng(1).integers(97, 110, 300).astype(np.uint8)
    for i, level in enumerate(rare_features.entropy_levels(data)):
        share = np.unique(data[i:i + rare_features.WINDOW], return_counts=True)[1] / rare_features.WINDOW
        assert abs(level - 1000 * -(share * np.log2(share)).sum() / np.log2(rare_features.WINDOW)) <= 0.51


def test_inner_products_equal_brute_force(spark):
    g = np.random.default_rng(6)
    matrix = np.floor(g.normal(size=(400, 12)) * g.choice([1, 5, 20], 400)[:, None] * 50).astype(int)
    matrix[7] = matrix[8]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)] + [(900, None), (901, [None] * 12), (902, [1, 2])], "vec_id long, vector array<long>")
    got = inner_products.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=4).collect()
    want = set()
    for q in range(0, 400, 20):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:4]
        want |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in got} == want
    assert inner_products.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_licences_come_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/LICENSE.txt", "Licensed under the Apache License, Version 2.0"),
             ("a/b/c/d/y.py", None), ("a/b/c/z.py", "code\nLicensed under CC BY-NC 4.0.\n"), ("top.py", ""), ("ab/w.py", "w"), (None, "w")]
    got = {r.path: (r.licence, r.found_in) for r in licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("MIT", "a/LICENSE"), "a/b/c/LICENSE.txt": ("Apache-2.0", "a/b/c/LICENSE.txt"),
                   "a/b/c/d/y.py": ("Apache-2.0", "a/b/c/LICENSE.txt"), "a/b/c/z.py": ("CC-BY-NC-4.0", "a/b/c/z.py"),
                   "top.py": (None, None), "ab/w.py": (None, None), None: (None, None)}


def test_licence_texts_headers_and_tags_are_found(spark):
    whole = {p.stem: p.read_text() for p in (Path(licenses.__file__).parent / "licence_texts").glob("*.txt")}
    files = [(f"{name}/LICENSE", "Copyright (c) 2020 Some One\n\n" + text, name) for name, text in whole.items()]
    commented = lambda text, mark: "\n".join(f"{mark} {line}" for line in text.splitlines()) + "\ncode = 1\n"
    files += [("h/bsd.py", commented("Copyright 2021 Some One\n" + whole["BSD-3-Clause"], "#"), "BSD-3-Clause"),
              ("h/mit.c", "/*\n" + commented(whole["MIT"], " *").replace("\ncode", "\n */\ncode"), "MIT"),
              ("h/mpl.js", commented("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
                                     "file, You can obtain one at http://mozilla.org/MPL/2.0/.", "//"), "MPL-2.0"),
              ("h/gpl.py", commented(whole["GPL-3.0"].split("<name of author>\n")[1].split("Also add")[0], "#"), "GPL-3.0")]
    files += [(f"t/{i}.c", f"/* SPDX-License-Identifier: {tag} */\nint x;", name) for i, (tag, name) in enumerate(
        [("MIT", "MIT"), ("Apache-2.0", "Apache-2.0"), ("GPL-2.0-or-later", "GPL-2.0")])]
    files += [("p/LICENSE", "The history of the town and of the people who came to it by the river, and of the rights they had. " * 30, None)]
    got = {r.path: r.licence for r in licenses.scan_licences(spark.createDataFrame(files, "path string, text string, name string")).collect()}
    assert got == {path: name for path, _, name in files}


def test_web_records_refer_to_their_response(spark):
    page = b'<html lang="en"><title>T &amp; U</title><script>no()</script><p>One<br>two &lt;3</p><a href="/x">link</a>'
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + page
    headers = {"WARC-Target-URI": "http://h.example/dir/", "WARC-Date": "2026-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:AAA"}
    made = web_records.derive_records(spark.createDataFrame([("<urn:1>", headers, block), (None, None, None)], "record_id string, headers map<string,string>, block binary")).collect()
    meta, text = (next(r for r in made if r.refers_to and r.warc_type == t) for t in ("metadata", "conversion"))
    assert text.block == "T & U\nOne\ntwo <3\nlink" and '"http://h.example/x"' in meta.block
    for r in (meta, text):
        assert r.headers["WARC-Refers-To"] == "<urn:1>" and r.headers["WARC-Date"] == headers["WARC-Date"]
        assert r.headers["WARC-Refers-To-Payload-Digest"] == "sha1:AAA" and r.headers["WARC-Block-Digest"] == web_records.digest(r.block.encode())
    assert len(made) == 4


def _conversions(spark, bodies):
    """The text and the links derived from made-up responses: (header lines, body)."""
    blocks = [(str(i), {"WARC-Target-URI": "http://h.example/"}, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + head + b"\r\n" + body) for i, (head, body) in enumerate(bodies)]
    made = web_records.derive_records(spark.createDataFrame(blocks, "record_id string, headers map<string,string>, block binary")).collect()
    text = {int(r.refers_to): r.block for r in made if r.warc_type == "conversion"}
    links = {int(r.refers_to): [x["url"] for x in json.loads(r.block)["links"]] for r in made if r.warc_type == "metadata"}
    return [text[i] for i in range(len(bodies))], [links[i] for i in range(len(bodies))]


def test_compressed_and_chunked_responses_give_clean_text(spark):
    page = "<p>Grüße</p>".encode() + b"<p>more words</p>" * 20_000
    want = "\n".join(["Grüße"] + ["more words"] * 20_000)
    zipped, raw = gzip.compress(page), zlib.compressobj(wbits=-15)
    chunked = lambda data: b"".join(b"%x;note=1\r\n%s\r\n" % (len(data[i:i + 999]), data[i:i + 999]) for i in range(0, len(data), 999)) + b"0\r\n\r\n"
    chunks, packed = b"Transfer-Encoding: chunked\r\n", b"Content-Encoding: gzip\r\n"
    bodies = [(packed, zipped), (chunks, chunked(page)), (chunks + packed, chunked(zipped)), (chunks, page), (packed, page),
              (packed, gzip.compress(page[:100]) + gzip.compress(page[100:])), (b"Content-Encoding: deflate\r\n", zlib.compress(page)),
              (b"Content-Encoding: deflate\r\n", raw.compress(page) + raw.flush())]
    assert _conversions(spark, bodies)[0] == [want] * len(bodies)
    odd = [(packed, zipped[:len(zipped) // 2]), (packed, b""), (chunks, b""), (b"Content-Encoding: br\r\n", b"\x8b\x02\x80")]
    half, *rest = _conversions(spark, odd)[0]
    assert half and want.startswith(half[:-12]) and rest == ["", "", ""]


def test_links_come_from_whole_attribute_names(spark):
    page = (b'<img data-src="lazy.jpg" src="real.jpg"><a title="a > b" HREF=\'/x?a=1&amp;b=2\'>x</a><a name=top>no</a><abbr href="no">'
            b'<script src=code.js>"<a href=no>"</script><!-- <a href="no"> --><link rel=icon href=i.png><a href="">no</a><a href="open')
    assert _conversions(spark, [(b"", page)])[1] == [[f"http://h.example/{x}" for x in ("real.jpg", "x?a=1&b=2", "code.js", "i.png")]]


def test_web_records_of_repeated_rows_and_empty_tables(spark):
    row = ("<urn:1>", {}, b"HTTP/1.1 200 OK\r\n\r\n<p>a")
    responses = spark.createDataFrame([row, row], "record_id string, headers map<string,string>, block binary")
    made = web_records.derive_records(responses).collect()
    assert len(made) == 4 and len({r.record_id for r in made}) == 2
    assert web_records.derive_records(responses.limit(0)).count() == 0
