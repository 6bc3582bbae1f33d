"""Phrase mining against a plain count of all phrases, on made-up texts that include odd ones."""

import random
import re
from collections import Counter

import pytest

from plie.llm.collocations import collocations


def _expected(rows, least=3, top=50, longest=3, percent=50):
    single, phrases = Counter(), Counter()
    for _, text, lang, *_ in rows:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            single[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                phrases.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for (lang, *words), a in phrases.items():
        if len(words) < 2 or a < least:
            continue
        longer = [n for (other, *w), n in phrases.items() if other == lang and len(w) > len(words) and n >= least
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * n >= percent * a for n in longer):
            continue
        score, _, l, r = min((1_000_000 * a * a // (phrases[lang, *words[:k]] * phrases[lang, *words[k:]]), k, phrases[lang, *words[:k]], phrases[lang, *words[k:]])
                             for k in range(1, len(words)))
        out.append((lang, " ".join(words), a, l, r, single[lang], score))
    ranked = []
    for lang in single:
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:top]
        ranked += [(lang, i, *r[1:]) for i, r in enumerate(own, 1)]
    return sorted(ranked)


@pytest.fixture(scope="module")
def rows():
    g = random.Random(11)
    words = [f"w{i}" for i in range(12)] + ["é", "É", "Über", "x\x1cy", " ", "日本"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [g.choice([" ", "\t", "  "]).join(g.choices(words, weights)[0] + g.choice(["", "", "", "", ",", ".\n", "\r"]) for _ in range(g.randint(0, 60))) for _ in range(90)]
    texts += ["New York City"] * 5 + ["new york"] * 2 + [None, "", " \n", "...", "one", "the the the the the the", "far away " * 4000]
    return [(i, t, [None, "en", "en", "de"][i % 4], "mine", 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("ranked", [1 << 19, 6, 1])
def test_phrases_equal_a_plain_count(spark, rows, ranked):
    """With few ranked phrases, most are counted by their text."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, a int").repartition(3)
    got = sorted(tuple(r) for r in collocations(docs, least=3, top=50, ranked=ranked).collect())
    assert got == _expected(rows) and got


def test_longer_phrases_and_texts_cut_in_pieces(spark, rows, monkeypatch):
    from plie.llm import collocations as module
    monkeypatch.setattr(module, "PIECE", 50)
    monkeypatch.setattr(module, "WORDS", 20)
    monkeypatch.setattr(module, "PAIRS", 40)
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    got = sorted(tuple(r) for r in collocations(docs, max_words=4, least=3, top=50, ranked=30).collect())
    assert got == _expected(rows, longest=4)


def test_no_rows_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
