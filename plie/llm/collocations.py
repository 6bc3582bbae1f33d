"""Mines the phrases whose words belong together, for each language.

Words are ranked by frequency, and each axis of the table of word pairs is cut into bands of equal
weight. A cell's place in its tile is its address: small tiles are counted in dense arrays, wide and thin ones as sorted
(cell, count) lists. Frequent pairs are then ranked in their turn, and pair and next word are
counted the same way, and so on up to the longest phrase asked for.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plie.llm.corpus import packed_size, read_table, store

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A-Z to lower case; marks and line ends that no phrase crosses to a line feed.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
SPACE = re.compile(rb"[ \t\n]")
# Stands between two pieces of text; no byte of UTF-8 text has this value.
BREAK = b"\xff"
# Bytes of a text split at once, words and pairs counted at once.
PIECE, WORDS, PAIRS = 1 << 21, 1 << 18, 1 << 20
# Largest tile that gets a dense array, in cells.
DENSE = 1 << 20
# Bits that tell phrases beyond the ranked ones from rare ones; a wrong hit costs time only.
FILTER_BITS = 1 << 26
BLOCKS = "lang string, tile int, cells binary, counts binary"


def word_lists(texts: list[str | None], overlap: int = 0) -> Iterator[list[bytes]]:
    """The words of all texts in lists of bounded size, with ``BREAK`` between pieces.

    Each list repeats the last ``overlap`` entries of the one before, so that every run of
    ``overlap + 1`` words lies in exactly one list.
    """
    words: list[bytes] = []
    for text in texts:
        data, at = (text or "").encode("utf-8", "replace").translate(FOLD), 0
        while at < len(data):
            found = SPACE.search(data, at + PIECE)
            end = found.end() if found else len(data)
            words += data[at:end].replace(b"\n", b" \xff ").split()
            at = end
            if len(words) > WORDS:
                yield words
                words = words[len(words) - overlap:]
        words.append(BREAK)
    yield words


@dataclass
class Ranked:
    """The commonest phrases of one length and language, one a line, by rank, and the ranks at which bands begin.

    ``codes`` are the ascending (rank of the phrase less its last word, rank of that word) of phrases of several words; ``ranks`` are theirs.
    """

    text: bytes
    edges: np.ndarray
    codes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ranks: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @cached_property
    def names(self) -> list[bytes]:
        return self.text.split(b"\n")


@dataclass
class Level:
    """All languages' ranked phrases of one length, and bits of the frequent ones beyond them."""

    ranked: dict[str, Ranked]
    others: np.ndarray | None

    def __post_init__(self):
        self.places: dict[str, dict[bytes, int]] = {}

    def index(self, lang: str) -> dict[bytes, int]:
        if lang not in self.places:
            self.places[lang] = {w: i for i, w in enumerate(self.ranked[lang].names)} if lang in self.ranked else {}
        return self.places[lang]

    def among_others(self, hashes: np.ndarray) -> np.ndarray:
        if self.others is None:
            return np.zeros(len(hashes), bool)
        bit = hashes % FILTER_BITS
        return (self.others[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def phrase_hash(phrase: Column) -> Column:
    """The hash of a phrase that ``candidates`` computes from its words."""
    return F.aggregate(F.split(phrase, " "), F.lit(0).cast("long"), lambda h, w: (h * 31 + F.crc32(w.cast("binary"))) % (1 << 32))


def candidates(words: list[bytes], lang: str, levels: list[Level]) -> tuple[np.ndarray, list[bytes]]:
    """Runs of ``len(levels) + 1`` words whose shorter parts are frequent: codes where both parts are ranked, else phrases."""
    index, size = levels[0].index(lang), len(words)
    ids = np.fromiter(map(index.get, words, repeat(-1)), np.int64, size)
    hashes = np.zeros(size, np.int64)
    if any(level.others is not None for level in levels):
        hashes = np.fromiter(map(crc32, words), np.int64, size)
    part, sums = ids, hashes
    may = part >= 0
    if levels[0].others is not None:
        may |= levels[0].among_others(sums) & np.fromiter(map(BREAK.__ne__, words), bool, size)
    for n, level in enumerate(levels[1:], 1):
        codes = np.where((part[:-1] >= 0) & (ids[n:] >= 0), part[:-1] << 32 | ids[n:], -1)
        sums = (sums[:-1] * 31 + hashes[n:]) % (1 << 32)
        both, known = may[:-1] & may[1:], level.ranked.get(lang)
        part = np.full(len(codes), -1)
        if known is not None and len(known.codes):
            asked = np.flatnonzero(both & (codes >= 0))
            at = np.minimum(np.searchsorted(known.codes, codes[asked]), len(known.codes) - 1)
            hit = known.codes[at] == codes[asked]
            part[asked[hit]] = known.ranks[at[hit]]
        may = both & ((part >= 0) | level.among_others(sums))
    n = len(levels)
    both = may[:-1] & may[1:]
    direct = both & (part[:-1] >= 0) & (ids[n:] >= 0)
    return part[:-1][direct] << 32 | ids[n:][direct], [b" ".join(words[i:i + n + 1]) for i in np.flatnonzero(both & ~direct)]


def summed(cells: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cells, ascending, with their summed counts."""
    cell, count = np.concatenate(cells), np.concatenate(counts)
    order = np.argsort(cell, kind="stable")
    cell, count = cell[order], count[order]
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])[:len(cell)]
    return cell[starts], np.add.reduceat(count, starts) if len(starts) else count


def tiles(lang: str, codes: np.ndarray, rows: Ranked, columns: Ranked) -> Iterator[tuple[str, int, bytes, bytes]]:
    """The counts of all codes, as one block for each tile: (lang, tile, cells, counts)."""
    codes, counts = np.unique(codes, return_counts=True)
    row, column = codes >> 32, codes & 0xFFFFFFFF
    down, across = np.searchsorted(rows.edges, row, "right") - 1, np.searchsorted(columns.edges, column, "right") - 1
    width = np.diff(columns.edges)[across]
    cells, tile = (row - rows.edges[down]) * width + column - columns.edges[across], down * (len(columns.edges) - 1) + across
    order = np.argsort(tile, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(tile[order]) != 0])[:len(order)]
    for part in np.split(order, starts[1:]) if len(order) else ():
        yield lang, int(tile[part[0]]), cells[part].astype(np.int64).tobytes(), counts[part].astype(np.int64).tobytes()


def count_tile(blocks: Iterator[tuple[np.ndarray, np.ndarray]], area: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells that all blocks together count ``least`` times or more. Memory stays in proportion to the distinct cells."""
    dense = np.zeros(area, np.int64) if area <= DENSE else None
    cells, counts, waiting, limit = [], [], 0, PAIRS
    for cell, count in blocks:
        cells.append(cell)
        counts.append(count)
        waiting += len(cell)
        if waiting > limit:
            if dense is not None:
                dense += np.bincount(np.concatenate(cells), np.concatenate(counts), area).astype(np.int64)
                cells, counts, waiting = [], [], 0
            else:
                cell, count = summed(cells, counts)
                cells, counts, waiting, limit = [cell], [count], len(cell), max(PAIRS, 2 * len(cell))
    if dense is not None:
        if cells:
            dense += np.bincount(np.concatenate(cells), np.concatenate(counts), area).astype(np.int64)
        cell = np.flatnonzero(dense >= least)
        return cell, dense[cell]
    cell, count = summed(cells, counts)
    return cell[count >= least], count[count >= least]


def ranked_level(phrases: DataFrame, size: int, most: int, bands: int) -> Level:
    """Ranks the commonest of ``phrases``, ``most`` at most, and marks the others in a filter of fixed size."""
    step = F.floor(F.log2("a") * 8).cast("int")
    coded = F.lit(True) if size == 1 else F.col("row").isNotNull()
    held, least = 0, 0
    # Steps of an eighth of a power of two: a few hundred at most.
    for r in sorted(phrases.where(coded).groupBy(step.alias("step")).count().collect(), key=lambda r: -r.step):
        held += r["count"]
        if held > most:
            least = r.step + 1
            break
    head = coded & (step >= least)
    top = phrases.where(head).select("lang", F.col("phrase").cast("binary").alias("phrase"), "a", "row", "col").toArrow()
    ranked = {}
    for lang in pc.unique(top["lang"]).to_pylist():
        own = top.filter(pc.equal(top["lang"], lang)).sort_by([("a", "descending")])
        weight = np.cumsum(own["a"].to_numpy().astype(np.float64))
        cuts = np.searchsorted(weight, weight[-1] * np.arange(1, bands) / bands) + 1
        entry = Ranked(b"\n".join(own["phrase"].to_pylist()), np.unique(np.r_[0, cuts, len(own)]))
        if size > 1:
            codes = own["row"].to_numpy() << 32 | own["col"].to_numpy()
            entry.ranks = np.argsort(codes)
            entry.codes = codes[entry.ranks]
        ranked[lang] = entry
    bit = phrase_hash(F.col("phrase")) % FILTER_BITS
    marks = (phrases.where(~head).groupBy(F.bitmap_bucket_number(bit + 1).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits")).collect())
    others = np.zeros(FILTER_BITS // 8, np.uint8) if marks else None
    for r in marks:
        others[(r.bucket - 1) * len(r.bits):r.bucket * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return Level(ranked, others)


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, phrase, a) of every word, and of all words together under a null phrase."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = defaultdict(Counter)

        def taken() -> pd.DataFrame:
            rows = []
            for lang, counts in found.items():
                counts.pop(BREAK, 0)
                rows += [(lang, w.decode(), n) for w, n in counts.items()] + [(lang, None, sum(counts.values()))]
            found.clear()
            return pd.DataFrame(rows, columns=["lang", "phrase", "a"])

        for batch in batches:
            for lang, own in batch.groupby("lang"):
                for words in word_lists(own["text"]):
                    found[lang].update(words)
            if sum(map(len, found.values())) > WORDS:
                yield taken()
        yield taken()

    return texts.mapInPandas(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def longer_phrases(texts: DataFrame, levels: list[Level], least: int, bands: int) -> DataFrame:
    """(lang, phrase, a, row, col) of the phrases one word longer than the last of ``levels``, with ``least`` occurrences or more.

    row and col are the ranks of the phrase less its last word and of that word, null if one has none.
    """
    spark, n = texts.sparkSession, len(levels)
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(levels))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels = cloudpickle.loads(shared.value)
        codes: dict[str, list[np.ndarray]] = defaultdict(list)
        plain: dict[str, Counter] = defaultdict(Counter)

        def taken() -> pd.DataFrame:
            rows = []
            for lang, found in codes.items():
                if lang in levels[-1].ranked and lang in levels[0].ranked:
                    rows += tiles(lang, np.concatenate(found), levels[-1].ranked[lang], levels[0].ranked[lang])
            for lang, counts in plain.items():
                parts: dict[int, list[bytes]] = defaultdict(list)
                for phrase in counts:
                    parts[-1 - crc32(phrase) % (bands * bands)].append(phrase)
                rows += [(lang, part, b"\n".join(own), np.array([counts[p] for p in own], np.int64).tobytes()) for part, own in parts.items()]
            codes.clear()
            plain.clear()
            return pd.DataFrame(rows, columns=["lang", "tile", "cells", "counts"])

        waiting = 0
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                for words in word_lists(own["text"], overlap=n):
                    if len(words) > n:
                        direct, others = candidates(words, lang, levels)
                        codes[lang].append(direct)
                        plain[lang].update(others)
                        waiting += len(direct) + len(others)
                    if waiting > PAIRS:
                        yield taken()
                        waiting = 0
        yield taken()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels, key, plain = cloudpickle.loads(shared.value), None, Counter()
        rows = ((r.lang, r.tile, r.cells, r.counts) for batch in batches for r in batch.itertuples())
        row = next(rows, None)

        def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal row
            while row is not None and row[:2] == key:
                yield np.frombuffer(row[2], np.int64), np.frombuffer(row[3], np.int64)
                row = next(rows, None)

        while row is not None:
            key = lang, tile = row[:2]
            if tile < 0:
                plain.clear()
                while row is not None and row[:2] == key:
                    for phrase, number in zip(row[2].split(b"\n"), np.frombuffer(row[3], np.int64).tolist()):
                        plain[phrase] += number
                    row = next(rows, None)
                found = [(lang, p.decode(), number, None, None) for p, number in plain.items() if number >= least]
            else:
                left, right = levels[-1].ranked[lang], levels[0].ranked[lang]
                down, across = divmod(tile, len(right.edges) - 1)
                (top, bottom), (start, end) = left.edges[down:down + 2], right.edges[across:across + 2]
                cells, counts = count_tile(blocks(), int((bottom - top) * (end - start)), least)
                found = [(lang, (left.names[i] + b" " + right.names[j]).decode(), a, i, j)
                         for i, j, a in zip((top + cells // (end - start)).tolist(), (start + cells % (end - start)).tolist(), counts.tolist())]
            table = pd.DataFrame(found, columns=["lang", "phrase", "a", "row", "col"])
            yield table.astype({"row": "Int64", "col": "Int64"})

    dealt = texts.mapInPandas(gather, BLOCKS).repartition(packed_size(texts), "lang", "tile").sortWithinPartitions("lang", "tile")
    found = store(dealt.mapInPandas(count, "lang string, phrase string, a long, row long, col long"), "phrases")
    shared.destroy()
    return found


def part_of(phrase: str, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(start) if isinstance(start, int) else start, length), " ")


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000, ranked: int = 1 << 18) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language whose words occur together far more often than apart.

    ``docs`` has text and lang. A-Z count as lower case; phrases don't cross ``. , ; : ! ?`` or line ends. A null or empty text has no words, a null
    lang is ``und``, and rows given twice count twice. The result has lang, rank, phrase, a (its occurrences, ``least`` or more), l and r (those of the two parts
    of its worst cut), n (all words of the language) and score: floor(1000000 a a / (l r)), the least of all cuts, ties to the first. Ties in rank go by a, then
    by phrase. A phrase goes if a longer one that contains it, itself with ``least`` occurrences or more, has at least ``covered_percent`` of its occurrences.

    All counts are exact, up to 10^15. ``ranked`` bounds how many phrases of a length get a rank, and with it what every task holds; the
    frequent ones beyond it are counted by their text.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = store(word_counts(texts).where(F.col("phrase").isNull() | (F.col("a") >= least))
                  .withColumns({"row": F.lit(None).cast("long"), "col": F.lit(None).cast("long")}), "phrases")
    totals = words.where("phrase IS NULL").select("lang", F.col("a").alias("n"))
    words = words.where("phrase IS NOT NULL")
    largest = totals.agg(F.max("n")).first()[0] or 0
    # A tile gets about four million pairs.
    bands = min(1024, max(16, math.ceil(math.sqrt(largest / (1 << 22)))))
    known, levels = [words], []
    for size in range(1, max_words):
        levels.append(ranked_level(known[-1], size, ranked, bands))
        known.append(longer_phrases(texts, levels, least, bands))

    counts = known[0].select("lang", "phrase", "a")
    for more in known[1:]:
        counts = counts.unionByName(more.select("lang", "phrase", "a"))
    found = counts.where("instr(phrase, ' ') > 0").withColumn("size", F.size(F.split("phrase", " ")))

    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns({
        "first": part_of("phrase", 1, F.col("cut")), "rest": part_of("phrase", F.col("cut") + 1, F.col("size") - F.col("cut"))})
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]))
    # Decimals of 38 digits hold the products whole.
    exact = "CAST(a AS DECIMAL(16, 0)) * CAST(a AS DECIMAL(16, 0)) * CAST(1000000 AS DECIMAL(7, 0)) DIV (CAST(l AS DECIMAL(16, 0)) * CAST(r AS DECIMAL(16, 0)))"
    worst = (cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
             .select("lang", "phrase", "a", "worst.score", "worst.l", "worst.r"))

    inner = (found.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .groupBy("lang", part_of("phrase", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = worst.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 phrases of two or three words of each language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
