"""Exact similarity join of documents by the Jaccard index of their word shingles.

Shingles have one global order, from rare to common. Two linked sets share a shingle among the
first few of each, so documents meet only in groups around such prefix shingles. Bit
signatures rule out most members of a group exactly. What is left is
verified in prefix trees: the candidates of a document stand in a trie, common shingles first,
the walk shares the overlap of their common beginnings and leaves a branch once the rest can't reach the
threshold. Pairs that other links already connect are never looked at, so
a large group of near copies costs about one comparison a member.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from plie.llm.batches import runs
from plie.llm.components import connected_components
from plie.llm.corpus import packed_size, read_table
from plie.llm.shingles import shingle_set
from plie.session import materialize

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How common shingles are is counted in a table of this many counters, whatever the corpus.
COUNTERS = 1 << 20
CHUNKS = 64
RARITY_BITS = 10
# Tokens that a task holds at once while it verifies candidates, and cells' documents.
HELD_TOKENS = 4_000_000
CELL_SIZE = 256


class Similarity:
    """Linked: 100 * intersection >= percent * union."""

    def __init__(self, percent: int):
        # Below, linked sets can differ so much in size that their signatures can't be compared.
        if not 50 <= percent <= 100:
            raise ValueError("percent must lie between 50 and 100")
        self.percent = percent

    def prefix(self, n: int) -> int:
        """Two linked sets share one of so many first elements of each."""
        return n - -(-self.percent * n // 100) + 1

    def overlap(self, n, m):
        """The least intersection of linked sets of n and m elements."""
        return -(-self.percent * (n + m) // (100 + self.percent))


def ranks(text: str | None, width: int, common: np.ndarray) -> np.ndarray:
    """A text's shingles as numbers in the global order, ascending: rarity first, then the hash."""
    found = shingle_set(text, width)
    rarity = common[found >> np.uint64(44)].astype(np.uint64)
    return np.unique((rarity << np.uint64(64 - RARITY_BITS)) | (found & np.uint64((1 << 64 - RARITY_BITS) - 1)))


def summarise(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n and key (a hash of the set; null if empty) of each document, and rows with chunks of the counters."""
    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, held = np.zeros(COUNTERS, np.int64), []

        def count() -> None:
            if held:
                counts[:] += np.bincount((np.concatenate(held) >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
                held.clear()

        for batch in batches:
            n, keys = [], []
            for text in batch["text"]:
                found = shingle_set(text, width)
                held.append(found)
                if sum(map(len, held[-64:])) > HELD_TOKENS or len(held) >= 2000:
                    count()
                n.append(len(found))
                keys.append(xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": n, "key": pd.array(keys, "Int64"), "chunk": -1, "counts": None})
        count()
        if counts.any():
            parts = [zlib.compress(part.tobytes(), 1) for part in np.split(counts, CHUNKS)]
            yield pd.DataFrame({"doc_id": pd.array([None] * CHUNKS, "Int64"), "n": 0, "key": pd.array([None] * CHUNKS, "Int64"), "chunk": range(CHUNKS), "counts": parts})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        summaries, "doc_id long, n long, key long, chunk int, counts binary")


def commonness(chunks: DataFrame) -> np.ndarray:
    """Adds up the counters of all tasks, on a logarithmic scale: always ``COUNTERS`` small numbers."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"], batch["counts"]):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        if total:
            yield pd.DataFrame({"chunk": list(total), "counts": [v.tobytes() for v in total.values()]})

    table = np.zeros((CHUNKS, COUNTERS // CHUNKS))
    for row in chunks.select("chunk", "counts").repartition(CHUNKS // 4, "chunk").mapInPandas(add, "chunk int, counts binary").toLocalIterator():
        table[row["chunk"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(16 * np.log2(table.ravel() + 1), (1 << RARITY_BITS) - 1).astype(np.uint16)


def prefix_groups(docs: DataFrame, common: np.ndarray, width: int, rule: Similarity) -> DataFrame:
    """(cell, key): sets that share a prefix shingle, in groups named by a hash of their members.

    Shingles that exactly the same sets share make one group.
    """
    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: set[int] = set()  # copies within a task are sent once
        for batch in batches:
            tokens, keys, sizes = [], [], []
            for text in batch["text"]:
                found = shingle_set(text, width)
                key = xxh3_64_intdigest(found.tobytes()) - (1 << 63)
                if not len(found) or key in met:
                    continue
                met.add(key)
                if len(met) > 1_000_000:
                    met.clear()
                order = ranks(text, width, common)
                tokens.append(order[:rule.prefix(len(order))])
                keys.append(key)
                sizes.append(len(tokens[-1]))
            if tokens:
                yield pd.DataFrame({"token": np.concatenate(tokens).view(np.int64), "key": np.repeat(np.array(keys, np.int64), sizes)})

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, keys, held, seen = [], [], 0, set()
        for run in runs(batches, "token"):
            if run["key"][0] == run["key"][-1]:  # sorted: one set only
                continue
            members = np.unique(run["key"])
            cell = xxh3_64_intdigest(members.tobytes()) - (1 << 63)
            if cell in seen:
                continue
            seen.add(cell)
            cells.append(np.full(len(members), cell))
            keys.append(members)
            held += len(members)
            if held > 100_000:
                yield pd.DataFrame({"cell": np.concatenate(cells), "key": np.concatenate(keys)})
                cells, keys, held, seen = [], [], 0, set()
        if held:
            yield pd.DataFrame({"cell": np.concatenate(cells), "key": np.concatenate(keys)})

    tokens = docs.select(F.col("text").cast("string").alias("text")).mapInPandas(prefixes, "token long, key long")
    return (tokens.repartition(packed_size(docs), "token").sortWithinPartitions("token", "key")
            .mapInPandas(groups, "cell long, key long").distinct())


def signature(tokens: np.ndarray) -> bytes:
    """One bit for each of at least twice as many hash values as there are tokens: whether an odd number has it.

    Two sets differ in at least as many elements as their signatures differ in bits.
    """
    bits = 1 << max(6, int(2 * len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    """The signatures as they would be with half as many bits."""
    return bits if bits.shape[1] == words else bits[:, :words] ^ bits[:, words:]


def close_pairs(sizes: np.ndarray, signatures: np.ndarray, classes: np.ndarray, rule: Similarity) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of a group that may be linked and lie in different classes, in bounded blocks."""
    names, counts = np.unique(classes, return_counts=True)
    large = classes == names[counts.argmax()]
    lengths = np.array([len(s) // 8 for s in signatures])
    for words in np.unique(lengths):
        # Linked sets are at most twice as large as each other, so signatures differ at most by one doubling.
        level = np.flatnonzero(lengths == words)
        near = np.flatnonzero((lengths == words) | (lengths == 2 * words))
        bits = np.concatenate([_fold(np.frombuffer(signatures[i], np.uint64)[None], words) for i in near])
        own = np.searchsorted(near, level)
        for left, right in ((~large[level], np.ones(len(near), bool)), (large[level], ~large[near])):
            rows, columns = own[left], np.flatnonzero(right)
            step = max(1, HELD_TOKENS // max(1, len(columns) * int(words)))
            for at in range(0, len(rows) if len(columns) else 0, step):
                part = rows[at:at + step]
                apart = np.bitwise_count(bits[part][:, None] ^ bits[columns][None]).sum(2, dtype=np.int64)
                n, m = sizes[near[part]][:, None], sizes[near[columns]][None]
                may = (apart <= n + m - 2 * rule.overlap(n, m)) & (np.minimum(n, m) >= rule.overlap(n, m))
                may &= classes[near[part]][:, None] != classes[near[columns]][None]
                i, j = np.nonzero(may)
                yield near[part[i]], near[columns[j]]


def hub_pairs(sizes: np.ndarray, signatures: np.ndarray, rule: Similarity, witnesses: int = 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs that may be linked, of each member with the hub of its size: the one closest to a few witnesses."""
    scale = np.floor(np.log(sizes) / np.log(100 / rule.percent)).astype(np.int64)
    lengths = np.array([len(s) for s in signatures])
    for value in np.unique(scale * 64 + np.log2(lengths).astype(np.int64)):
        mine = np.flatnonzero(scale * 64 + np.log2(lengths).astype(np.int64) == value)
        if len(mine) < 2:
            continue
        bits = np.frombuffer(b"".join(signatures[mine]), np.uint64).reshape(len(mine), -1)
        apart = np.zeros(len(mine), np.int64)
        for witness in np.linspace(0, len(mine) - 1, min(witnesses, len(mine))).astype(int):
            apart += np.minimum(np.bitwise_count(bits ^ bits[witness]).sum(1, dtype=np.int64), sizes[mine])
        hub = int(apart.argmin())
        apart = np.bitwise_count(bits ^ bits[hub]).sum(1, dtype=np.int64)
        need = rule.overlap(sizes[mine], sizes[mine[hub]])
        may = np.flatnonzero((apart <= sizes[mine] + sizes[mine[hub]] - 2 * need) & (np.arange(len(mine)) != hub))
        yield np.full(len(may), mine[hub]), mine[may]


def candidates(members: DataFrame, rule: Similarity, hubs: bool) -> DataFrame:
    """Pairs (a, b) of keys that may be linked. ``members``: cell, key, n, bits, class."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs(batches, "cell"):
            if len(run["key"]) < 2 or run["class"].min() == run["class"].max():
                continue
            pairs = hub_pairs(run["n"], run["bits"], rule) if hubs else close_pairs(run["n"], run["bits"], run["class"], rule)
            for i, j in pairs:
                if len(i):
                    yield pd.DataFrame({"a": np.minimum(run["key"][i], run["key"][j]) if not hubs else run["key"][i],
                                        "b": np.maximum(run["key"][i], run["key"][j]) if not hubs else run["key"][j]})

    return (members.repartition(packed_size(members), "cell").sortWithinPartitions("cell", "key")
            .mapInPandas(find, "a long, b long").distinct())


def trie_links(probe: np.ndarray, sets: list[np.ndarray], rule: Similarity) -> list[int]:
    """Which of ``sets`` are linked to ``probe``; all hold ascending ranks.

    Sorted from common to rare, neighbours share their longest common beginning: a path of the trie.
    ``shared[d]`` is the overlap with the probe of the last path's first d elements.
    """
    paths = sorted(((s[::-1].astype(">u8").tobytes(), i) for i, s in enumerate(sets)))
    found, last, shared = [], np.zeros(0, np.uint64), np.zeros(1, np.int64)
    for _, i in paths:
        path = sets[i][::-1]
        need, most = rule.overlap(len(probe), len(path)), min(len(path), len(shared) - 1)
        other = np.flatnonzero(path[:most] != last[:most])
        depth = int(other[0]) if len(other) else most
        known, step = [shared[:depth + 1]], 64
        overlap = int(shared[depth])
        while depth < len(path) and overlap + min(len(path) - depth, len(probe) - overlap) >= need:
            part = path[depth:depth + step]
            place = np.minimum(np.searchsorted(probe, part), len(probe) - 1)
            known.append(overlap + np.cumsum(probe[place] == part))
            overlap, depth, step = int(known[-1][-1]), depth + len(part), 2 * step
        if depth == len(path) and overlap >= need:
            found.append(i)
        last, shared = path, np.concatenate(known)
    return found


def verify(pairs: DataFrame, texts: DataFrame, common: np.ndarray, width: int, rule: Similarity) -> DataFrame:
    """The linked ones of ``pairs`` (a, b). ``texts``: key, text."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links, probe, sets, keys = [], None, [], []

        def flush() -> None:
            links.extend((cell[0], keys[i]) for i in trie_links(probe, sets, rule))
            sets.clear()
            keys.clear()

        cell = None
        for batch in batches:
            for a, salt, key, text in zip(batch["a"], batch["salt"], batch["key"], batch["text"]):
                if cell != (a, salt):
                    if sets:
                        flush()
                    cell = (a, salt)
                tokens = ranks(text, width, common)
                if key == a:
                    probe = tokens
                    continue
                sets.append(tokens)
                keys.append(key)
                if sum(map(len, sets[-CELL_SIZE:])) > HELD_TOKENS or len(sets) >= CELL_SIZE:
                    flush()
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])
                links = []
        if sets:
            flush()
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])

    # A document with many candidates meets them in several cells.
    cells = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / CELL_SIZE).alias("cells"))
    salted = pairs.join(cells, "a").select("a", "b", F.pmod(F.xxhash64("b"), "cells").alias("salt"))
    rows = (salted.select("a", "salt", F.col("b").alias("key"))
            .unionByName(salted.select("a", "salt").distinct().withColumn("key", F.col("a"))))
    return (rows.join(texts.select("key", "text"), "key").repartition(packed_size(pairs), "a", "salt")
            .sortWithinPartitions("a", "salt", F.col("key") != F.col("a"), "key").select("a", "salt", "key", "text").mapInPandas(walk, "a long, b long"))


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs`` (doc_id, text).

    A text's words are runs of bytes other than ASCII white space, with A-Z in lower case. Its set holds its
    distinct runs of ``width`` words; a shorter text is one such run; a null text or one without
    words has an empty set and links with nothing. Two documents link if their sets' intersection is at least
    ``percent`` % of their union (50 to 100). component_id is the smallest doc_id reachable by links.

    Every linked pair is found or connected by other links; nothing is capped or sampled. Repeated rows
    come back as often as they occur. An empty table gives an empty result. Sets are known by 64-bit hashes.
    """
    rule = Similarity(percent)
    summary = materialize(summarise(docs, width))
    common = commonness(summary.where("chunk >= 0"))
    sized = summary.where("chunk < 0")

    groups = materialize(prefix_groups(docs, common, width, rule))
    known = sized.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(groups.select("key").distinct(), "key")

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ranks(t, width, common) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "text": batch["text"], "n": list(map(len, sets)), "bits": list(map(signature, sets))})

    texts = materialize(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(known, "doc_id").select("key", "text")
                        .mapInPandas(signed, "key long, text string, n long, bits binary"))

    members = groups.join(texts.select("key", "n", "bits"), "key")
    first = materialize(verify(materialize(candidates(members.withColumn("class", F.col("key")), rule, True)), texts, common, width, rule))
    joined = connected_components(first)
    classed = (members.join(joined.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("class", F.coalesce("component", "key")).drop("component"))
    second = materialize(verify(materialize(candidates(classed, rule, False)), texts, common, width, rule))
    if not second.isEmpty():
        joined = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(second))

    placed = sized.join(joined.withColumnRenamed("node", "key"), "key", "left").withColumn("class", F.coalesce("component", "key"))
    least = placed.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "class", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of similar documents. Rows that share a doc_id stay or go together."""
    kept = similar_documents(docs.select("doc_id", "text"), **options).where("doc_id = component_id OR doc_id IS NULL").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` linked by a shingle similarity of 80 % or more."""
    return similar_documents(read_table(spark, folder, "documents"))
