"""Similarity fingerprints of documents from their improbable features.

A feature is a window of 32 bytes. Its rarity is how seldom windows of the corpus have its
entropy. Features that are the rarest of enough of their neighbourhoods are inserted into a chain of Bloom
filters. Two fingerprints are as alike as their filters' common bits, beyond those that chance gives.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from plie.llm.corpus import packed_size, read_table
from plie.llm.shingles import mix

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 32
NEIGHBOURS = 32
# A feature is chosen if it is the rarest of at least so many neighbourhoods.
POPULARITY = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
LEVELS = 1001
# Share of the way from chance to identity below which common bits count as chance.
NOISE = 0.1
PIECE = 1 << 18

# c * log2(c) for every count of a byte in a window, in millionths, so that running sums are exact.
_COUNT_TERMS = np.array([0] + [round(c * np.log2(c) * 1e6) for c in range(1, WINDOW + 1)], np.int64)
_STEPS = np.diff(_COUNT_TERMS)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window, from 0 to 1000.

    A window's entropy follows from the sum of c log2 c over its bytes' counts c. When the window moves,
    the sum changes by how often the entering and the leaving byte stand within it.
    """
    order = np.argsort(data, kind="stable")
    value = data[order]
    before, after = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
    # The k-th next place of the same byte, as long as it lies within a window.
    at, k = np.arange(len(data)), 0
    while len(at):
        k += 1
        at = at[at + k < len(data)]
        at = at[(value[at + k] == value[at]) & (order[np.minimum(at + k, len(data) - 1)] - order[at] < WINDOW)]
        before[order[at + k]] += 1
        after[order[at]] += 1
    entered = np.cumsum(_STEPS[before])
    left = np.concatenate([[0], np.cumsum(_STEPS[after])])
    total = entered[WINDOW - 1:] - left[:len(data) - WINDOW + 1]
    return np.clip(np.rint((1 - total / _COUNT_TERMS[-1]) * (LEVELS - 1)), 0, LEVELS - 1).astype(np.int64)


def text_levels(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The entropy levels of each text's windows. Short texts are counted together, long ones in pieces."""
    held: list[bytes] = []

    def together() -> Iterator[np.ndarray]:
        levels = entropy_levels(np.frombuffer(b"".join([*held, bytes(WINDOW)]), np.uint8))
        at = 0
        for text in held:
            yield levels[at:at + max(0, len(text) - WINDOW + 1)]
            at += len(text)

    for text in texts:
        if len(text) < PIECE:
            held.append(text)
        if held and (len(text) >= PIECE or sum(map(len, held)) >= PIECE):
            yield from together()
            held = []
        if len(text) >= PIECE:
            data = np.frombuffer(text, np.uint8)
            yield np.concatenate([entropy_levels(data[at:at + PIECE + WINDOW - 1]) for at in range(0, len(data) - WINDOW + 1, PIECE)])
    if held:
        yield from together()


def features(data: bytes, levels: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Hashes of the chosen features in order of their places; a text shorter than a window is one feature."""
    if not len(levels):
        return np.array([xxh3_64_intdigest(data)] if data else [], np.uint64)
    least, reach = (rarity[levels] << 40) | np.arange(len(levels)), 1
    while reach < min(NEIGHBOURS, len(levels)):
        step = min(reach, NEIGHBOURS - reach, len(least) - 1)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    # Equal winners stand together, for each is the rarest of neighbourhoods in a row.
    least &= (1 << 40) - 1
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    wins = np.diff(np.append(first, len(least)))
    chosen = least[first[wins >= min(POPULARITY, wins.max())]]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), WINDOW)[chosen]
    keys = np.zeros(len(chosen), np.uint64)
    for word in np.ascontiguousarray(windows).view(np.uint64).T:
        keys = mix(keys * np.uint64(3) + word)
    return keys[np.sort(np.unique(keys, return_index=True)[1])]


def filters(texts: list[bytes], rarity: np.ndarray) -> list[np.ndarray]:
    """Each text's chain of Bloom filters as rows of 64-bit words; none for an empty text."""
    chains = []
    for data, levels in zip(texts, text_levels(texts)):
        keys = features(data, levels, rarity)
        bits = np.zeros((-(-len(keys) // FILTER_FEATURES), FILTER_BITS), np.uint8)
        places = (keys[:, None] >> (11 * np.arange(HASHES, dtype=np.uint64))).astype(np.int64) % FILTER_BITS
        bits[(np.arange(len(keys)) // FILTER_FEATURES)[:, None], places] = 1
        chains.append(np.packbits(bits, axis=1).view(np.uint64).reshape(len(bits), FILTER_BITS // 64))
    return chains


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: how well each filter's best partner in the other chain matches it, on average over both chains."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    set_a, set_b = np.bitwise_count(a).sum(1, dtype=np.int64), np.bitwise_count(b).sum(1, dtype=np.int64)
    best_a, best_b = np.zeros(len(a)), np.zeros(len(b))
    for i in range(len(a)):
        common = np.bitwise_count(a[i] & b).sum(1, dtype=np.int64)
        chance, most = set_a[i] * set_b / FILTER_BITS, np.minimum(set_a[i], set_b)
        floor = chance + NOISE * (most - chance)
        score = np.clip((common - floor) / np.maximum(most - floor, 1e-9), 0, 1)
        best_a[i], best_b = score.max(), np.maximum(best_b, score)
    return float((np.average(best_a, weights=set_a) + np.average(best_b, weights=set_b)) / 2)


def entropy_rarity(docs: DataFrame) -> np.ndarray:
    """Each entropy level's place among all levels, from the rarest in the whole corpus to the most common."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for levels in text_levels([t.encode("utf-8") for t in batch["text"]]):
                counts += np.bincount(levels, minlength=LEVELS)
        yield pd.DataFrame({"level": range(LEVELS), "windows": counts})

    total = np.zeros(LEVELS, np.int64)
    for row in docs.select("text").mapInPandas(count, "level int, windows long").groupBy("level").agg(F.sum("windows").alias("windows")).collect():
        total[row["level"]] = row["windows"]
    rarity = np.empty(LEVELS, np.int64)
    rarity[np.lexsort((np.arange(LEVELS), total))] = np.arange(LEVELS)
    return rarity


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Rows of (part, last, doc_id, packed), to be read by part in order: each row's successor is the next row.

    The table is cut into ranges of doc_id. The first row of a range also ends the range before it
    (that of the first range ends the last), marked ``last``. Only the ranges' bounds reach the driver.
    """
    cuts = np.unique(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else [])
    part_of = lambda ids: np.searchsorted(cuts, ids.astype(np.float64), "right")

    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(part_of(ids.to_numpy()))

    heads = {r["part"]: r["head"] for r in docs.select("doc_id", F.pandas_udf(part, "long")("doc_id").alias("part"))
             .groupBy("part").agg(F.min("doc_id").alias("head")).collect()}
    used = sorted(heads)
    before = {heads[p]: used[i - 1] for i, p in enumerate(used)}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = ZstdCompressor(level=1)
        for batch in batches:
            rows = pd.DataFrame({"part": part_of(batch["doc_id"].to_numpy()), "last": False, "doc_id": batch["doc_id"],
                                 "packed": [packer.compress(t.encode("utf-8")) for t in batch["text"]]})
            ends = rows[rows["doc_id"].isin(list(before))]
            yield pd.concat([rows, ends.assign(part=ends["doc_id"].map(before).astype("int64"), last=True)])

    return docs.mapInPandas(deal, "part long, last boolean, doc_id long, packed binary")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited versions.

    ``docs`` needs doc_id and text (null: empty). The edited text has its last half (rounded down) replaced by the first
    as many code points of the next document by doc_id, or all it has; after the last document comes the first. One row comes back per row: doc_id,
    n_chars, edited (the text), fingerprint, edited_fingerprint (Base64 of the filters, '' for an empty text), near_edited and near_next
    (likeness to the edited text and to the next document). Equal texts have equal fingerprints. Two empty texts are alike, an empty and
    another one are not. Rows that share a doc_id follow each other. A null doc_id comes before all others.
    """
    lowest = -(1 << 63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rarity = entropy_rarity(docs)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack, name = ZstdDecompressor(), lambda f: base64.b64encode(f.tobytes()).decode()
        held: list[tuple] = []
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                data = list(map(unpack.decompress, rows["packed"]))
                held += zip(rows["part"], rows["last"], rows["doc_id"], [d.decode("utf-8") for d in data], filters(data, rarity))
                pairs = [(a, b) for a, b in zip(held, held[1:]) if a[0] == b[0] and not a[1]]
                edited = [a[3][:len(a[3]) - len(a[3]) // 2] + b[3][:len(a[3]) // 2] for a, b in pairs]
                changed = filters([e.encode("utf-8") for e in edited], rarity)
                yield pd.DataFrame([(a[2], len(a[3]), e, name(a[4]), name(c), likeness(a[4], c), likeness(a[4], b[4])) for (a, b), e, c in zip(pairs, edited, changed)],
                                   columns=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
                held = held[-1:]

    size = packed_size(docs)
    return (with_next(docs, 4 * size).repartition(size, "part").sortWithinPartitions("part", "last", "doc_id", "packed")
            .mapInPandas(compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(lowest))))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and their likeness to an edited version and to the next document."""
    return fingerprints(read_table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
