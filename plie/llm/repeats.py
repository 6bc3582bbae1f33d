"""Remove long passages that stand earlier in the corpus, to the byte.

Suffixes are sorted only where two equal strings can start. Of all short substrings of a
string of the wanted length, the one with the smallest hash is its anchor, so equal strings have
equal anchors. Neighbouring strings with one anchor form a run. Runs are range-partitioned by the
leading bytes of the suffix at their anchor, with sampled splitters. Runs that equal an earlier
one are repeats as a whole. Where runs with the same anchor differ, all their strings are sorted by
successive words of eight bytes (a multikey sort), and all but the first of equal ones are repeats.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from plie.llm.batches import runs
from plie.llm.corpus import packed_size, read_table, store

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR = 32
# A text is hashed in pieces of this many starts; runs may be cut there.
PIECE = 1 << 17
# A run has fewer strings than this, so its start and size fit one number.
RUN_LIMIT = 1 << 10
SORTED_AT_ONCE = 1_000_000


class Hasher:
    """Hashes of any stretch of a piece of text from running sums of its bytes times powers of an odd base."""

    def __init__(self, size: int):
        base = 0x9E3779B97F4A7C15
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        powers = lambda b: np.multiply.accumulate(np.array([1] + [b] * size, np.uint64))
        self.powers, self.inverse = powers(base), powers(pow(base, -1, 1 << 64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.powers[:len(data)], dtype=np.uint64)])

    def stretch(self, sums: np.ndarray, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        x = (sums[stop] - sums[start]) * self.inverse[:len(sums)][start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def anchored_runs(data: np.ndarray, length: int, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """start, count, anchor and body of each run of strings of ``length`` bytes with one anchor.

    ``anchor`` holds the first four bytes at the anchor and 32 bits of its hash; ``body`` hashes the
    whole run and where its anchor lies.
    """
    found = []
    for at in range(0, max(0, len(data) - length + 1), PIECE):
        part = data[at:at + PIECE + length - 1]
        sums = hasher.sums(part)
        n = len(part) - ANCHOR + 1
        hashes = hasher.stretch(sums, slice(0, n), slice(ANCHOR, None))
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
        reach = 1
        while reach < length - ANCHOR + 1:
            step = min(reach, length - ANCHOR + 1 - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        stop = np.append(start[1:], len(anchor))
        anchor = anchor[start]
        lead = sum(part[anchor + i].astype(np.uint64) << np.uint64(56 - 8 * i) for i in range(4))
        body = hasher.stretch(sums, start, stop + length - 1) + ((anchor - start) * RUN_LIMIT + stop - start).astype(np.uint64)
        found.append((start + at, stop - start, lead | (hashes[anchor] >> np.uint64(32)), body))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2


def _later(order: np.ndarray, *classes: np.ndarray) -> np.ndarray:
    """Of rows in sorted order, those whose classes equal the row before, as a mask over the rows."""
    same = np.ones(len(order), bool)
    same[:1] = False
    for c in classes:
        same[1:] &= c[order][1:] == c[order][:-1]
    mask = np.zeros(len(order), bool)
    mask[order] = same
    return mask


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, body, doc_id, place) of every run of the corpus; ``place`` packs start and count. Starts count from the text's ``base``.

    A run that repeats one of the same batch is settled there. It goes on with a
    negative place under a scattered anchor, so that thousands of copies burden no task.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher(PIECE + length)
        for batch in batches:
            parts = [anchored_runs(np.frombuffer(text.encode("utf-8"), np.uint8), length, hasher) for text in batch["text"]]
            start, count, anchor, body = (np.concatenate(x) for x in zip(*parts))
            doc, base = (np.repeat(batch[c].to_numpy(), [len(p[0]) for p in parts]) for c in ("doc_id", "base"))
            place = (start + base) * RUN_LIMIT + count
            order = np.lexsort((place, doc, body, anchor))
            # Equal places of one document are rows given twice; one of them stays.
            order = order[~_later(order, anchor, body, doc, place)[order]]
            anchor, body, doc, place = (x[order] for x in (anchor, body, doc, place))
            copies = _later(np.arange(len(order)), anchor, body)
            anchor[copies] = body[copies] + doc[copies].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            place[copies] *= -1
            yield pd.DataFrame({"anchor": anchor.view(np.int64), "body": body.view(np.int64), "doc_id": doc, "place": place})

    return docs.mapInPandas(rows, "anchor long, body long, doc_id long, place long")


def settle_runs(found: DataFrame) -> DataFrame:
    """(doc_id, start, count, anchor): repeated strings with a null anchor, and those of runs still to be compared."""
    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def settled(rows: pd.DataFrame) -> pd.DataFrame:
            anchor, body, doc, place = (rows[c].to_numpy() for c in ("anchor", "body", "doc_id", "place"))
            known = place < 0
            # The anchor's runs come sorted by body, document and place.
            again = _later(np.arange(len(rows)), anchor, body)
            bodies = pd.Series(~again & ~known).groupby(anchor).transform("sum").to_numpy()
            is_open = ~again & ~known & (bodies > 1)
            # Equal places of one document are rows given twice, not repeats.
            twice = _later(np.arange(len(rows)), anchor, body, doc, place)
            keep = ((again | known) & ~twice) | is_open
            place = np.abs(place[keep])
            return pd.DataFrame({"doc_id": doc[keep], "start": place // RUN_LIMIT, "count": place % RUN_LIMIT,
                                 "anchor": anchor[keep], "repeated": ~is_open[keep]})

        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cut = int(np.searchsorted(batch["anchor"].to_numpy(), batch["anchor"].iloc[-1]))
            rest = batch.iloc[cut:]
            if cut:
                yield settled(batch.iloc[:cut])
        if rest is not None:
            yield settled(rest)

    return (found.repartitionByRange(packed_size(found), "anchor").sortWithinPartitions("anchor", "body", "doc_id", "place")
            .mapInPandas(settle, "doc_id long, start long, count long, anchor long, repeated boolean"))


def equal_strings(data: np.ndarray, starts: np.ndarray, classes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of ``starts`` whose strings of ``length`` bytes also start elsewhere in the same class, with the string's number.

    A multikey sort: each pass sorts by the next eight bytes what is still tied.
    """
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    tied = np.arange(len(starts))
    for depth in [*range(0, length - 8, 8), length - 8]:
        word = words[starts[tied] + depth]
        order = np.lexsort((word, classes))
        word, ranked, tied = word[order], classes[order], tied[order]
        new = np.concatenate([[True], (word[1:] != word[:-1]) | (ranked[1:] != ranked[:-1])]) if len(tied) else np.zeros(0, bool)
        classes = np.cumsum(new)
        several = np.bincount(classes, minlength=1)[classes] > 1
        tied, classes = tied[several], classes[several]
    return tied, classes


def compare_runs(texts: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, count) of the strings in ``open_runs`` that start earlier in another run with the same anchor."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc, base, data, runs_of_doc in zip(batch["doc_id"], batch["base"], batch["packed"], batch["runs"]):
                data = unpack.decompress(data)
                rows += [(r["anchor"], doc, r["start"], data[r["start"] - base:r["start"] - base + r["count"] + length - 1])
                         for r in runs_of_doc if base <= r["start"] < base + len(data)]
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "piece"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, strings = [], 0

        def repeats() -> pd.DataFrame:
            pieces = np.concatenate([r["piece"] for r in held])
            anchor, doc, start = (np.concatenate([r[c] for r in held]) for c in ("anchor", "doc_id", "start"))
            sizes = np.array([len(p) for p in pieces])
            counts = sizes - length + 1
            own = np.repeat(np.arange(len(pieces)), counts)
            inside = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
            data = np.frombuffer(b"".join(pieces), np.uint8)
            tied, string = equal_strings(data, (np.cumsum(sizes) - sizes)[own] + inside, anchor[own], length)
            doc, start = doc[own[tied]], (start[own] + inside)[tied]
            order = np.lexsort((start, doc, string))
            again = _later(order, string)
            doc, start = doc[again], start[again]
            # Neighbouring starts make one stretch.
            order = np.lexsort((start, doc))
            doc, start = doc[order], start[order]
            first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])) if len(doc) else np.zeros(0, int)
            last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
            return pd.DataFrame({"doc_id": doc[first], "start": start[first], "count": start[last] - start[first] + 1})

        for run in runs(batches, "anchor"):
            held.append(run)
            strings += sum(map(len, run["piece"]))
            if strings > 3 * SORTED_AT_ONCE:
                yield repeats()
                held, strings = [], 0
        if held:
            yield repeats()

    by_doc = open_runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("runs"))
    return (texts.join(by_doc, "doc_id").select("doc_id", "base", "packed", "runs").mapInPandas(pieces, "anchor long, doc_id long, start long, piece binary")
            .repartition(packed_size(texts), "anchor").sortWithinPartitions("anchor", "doc_id", "start").dropDuplicates(["anchor", "doc_id", "start"])
            .sortWithinPartitions("anchor").mapInPandas(compare, "doc_id long, start long, count long"))


def with_bases(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``base``: the bytes of other texts with the same doc_id that count as standing before this one.

    So different texts of one id have places of their own. There are few of them as a rule; they are joined by id and checksum.
    """
    key = {"_digest": F.xxhash64("text"), "_size": F.octet_length("text")}
    before = Window.partitionBy("doc_id").orderBy("_digest", "_size").rowsBetween(Window.unboundedPreceding, -1)
    moved = store(docs.where("doc_id IS NOT NULL").select("doc_id", *(v.alias(k) for k, v in key.items())).distinct()
                  .withColumn("base", F.sum("_size").over(before)).where("base > 0"), "bases")
    return docs.withColumns(key).join(moved, ["doc_id", *key], "left").select("doc_id", "text", F.coalesce("base", F.lit(0).cast("long")).alias("base"))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Takes out every byte covered by a string of ``length`` bytes that also starts earlier.

    ``docs`` needs doc_id and text, which counts as UTF-8 bytes (null: none). Earlier is a smaller doc_id, or a smaller
    start in the same document; overlaps count, and all strings are judged on the input. One row comes back per row:
    doc_id, n_bytes, n_removed, spans (start and stop of each maximal removed stretch) and kept (the other bytes, which may cut a character).

    Texts shorter than ``length`` stay whole. Rows given twice are one document. Different texts with one doc_id are documents of their own, in the
    order of their checksums. A row without a doc_id stays whole and is
    no source of repeats. ``length`` is at least 40 and below 1000.
    """
    if not ANCHOR + 8 <= length < 1000:
        raise ValueError("length must be from 40 to 999")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = ZstdCompressor(level=1)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": batch["base"], "packed": [packer.compress(t.encode("utf-8")) for t in batch["text"]]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc, base, packed, starts, counts in zip(*(batch[c] for c in ("doc_id", "base", "packed", "starts", "counts"))):
                data = unpack.decompress(packed)
                spans, kept, at = [], [], 0
                if starts is not None:
                    own = (starts >= base) & (starts < base + len(data))
                    starts, counts = starts[own] - base, counts[own]
                if starts is not None and len(starts):
                    order = np.argsort(starts, kind="stable")
                    start, stop = starts[order], np.maximum.accumulate((starts + counts)[order] + length - 1)
                    first = np.flatnonzero(np.concatenate([[True], start[1:] > stop[:-1]]))
                    spans = list(zip(start[first].tolist(), stop[np.append(first[1:], len(start)) - 1].tolist()))
                for start, stop in spans:
                    kept.append(data[at:start])
                    at = stop
                kept = b"".join([*kept, data[at:]])
                rows.append((doc, len(data), len(data) - len(kept), [{"start": a, "stop": b} for a, b in spans], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "spans", "kept"]).astype({"doc_id": "Int64"})

    docs = with_bases(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    settled = store(settle_runs(find_runs(docs.where("doc_id IS NOT NULL"), length)), "repeats")
    texts = docs.mapInPandas(pack, "doc_id long, base long, packed binary")
    compared = compare_runs(texts, settled.where("NOT repeated"), length)
    spans = (settled.where("repeated").select("doc_id", "start", "count").unionByName(compared)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("_strings"))
             .select("doc_id", F.col("_strings.start").alias("starts"), F.col("_strings.count").alias("counts")))
    return texts.join(spans, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, spans array<struct<start:bigint,stop:bigint>>, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all ``documents`` without strings of 100 bytes that stand earlier, as a checksum."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
