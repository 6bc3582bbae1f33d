"""Pack documents into training windows with their nearest neighbours by words.

The corpus is ordered by each document's rarest tokens that others share, and cut into shards, so documents with
rare tokens in common meet in one. Each shard holds a BM25 inverted index over token ids, with document
frequencies of the whole corpus. A seed document asks it for its best neighbours not used yet, and these fill the
seed's window in order of score. The document that the window cuts goes on as the seed of the next one.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from plie.llm.corpus import packed_size, read_table, store
from plie.llm.shingles import SPACE, mix

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# The usual BM25 constants: how fast repeats of a term saturate, and how much length counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Places for words whose ids are known (a power of two), and the ids kept for them.
WORD_PLACES, KEPT_IDS = 1 << 21, 1 << 23
HASH_BASE = 0x9E3779B97F4A7C15
# Bytes of text that are looked up at once.
PIECE = 1 << 18
# Kinds of bytes. Western letters beyond ASCII have two: LATIN and one from 0x80 to 0xBF, but for two signs.
LATIN = 0xC3
IS_SPACE, IS_MARK, IS_SIGN = (np.isin(np.arange(256), list(kind)) for kind in (b" \t\n\v\f\r", b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~", b"\x97\xb7"))
IS_SECOND = np.arange(256) >> 6 == 2
IS_CAPITAL = np.isin(np.arange(256), [*range(65, 91), *range(0x80, 0x9F)])
IS_OTHER = ~(IS_SPACE | IS_MARK | IS_SECOND | np.isin(np.arange(256), [*range(65, 91), *range(97, 123), LATIN]))
# A plain word has western letters, then marks other than the apostrophe, which can start a part such as 's.
PLAIN_PART = re.compile(r"[a-zß-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+")
# Byte-level tokenizers write a byte that isn't printable in Latin-1 as a letter from U+0100 on.
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
# Rarest shared tokens by which documents are ordered.
KEY_TOKENS = 3


class WordTokenizer:
    """Token ids of texts, for a tokenizer that never joins what white space parts.

    A word is encoded when it is first met. Its ids then stay in a table with a fixed number of places, found by a
    64-bit hash, until another word takes the place. So all known words of a text are looked up at once.
    Plain words are known by their letters, in lower case, and their marks.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.plain = Tokenizer.from_str(definition), parts_letters_from_marks(json.loads(definition))
        self.model = self.tokenizer.model
        # The word in each place (0: none), and where its ids stand among those kept.
        self.words, self.starts, self.lengths = np.zeros(WORD_PLACES, np.uint64), np.zeros(WORD_PLACES, np.uint32), np.zeros(WORD_PLACES, np.uint32)
        self.kept, self.used = np.zeros(1 << 16, np.uint32), 0
        self.letters = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def _encode(self, word: str) -> list[int]:
        if not (self.plain and PLAIN_PART.fullmatch(word)):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [token.id for token in self.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS))]

    def _words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text with plain words in lower case, and where its words start and end; plain ones are cut before their marks."""
        before = np.append(np.uint8(32), data[:-1])
        space, after_space = IS_SPACE[data], IS_SPACE[before]
        start, end = ~space & after_space, space & ~after_space
        if self.plain:
            mark, after_mark = IS_MARK[data], IS_MARK[before]
            odd = (IS_OTHER[data] | (~space & ~mark & after_mark) | (IS_SECOND[data] & (before != LATIN)) | ((before == LATIN) & IS_SIGN[data]))
            first = np.append(0, np.flatnonzero(space)[:-1] + 1)
            plain = np.repeat(~np.logical_or.reduceat(odd, first), np.diff(first, append=len(data)))
            cut = plain & mark & ~after_mark & ~after_space
            data, start, end = data + np.uint8(32) * (plain & IS_CAPITAL[data]), start | cut, end | cut
        return data, np.flatnonzero(start), np.flatnonzero(end)

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """An odd number for each word: its bytes' numbers times powers of a constant, summed up."""
        if len(self.powers) < len(data):
            self.powers, self.inverses = (np.cumprod(np.full(max(len(data), 2 * PIECE), base, np.uint64)) for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64)))
        sums = np.append(np.uint64(0), np.cumsum(self.letters[data] * self.powers[:len(data)]))
        found = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        for i in np.flatnonzero(ends - starts > 64):  # such sums don't tell all long words apart
            found[i] = xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes())
        return found | np.uint64(1)

    def _piece(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a piece of text that ends with white space, and the end and number of ids of each of its words."""
        text, starts, ends = self._words(np.frombuffer(data, np.uint8))
        if self.used > KEPT_IDS:
            self.words[:], self.used = 0, 0
        words = self._hashes(text, starts, ends)
        # A word has two places.
        places, other = (words >> np.uint64(40)).astype(np.int64) % WORD_PLACES, (words >> np.uint64(8)).astype(np.int64) % WORD_PLACES
        places = np.where(self.words[places] == words, places, other)
        at, lengths = self.starts[places].astype(np.int64), self.lengths[places].astype(np.int64)
        new = np.flatnonzero(self.words[places] != words)
        if len(new):
            _, first, same = np.unique(words[new], return_index=True, return_inverse=True)
            first, data = new[first], text.tobytes()
            found = [self._encode(data[i:j].decode()) for i, j in zip(starts[first].tolist(), ends[first].tolist())]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            begins, total = self.used + np.cumsum(sizes) - sizes, int(sizes.sum())
            if self.used + total > len(self.kept):
                self.kept = np.append(self.kept, np.zeros(len(self.kept) + total, np.uint32))
            self.kept[self.used:self.used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
            self.used += total
            at[new], lengths[new] = begins[same], sizes[same]
            # Of words that want the same place, one gets it, with its own ids.
            free = (words[first] >> np.uint64(40)).astype(np.int64) % WORD_PLACES
            taken, one = np.unique(np.where(self.words[free] == 0, free, other[first]), return_index=True)
            self.words[taken], self.starts[taken], self.lengths[taken] = words[first[one]], begins[one], sizes[one]
        ids = self.kept[np.repeat(at - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
        return ids, ends, lengths

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null."""
        encoded = [(text or "").encode() + b"\n" for text in texts]
        borders, data, at = np.cumsum([0, *map(len, encoded)]), b"".join(encoded), 0
        ids, counts = [], np.zeros(len(texts), np.int64)
        while at < len(data):
            # Texts are taken in pieces of about the same size, cut at white space.
            end = SPACE.search(data, min(at + PIECE, len(data)) - 1).end()
            found, ends, lengths = self._piece(data[at:end])
            ids.append(found)
            counts += np.bincount(np.searchsorted(borders, ends + at, "right") - 1, lengths, len(texts)).astype(np.int64)
            at = end
        return np.split(np.concatenate(ids), np.cumsum(counts)[:-1]) if texts else []


def parts_letters_from_marks(definition: dict) -> bool:
    """Whether a tokenizer lower-cases words, cuts them between letters and marks, and gives the parts to its model as bytes."""
    normal, cuts = definition.get("normalizer") or {}, definition.get("pre_tokenizer") or {}
    steps = cuts.get("pretokenizers", [])
    return ([n["type"] for n in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"] and normal["normalizers"][1]["pattern"] == {"Regex": r"\s+"}
            and [c["type"] for c in steps] == ["Split", "ByteLevel"] and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
            and steps[0]["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"))


def rarity(spread: np.ndarray, documents: int) -> np.ndarray:
    """BM25's weight of each token by the number of documents that have it."""
    return np.log1p((documents - spread + 0.5) / (spread + 0.5))


class Index:
    """BM25 inverted index of a shard's documents; ``weight`` is each token's rarity in the whole corpus."""

    def __init__(self, documents: list[np.ndarray], weight: np.ndarray, mean_length: float):
        n, lengths = len(documents), np.array([len(d) for d in documents], np.float64)
        owner = np.repeat(np.arange(n, dtype=np.int64), lengths.astype(np.int64))
        entries, counts = np.unique(np.concatenate(documents).astype(np.int64) * n + owner, return_counts=True)
        terms, self.documents = np.divmod(entries, n)
        self.starts = np.searchsorted(terms, np.arange(len(weight) + 1))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / mean_length)
        self.weights = weight[terms] * counts * (SATURATION + 1) / (counts + norm[self.documents])
        self.size = n

    def neighbours(self, document: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Unused documents that share a token, by falling score for all of the document's tokens; ties to the earlier."""
        terms = np.unique(document)
        starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        rows = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.bincount(self.documents[rows], self.weights[rows], self.size)
        scores[used] = 0
        found = np.flatnonzero(scores > 0)
        return found[np.argsort(-scores[found], kind="stable")]


def fill_order(documents: list[np.ndarray], window: int, room: int, weight: np.ndarray, mean_length: float) -> Iterator[int]:
    """The order in which a shard's documents are laid end to end; ``room``: what is left of the open window."""
    index, used, first_free = Index(documents, weight, mean_length), np.zeros(len(documents), bool), 0
    company = iter(())
    while True:
        i = next(company, None)
        alone = i is None
        if alone:
            while first_free < len(used) and used[first_free]:
                first_free += 1
            if first_free == len(used):
                return
            i = first_free
        used[i] = True
        yield int(i)
        room -= len(documents[i])
        if alone or room <= 0:  # a new seed, or the cut document that goes on as one
            company = iter(index.neighbours(documents[i], used))
        if room <= 0:
            room = window - (-room % window)


def counted(found: list[np.ndarray]) -> np.ndarray:
    """How many of the arrays hold each token."""
    return np.bincount(np.concatenate([np.unique(ids) for ids in found])) if found else np.zeros(0, np.int64)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, ids) of each row, stored, and in how many rows each token occurs. ids end with ``end_id``."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": json.dumps(json.load(file))})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The broadcast object serves all tasks of a worker, so it keeps what they have learnt.
        kept = shared.value
        if "words" not in kept:
            kept["words"] = WordTokenizer(kept["definition"])
        words, end, spread = kept["words"], np.array([end_id], "<u4"), np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                found = [np.append(ids, end) for ids in words.ids(part["text"].tolist())]
                own = counted(found)
                spread = np.pad(spread, (0, max(0, len(own) - len(spread))))
                spread[:len(own)] += own
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "ids": [ids.astype("<u4").tobytes() for ids in found], "spread": None})
        # One more row for each task: the counts of its tokens.
        yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "ids": [None], "spread": [spread]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = store(rows.mapInPandas(encode, "doc_id long, ids binary, spread array<long>"), "token-ids")
    shared.destroy()
    # One row for each token of the vocabulary at most.
    counts = found.where("spread IS NOT NULL").select(F.posexplode("spread").alias("token", "n")).groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    spread = np.zeros(int(counts["token"].max() if len(counts) else 0) + 1, np.int64)
    spread[counts["token"]] = counts["n"]
    return found.where("ids IS NOT NULL").select("doc_id", "ids"), spread


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096, shard_tokens: int = 1_000_000, shards: int | None = None) -> DataFrame:
    """Cuts all documents into pieces and lays these into sequences of at most ``window`` tokens.

    ``docs`` needs doc_id and text; ``tokenizer`` is the path of a tokenizer file whose words
    never span white space. A document's tokens are its ids and ``end_id``; a null text has just that one.
    One row comes back per piece: doc_id, start (in its document), length, doc_tokens, sequence_id, offset
    (in its sequence) and ids (little-endian unsigned 32-bit). Each token lies in exactly one piece.

    All sequences of a shuffle partition are full but for its last tokens, which get sequences
    of falling powers of two, so nothing needs padding. ``shard_tokens`` bounds the memory of an index:
    a partition is indexed in shards of about that size. Neighbours come from a document's own shard; which documents these are follows
    from the tokens they share. Rows that share a doc_id are packed as documents of their own.
    """
    documents, spread = tokenized(docs, tokenizer, end_id)
    total, mean_length = documents.agg(F.count("*"), F.avg(F.octet_length("ids") / 4)).first()
    weight = rarity(spread, total)
    # Tokens by falling rarity; those of a single document come last and don't count.
    by_rarity = np.lexsort((np.arange(len(spread)), spread, spread < 2))
    place = np.empty(len(spread), np.int64)
    place[by_rarity] = np.arange(len(spread))
    shared_tokens = int((spread > 1).sum())

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = np.full((len(batch), KEY_TOKENS), -1, np.int64)
            for row, ids in enumerate(batch["ids"]):
                left = place[np.frombuffer(ids, "<u4")]
                left = left[left < shared_tokens]
                for n in range(KEY_TOKENS):
                    if not len(left):
                        break
                    rarest = left.min()
                    keys[row, n] = by_rarity[rarest]
                    left = left[left > rarest]
            yield batch.assign(key=list(keys))

    def lay(shard: list[tuple[int, np.ndarray]], room: int) -> Iterator[tuple[int, np.ndarray]]:
        if shard:
            yield from (shard[i] for i in fill_order([ids for _, ids in shard], window, room, weight, mean_length))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40
        rows, offset, shard, held = [], 0, [], 0

        def cut(documents: Iterator[tuple[int, np.ndarray]]) -> None:
            nonlocal sequence, offset
            for doc_id, ids in documents:
                start = 0
                while start < len(ids):
                    length = min(window - offset, len(ids) - start)
                    rows.append([doc_id, start, length, len(ids), sequence, offset, ids[start:start + length].tobytes()])
                    start, offset = start + length, offset + length
                    if offset == window:
                        sequence, offset = sequence + 1, 0

        def done(all_of_it: bool) -> pd.DataFrame:
            """Full sequences leave; the pieces of an open one wait."""
            nonlocal rows
            keep = 0 if all_of_it else sum(r[4] == sequence for r in rows[-window:])
            out, rows = rows[:len(rows) - keep], rows[len(rows) - keep:]
            return pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                shard.append((None if pd.isna(doc_id) else int(doc_id), np.frombuffer(ids, "<u4")))
                held += len(shard[-1][1])
                if held >= shard_tokens:
                    cut(lay(shard, window - offset))
                    shard, held = [], 0
                    yield done(False)
        cut(lay(shard, window - offset))
        last, rows = [r for r in rows if offset and r[4] == sequence], [r for r in rows if not (offset and r[4] == sequence)]
        rows += _powers_of_two(last, offset, sequence)
        yield done(True)

    shards = shards or packed_size(docs)
    # The checksum splits large groups of documents with equal keys.
    order = ["key", F.xxhash64("doc_id", "ids")]
    dealt = documents.mapInPandas(keyed, "doc_id long, ids binary, key array<long>").repartitionByRange(shards, *order)
    return dealt.sortWithinPartitions(*order).drop("key").mapInPandas(pieces, PIECES)


def _powers_of_two(pieces: list[list], length: int, sequence: int) -> list[list]:
    """The pieces of one sequence of ``length`` tokens, dealt to sequences of falling powers of two."""
    out, sizes = [], [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]
    at = 0
    for doc_id, start, size, total, _, _, ids in pieces:
        taken = 0
        while taken < size:
            n = min(size - taken, sizes[0] - at)
            out.append([doc_id, start + taken, n, total, sequence, at, ids[4 * taken:4 * (taken + n)]])
            taken, at = taken + n, at + n
            if at == sizes[0]:
                sizes, at, sequence = sizes[1:], 0, sequence + 1
    return out


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with a checksum in place of their ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all ``documents`` into sequences of at most 4096 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"))
