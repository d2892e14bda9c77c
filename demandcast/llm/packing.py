"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are cut into pieces of at most one sequence. Full pieces are sequences
of their own; the remainders, one per document, are packed first-fit decreasing.
A tournament tree over the bins finds the first bin with room in logarithmic
time. Remainders are dealt by hash into random groups of bounded size, and every
group is packed on its own, so no task ever sees more than a group.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import byte_buffer, read_table, slices

#: Token that ends each document.
END_TOKEN = 0
#: Documents per packing group: larger groups pad less, smaller ones spread better.
GROUP_DOCUMENTS = 4096


#: A token that stands for itself where its name occurs in a text.
NAMED_TOKEN = "<|endoftext|>"
#: White space in a row that the fast tokeniser can't be trusted with.
LONG_SPACE = 100_000

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class CachedEncoder:
    """Token ids of whole texts, tokenising each distinct word once.

    ``ranks_file`` holds one base64 token and its id per line. The vocabulary never
    joins a word with the space after it, so a text with single spaces may be cut
    before each space. A text with two spaces in a row is tokenised in one piece.
    The few texts with a named token or very long white space take the slower way
    through the same vocabulary's ``.json`` file, which stands beside ``ranks_file``.
    """

    #: Words remembered before the memory starts afresh.
    LIMIT = 1 << 19

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.model = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self.known: dict[str, bytes] = {}
        self.slow_file, self.slow = ranks_file.removesuffix(".tiktoken") + ".json", None
        self.space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def is_odd(self, text: str) -> bool:
        return NAMED_TOKEN in text or len(text) > LONG_SPACE and self.space.search(text) is not None

    def slow_ids(self, text: str) -> np.ndarray:
        if self.slow is None:
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_file(self.slow_file)
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def ids(self, text: str) -> np.ndarray:
        return self.model.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every text."""
        odd = {k: self.slow_ids(text).tobytes() for k, text in enumerate(texts) if self.is_odd(text)}
        if odd:
            rest = iter(self.encode([text for k, text in enumerate(texts) if k not in odd]))
            return [odd[k] if k in odd else next(rest) for k in range(len(texts))]
        if len(self.known) > self.LIMIT:
            self.known.clear()
        self.known.setdefault("", self.ids(" ").tobytes())
        split = [None if "  " in text else text.split(" ") for text in texts]
        new = list(set().union(*(words[1:] for words in split if words)) - self.known.keys())
        if new:  # in one text every new word opens with its space, which shows where it begins
            found = self.ids(" " + " ".join(new))
            starts = np.flatnonzero(self.opens[found])
            for word, ids in zip(new, np.split(found, starts[1:]), strict=True):
                self.known[word] = ids.tobytes()
        return [self.ids(text).tobytes() if words is None else
                b"".join([self.ids(words[0]).tobytes(), *map(self.known.__getitem__, words[1:])])
                for text, words in zip(texts, split)]


@lru_cache(maxsize=1)
def encoder(ranks_file: str) -> CachedEncoder:
    """One encoder per Python worker, kept from task to task."""
    return CachedEncoder(ranks_file)


def token_pieces(docs: DataFrame, ranks_file: str, length: int = 1024) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut each document into pieces of at most ``length`` tokens.

    Returns doc_id, start, length, tokens (little-endian unsigned 32-bit ids) and
    doc_tokens. A null text counts as empty: its document is the end token alone.
    Repeated rows yield repeated pieces. Other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([END_TOKEN], dtype="<u4").tobytes()
    step = 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file).encode
        for batch in batches:
            _, offsets = byte_buffer(batch.column("text"))
            for lo, hi in slices(offsets):
                texts = [t or "" for t in batch.column("text").slice(lo, hi - lo).to_pylist()]
                rows, starts, tokens, totals = [], [], [], []
                for row, ids in enumerate(encode(texts), lo):
                    ids += end
                    for start in range(0, len(ids), step):
                        rows.append(row)
                        starts.append(start // 4)
                        tokens.append(ids[start:start + step])
                        totals.append(len(ids) // 4)
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(starts, pa.int64()),
                     pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary()),
                     pa.array(totals, pa.int64())], ["doc_id", "start", "length", "tokens", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, tokens binary, doc_tokens long")


class FirstFit:
    """Bins of equal size; each item goes to the first bin with room for it."""

    def __init__(self, size: int):
        self.size, self.leaves, self.used = size, 1, 0
        self.room = [0, size]

    def put(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for an item of at most ``size``."""
        if self.room[1] < length:  # every bin is too full: double the tree
            old, n = self.room, self.leaves
            self.leaves = 2 * n
            self.room = [0] * (4 * n)
            self.room[2 * n:3 * n] = old[n:]
            self.room[3 * n:] = [self.size] * n
            for node in range(2 * n - 1, 0, -1):
                self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        found, offset = node - self.leaves, self.size - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
        self.used = max(self.used, found + 1)
        return found, offset


def pack(pieces: DataFrame, documents: int, length: int = 1024,
         group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, start, length and any payload columns).

    ``documents`` is the number of documents, which sets the number of groups.
    Groups are streamed in order of decreasing length: memory holds the bins, not
    the pieces. An empty table gives an empty result. Equal pieces are packed
    as separate items.
    """
    groups = max(1, -(-documents // group_documents))
    payload = pieces.columns
    # A full piece fills a sequence wherever it goes, so those of one long document may spread out.
    spread = F.when(F.col("length") >= length, F.xxhash64("doc_id", "start")).otherwise(F.xxhash64("doc_id"))
    dealt = pieces.select(F.pmod(spread, F.lit(groups)).alias("group_"), *payload)
    ordered = dealt.repartition("group_").sortWithinPartitions("group_", F.desc("length"), "doc_id", "start")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, bins = None, FirstFit(length)
        for batch in batches:
            places = []
            for g, n in zip(batch.column("group_").to_pylist(), batch.column("length").to_pylist()):
                if g != group:
                    group, bins = g, FirstFit(length)
                place, offset = bins.put(n)
                places.append((place * groups + g, offset))
            sequence, offset = zip(*places) if places else ((), ())
            yield pa.record_batch([*batch.columns[1:], pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                                  [*payload, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ordered.mapInArrow(fill, schema)


def tokenizer_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces of 1024-token sequences, with a checksum of each piece's token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = token_pieces(docs, tokenizer_path())
    digests = pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens")
    return pack(digests, docs.count()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
