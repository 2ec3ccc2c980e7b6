"""Pack tokenised documents into sequences of fixed length, in order.

Each task turns its documents into one stream of token ids and chooses where
to cut it so that padding plus the harm done by cutting is least.  A cut
between documents is free, one after a sentence costs a little and one inside
a sentence costs more.  The best cuts are found by dynamic programming: the
cheapest way to end a sequence at a position continues the cheapest way among
the positions at most one sequence length before it, and a monotone queue
yields that one at once.  Documents keep their order and every token lies in
exactly one piece.

A sequence whose length is a power of two needs no padding, so what is left
at the end of a task is divided into such lengths where that is cheaper.

A null or empty text is a document of one token, the closing id.  Repeated
rows are packed as often as they occur; extra columns are ignored.
"""

import os
import zlib
from base64 import b64decode
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from thermalert.llm.tables import corpus_table

SEQUENCE_TOKENS = 1024
CLOSING_ID = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# The same vocabulary for a slower library that takes any text.
ANY_TEXT_VOCABULARY = "byte_bpe_50k.json"
SPECIAL = {"<|endoftext|>": 50256}

# What a cut costs, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 4, 16
# A longer stretch without the end of a sentence may also be cut at every so many tokens.
INNER_STEP = 32
# Tokens that a task gathers before it packs them.
BLOCK_TOKENS = 1 << 18

# How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def vocabulary(folder: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding, and for each id whether a sentence or line may end with it."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ends = np.zeros(len(ranks) + len(SPECIAL), bool)
    for token, rank in ranks.items():
        ends[rank] = token.endswith((b".", b"!", b"?")) or b"\n" in token
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL), ends


@cache
def any_text_tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, ANY_TEXT_VOCABULARY))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The ids of a text and the closing id."""
    try:
        ids = vocabulary(folder)[0].encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        # Very long runs of white space are too much for the fast library's pattern.
        ids = any_text_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return np.append(ids, CLOSING_ID).astype("<u4")


def possible_cuts(ids: np.ndarray, sentence_end: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, in order, and what each cut costs."""
    cost = np.full(len(ids) + 1, -1, np.int8)
    cost[1:][sentence_end[ids]] = SENTENCE_CUT
    cost[document_ends] = 0
    known = np.concatenate([[0], np.flatnonzero(cost >= 0)])
    gaps = np.diff(known)
    for start, gap in zip(known[:-1][gaps > INNER_STEP], gaps[gaps > INNER_STEP], strict=True):
        cost[start + INNER_STEP : start + gap : INNER_STEP] = INNER_CUT
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def best_cuts(
    positions: np.ndarray, costs: np.ndarray, length: int = SEQUENCE_TOKENS, rest_cost: Callable[[int], int] | None = None
) -> list[int]:
    """The ends of the sequences that divide a stream up to its last position at the least cost.

    ``rest_cost`` gives the cost of the last sequence by its length, in place of its padding.
    """
    at, cost = [0, *positions.tolist()], [0, *costs.tolist()]
    best, before = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # of (cost so far plus position, index), rising in both
    for i in range(1, len(at)):
        while at[queue[0][1]] < at[i] - length:
            queue.popleft()
        value, before[i] = queue[0]
        best[i] = value + length - at[i] + cost[i]
        value = best[i] + at[i]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    ends, i = [], len(at) - 1
    if rest_cost and i:
        near = range(bisect_left(at, at[i] - length), i)
        before[i] = min(near, key=lambda j: best[j] + rest_cost(at[i] - at[j]))
    while i:
        ends.append(at[i])
        i = before[i]
    return ends[::-1]


def without_padding(length: int, full: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths to divide a last sequence into: powers of two, and a padded rest where more cuts would cost more."""
    if length & (length - 1) == 0:
        return [length]
    first = 1 << (length.bit_length() - 1)
    parts = [first, *without_padding(length - first, full)]
    return parts if parts_cost(parts, full) < full - length else [length]


def parts_cost(parts: list[int], full: int = SEQUENCE_TOKENS) -> int:
    """Padding and cuts of a last sequence divided into ``parts``."""
    return INNER_CUT * (len(parts) - 1) + (full - parts[-1]) * (parts[-1] & (parts[-1] - 1) != 0)


class Packer:
    """Packs the documents of one task; yields rows of pieces."""

    def __init__(self, folder: str, first_sequence: int, keep_ids: bool):
        self.ends, self.sequence, self.keep_ids = vocabulary(folder)[1], first_sequence, keep_ids
        self.waiting, self.size = [], 0  # (doc_id, start, ids, tokens of the document)

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, 0, ids, len(ids)))
        self.size += len(ids)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Rows for what waits; unless it is the last call, the last sequence goes on waiting."""
        if not self.waiting:
            return
        ids = np.concatenate([w[2] for w in self.waiting])
        bounds = np.cumsum([len(w[2]) for w in self.waiting])
        rest_cost = (lambda n: parts_cost(without_padding(n))) if last else (lambda n: 0)
        cuts = best_cuts(*possible_cuts(ids, self.ends, bounds), rest_cost=rest_cost)
        if last:
            begin = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = (begin + np.cumsum(without_padding(cuts[-1] - begin))).tolist()
        else:
            cuts.pop()
        waiting, begin, k, done = self.waiting, 0, 0, 0  # done: tokens of document k that are packed
        for end in cuts:
            offset = 0
            while begin + offset < end:
                doc_id, start, own, total = waiting[k]
                n = min(len(own) - done, end - begin - offset)
                piece = own[done : done + n]
                row = (doc_id, start + done, n, zlib.crc32(piece), total, self.sequence, offset)
                yield (*row, piece) if self.keep_ids else row
                offset, done = offset + n, done + n
                if done == len(own):
                    k, done = k + 1, 0
            begin, self.sequence = end, self.sequence + 1
        self.waiting = waiting[k:]
        if done:
            doc_id, start, own, total = self.waiting[0]
            self.waiting[0] = (doc_id, start + done, own[done:], total)
        self.size -= begin


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with the sequence and the offset that it goes to.

    ``start`` counts the document's ids before the piece, ``ids_crc32`` checks
    the ids as little-endian unsigned 32-bit numbers, and ``ids`` holds them
    if ``keep_ids``.  ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema.add(name, T.LongType())
    if keep_ids:
        schema.add("ids", T.ArrayType(T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(folder, TaskContext.get().partitionId() << 33, keep_ids)
        id_type = None

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*packer.pack(last), strict=True))
            if columns:
                kinds = [id_type] + [pa.int64()] * 6 + [pa.list_(pa.int64())] * keep_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], schema.names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, token_ids(text.as_py(), folder))
                if packer.size >= BLOCK_TOKENS:
                    yield from rows(False)
        yield from rows(True)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 1024 tokens."""
    return pack_documents(corpus_table(spark, base_dir, "documents"), keep_ids=False)
