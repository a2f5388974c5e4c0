"""Byte-level BPE encoding and decoding.

A piece of text starts as a doubly linked list of byte symbols. All
neighbouring pairs that have a merge rule wait in a priority queue by rank;
the best is merged, its new neighbours are queued, and entries whose symbols
have changed meanwhile are skipped when they surface. That takes
O(n log n) for a piece of n bytes, however long. Decoding concatenates the
vocabulary's byte strings.

A null text counts as empty. A special token's string inside a text becomes
that token, and decodes to the same string.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterlens.llm.tokenization import (
    BYTE_ALPHABET,
    WordTable,
    broadcast_tokenizer,
    id_bytes,
    library_tokenizer,
)


class Merges:
    """The merge rules and vocabulary of a tokenizer file."""

    def __init__(self, text: str):
        parts = json.loads(text)
        vocab = parts["model"]["vocab"]
        alphabet = {char: byte for byte, char in BYTE_ALPHABET.items()}
        self.of_byte = [0] * 256
        for char, byte in alphabet.items():
            self.of_byte[byte] = vocab[char]
        # The rank of each pair's rule, by its left and then its right token, and the token that each rule makes.
        self.ranks, self.made = [{} for _ in range(max(vocab.values()) + 1)], []
        for rank, rule in enumerate(parts["model"]["merges"]):
            left, right = rule if isinstance(rule, list) else rule.split(" ")
            self.ranks[vocab[left]][vocab[right]] = rank
            self.made.append(vocab[left + right])
        self.byte_ranks = [[self.ranks[left].get(right, -1) for right in self.of_byte] for left in self.of_byte]
        self.strings = {i: bytes(map(alphabet.__getitem__, entry)) for entry, i in vocab.items()}
        self.strings |= {token["id"]: token["content"].encode() for token in parts["added_tokens"]}

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        of_byte, byte_ranks, ranks_of, made = self.of_byte, self.byte_ranks, self.ranks, self.made
        symbols, end = [of_byte[byte] for byte in piece], len(piece)
        # The rank of the pair that starts at each symbol, -1 for none. Entries of the queue hold a rank and a place.
        ranks = [byte_ranks[left][right] for left, right in pairwise(piece)]
        bits = end.bit_length()
        places = (1 << bits) - 1
        queue = [rank << bits | at for at, rank in enumerate(ranks) if rank >= 0]
        if not queue:
            return symbols
        ranks.append(-1)
        following, preceding = list(range(1, end + 1)), list(range(-1, end - 1))
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, at = entry >> bits, entry & places
            if ranks[at] != rank:
                continue  # stale: one of the two was merged away
            after = following[at]
            symbols[at] = merged = made[rank]
            symbols[after] = ranks[after] = ranks[at] = -1
            following[at] = after = following[after]
            if after < end:
                preceding[after] = at
                ranks[at] = rank = ranks_of[merged].get(symbols[after], -1)
                if rank >= 0:
                    heappush(queue, rank << bits | at)
            before = preceding[at]
            if before >= 0:
                ranks[before] = rank = ranks_of[symbols[before]].get(merged, -1)
                if rank >= 0:
                    heappush(queue, rank << bits | before)
        return [symbol for symbol in symbols if symbol >= 0]


@lru_cache(maxsize=2)
def merges(text: str) -> Merges:
    return Merges(text)


@lru_cache(maxsize=2)
def merge_table(text: str) -> WordTable:
    """Words to their token ids, found by :class:`Merges`; one per worker."""
    rules = merges(text)
    return WordTable(
        library_tokenizer(text),
        lambda piece: id_bytes(rules.encode(piece.encode())),
        b"".join,
        lambda i: id_bytes([i]),
    )


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of token ids) of every row's whole text.

    Repeated rows and null ids are passed on as they are.
    """
    shared = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(shared.value)
        for batch in batches:
            found = [b"".join(table.values(text or "")) for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4"))
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col``, ``ids_col`` and ``text``: the ids' vocabulary strings, concatenated.

    Special tokens are kept. Null ids give null; bytes that are no UTF-8, as
    between cut characters, become U+FFFD.
    """
    shared = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = merges(shared.value).strings
        vocabulary = pa.array([strings.get(i, b"") for i in range(max(strings) + 1)], pa.large_binary())
        for batch in batches:
            ids = batch.column(1)
            # Taken one after another, the strings lie in memory as the whole text.
            taken = vocabulary.take(ids.values)
            ends = np.frombuffer(taken.buffers()[1], np.int64)[ids.offsets.to_numpy()]
            whole = taken.buffers()[2] or pa.py_buffer(b"")
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), whole])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:  # characters were cut
                texts = pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.string())
            texts = pc.if_else(ids.is_null(), None, texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, texts], names=[id_col, ids_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(
        run, f"`{id_col}` {kind}, `{ids_col}` array<int>, text string"
    )
