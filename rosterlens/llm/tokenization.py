"""Byte-level BPE tokenizers for use inside Spark tasks.

A tokenizer file is read once on Spark's driver and broadcast as text (a
vocabulary has a fixed size, about 1.5 MB), so executors need no local copy.
Every Python worker builds the tokenizer once and keeps a bounded cache of
words it has met; natural text repeats words so often that few reach the
merge rules.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from typing import Any

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# How byte-level BPE cuts text into pieces that no merge crosses.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
OTHER_SPACE = re.compile(r"[^\S \n]")
# Words a worker remembers, in each of two generations; about 100 MB at most.
CACHED_WORDS = 200_000


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Path of tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The text of a byte-level BPE tokenizer file, for :func:`library_tokenizer` in tasks.

    Raises ValueError for tokenizers of another kind, whose pieces
    :class:`WordTable` would cut wrongly.
    """
    with open(path, encoding="utf-8") as file:
        text = file.read()
    parts = json.loads(text)
    pre = parts.get("pre_tokenizer") or {}
    plain = all(
        not any(token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized"))
        for token in parts["added_tokens"]
    )
    if (
        parts["model"]["type"] != "BPE"
        or parts.get("normalizer")
        or pre.get("type") != "ByteLevel"
        or pre.get("add_prefix_space")
        or not pre.get("use_regex", True)
        or not plain
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(text)


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


BYTE_ALPHABET = byte_alphabet()


@lru_cache(maxsize=1)
def unsettled() -> frozenset[str]:
    """Characters that are letters or digits only to the newest Unicode tables.

    Libraries differ in their tables, so the tokenizer itself has to cut words with these.
    """
    every = "".join(map(chr, (*range(0x80, 0xD800), *range(0xE000, 0x110000))))
    runs = regex.findall(r"[\p{L}\p{N}\s]+", every)
    return frozenset(char for run in runs for char in run if unicodedata.category(char) == "Cn")


@lru_cache(maxsize=2)
def library_tokenizer(text: str) -> Tokenizer:
    """The tokenizer of a file's text, without truncation or padding; one per worker."""
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Cache(dict):
    """A dict that computes missing values and forgets those long unused.

    When ``limit`` keys are held, they become the old generation: keys used
    again move back, the rest go when the next generation is full.
    """

    def __init__(self, compute: Callable[[str], Any], limit: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, key: str) -> Any:
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class WordTable:
    """Maps a text to the values of its consecutive words, such as their token ids.

    ``piece_value`` gives the value of one piece (a run of letters, digits,
    signs or white space), ``join`` that of several together, ``special`` that
    of a special token's id. Pieces never cross the blank before a word, so
    whole words with their punctuation are looked up, and only unknown ones
    are cut into pieces.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        piece_value: Callable[[str], Any],
        join: Callable[[Iterable[Any]], Any],
        special: Callable[[int], Any],
    ):
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.unsettled = unsettled()
        self.join = join
        self.pieces = Cache(piece_value, CACHED_WORDS // 2)
        self.words = Cache(lambda word: self.value(word if word[0] == "\n" else f" {word}"))
        added = {t.content: special(i) for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.special = added
        longest_first = sorted(added, key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None

    def value(self, text: str) -> Any:
        """The joined value of a text without special tokens, from its pieces."""
        if text.isascii() or self.unsettled.isdisjoint(text):
            found = PIECES.findall(text)
        else:
            found = [text[a:b] for _, (a, b) in self.cut(text)]
        return self.join(map(self.pieces.__getitem__, found))

    def values(self, text: str) -> list[Any]:
        """The values of the text's parts, in order."""
        if not text:
            return []
        if not any(token in text for token in self.special):
            return self._plain(text)
        parts = self.special_pattern.split(text)
        found = [[self.special[part]] if part in self.special else self._plain(part) for part in parts if part]
        return [value for values in found for value in values]

    def _plain(self, text: str) -> list[Any]:
        words = text.replace("\n", " \n").split(" ")
        if "" in words or "\n" in words or OTHER_SPACE.search(text):
            return [self.value(text)]  # runs of white space are pieces of their own
        first = self.value(words[0])
        words[0] = words[-1]
        found = list(map(self.words.__getitem__, words))
        found[0] = first
        return found


def id_bytes(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def piece_ids(tokenizer: Tokenizer, piece: str) -> list[int]:
    """Token ids of one piece, by the merges of the tokenizers library."""
    if piece.isascii() and piece.isprintable():
        written = piece.replace(" ", BYTE_ALPHABET[32])
    else:
        written = piece.encode().decode("latin-1").translate(BYTE_ALPHABET)
    return [token.id for token in tokenizer.model.tokenize(written)]


@lru_cache(maxsize=2)
def fast_encoder(text: str) -> Callable[[str], np.ndarray]:
    """Encodes whole texts to arrays of unsigned 32-bit ids; one per worker.

    The ids are those of the tokenizers library, found in a third of its time:
    where the merged tokens are numbered in the order of their rules, as in all
    vocabularies of this family, tiktoken's merges lead to the same tokens.
    """
    parts = json.loads(text)
    vocab = parts["model"]["vocab"]
    made = [vocab["".join(rule if isinstance(rule, list) else rule.split(" "))] for rule in parts["model"]["merges"]]
    if made != sorted(made):
        raise ValueError("the vocabulary is not in the order of its merge rules")
    bytes_of = {char: byte for byte, char in BYTE_ALPHABET.items()}
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    ranks = {bytes(map(bytes_of.__getitem__, token)): i for token, i in vocab.items() if token not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=special)
    return partial(encoding.encode_to_numpy, allowed_special="all")
