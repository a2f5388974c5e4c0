"""How likely texts are under an n-gram model learned from the corpus itself.

The model is a trie of words and the words that follow them. Below a word, each
follower keeps its discounted share of what came after that word; the rest of the
probability is spread by the followers' own frequency. The trie lies in shards in
the shared folder, one file each:

* ``contexts``  ids of the words that have followers here, rising
* ``pointers``  where each context's followers begin, rising
* ``followers`` ids of the followers; each context's go on from where the one before
  ended, which keeps the whole sequence rising
* ``shares`` and ``rests``: probabilities as 8-bit steps on a logarithmic scale

The rising sequences are Elias-Fano coded and searched in the memory-mapped file:
first the context, then, from the value its range starts at, the follower.

Texts stay together in blocks of a few million words. A block asks each shard once
for all it needs, as packed arrays of distinct words or pairs, so what is shuffled
is a few bytes per distinct pair of a block. Shards follow the size of the corpus.
A word with more occurrences than fit a shard has its followers spread over several,
each of which gives its part of the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.elias_fano import EliasFano
from rosterlens.llm.storage import new_folder, written
from rosterlens.llm.streams import whole_groups
from rosterlens.llm.token_files import open_sequences

DISCOUNT = 0.75
BLOCK_TOKENS = 2_000_000
BLOCK_WORDS = 500_000
SHARD_TOKENS = 2_000_000
ABSENT = 255


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers as compressed byte planes; small ones take little room."""
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
    width = max(1, int(np.flatnonzero(planes.any(axis=0)).max(initial=0)) + 1)
    return zstandard.compress(bytes([width]) + planes[:, :width].T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    planes = raw[1:].reshape(raw[0], -1)
    full = np.zeros((planes.shape[1], 8), np.uint8)
    full[:, : len(planes)] = planes.T
    return full.view("<i8").ravel()


def pack_rising(values: np.ndarray) -> bytes:
    """:func:`pack` for mostly rising integers of 64 bits, by their differences."""
    values = np.ascontiguousarray(values).view(np.int64)
    return pack(np.diff(values, prepend=np.int64(0)))


def unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data))


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def token_blocks(docs: DataFrame, id_type: str) -> DataFrame:
    """Texts (``id``, ``text``, ``learned``) in blocks, one row each.

    ``tokens`` holds the words' numbers within the block, text after text, each text
    closed by the end token, number 0. ``words`` holds the distinct words' hashes,
    rising; ``order`` their numbers in that order; ``counts`` how often each occurs
    in the texts to learn from.
    """

    def block(number: int, rows: list, words: WordNumbers) -> pa.RecordBatch:
        ids, tokens, learned = zip(*rows, strict=True)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        tokens = np.concatenate(tokens)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        order = np.argsort(hashes)
        counts = np.bincount(tokens[np.repeat(np.array(learned, bool), lengths)], minlength=len(words))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays(ids)),
                pa.array([list(learned)], pa.list_(pa.bool_())),
                pa.array([len(tokens)], pa.int64()),
                *(pa.array([data], pa.binary()) for data in (pack(lengths), pack(tokens), pack(order))),
                *(pa.array([data], pa.binary()) for data in (pack_rising(hashes[order]), pack(counts[order]))),
            ],
            names=["block", "ids", "learned", "n_tokens", "lengths", "tokens", "order", "words", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, words, size = TaskContext.get().partitionId() << 32, [], WordNumbers({b"": 0}), 0
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for at, (text, learned) in enumerate(zip(texts, batch.column(2).to_pylist(), strict=True)):
                found = (text.as_py() or b"").lower().split()
                found.append(b"")
                tokens = np.fromiter(map(words.__getitem__, found), np.int32, len(found))
                rows.append((batch.column(0).slice(at, 1), tokens, learned))
                size += len(found)
                if size >= BLOCK_TOKENS or len(words) >= BLOCK_WORDS:
                    yield block(number, rows, words)
                    number, rows, words, size = number + 1, [], WordNumbers({b"": 0}), 0
        if rows:
            yield block(number, rows, words)

    return docs.select("id", "text", "learned").mapInArrow(
        run,
        f"block long, ids array<{id_type}>, learned array<boolean>, n_tokens long, lengths binary, tokens binary, "
        "order binary, words binary, counts binary",
    )


def vocabulary(blocks: DataFrame, shards: int) -> DataFrame:
    """What each block needs to know about its words, one row per ``block`` and ``shard``.

    ``ids`` are the words' ids in the model, from 1, and ``totals`` how often they occur
    in all texts to learn from. ``distinct`` and ``tokens`` add up to the sizes of the
    vocabulary and of those texts.
    """
    width = np.uint64(-(-(2**64) // shards) if shards > 1 else 2**64 - 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = unpack_rising(row["words"]).view(np.uint64), unpack(row["counts"])
                shard = (words // width).astype(np.int64)
                some, starts = np.unique(shard, return_index=True)
                cuts = [*starts.tolist(), len(words)]
                parts = [slice(*cut) for cut in zip(cuts, cuts[1:], strict=False)]
                yield pa.record_batch(
                    {
                        "shard": some,
                        "block": np.full(len(some), row["block"]),
                        "words": pa.array([pack_rising(words[part]) for part in parts], pa.binary()),
                        "counts": pa.array([pack(counts[part]) for part in parts], pa.binary()),
                    }
                )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, 1):
            shard = group.column(0)[0].as_py()
            asked = [unpack_rising(data).view(np.uint64) for data in group.column(2).to_pylist()]
            counts = np.concatenate([unpack(data) for data in group.column(3).to_pylist()])
            words, where = np.unique(np.concatenate(asked), return_inverse=True)
            totals = np.zeros(len(words), np.int64)
            np.add.at(totals, where, counts)
            ids = np.empty(len(words), np.int64)
            ids[np.argsort(-totals, kind="stable")] = np.arange(len(words)) * shards + shard + 1  # frequent words get small ids
            cuts = np.cumsum([0, *map(len, asked)])
            parts = [where[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            first = np.arange(group.num_rows) == 0
            yield pa.record_batch(
                {
                    "block": group.column(1),
                    "shard": group.column(0),
                    "ids": pa.array([pack(ids[part]) for part in parts], pa.binary()),
                    "totals": pa.array([pack(totals[part]) for part in parts], pa.binary()),
                    "distinct": first * int((totals > 0).sum()),
                    "tokens": first * int(totals.sum()),
                }
            )

    asked = blocks.select("block", "words", "counts").mapInArrow(ask, "shard long, block long, words binary, counts binary")
    return asked.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        answer, "block long, shard long, ids binary, totals binary, distinct long, tokens long"
    )


class KnownBlock:
    """A block whose words are known to the model, and the distinct pairs in it."""

    def __init__(self, row: dict, shards: int, shard_tokens: int):
        self.lengths, tokens, order = (unpack(row[name]) for name in ("lengths", "tokens", "order"))
        ids = np.concatenate([unpack(part["ids"]) for part in row["vocabulary"]])
        totals = np.concatenate([unpack(part["totals"]) for part in row["vocabulary"]])
        # Number the block's words anew, in the order of their ids.
        by_id = np.argsort(ids)
        number = np.empty(len(ids), np.int64)
        number[order[by_id]] = np.arange(len(ids))
        self.ids, self.totals = ids[by_id], totals[by_id]
        self.tokens = number[tokens]
        self.before = np.concatenate([number[:1], self.tokens[:-1]])  # texts end, and so begin, with the end token
        self.known = (self.totals[self.tokens] > 0) & (self.totals[self.before] > 0)
        self.pairs, self.pair_of = np.unique(
            (self.before * len(ids) + self.tokens)[self.known], return_inverse=True
        )
        contexts = np.zeros(len(ids), bool)
        contexts[self.before] = True
        contexts = np.flatnonzero(contexts & (self.totals > 0))
        # A frequent context lies in several shards: each is asked for its part of the rest.
        pieces = -(-self.totals // shard_tokens)
        self.contexts = np.repeat(contexts, pieces[contexts])
        piece = np.arange(len(self.contexts)) - np.repeat(np.cumsum(pieces[contexts]) - pieces[contexts], pieces[contexts])
        context, word = np.divmod(self.pairs, len(ids))
        self.context = np.concatenate([self.contexts, context])
        self.word = np.concatenate([np.zeros(len(self.contexts), np.int64), self.ids[word]])
        piece = np.concatenate([piece, self.ids[word] % np.maximum(pieces[context], 1)])
        self.shard = (self.ids[self.context] + piece) % shards
        self.order = np.argsort(self.shard, kind="stable")

    def learned_pairs(self, learned: list[bool]) -> np.ndarray:
        """For each question, how often its context (without a word) or pair was learned."""
        mask = np.repeat(np.array(learned, bool), self.lengths)[self.known]
        counts = np.bincount(self.pair_of[mask], minlength=len(self.pairs))
        return np.concatenate([self.totals[self.contexts], counts])


def questions(blocks: DataFrame, shards: int, shard_tokens: int) -> DataFrame:
    """The contexts and pairs of each block and how often they were learned, by ``shard``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                block = KnownBlock(row, shards, shard_tokens)
                counts = block.learned_pairs(row["learned"])
                some, starts = np.unique(block.shard[block.order], return_index=True)
                cuts = [*starts.tolist(), len(block.order)]
                parts = [block.order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.record_batch(
                    {
                        "shard": some,
                        "block": np.full(len(some), row["block"]),
                        "contexts": pa.array([pack_rising(block.ids[block.context[part]]) for part in parts], pa.binary()),
                        "words": pa.array([pack(block.word[part]) for part in parts], pa.binary()),
                        "counts": pa.array([pack(counts[part]) for part in parts], pa.binary()),
                    }
                )

    return blocks.mapInArrow(run, "shard long, block long, contexts binary, words binary, counts binary")


class TrieShard:
    """Followers of some words, with their probabilities, in one memory-mapped file."""

    SEQUENCES = ("contexts", "pointers", "followers")

    def __init__(self, path: str):
        row = open_sequences(path).get_batch(0)

        def buffer(name: str, kind: type) -> np.ndarray:
            data = row.column(name)[0].as_buffer()
            return np.frombuffer(data, kind) if data.size else np.zeros(0, kind)

        for name in self.SEQUENCES:
            parts = zip(("header", "low", "high"), (np.int64, np.uint8, np.uint8), strict=True)
            setattr(self, name, EliasFano(*(buffer(f"{name}.{part}", kind) for part, kind in parts)))
        self.shares, self.rests = buffer("shares", np.uint8), buffer("rests", np.uint8)
        self.scale = buffer("scale", np.float64)

    @classmethod
    def write(cls, path: str, context: np.ndarray, word: np.ndarray, count: np.ndarray) -> None:
        """Build a shard from pairs, repeated ones added up; word 0 states the context's total instead."""
        contexts, place = np.unique(context, return_inverse=True)
        totals = np.zeros(len(contexts), np.int64)
        totals[place[word == 0]] = count[word == 0]
        pair = (word > 0) & (count > 0)
        height = int(word.max(initial=0)) + 1
        pairs, where = np.unique(place[pair] * height + word[pair], return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, where, count[pair])
        owner, word = np.divmod(pairs, height)
        pointers = np.searchsorted(owner, np.arange(len(contexts) + 1))
        # Each context's followers go on from the last value of the context before.
        last = np.where(np.diff(pointers) > 0, word[np.maximum(pointers[1:], 1) - 1] if len(word) else 0, 0)
        start = np.cumsum(last) - last
        shares = np.log2((counts - DISCOUNT) / totals[owner])
        with np.errstate(divide="ignore"):
            rests = np.log2(DISCOUNT * np.diff(pointers) / totals)
        finite = np.concatenate([shares, rests[np.isfinite(rests)], [0.0]])
        low, step = finite.min(), max(-finite.min() / (ABSENT - 1), 1e-9)

        def coded(logs: np.ndarray) -> np.ndarray:
            finite = np.isfinite(logs)
            return np.where(finite, np.rint((np.where(finite, logs, low) - low) / step), ABSENT).astype(np.uint8)

        columns = {"shares": coded(shares), "rests": coded(rests), "scale": np.array([low, step])}
        for name, values in zip(cls.SEQUENCES, (contexts, pointers, word + start[owner]), strict=True):
            parts = zip(("header", "low", "high"), EliasFano.of(values).buffers(), strict=True)
            columns |= {f"{name}.{part}": data for part, data in parts}
        batch = pa.record_batch({name: pa.array([data.tobytes()], pa.large_binary()) for name, data in columns.items()})
        system, inner = pyarrow.fs.FileSystem.from_uri(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        with system.open_output_stream(inner) as sink, pa.ipc.new_file(sink, batch.schema) as file:
            file.write_batch(batch)

    def codes(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Coded share of each word after its context; for word 0 the coded rest. ``ABSENT`` where there is none."""
        heads = np.flatnonzero(np.diff(context, prepend=-1))
        place, known = self.contexts.successor(context[heads])
        place = np.minimum(place, self.contexts.count - 1)
        begin, end = self.pointers.values(place), self.pointers.values(place + 1)
        start = np.where(begin > 0, self.followers.values(np.maximum(begin - 1, 0)) if self.followers.count else 0, 0)
        of_head = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(context)))
        found, equal = self.followers.successor(start[of_head] + word)
        equal &= known[of_head] & (found < end[of_head]) & (found >= begin[of_head]) & (word > 0)
        codes = np.full(len(context), ABSENT, np.uint8)
        codes[equal] = self.shares[found[equal]]
        rest = (word == 0) & known[of_head]
        codes[rest] = self.rests[place[of_head[rest]]]
        return codes


def answers(asked: DataFrame, folder: str) -> DataFrame:
    """Builds every shard below ``folder`` from the blocks' pairs, and answers the blocks from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, 1):
            contexts = [unpack_rising(data) for data in group.column(2).to_pylist()]
            words, counts = ([unpack(data) for data in group.column(i).to_pylist()] for i in (3, 4))
            path = f"{folder}/{group.column(0)[0].as_py():08d}-{uuid.uuid4().hex}.arrow"
            TrieShard.write(path, *map(np.concatenate, (contexts, words, counts)))
            shard = TrieShard(path)
            codes = [shard.codes(*pair).tobytes() for pair in zip(contexts, words, strict=True)]
            yield pa.record_batch(
                {
                    "block": group.column(1),
                    "shard": group.column(0),
                    "codes": pa.array([zstandard.compress(data, 1) for data in codes], pa.binary()),
                    "low": np.full(group.num_rows, shard.scale[0]),
                    "step": np.full(group.num_rows, shard.scale[1]),
                }
            )

    asked = asked.repartition("shard").sortWithinPartitions("shard")
    return asked.mapInArrow(run, "block long, shard long, codes binary, low double, step double")


def scored(blocks: DataFrame, shards: int, shard_tokens: int, distinct: int, tokens: int, id_type: str) -> DataFrame:
    """One row per text: ``id``, ``held_out``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).select([name for name in batch.schema.names if name != "ids"]).to_pylist()[0]
                block = KnownBlock(row, shards, shard_tokens)
                found = []
                for part in row["answers"] or []:
                    codes = np.frombuffer(zstandard.decompress(part["codes"]), np.uint8)
                    found.append(np.where(codes < ABSENT, np.exp2(part["low"] + part["step"] * codes), 0.0))
                values = np.empty(len(block.order))
                values[block.order] = np.concatenate([*found, np.zeros(0)])
                n_contexts = len(block.contexts)
                rest = np.bincount(block.contexts, values[:n_contexts], len(block.ids))
                rest[block.totals == 0] = 1
                share = np.zeros(len(block.tokens))
                share[block.known] = values[n_contexts:][block.pair_of]
                alone = (block.totals + 1) / (tokens + distinct + 1)
                starts = np.cumsum(block.lengths) - block.lengths
                full = np.log10(share + rest[block.before] * alone[block.tokens])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("ids").slice(at, 1).flatten(),
                        pc.invert(batch.column("learned").slice(at, 1).flatten()),
                        pa.array(block.lengths),
                        pa.array(np.add.reduceat((block.totals > 0)[block.tokens].astype(np.int64), starts)),
                        pa.array(np.add.reduceat(np.log10(alone)[block.tokens], starts)),
                        pa.array(np.add.reduceat(full, starts)),
                    ],
                    names=["id", "held_out", "n_tokens", "n_known", "base_score", "score"],
                )

    return blocks.mapInArrow(run, f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts that aren't held out.

    Words lie between ASCII white space, A-Z count as a-z, and every text ends with an
    end token. ``held_out`` is a condition on the row; null counts as false, and
    without it the model learns from all texts. A shard of the model holds what was
    learned from about ``shard_tokens`` tokens.

    Columns: ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that were
    learned), ``train_tokens`` (all learned), ``base_score`` (by single words' counts,
    with one added) and ``score``. A null or empty text is an end token alone. Repeated
    rows are learned and scored each time; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    outside = F.coalesce(held_out, F.lit(False)) if held_out is not None else F.lit(False)
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), (~outside).alias("learned"))
    rows = rows.select(F.col(id_col).alias("id"), "text", "learned")
    blocks = written(token_blocks(rows, id_type), "token-blocks")
    shards = max(1, -(-(blocks.agg(F.sum("n_tokens")).first()[0] or 0) // shard_tokens))

    words = written(vocabulary(blocks, shards), "vocabulary")
    distinct, tokens = words.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    of_block = words.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "ids", "totals"))).alias("vocabulary"))
    known = blocks.drop("words", "counts", "n_tokens").join(of_block, "block")

    pairs = written(answers(questions(known.drop("ids"), shards, shard_tokens), new_folder(spark, "ngram-trie")), "pair-answers")
    of_block = pairs.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "codes", "low", "step"))).alias("answers"))
    result = scored(known.join(of_block, "block", "left"), shards, shard_tokens, distinct, tokens, id_type)
    return result.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
