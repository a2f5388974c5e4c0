"""Packing documents into few fixed-size training sequences.

Spark turns documents into pieces of at most ``capacity`` tokens and counts
the pieces of each length. These counts, at most ``capacity`` numbers however
large the corpus, are all that the search needs. It completes one sequence
after another, starting from a best-fit plan, around the longest piece left: it enumerates the fillings of the
remaining room that no other filling dominates, tightest first, and repeats the
chosen pattern as often as the counts allow. Where that leads to no better plan
than the best known one, because too much room is wasted, it goes back and
takes the next filling, until a plan meets the lower bound or none are left. Spark finally deals the pieces of each length out to
the places that the plan has for that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.storage import written
from rosterlens.llm.tokenization import broadcast_tokenizer, fast_encoder, id_bytes

CAPACITY = 1024
# Fillings that the search may look at before it settles for the best plan so far.
SEARCH_STEPS = 20_000

Plan = list[tuple[tuple[int, ...], int]]  # patterns of lengths, with their repetitions


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For each threshold, pieces longer than the capacity less it need a
    sequence of their own, and those over half of it share with none of their
    kind; only their room is left for pieces of at least the threshold.
    """
    number = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        number[length] = n
    many, total = np.cumsum(number), np.cumsum(number * np.arange(capacity + 1))
    half, best = capacity // 2, 0
    for low in range(half + 1):
        alone = many[capacity] - many[capacity - low]
        upper = capacity - low
        large = max(0, many[upper] - many[half])
        room = large * capacity - max(0, total[upper] - total[half])
        small = total[half] - (total[low - 1] if low else 0)
        best = max(best, int(alone + large + max(0, -(-(small - room) // capacity))))
    return best


def reachable(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """For each ``i``, a number whose bit ``n`` says whether pieces of the first ``i`` lengths can fill exactly ``n`` places."""
    within, sums = (1 << (room + 1)) - 1, [1]
    for length in lengths:
        reached, many, step = sums[-1], min(counts[length], room // length), 1
        while many:
            step = min(step, many)
            reached |= reached << (step * length)
            many, step = many - step, 2 * step
        sums.append(reached & within)
    return sums


def dominated(filling: tuple[int, ...], spare: int, waste: int) -> bool:
    """Whether a spare piece could take the place of smaller ones, or of none, without exceeding the room.

    Any plan with ``filling`` can then be turned into one with the larger piece,
    which is no longer. Bit ``n`` of ``spare`` says that a piece of length ``n`` is left over.
    """
    single, several = 0, 0  # sums of one piece, and of two or more
    for length in filling:
        several |= (single | several) << length
        single |= 1 << length
    looser, width = (1 | single | several) << 1, 1  # sums that a piece of this length exceeds by 1 to `waste`
    if not waste:
        looser = 0
    while width < waste:
        step = min(width, waste - width)
        looser |= looser << step
        width += step
    return bool(spare & (several | looser))


def fillings(lengths: list[int], counts: dict[int, int], room: int) -> Iterator[tuple[int, ...] | None]:
    """All undominated fillings of ``room``, the tightest first and of these the ones with the largest pieces.

    ``lengths`` are those left, ascending. None stands for a dominated filling passed over.
    """
    usable = [length for length in lengths[: bisect_right(lengths, room)] if counts[length]]
    sums = reachable(usable, counts, room)
    present = sum(1 << length for length in usable)

    def exactly(target: int, i: int) -> Iterator[tuple[int, ...]]:
        if not target:
            yield ()
        while target and sums[i] >> target & 1:
            i -= 1
            length = usable[i]
            for n in range(min(counts[length], target // length), 0, -1):
                if sums[i] >> (target - n * length) & 1:
                    for others in exactly(target - n * length, i):
                        yield (length,) * n + others

    for target in range(sums[-1].bit_length() - 1, -1, -1):
        for filling in exactly(target, len(usable)):
            used_up = sum(1 << length for length in set(filling) if filling.count(length) == counts[length])
            yield None if dominated(filling, present ^ used_up, room - target) else filling


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing: each piece goes where it leaves the least room.

    Sequences with equal contents are handled together.
    """
    rooms = [(capacity, ())]  # ascending by room; those not yet begun come last
    number = {}
    for length in sorted(counts, reverse=True):
        left, at = counts[length], bisect_left(rooms, (length,))
        while left:
            room, pattern = rooms[at]
            fit = room // length
            there = number.get(pattern, left)
            # As many sequences as can be filled with this length, or a last one with fewer pieces.
            pieces, times = (fit, min(there, left // fit)) if left >= fit else (left, 1)
            if pattern:
                number[pattern] -= times
                if not number[pattern]:
                    del rooms[at], number[pattern]
            grown = (*pattern, *[length] * pieces)
            if grown not in number:
                insort(rooms, (capacity - sum(grown), grown))
            number[grown] = number.get(grown, 0) + times
            left -= pieces * times
            at = bisect_left(rooms, (length,))
    return list(number.items())


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> Plan:
    """Patterns that use up ``counts`` (pieces by length) in few sequences.

    The plan is the shortest one there is, unless the search ends after
    ``steps`` fillings; it is then no longer than that of :func:`best_fit`.
    """
    counts = {length: n for length, n in counts.items() if n}
    bound = least_sequences(counts, capacity)
    best = best_fit(counts, capacity)
    best_size = sum(times for _, times in best)

    def choices(left: dict[int, int]) -> Iterator[tuple[tuple[int, ...], int] | None]:
        """Patterns around the longest piece, each as often as possible and then once."""
        lengths = sorted(left)
        longest = lengths[-1]
        rest = left | {longest: left[longest] - 1}
        for filling in fillings(lengths, rest, capacity - longest):
            if filling is None:
                yield None
                continue
            pattern = (longest, *filling)
            times = min(left[length] // n for length, n in Counter(pattern).items())
            yield pattern, times
            if times > 1:
                yield pattern, 1

    # Each entry: the choices not yet tried, what is left, the plan so far as a linked list, its sequences, the tokens left.
    total = sum(length * n for length, n in counts.items())
    entered, found = [(choices(counts), counts, None, 0, total)] if counts else [], None
    while entered and best_size > bound and steps > 0:
        steps -= 1
        others, left, plan, size, tokens = entered[-1]
        choice = next(others, ())
        if not choice:
            if choice is not None:
                entered.pop()
            continue
        pattern, times = choice
        size, tokens = size + times, tokens - times * sum(pattern)
        if size + -(-tokens // capacity) >= best_size:
            if times == 1:
                entered.pop()  # looser fillings waste even more
        elif tokens:
            used = Counter(pattern)
            left = {length: rest for length, n in left.items() if (rest := n - times * used[length])}
            entered.append((choices(left), left, (choice, plan), size, tokens))
        else:
            found, best_size = (choice, plan), size
    if found:
        best = []
        while found:
            choice, found = found
            best.append(choice)
        best.reverse()
    return best


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 2,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, ``end_id`` included.

    Longer documents have full pieces and, before them, the remainder. Columns:
    ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), with ``keep_ids`` also ``ids``
    (these bytes), and ``task`` and ``rank``, which number the pieces of each
    length within the task that made them.
    """
    shared = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, ranks = fast_encoder(shared.value), id_bytes([end_id]), defaultdict(int)
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows, source = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "").astype("<u4").tobytes() + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    part = ids[4 * start : 4 * stop]
                    length = stop - start
                    source.append(row)
                    rows.append((piece, start, length, zlib.crc32(part), task, ranks[length], part if keep_ids else None))
                    ranks[length] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [pa.int32(), *[pa.int64()] * 5, pa.binary()][: 6 + keep_ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *map(pa.array, columns, types)],
                names=[id_col, "piece", "start", "length", "ids_crc32", "task", "rank", "ids"][: 7 + keep_ids],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, task long, rank long"
    return docs.select(id_col, text_col).mapInArrow(run, schema + ", ids binary" * keep_ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 2,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    One row per piece of a document, as :func:`tokenized_pieces` names them,
    with ``sequence_id`` and ``offset``, its place there. The pieces of a
    sequence follow one another without gaps. A null or empty text is a
    document of one token, the end; repeated rows are packed each time.
    """
    pieces = written(tokenized_pieces(docs, tokenizer_path, capacity, end_id, keep_ids, id_col, text_col), "pieces")
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # One row per length and task: pieces of a length are numbered through without gathering them.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = written(made.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "lengths")
    counts = {row.length: row.n for row in numbered.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, sequences = [], 0
    for pattern, times in plan_sequences(counts, capacity):
        offset = 0
        for length in pattern:
            places.append((length, times, sequences, offset))
            offset += length
        sequences += times
    first, runs = defaultdict(int), []
    for length, times, sequence, offset in places:
        runs.append((length, first[length], first[length] + times, sequence, offset))
        first[length] += times
    # Thousands of runs at most: each uses up a length, and there are no more than `capacity` of them.
    plan = docs.sparkSession.createDataFrame(
        runs, "run_length long, run_from long, run_to long, run_sequence long, run_offset long"
    )
    slot = F.col("rank") + F.col("before")
    inside = (F.col("length") == F.col("run_length")) & (slot >= F.col("run_from")) & (slot < F.col("run_to"))
    return (
        pieces.join(numbered.drop("n"), ["length", "task"])
        .join(F.broadcast(plan), inside)
        .select(
            *[name for name in pieces.columns if name not in ("task", "rank")],
            (F.col("run_sequence") + slot - F.col("run_from")).alias("sequence_id"),
            F.col("run_offset").alias("offset"),
        )
    )
