"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Each text becomes a set of hashed word shingles and a signature of its
   minima under ``HASHES`` hash functions. Documents with equal sets form a
   class; one of them stands for it from here on.
2. The forest: ``TREES`` sorted orders of all signatures, each led by other
   positions. Spark sorts them as byte strings over ranges, so a dense region
   is cut at deeper prefixes, where its rows differ, and never meets in one
   task. Neighbours in an order share the longest prefixes: those that agree
   in the leading positions are the first candidates.
3. Candidates whose remaining signature agrees well enough are confirmed on
   their full sets, and confirmed links are joined into components.
4. A second pass over the forest looks at all pairs of a region that are still
   in different components, so nothing hides behind a closer neighbour. Large
   groups of loosely similar texts have very many such pairs. They are never
   emitted: the texts concerned meet by region, where their full sets are
   compared, and only a spanning forest of the links found leaves.
5. Regions too long for one task are cut into runs. Texts of cut regions are
   searched once more, exactly: two texts that are similar enough share one of
   their rarest shingles, so those with such a shingle in common are compared.

A pair of similarity 0.8 shares the leading positions of some tree with a
probability of 0.999999; the more alike, the surer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.components import connected_components
from rosterlens.llm.storage import written
from rosterlens.llm.streams import whole_groups
from rosterlens.llm.tokenization import Cache

LEADING = 3
TREES = 20
HASHES = LEADING * TREES
# Further positions in a sorted key, one byte each.
TRAILING = 28
KEY_BYTES = 1 + 4 * LEADING + TRAILING
REGION_BYTES = 1 + 4 * LEADING
# Trailing positions that must agree. At similarity 0.8, 22 do on average; fewer than 13 with probability 1e-5.
AGREEING = 13
# Rows of a region compared with one another; longer regions are cut, which deepens their prefixes.
REGION_ROWS = 4096
# Most texts on either side of a comparison of texts that share a rare shingle, and of one matrix product in it.
SIDE_ROWS = 8192
PRODUCT_ROWS = 2048
# Shingles are counted by the leading bits of their hashes.
COUNTED_BITS = 20
_RANDOM = np.random.default_rng(1)
# The hash functions x -> (x ^ offset) * factor, each a permutation of 32-bit numbers.
OFFSETS = _RANDOM.integers(0, 2**32, HASHES, np.uint32)
FACTORS = _RANDOM.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Size of the bitmap that picks documents by id: 8 MB.
BITMAP_BITS = 1 << 26
# Regions with more alike pairs than so many per row are compared as a whole.
PAIRS_PER_ROW = 4


_WORDS = Cache(xxhash.xxh3_64_intdigest)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    Words lie between ASCII white space; A-Z count as a-z. A shorter text is
    one shingle; without words there is none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    if not words:
        return hashes
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        mixed = (mixed ^ hashes[at : at + len(mixed)]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    values = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 4096):
        part = values[at : at + 4096]
        least = np.minimum(least, ((part[:, None] ^ OFFSETS) * FACTORS).min(axis=0))
    return least


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the set and ``signature``; the last two null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signs = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), size)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found) if len(found) else None)
                signs.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signs, pa.binary())],
                names=["id", "n_shingles", "digest", "signature"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, digest binary, signature binary")


def forest(signed: DataFrame) -> DataFrame:
    """Every signature once per tree: ``key``, ``id``, ``n_shingles``, ``component``; sorted by key over ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            signs = np.frombuffer(b"".join(batch.column(3).to_pylist()), "<u4").reshape(rows, HASHES)
            keys = np.empty((TREES, rows, KEY_BYTES), np.uint8)
            for tree in range(TREES):
                turned = np.roll(signs, -LEADING * tree, axis=1)
                keys[tree, :, 0] = tree
                keys[tree, :, 1:REGION_BYTES] = np.ascontiguousarray(turned[:, :LEADING]).view(np.uint8).reshape(rows, -1)
                keys[tree, :, REGION_BYTES:] = turned[:, LEADING : LEADING + TRAILING].astype(np.uint8)
            flat = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(KEY_BYTES), TREES * rows, [None, pa.py_buffer(keys.tobytes())]
            )
            repeated = pa.array(np.tile(np.arange(rows), TREES))
            yield pa.RecordBatch.from_arrays(
                [flat.cast(pa.binary()), *[batch.column(i).take(repeated) for i in range(3)]],
                names=["key", "id", "n_shingles", "component"],
            )

    rows = signed.select("id", "n_shingles", "component", "signature").mapInArrow(
        run, "key binary, id long, n_shingles long, component long"
    )
    return rows.repartitionByRange("key").sortWithinPartitions("key")


def _alike(keys: np.ndarray, others: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    agreeing = (keys[..., REGION_BYTES:] == others[..., REGION_BYTES:]).sum(axis=-1)
    return (agreeing >= AGREEING) & (100 * np.minimum(sizes, other_sizes) >= percent * np.maximum(sizes, other_sizes))


def _adjacent(keys, ids, sizes, components, percent):
    """Adjacent rows of one region that look alike, and, paired with itself, every row that may have others in its region."""
    same = (keys[1:, :REGION_BYTES] == keys[:-1, :REGION_BYTES]).all(axis=1)
    near = np.flatnonzero(same & _alike(keys[1:], keys[:-1], sizes[1:], sizes[:-1], percent))
    one, other = ids[near], ids[near + 1]
    # At either end the region may go on elsewhere.
    met = np.unique(ids[np.concatenate([[True], same]) | np.concatenate([same, [True]])])
    yield pa.record_batch(
        {"a": np.concatenate([np.minimum(one, other), met]), "b": np.concatenate([np.maximum(one, other), met])}
    )


def _apart(keys, ids, sizes, components, percent):
    """Rows of each region that look like a row of another component."""
    same = (keys[1:, :REGION_BYTES] == keys[:-1, :REGION_BYTES]).all(axis=1)
    cuts = np.flatnonzero(~same) + 1
    mixed = np.concatenate([[0], np.cumsum(same & (components[1:] != components[:-1]))])
    for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
        if mixed[end - 1] == mixed[start]:
            continue  # one component: nothing is left to find
        there, involved = slice(start, end), np.zeros(end - start, bool)
        names, counts = np.unique(components[there], return_counts=True)
        pairs, n_pairs = [], 0
        for row in start + np.flatnonzero(components[there] != names[counts.argmax()]):
            found = _alike(keys[there], keys[row], sizes[there], sizes[row], percent)
            found &= components[there] != components[row]
            involved |= found
            involved[row - start] |= found.any()
            n_pairs += int(found.sum())
            if n_pairs <= PAIRS_PER_ROW * (end - start):
                others = ids[there][found]
                pairs.append((np.minimum(others, ids[row]), np.maximum(others, ids[row])))
        if n_pairs <= PAIRS_PER_ROW * (end - start):
            one, other = (np.concatenate([*side, np.zeros(0, np.int64)]) for side in (zip(*pairs, strict=True) if pairs else ((), ())))
            missing = pa.nulls(len(one), pa.int64())
            yield pa.record_batch({"block": missing, "id": one, "component": missing, "run": missing, "other": other})
            continue
        block = xxhash.xxh3_64_intdigest(keys[start].tobytes() + ids[start].tobytes()) >> 1
        n = int(involved.sum())
        yield pa.record_batch(
            {
                "block": np.full(n, block, np.int64),
                "id": ids[there][involved],
                "component": components[there][involved],
                "run": pa.nulls(n, pa.int64()),
                "other": pa.nulls(n, pa.int64()),
            }
        )


def _edges(keys, ids, components, run):
    """The first and the last region of a run, which may go on in other runs."""
    first = (keys[:, :REGION_BYTES] == keys[0, :REGION_BYTES]).all(axis=1)
    last = (keys[:, :REGION_BYTES] == keys[-1, :REGION_BYTES]).all(axis=1)
    for there in [first] if first[-1] else [first, last]:
        region = xxhash.xxh3_64_intdigest(keys[there.argmax(), :REGION_BYTES].tobytes()) >> 1
        n = int(there.sum())
        yield pa.record_batch(
            {
                "block": np.full(n, region, np.int64),
                "id": ids[there],
                "component": components[there],
                "run": np.full(n, run, np.int64),
                "other": pa.nulls(n, pa.int64()),
            }
        )


def scanned(sorted_forest: DataFrame, percent: int, across: bool) -> DataFrame:
    """Pairs ``a`` < ``b`` of neighbours in some tree whose signatures agree; with ``a`` = ``b``, rows that aren't alone in all trees.

    With ``across``, instead the rows (``block``, ``id``, ``component``, ``run``) of each region
    that agree with a row of another component; ``run`` is null. Where only few pairs do, these
    are given instead, as ``id`` and ``other``. Besides, with their ``run``, all rows of regions
    that may go on in another run.
    """
    found = _apart if across else _adjacent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = None, TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
            rows = [keys, *[batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3)]]
            if held:
                rows = [np.concatenate(pair) for pair in zip(held, rows, strict=True)]
            # The last region may go on in the next batch.
            last = rows[0][-1, :REGION_BYTES]
            begun = len(rows[0]) - 1
            while begun and (rows[0][begun - 1, :REGION_BYTES] == last).all() and len(rows[0]) - begun < REGION_ROWS:
                begun -= 1
            held = [column[begun:] for column in rows]
            done = begun + (not across)  # neighbours may lie on either side of a cut
            if done > 1:
                yield from found(*[column[:done] for column in rows], percent)
            if across and done:
                yield from _edges(rows[0][:done], rows[1][:done], rows[3][:done], number)
                number += 1
        if held and across:
            yield from _edges(held[0], held[1], held[3], number)
        if held and len(held[0]) > 1:
            yield from found(*held, percent)

    if across:
        return sorted_forest.mapInArrow(run, "block long, id long, component long, run long, other long")
    return sorted_forest.mapInArrow(run, "a long, b long").distinct()


def id_bitmap(ids: DataFrame) -> np.ndarray:
    """One bit for each value of the ids' hashes, of fixed size."""
    place = F.pmod(F.xxhash64("id"), F.lit(BITMAP_BITS))
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    rows = parts.toArrow().to_pylist()
    size = max((len(row["bits"]) for row in rows), default=0)
    bits = np.zeros((BITMAP_BITS // 8 // size + 2 if size else 1, size or 1), np.uint8)
    for row in rows:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


def shingle_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id`` and ``shingles`` (their bytes) of the documents named in ``ids``, and of a few others.

    A bitmap of the ids goes to the documents, so texts are read where they lie and not
    shuffled. Documents whose ids share a bit with one of ``ids`` are not wanted, but do no
    harm in joins.
    """
    bitmap = id_bitmap(ids)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    place = F.pmod(F.xxhash64("id"), F.lit(BITMAP_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            part, bit = (batch.column(i).to_numpy() for i in (2, 3))
            wanted = np.zeros(len(part), bool)
            inside = part < len(bits)
            wanted[inside] = bits[part[inside], bit[inside] >> 3] >> (bit[inside] & 7) & 1
            named = batch.filter(pa.array(wanted))
            sets = [shingles(text.as_py(), size).tobytes() for text in named.column(1)]
            yield pa.RecordBatch.from_arrays([named.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    placed = docs.select("id", "text", F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
    return placed.mapInArrow(run, "id long, shingles binary")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    named = pairs.select(F.col("a").alias("id")).unionAll(pairs.select("b"))
    sets = written(shingle_sets(docs, named, size), "sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    paired = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b"
    )
    return paired.select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def shared_shingles(sets: list[np.ndarray], first: int | None = None) -> np.ndarray:
    """How many shingles each pair of sets has in common; with ``first``, each of so many sets with each later one."""
    values, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1  # shingles of one set only need no column
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    common = counts[where] > 1
    owner, column = owner[common], column[where[common]]
    one, other = slice(first), slice(first or 0, None)
    total = np.zeros((len(range(len(sets))[one]), len(range(len(sets))[other])), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 2048):
        part = (column >= start) & (column < start + 2048)
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[part], column[part] - start] = 1
        total += held[one] @ held[other].T
    return total


def links_across(rows: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the components of each block's rows, confirmed on their full sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, 1):
            ids = block.column(1).to_numpy()
            names, root = np.unique(block.column(2).to_numpy(), return_inverse=True)
            sets = [np.frombuffer(data, np.uint64) for data in block.column(3).to_pylist()]
            sizes = np.array(list(map(len, sets)))
            both = shared_shingles(sets)
            alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
            one, other = np.nonzero(alike & (root[:, None] < root))
            # Of several links between two components, one is enough.
            _, first = np.unique(root[one] * len(names) + root[other], return_index=True)
            yield pa.record_batch({"a": ids[one[first]], "b": ids[other[first]]})

    sets = shingle_sets(docs, rows.select("id"), size)
    met = rows.join(sets, "id").select("block", "id", "component", "shingles")
    return met.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def texts_of_cut_regions(apart: DataFrame) -> DataFrame:
    """``id`` and ``component`` of texts in regions that lie in several runs and hold several components."""
    cut = apart.filter("run is not null")
    regions = cut.groupBy("block").agg(
        (F.min("run") < F.max("run")).alias("cut"), (F.min("component") < F.max("component")).alias("mixed")
    )
    return cut.join(regions.filter("cut and mixed"), "block", "left_semi").select("id", "component").distinct()


def shingle_levels(sets: DataFrame) -> np.ndarray:
    """How frequent shingles are, as a power of two, by the leading bits of their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for data in batch.column(0):
                found = np.frombuffer(data.as_buffer(), np.uint64) >> np.uint64(64 - COUNTED_BITS)
                np.add.at(counts, found.astype(np.int64), 1)
        places = np.flatnonzero(counts)
        yield pa.record_batch({"place": places, "n": counts[places]})

    counts = sets.select("shingles").mapInArrow(count, "place long, n long").groupBy("place")
    rows = counts.agg(F.ceil(F.log2(F.sum("n"))).cast("byte").alias("level")).toArrow()
    levels = np.zeros(1 << COUNTED_BITS, np.uint8)
    levels[rows["place"].to_numpy()] = rows["level"].to_numpy()
    return levels


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each text: ``shingle``, ``id``, ``component``, ``rarest``.

    Of two texts similar enough, the longer has one of these in common with the
    ``rarest`` ones of the shorter, as too few shingles would be left otherwise.
    """
    levels = shingle_levels(sets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(batch.column(2)):
                found = np.frombuffer(data.as_buffer(), np.uint64)
                n = len(found)
                order = np.argsort(levels[(found >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)], kind="stable")
                rare = found[order[: n + 1 + -percent * n // 100]]
                yield pa.record_batch(
                    {
                        "shingle": rare.view(np.int64),
                        "id": np.full(len(rare), batch.column(0)[row].as_py()),
                        "component": np.full(len(rare), batch.column(1)[row].as_py()),
                        "rarest": np.arange(len(rare)) < n + 1 + -2 * percent * n // (100 + percent),
                    }
                )

    columns = sets.select("id", "component", "shingles")
    return columns.mapInArrow(run, "shingle long, id long, component long, rarest boolean")


def links_by_rare_shingles(texts: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between components of ``texts``: all that the similarity of full sets gives, or others that join the same."""
    sets = written(shingle_sets(docs, texts.select("id"), size).join(texts, "id"), "cut-sets")
    rare = written(rare_shingles(sets, percent), "rare")
    groups = rare.groupBy("shingle").agg(
        F.count("*").alias("n"),
        F.expr("bit_xor(xxhash64(id, rarest))").alias("members"),
        (F.max("rarest") & (F.min("component") < F.max("component"))).alias("open"),
    )
    # Shingles with the same texts need one comparison.
    groups = groups.filter("open").groupBy("n", "members").agg(F.min("shingle").alias("shingle"))
    groups = groups.select("shingle", F.ceil(F.col("n") / SIDE_ROWS).alias("sides"))
    # Texts of a frequent shingle are dealt to sides, and each two sides meet in a block.
    met = rare.join(groups, "shingle").withColumn("side", F.expr("pmod(xxhash64(id), sides)"))
    met = met.withColumn("other", F.explode(F.expr("sequence(0L, sides - 1)")))
    low, high = F.least("side", "other"), F.greatest("side", "other")
    met = met.select(F.xxhash64("shingle", low, high).alias("block"), (F.col("side") > low).alias("second"), "id", "rarest")
    met = met.join(sets, "id").select("block", "id", "component", "second", "rarest", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, 1):
            # Rows of one component next to one another: most products of a large component can be left out.
            block = block.take(np.argsort(block.column(2).to_numpy(), kind="stable"))
            ids, root = block.column(1).to_numpy(), block.column(2).to_numpy()
            second, rarest = (block.column(i).to_numpy(zero_copy_only=False) for i in (3, 4))
            sets = [np.frombuffer(data.as_buffer(), np.uint64) for data in block.column(5)]
            sizes = np.array(list(map(len, sets)))
            ones = np.flatnonzero(~second)
            others = np.flatnonzero(second) if second.any() else ones
            for i in range(0, len(ones), PRODUCT_ROWS):
                for j in range(0 if second.any() else i, len(others), PRODUCT_ROWS):
                    one, other = ones[i : i + PRODUCT_ROWS], others[j : j + PRODUCT_ROWS]
                    if not (rarest[one].any() or rarest[other].any()) or len({*root[one], *root[other]}) == 1:
                        continue
                    both = shared_shingles([sets[row] for row in (*one, *other)], len(one))
                    alike = 100 * both >= percent * (sizes[one][:, None] + sizes[other] - both)
                    a, b = np.nonzero(alike & (root[one][:, None] != root[other]))
                    # Of several links between two components, one is enough.
                    _, first = np.unique(np.stack([root[one[a]], root[other[b]]]), axis=1, return_index=True)
                    yield pa.record_batch({"a": ids[one[a[first]]], "b": ids[other[b[first]]]})

    return met.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    Shingles are runs of ``size`` words. Columns: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, the document's own
    included) and ``kept`` (whether that is the document itself). Texts that
    are null or have no words are linked with nothing. Rows with a null id are
    left out; rows that repeat an id are judged one by one.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    signed = written(signatures(docs, size), "signatures")
    classes = signed.filter("digest is not null").groupBy("digest").agg(F.min("id").alias("class"))
    classes = written(classes, "classes")
    distinct = signed.join(classes, ["digest"]).filter("id = class").dropDuplicates(["digest"])
    distinct = written(distinct.withColumn("component", F.col("id")).drop("class", "digest"), "distinct")

    first = written(scanned(forest(distinct), percent, across=False), "neighbours")
    compared = first.filter("a != b")
    links = written(confirmed(compared, docs, size, percent), "confirmed")
    found = connected_components(links)
    met = distinct.join(first.filter("a = b").select(F.col("a").alias("id")), "id", "left_semi")
    labelled = met.drop("component").join(found, "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    apart = written(scanned(forest(labelled), percent, across=True), "apart")
    pairs = apart.filter("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()
    pairs = pairs.filter("a != b").join(compared, ["a", "b"], "left_anti")
    more = confirmed(pairs, docs, size, percent)
    more = more.unionAll(links_across(apart.filter("run is null and other is null"), docs, size, percent))
    more = written(more, "across")
    cut = written(texts_of_cut_regions(apart), "cut")
    if not cut.isEmpty():
        more = more.unionAll(written(links_by_rare_shingles(cut, docs, size, percent), "rare-links"))
    if not more.isEmpty():
        found = connected_components(links.unionAll(more))

    groups = classes.join(found.withColumnRenamed("id", "class"), "class", "left")
    groups = groups.select("digest", F.coalesce("component", "class").alias("component_id"))
    joined = signed.drop("signature").join(groups, "digest", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
