"""Near-duplicate vectors by random-hyperplane hashing.

The sides of random hyperplanes that a vector lies on make its code in each of
several tables. Vectors with the same label and code meet in a bucket, where
their cosines are computed in double precision. How many planes a table has
follows from the number of vectors, so buckets stay small; how many tables
there are, from the wanted recall. Links are counted in the first table where
both vectors meet, which each pair can tell from its codes, so pairs are never
emitted or deduplicated; of the links themselves only a spanning forest of
each bucket leaves its task. Equal vectors are collapsed beforehand, and large
buckets are split into blocks that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.components import connected_components
from rosterlens.llm.storage import written
from rosterlens.llm.streams import whole_groups

# Share of links, at the least cosine, that all tables may miss.
MISSED = 1e-7
BUCKET_ROWS = 32
BLOCK_ROWS = 1024


def tables_for(rows: int, cosine: float) -> tuple[int, int]:
    """Planes per table and number of tables for ``rows`` vectors that may share a label."""
    planes = min(32, max(4, round(log2(max(1, rows) / BUCKET_ROWS))))
    together = (1 - acos(cosine) / pi) ** planes
    return planes, ceil(log(MISSED) / log(1 - together))


def prepared(vectors: DataFrame) -> DataFrame:
    """``id`` and, where a vector can link, ``group`` (hash of label and dimension), ``digest`` and ``vector``.

    ``vector`` holds the components' doubles. It is null, like ``group`` and
    ``digest``, for null labels and for vectors that are null, zero or not finite.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for values, label in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                usable = values.is_valid and label is not None and not values.values.null_count
                vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64) if usable else np.zeros(0)
                if np.isfinite(vector).all() and vector.any():
                    name = f"{len(vector)}:{label}".encode()
                    group = int.from_bytes(blake2b(name, digest_size=8).digest(), "little", signed=True)
                    rows.append((group, blake2b(name + vector.tobytes(), digest_size=16).digest(), vector.tobytes()))
                else:
                    rows.append((None, None, None))
            columns = zip(*rows, strict=True) if rows else [(), (), ()]
            types = pa.int64(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, types)], names=["id", "group", "digest", "vector"]
            )

    return vectors.mapInArrow(run, "id long, group long, digest binary, vector binary")


def coded(distinct: DataFrame, planes: int, tables: int) -> DataFrame:
    """``id``, ``copies``, ``vector``, ``codes`` (one 32-bit number per table) and ``buckets`` (one hash per table)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = {}
        for batch in batches:
            codes, buckets = [], []
            for group, data in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                vector = np.frombuffer(data)
                if len(vector) not in hyperplanes:
                    hyperplanes[len(vector)] = np.random.default_rng(1).standard_normal((tables * planes, len(vector)))
                sides = (hyperplanes[len(vector)] @ vector > 0).reshape(tables, planes)
                code = (sides @ (1 << np.arange(planes))).astype(np.uint32)
                codes.append(code.tobytes())
                mixed = (code.astype(np.uint64) << np.uint64(32)) + np.arange(tables, dtype=np.uint64)
                mixed = (mixed ^ np.uint64(group % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
                buckets.append((mixed ^ (mixed >> np.uint64(31))).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i) for i in (0, 1, 3)),
                    pa.array(codes, pa.binary()),
                    pa.array(buckets, pa.list_(pa.int64())),
                ],
                names=["id", "copies", "vector", "codes", "buckets"],
            )

    return distinct.select("id", "copies", "group", "vector").mapInArrow(
        run, "id long, copies long, vector binary, codes binary, buckets array<long>"
    )


def linked(rows: DataFrame, cosine: float) -> DataFrame:
    """Links found within each cell of a bucket.

    One row for each vector with a link: ``id``, ``n_links`` (copies of the
    vectors that it first meets here) and ``root``, a vector it is connected to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, 2):
            if group.num_rows == 1:
                continue
            block, table = group.column(2).to_numpy(), group.column(3)[0].as_py()
            ids, copies = (group.column(i).to_numpy() for i in (4, 5))
            vectors = np.frombuffer(b"".join(group.column(6).to_pylist())).reshape(len(ids), -1)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
            one, other = np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))
            if len(np.unique(block)) > 1:  # a cell of two blocks: others have the pairs within them
                across = block[one] != block[other]
                one, other = one[across], other[across]
            codes = np.frombuffer(b"".join(group.column(7).to_pylist()), np.uint32).reshape(len(ids), -1)[:, :table]
            new = np.concatenate(
                [~(codes[one[at : at + 65536]] == codes[other[at : at + 65536]]).any(axis=1) for at in range(0, len(one), 65536)]
                or [np.zeros(0, bool)]
            )
            one, other = one[new], other[new]
            if not len(one):
                continue
            n_links = np.bincount(one, copies[other], len(ids)) + np.bincount(other, copies[one], len(ids))
            root, before = np.arange(len(ids)), None
            while before is None or (root != before).any():
                before = root.copy()
                np.minimum.at(root, one, before[other])
                np.minimum.at(root, other, before[one])
                root = root[root]
            some = np.flatnonzero(n_links)
            yield pa.record_batch(
                {"id": ids[some], "n_links": n_links[some].astype(np.int64), "root": ids[root[some]]}
            )

    return rows.mapInArrow(run, "id long, n_links long, root long")


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Groups of vectors of the same label linked by a cosine of at least ``cosine``.

    Columns: ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable, the vector's own included) and
    ``kept`` (whether that is the vector itself). Null labels, and vectors that
    are null, zero, of another dimension or hold null or non-finite components,
    link with nothing. Rows with a null id are left out; rows that repeat an id
    count as vectors of their own.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), vector_col, label_col).filter("id is not null")
    ready = written(prepared(vectors), "vectors")
    classes = ready.filter("digest is not null").groupBy("digest", "group", "vector")
    classes = written(classes.agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    largest = classes.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    codes = written(coded(classes, *tables_for(largest, cosine)), "codes")

    bucketed = codes.select("id", "copies", "vector", "codes", F.posexplode("buckets").alias("table", "bucket"))
    # Buckets too large for one task are dealt out in blocks, each pair of which meets in a cell.
    large = codes.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    large = written(large.filter(F.col("count") > BLOCK_ROWS), "large")
    split = bucketed.join(large, "bucket", "left")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_ROWS)
    split = split.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    cells = split.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.least("block", "partner") * F.col("blocks") + F.greatest("block", "partner")
    cells = cells.select("bucket", cell.alias("cell"), "block", "table", "id", "copies", "vector", "codes")
    met = cells.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
    links = written(linked(met, cosine), "links")

    components = connected_components(links, "id", "root")
    counted = classes.select("digest", "id", "copies").join(
        links.groupBy("id").agg(F.sum("n_links").alias("others")), "id", "left"
    )
    counted = counted.join(components, "id", "left").select(
        "digest",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", "id")
    return ready.select("id", "digest").join(counted, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
