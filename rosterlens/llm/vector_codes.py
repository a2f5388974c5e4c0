"""Short codes for vectors: each part is replaced by the number of its nearest codebook entry.

Vectors become integers, so every machine finds the same codebooks. Entries are
sought through a coarse grid. For each cell that some part falls into, the
entries that can be nearest anywhere in the cell's box are worked out once, from
their least and greatest distance to the box, and remembered; only these are
compared with the parts in it. The result is that of comparing all entries.

Spark aggregates the parts' sums and counts per entry, so a round of training
sends a few thousand numbers per task, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.storage import written

SCALE = 1024
# Scaled components beyond this are held at it, so that squared distances fit 64 bits.
LARGEST = 1 << 27
CELL_WIDTH = 64
KNOWN_CELLS = 20_000
ROWS_AT_ONCE = 2048


class CodebookGrid:
    """One part's codebook, searched by grid cell."""

    def __init__(self, entries: np.ndarray, width: int = CELL_WIDTH):
        self.entries, self.width = entries, width
        self.known: dict[bytes, np.ndarray] = {}

    def possible(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries can be nearest to a point in its box."""
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        greatest = np.zeros_like(least)
        for axis in range(cells.shape[1]):
            places, of_cell = np.unique(cells[:, axis], return_inverse=True)
            low = places[:, None] * self.width
            below, above = low - self.entries[:, axis], self.entries[:, axis] - (low + self.width - 1)
            least += (np.maximum(np.maximum(below, above), 0) ** 2)[of_cell]
            greatest += (np.maximum(-below, -above) ** 2)[of_cell]
        return least <= greatest.min(axis=1, keepdims=True)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, the lower of equally near ones, and its squared distance."""
        cells, of_part = np.unique(parts // self.width, axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if len(self.known) + len(new) > KNOWN_CELLS:
            self.known.clear()
            new = range(len(keys))
        if len(new):
            self.known.update(zip([keys[i] for i in new], self.possible(cells[new]), strict=True))
        part, entry = np.nonzero(np.stack([self.known[key] for key in keys])[of_part.ravel()])
        distance = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, np.searchsorted(part, np.arange(len(parts))))
        first = np.flatnonzero(distance == least[part])
        first = first[np.unique(part[first], return_index=True)[1]]
        return entry[first], least


def _assigned(batches: Iterator[pa.RecordBatch], column: int, codebooks: np.ndarray):
    """Each batch's rows in small runs: ``(batch, first row, parts, codes, distances)``, part by part in the last three."""
    grids = [CodebookGrid(entries) for entries in codebooks]
    for batch in batches:
        parts = batch.column(column).flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, *codebooks.shape[::2])
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            some = parts[at : at + ROWS_AT_ONCE].swapaxes(0, 1)
            found = [grid.nearest(part) for grid, part in zip(grids, some, strict=True)]
            yield batch, at, some, np.stack([code for code, _ in found]), np.stack([far for _, far in found])


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean, rounded down, of the parts nearest to it."""
    n_parts, n_entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((n_parts, n_entries), np.int64)
        for _, _, parts, codes, _ in _assigned(batches, 0, codebooks):
            for part in range(n_parts):
                np.add.at(sums[part], codes[part], parts[part])
                counts[part] += np.bincount(codes[part], minlength=n_entries)
        used = np.flatnonzero(counts)
        places = (used[:, None] * width + np.arange(width)).ravel()
        yield pa.record_batch({"place": places, "total": sums.ravel()[places], "n": np.repeat(counts.ravel()[used], width)})

    sums = vectors.select("parts").mapInArrow(run, "place long, total long, n long")
    means = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    better = codebooks.copy()
    better.ravel()[means["place"].to_numpy()] = means["total"].to_numpy() // means["n"].to_numpy()
    return better


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``parts`` (whole numbers) of all vectors without null or non-finite components."""

    def whole(x: Column) -> Column:
        return F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")

    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(vector_col).isNotNull() & usable)
    return rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(vector_col, whole).alias("parts"))


def train_codebooks(vectors: DataFrame, n_parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks ``[part, entry, component]`` fitted to the ``parts`` of ``vectors``.

    They start as the vectors with the smallest ids; entries that no part is
    nearest to stay. Raises ValueError where vectors can't be cut into equal parts.
    """
    first = vectors.orderBy("id", "parts").select("parts").limit(entries).collect()
    length = len(first[0].parts) if first else 0
    if length % n_parts or any(len(row.parts) != length for row in first):
        raise ValueError(f"vectors must have one length, a multiple of {n_parts}")
    start = np.array([row.parts for row in first], np.int64).reshape(len(first), n_parts, length // n_parts)
    codebooks = np.ascontiguousarray(start.swapaxes(0, 1))
    for _ in range(rounds if length else 0):
        codebooks = improved(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` (two hex digits per part) and ``error`` (squared distance to what the code stands for)."""
    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, _, codes, distances in _assigned(batches, 2, codebooks):
            rows = batch.slice(at, codes.shape[1])
            written_codes = [code.tobytes().hex() for code in codes.T.astype(np.uint8)]
            columns = [rows.column(0), rows.column(1), pa.array(written_codes), pa.array(distances.sum(axis=0))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "code", "error"])

    return vectors.select("id", "label", "parts").mapInArrow(
        run, f"id {kinds['id']}, label {kinds['label']}, code string, error long"
    )


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components, in order of part, entry and place."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Codes of all vectors under codebooks trained on them.

    Columns: ``id_col``, ``code``, ``error``, ``label_error`` (the errors of all
    vectors with that label added up; null labels count as one) and
    ``codebooks_sha256``. Vectors that are null or hold null or non-finite
    components are left out; repeated rows are coded each time; an empty table
    gives an empty result. All vectors must have one length.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    ready = written(integer_vectors(vectors, id_col, vector_col, label_col), "integer-vectors")
    codebooks = train_codebooks(ready, n_parts, entries, rounds)
    coded = written(encode(ready, codebooks), "vector-codes")
    totals = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
