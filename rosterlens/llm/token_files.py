"""Token ids as Arrow files of equal-length sequences.

All documents, in order of their id, form one stream of tokens. Each file
holds a stretch of it, cut into sequences of equal length; the end of a
file's last sequence is padding. In Arrow's file format the sequences are a
fixed-size list, so sequence ``i`` lies at a known place of a known batch and
a memory-mapped reader gets it without copying. Columns:

* ``input_ids`` token ids, 16 bits wide where the vocabulary allows it
* ``mask``      true for tokens, false for padding
* ``starts``    where in the sequence documents begin
* ``doc_ids``   the ids of these documents

Tasks write files under names of their own, and only files in the committed
manifest count, so repeated and abandoned attempts do no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.storage import new_folder, written
from rosterlens.llm.tokenization import broadcast_tokenizer, fast_encoder, library_tokenizer

SEQUENCE_LENGTH = 1024
BATCH_SEQUENCES = 256


class SequenceWriter:
    """Writes documents' tokens to one Arrow file."""

    def __init__(self, sink: pa.NativeFile, id_type: pa.DataType, width: str, length: int):
        self.length, self.width = length, np.dtype(width)
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(self.width), length),
                "mask": pa.list_(pa.bool_(), length),
                "starts": pa.list_(pa.int32()),
                "doc_ids": pa.list_(id_type),
            }
        )
        self.id_type = id_type
        self.file = pa.ipc.new_file(sink, self.schema)
        self.tokens, self.waiting = [], 0
        self.starts, self.doc_ids = [], []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.starts.append(self.waiting)
        self.doc_ids.append(doc_id)
        self.tokens.append(ids.astype(self.width))
        self.waiting += len(ids)
        if self.waiting >= 4 * BATCH_SEQUENCES * self.length:
            self.flush()

    def flush(self, last: bool = False) -> None:
        """Write all full batches; with ``last``, everything."""
        tokens, size = np.concatenate([*self.tokens, np.empty(0, self.width)]), BATCH_SEQUENCES * self.length
        end = len(tokens) if last else len(tokens) // size * size
        starts = np.array(self.starts, np.int64)
        for at in range(0, end, size):
            part = tokens[at : min(at + size, end)]
            rows = -(-len(part) // self.length)
            mask = np.arange(rows * self.length) < len(part)
            first, after = np.searchsorted(starts, [at, at + len(part)])
            here = starts[first:after] - at
            ends = pa.array(np.searchsorted(here, np.arange(rows + 1) * self.length), pa.int32())
            self.file.write_batch(
                pa.RecordBatch.from_arrays(
                    [
                        pa.FixedSizeListArray.from_arrays(np.pad(part, (0, len(mask) - len(part))), self.length),
                        pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
                        pa.ListArray.from_arrays(ends, pa.array(here % self.length, pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(self.doc_ids[first:after], self.id_type)),
                    ],
                    schema=self.schema,
                )
            )
        done = int(np.searchsorted(starts, end))
        self.starts, self.doc_ids = (starts[done:] - end).tolist(), self.doc_ids[done:]
        self.tokens, self.waiting = [tokens[end:]], len(tokens) - end

    def close(self) -> None:
        self.flush(last=True)
        self.file.close()


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a file of sequences; on a local disk it is mapped into memory, not read."""
    system, inner = pyarrow.fs.FileSystem.from_uri(path)
    local = isinstance(system, pyarrow.fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(inner) if local else system.open_input_file(inner))


def sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, pa.Array]:
    """Token ids and mask of one sequence of an open file, without copying."""
    batch, row = file.get_batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES
    length = batch.schema.field("input_ids").type.list_size
    ids, mask = (batch.column(i).slice(row, 1).flatten() for i in (0, 1))
    assert len(ids) == length
    return ids.to_numpy(), mask


def write_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str | None = None,
    end_id: int = 0,
    length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every whole text, followed by ``end_id``, into files below ``folder``.

    Returns the manifest, one row per file: ``path``, ``number`` (the files'
    order), ``n_documents`` and ``n_tokens``. ``folder`` is a path or URI that
    every executor can write to; by default a new one in the session's shared
    folder. Documents lie in ascending order of ``id_col``, nulls first;
    repeated rows are written each time, a null text is empty. An empty table
    gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "sequences")
    shared = broadcast_tokenizer(spark, tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, documents, tokens = fast_encoder(shared.value), None, 0, 0
        vocabulary = library_tokenizer(shared.value).get_vocab_size()
        number = TaskContext.get().partitionId()
        path = f"{folder}/{number:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if writer is None and batch.num_rows:
                system, inner = pyarrow.fs.FileSystem.from_uri(path)
                system.create_dir(inner.rpartition("/")[0], recursive=True)
                sink = system.open_output_stream(inner)
                writer = SequenceWriter(sink, batch.column(0).type, "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4", length)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                writer.add(doc_id, ids)
                documents, tokens = documents + 1, tokens + len(ids)
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "number": number, "n_documents": documents, "n_tokens": tokens}]
            )

    ordered = docs.select(id_col, text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    manifest = ordered.mapInArrow(write, "path string, number long, n_documents long, n_tokens long")
    return written(manifest, "manifest")


def read_documents(manifest: DataFrame, id_col: str = "doc_id", id_type: str = "long") -> DataFrame:
    """What the files of ``manifest`` hold of each document.

    Columns: ``id_col``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield _documents_of(open_sequences(entry["path"]), entry["start"], id_col)

    # One row per file, so this window stays small: its order is that of the files.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    spread = files.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, f"`{id_col}` {id_type}, start long, n_tokens long, ids_crc32 long")


def _documents_of(file: pa.ipc.RecordBatchFileReader, start: int, id_col: str) -> pa.RecordBatch:
    doc_ids, starts, sums, at = [], [], [], start
    for number in range(file.num_record_batches):
        batch = file.get_batch(number)
        ids = batch.column(0).flatten().to_numpy()
        ids = ids[: batch.column(1).flatten().true_count].astype("<u4")
        rows = batch.column(2)
        length = batch.schema.field("input_ids").type.list_size
        row_of = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
        here = rows.flatten().to_numpy() + row_of * length
        doc_ids.append(batch.column(3).flatten())
        starts.append(here + at)
        cuts = [0, *here.tolist(), len(ids)]
        if sums:  # the document that the last batch left open
            sums[-1] = zlib.crc32(ids[: cuts[1]], sums[-1])
        sums += [zlib.crc32(ids[a:b]) for a, b in zip(cuts[1:-1], cuts[2:], strict=True)]
        at += len(ids)
    starts = np.concatenate(starts)
    return pa.RecordBatch.from_arrays(
        [
            pa.concat_arrays(doc_ids),
            pa.array(starts, pa.int64()),
            pa.array(np.diff(starts, append=at), pa.int64()),
            pa.array(sums, pa.int64()),
        ],
        names=[id_col, "start", "n_tokens", "ids_crc32"],
    )
