"""Token ids of a corpus in Arrow files of equal-length sequences.

A file is in Arrow's IPC file format. Its record batches hold fixed-size lists,
so the ids and the mask of any sequence lie at a known place and are read from
a memory map without copying:

- ``ids``: ``length`` token ids
- ``mask``: for each id, whether it is a token (true) or padding
- ``docs``: documents that begin in the sequence, each with its place there

Documents follow each other without gaps, also from one sequence to the next;
only the last sequence of a file is padded. Files in the order of their numbers
hold the documents in the order of their ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillwise.llm.tokens import text_encoder
from tillwise.sources.sinks import materialize

#: Sequences of a record batch; the last batch of a file may have fewer.
BATCH = 256


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class SequenceFile:
    """Sequences of one file by number: ``file[i]`` is (ids, mask), both views of the file."""

    def __init__(self, path: str) -> None:
        system, place = _file_system(path)
        local = system.type_name == "local"
        self.reader = pa.ipc.open_file(pa.memory_map(place) if local else system.open_input_file(place))
        batches = self.reader.num_record_batches
        self.length = self.reader.schema.field("ids").type.list_size
        self._n = (batches - 1) * BATCH + self.reader.get_batch(batches - 1).num_rows if batches else 0

    def __len__(self) -> int:
        return self._n

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= i < self._n:
            raise IndexError(i)
        batch, at = self.reader.get_batch(i // BATCH), i % BATCH * self.length
        return batch["ids"].values.slice(at, self.length).to_numpy(), batch["mask"].values.slice(at, self.length)

    def documents(self) -> Iterator[tuple[object, np.ndarray]]:
        """Each document's id and tokens, in order; one document is in memory at a time besides a batch."""
        name, parts = None, []
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            ids = batch["ids"].values.to_numpy()
            ids = ids[: batch["mask"].values.true_count]
            docs = batch["docs"].flatten()
            row = np.repeat(np.arange(batch.num_rows), batch["docs"].value_lengths().to_numpy(zero_copy_only=False))
            starts = (row * self.length + docs.field("start").to_numpy()).tolist()
            names = docs.field("doc_id").to_pylist()
            cuts = [0, *starts, len(ids)]
            for j in range(len(cuts) - 1):
                if j:
                    if parts:
                        yield name, np.concatenate(parts)
                    name, parts = names[j - 1], []
                if cuts[j] < cuts[j + 1]:
                    parts.append(ids[cuts[j] : cuts[j + 1]])
        if parts:
            yield name, np.concatenate(parts)


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write the ids, each document closed by ``end_id``, to files in ``folder``.

    ``tokenizer`` is the tokenizer's definition (see ``read_tokenizer``), and
    ``folder`` must be one that all executors share. Returns (file, number,
    n_docs, n_tokens), one row for each file that counts. A task that is run
    again writes a file of another name, which only the table of files tells
    from a left-over, so a lost executor leaves no half-written file among them.

    A null or empty text has the end id alone. Null ids come first; rows with
    equal ids stay in one run, ordered by a hash of their text. Other columns
    aren't read. An empty table gives no files.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    name_type = to_arrow_type(docs.schema[id_col].dataType)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        number = TaskContext.get().partitionId()
        file = f"{folder}/part-{number:06d}-{uuid.uuid4().hex}.arrow"
        writer = _SequenceWriter(file, length, encoder.dtype, name_type)
        for batch in batches:
            for start, ids, first in encoder.encode(batch["text"]):
                ends = np.insert(ids, first[1:], end_id)
                writer.add(batch["doc_id"].slice(start, len(first) - 1), ends, first[:-1] + np.arange(len(first) - 1))
        if writer.close():
            yield pa.RecordBatch.from_pydict({"file": [file], "number": [number], "n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    rows = rows.repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key").select("doc_id", "text")
    return materialize(rows.mapInArrow(write, "file string, number long, n_docs long, n_tokens long"), "sequence-files")


class _SequenceWriter:
    """Writes full batches as they come; the file begins with the first document."""

    def __init__(self, file: str, length: int, dtype: type, name_type: pa.DataType) -> None:
        self.file, self.length, self.dtype = file, length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)), ("docs", pa.list_(pa.struct([("doc_id", name_type), ("start", pa.int32())])))])
        self.ids = np.zeros(0, dtype)
        self.names: list[pa.Array] = []
        self.starts = np.zeros(0, np.int64)  # within what isn't written yet
        self.n_docs = self.n_tokens = 0
        self.stream = self.out = None

    def add(self, names: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        self.starts = np.r_[self.starts, starts + len(self.ids)]
        self.names.append(names)
        self.ids = np.concatenate([self.ids, ids])
        self.n_docs += len(names)
        self.n_tokens += len(ids)
        size = BATCH * self.length
        full = len(self.ids) // size * size
        for k in range(0, full, size):
            self._write(self.ids[k : k + size], k)
        self._keep_from(full)

    def _keep_from(self, at: int) -> None:
        self.ids = self.ids[at:]
        gone = int(np.searchsorted(self.starts, at))
        names = pa.concat_arrays(self.names)
        self.names, self.starts = [names.slice(gone)], self.starts[gone:] - at

    def _write(self, ids: np.ndarray, at: int) -> None:
        if self.stream is None:
            system, place = _file_system(self.file)
            system.create_dir(place.rpartition("/")[0], recursive=True)
            self.out = system.open_output_stream(place)
            self.stream = pa.ipc.new_file(self.out, self.schema)
        n = -(-len(ids) // self.length)
        padded = np.zeros(n * self.length, self.dtype)
        padded[: len(ids)] = ids
        low, high = np.searchsorted(self.starts, [at, at + len(ids)])
        starts = self.starts[low:high] - at
        names = pa.concat_arrays(self.names).slice(low, high - low)
        docs = pa.StructArray.from_arrays([names, pa.array((starts % self.length).astype(np.int32))], fields=list(self.schema.field("docs").type.value_type))
        first = np.searchsorted(starts, np.arange(n + 1) * self.length).astype(np.int32)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, np.arange(len(padded)) < len(ids))]
        self.stream.write_batch(pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(first), docs)], schema=self.schema))

    def close(self) -> bool:
        """Write the rest; whether there is a file."""
        if len(self.ids):
            self._write(self.ids, 0)
        if self.stream is not None:
            self.stream.close()
            self.out.close()
        return self.stream is not None


def read_sequences(spark: SparkSession, files: DataFrame, id_type: str = "long") -> DataFrame:
    """Documents in the files of a table from ``write_sequences``.

    Returns (doc_id, start, n_tokens, ids_crc32): ``start`` counts the ids of
    all documents before it, over all files, and ``ids_crc32`` is the checksum
    of the ids as little-endian unsigned 32-bit integers.
    """
    rows = sorted(files.select("number", "file", "n_tokens").collect())  # one for each file
    starts = np.r_[0, np.cumsum([r.n_tokens for r in rows])].tolist()
    places = spark.createDataFrame([(r.file, s) for r, s in zip(rows, starts, strict=False)], "file string, start long").repartition(max(1, len(rows)))
    return places.mapInArrow(_read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place in batch.to_pylist():
            names, counts, sums = [], [], []
            for name, ids in SequenceFile(place["file"]).documents():
                names.append(name)
                counts.append(len(ids))
                sums.append(zlib.crc32(ids.astype("<u4")))
            starts = place["start"] + np.r_[0, np.cumsum(counts)[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(starts.astype(np.int64)), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
