"""Token ids as flat binary files that a trainer maps into memory.

A dataset is a folder of parts. Each part has three files: `.ids` (unsigned 16- or
32-bit token ids, document after document), `.offsets` (unsigned 64-bit, where each
document begins inside the part, and the end) and `.docs` (signed 64-bit document ids).
`manifest.json` lists the parts in document order with their base, the number of
ids in all parts before, so a document's place in the whole is base plus offset.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm import words as w
from bidlake.llm.storage import written
from bidlake.llm.word_encoder import WordEncoder
from bidlake.session import new_work_dir

END = 1
NO_ID = -(2**63)
VOCABULARY = "word_bpe_49k.json"
_PARTS = "part int, ids long, docs long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


def _write_parts(folder: str, tokenizer: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        width = np.uint16 if encoder.tokenizer.get_vocab_size() <= 2**16 else np.uint32
        store, path = _open(folder)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        name, trial = f"{path}/{part:06d}", f"{path}/{part:06d}-{attempt}"
        total, docs = 0, 0
        with (store.open_output_stream(f"{trial}.ids") as ids_file, store.open_output_stream(f"{trial}.docs") as docs_file,
              store.open_output_stream(f"{trial}.offsets") as offsets_file):
            for batch in batches:
                docs_file.write(batch.column(0).cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False).tobytes())
                for chunk in w.chunks(batch.column(1)):
                    ids, counts = encoder.encode(chunk)
                    ends = np.cumsum(counts)
                    ids_file.write(np.insert(ids, ends, end).astype(width).tobytes())
                    starts = total + np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                    offsets_file.write(starts[:-1].astype(np.uint64).tobytes())
                    total, docs = int(starts[-1]), docs + len(counts)
            offsets_file.write(np.array([total], np.uint64).tobytes())
        # Each attempt of a task has files of its own; they take their final names when complete.
        for kind in ("ids", "docs", "offsets"):
            store.move(f"{trial}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total]), pa.array([docs])],
                                         ["part", "ids", "docs"])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = END) -> list[dict]:
    """Encode docs (doc_id, text; other columns are ignored) into a new folder, in ascending doc_id order.

    Every document is followed by the id `end`, so a null or empty text has that one alone.
    Ids are integers; null comes first. Repeated rows are written each. Returns the manifest.
    The folder has to be one that all executors share.
    """
    spark = docs.sparkSession
    store, path = _open(folder)
    store.create_dir(path)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    made = written(rows.mapInArrow(_write_parts(folder, tokenizer, end), _PARTS), "parts")
    found = [r.asDict() for r in made.where("docs > 0").orderBy("part").collect()]
    bases = accumulate((r["ids"] for r in found), initial=0)
    manifest = [r | {"base": base} for r, base in zip(found, bases, strict=False)]
    with store.open_output_stream(f"{path}/manifest.json") as out:
        out.write(json.dumps(manifest).encode())
    return manifest


def _map(store: fs.FileSystem, path: str, kind: type) -> np.ndarray:
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def read_part(folder: str, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of one part, mapped into memory where the store allows it."""
    store, path = _open(folder)
    offsets = _map(store, f"{path}/{part:06d}.offsets", np.uint64)
    size = store.get_file_info(f"{path}/{part:06d}.ids").size
    width = np.uint16 if size == 2 * int(offsets[-1]) else np.uint32
    return _map(store, f"{path}/{part:06d}.ids", width), offsets, _map(store, f"{path}/{part:06d}.docs", np.int64)


def _read_parts(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, docs = read_part(folder, row["part"])
                for at in range(0, len(docs), 10_000):
                    edges = offsets[at:at + 10_001].astype(np.int64)
                    sums = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(edges[:-1], edges[1:], strict=True)]
                    names = np.array(docs[at:at + 10_000])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names, mask=names == NO_ID), pa.array(edges[:-1] + row["base"]),
                        pa.array(np.diff(edges)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and a checksum of its ids."""
    store, path = _open(folder)
    with store.open_input_file(f"{path}/manifest.json") as f:
        manifest = json.loads(f.read())
    parts = spark.createDataFrame([(r["part"], r["base"]) for r in manifest], "part int, base long")
    return parts.repartition(max(1, len(manifest)), F.col("part")).mapInArrow(
        _read_parts(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write docs to token files in the session's shared folder and read them back."""
    folder = new_work_dir(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(docs.sparkSession, folder)


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document lies in the token files, and what they hold for it."""
    return tokenized(spark.read.parquet(f"{sf_dir}/documents.parquet"))
