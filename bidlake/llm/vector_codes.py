"""Compress vectors to one byte per part, by a codebook per part position.

Codebooks are found by Lloyd's rounds in whole numbers, so results are exact and the same on
any cluster. Every part keeps its entry and its exact distance from round to round. If that
entry stayed where it was, only entries that moved can beat it, and only they are compared;
a part whose own entry moved is compared with all.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.session import new_work_dir
from bidlake.sources.sinks import remove_own_path

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Rows of one label are dealt out over so many groups when its error is joined back.
SALTS = 16


@dataclass
class Codebooks:
    """Entries by part, entry and position within the part, and which of them the last round moved."""

    entries: np.ndarray
    moved: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def assign(parts: np.ndarray, books: Codebooks, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring codes and distances (by row and part) up to date with the codebooks. Ties go to the lower entry."""
    for p, (entries, moved) in enumerate(zip(books.entries, books.moved, strict=True)):
        stale = moved[codes[:, p]]
        distances[stale, p] = np.iinfo(np.int64).max
        for rows, compared in ((stale, range(len(entries))), (~stale, np.flatnonzero(moved))):
            code, best, own = codes[rows, p], distances[rows, p], parts[rows, p]
            for e in compared:
                apart = ((own - entries[e]) ** 2).sum(axis=1)
                better = (apart < best) | ((apart == best) & (e < code))
                code[better], best[better] = e, apart[better]
            codes[rows, p], distances[rows, p] = code, best


def _like(schema: pa.Schema, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch with these columns and nulls for the rest. Every batch of a task has to have one schema."""
    kinds = [pa.list_(pa.int64()) if pa.types.is_list(f.type) else f.type for f in schema]
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[f.name].cast(k) if f.name in columns else pa.nulls(n, k)
                                       for f, k in zip(schema, kinds, strict=True)], schema.names)


def _numbers(lists: pa.Array, *shape: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(shape)


def _reassign(books: Codebooks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reassign a task's rows. A last batch has a row for each used entry, with the sums and the number of its parts."""
    n_parts, n_entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, schema = np.zeros((n_parts, n_entries, width + 1), np.int64), None
        for batch in batches:
            n, schema = batch.num_rows, batch.schema
            parts = _numbers(batch["vector"], n, n_parts, width)
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(n, n_parts).copy()
            distances = _numbers(batch["distances"], n, n_parts).copy()
            assign(parts, books, codes, distances)
            for p, e in np.ndindex(n_parts, n_entries):
                own = parts[codes[:, p] == e, p]
                totals[p, e] += [*own.sum(axis=0), len(own)]
            yield _like(schema, {k: batch[k] for k in ("vec_id", "label", "vector")} | {
                "codes": pa.array([c.tobytes() for c in codes], pa.binary()), "distances": pa.array(list(distances))})
        used = np.argwhere(totals[:, :, -1] > 0)
        if len(used):
            yield _like(schema, {"part": pa.array(used[:, 0]), "entry": pa.array(used[:, 1]),
                                 "vector": pa.array([totals[p, e] for p, e in used])})
    return run


def _updated(books: Codebooks, state: DataFrame) -> Codebooks:
    """Each used entry moves to the floor of its parts' mean. Collects one row per entry and position."""
    sums = (state.where("part is not null").select("part", "entry", F.posexplode("vector").alias("at", "value"))
            .groupBy("part", "entry", "at").agg(F.sum("value").alias("value")).toPandas())
    totals = np.zeros(np.add(books.entries.shape, (0, 0, 1)), np.int64)
    totals[sums["part"], sums["entry"], sums["at"]] = sums["value"]
    counts = totals[:, :, -1:]
    entries = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books.entries)
    return Codebooks(entries, (entries != books.entries).any(axis=2))


def _whole_numbers(vector: Column, length: int, parts: int) -> Column:
    """Components in steps of 1/SCALE, rounded down; zeros fill the last part."""
    most = math.isqrt(2**60 // length)
    whole = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(most)), F.lit(-most)))
    return F.concat(whole, F.array_repeat(F.lit(0).cast("long"), -length % parts))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Rows of vec_id, label, codes (a byte per part) and error (squared distance from the entries), and the codebooks.

    `vectors` has vec_id, embedding and label; other columns are ignored. Vectors that are null, empty or hold a null
    or non-finite component are left out, and so are those of another length than the first one kept. Codebooks start
    from the `entries` smallest ids, null ids last; with fewer vectors they are smaller. Repeated rows count each.
    Components so large that squared distances would not fit 64 bits are cut to the largest that does.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where((F.size("embedding") > 0) & finite)
    ordered = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding")
    first = ordered.select("embedding").first()
    if first is None:
        return (kept.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")),
                Codebooks(np.zeros((parts, 0, 0), np.int64), np.zeros((parts, 0), bool)))
    length = len(first[0])
    whole = _whole_numbers(F.col("embedding"), length, parts).alias("vector")
    same = F.size("embedding") == length
    start = np.array([r.vector for r in ordered.where(same).select(whole).limit(entries).collect()])
    books = Codebooks(start.reshape(len(start), parts, -1).swapaxes(0, 1), np.ones((parts, len(start)), bool))

    none = F.lit(None).cast("int")
    state, path = kept.where(same).select(
        "vec_id", "label", whole, F.lit(bytes(parts)).alias("codes"),
        F.array_repeat(F.lit(0).cast("long"), parts).alias("distances"), none.alias("part"), none.alias("entry")), None
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in state.schema])
    for done in range(rounds + 1):
        before, path = path, new_work_dir(spark, "vector-codes")
        state.where("part is null").mapInArrow(_reassign(books), schema).write.parquet(path)
        state = spark.read.schema(schema).parquet(path)
        if before:
            remove_own_path(spark, before)
        if done < rounds:
            books = _updated(books, state)
            if not books.moved.any():
                break
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b)
    return state.where("part is null").select("vec_id", "label", "codes", error.alias("error")), books


def label_errors(rows: DataFrame) -> DataFrame:
    """Rows with `label_error`, the error summed over all rows of their label; null labels count as equal."""
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64("vec_id", "codes"), F.lit(SALTS)))
    sums = (rows.groupBy(F.col("label").alias("summed")).agg(F.sum("error").alias("label_error"))
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))))
    same = F.col("label").eqNullSafe(F.col("summed")) & (F.col("salt") == F.col("part"))
    return dealt.join(sums, same).drop("salt", "summed", "part")


def run_vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors and a digest of the codebooks."""
    rows, books = compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return label_errors(rows).select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                                     F.lit(books.digest()).alias("codebooks_sha256"))
