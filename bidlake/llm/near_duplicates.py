"""Near-duplicate documents by an inverted join of MinHash coordinates.

1. Every text becomes its set of word shingles and a MinHash signature. Texts with
   equal sets form one class, which one member represents from here on.
2. Documents are posted under their coordinates' values, a few coordinates at a time: similar
   texts agree on some whole group, while unrelated ones that share a common phrase hardly ever do.
   Candidates then have to agree on at least `matches` of all coordinates.
3. The documents of a short posting list are compared pair by pair. In a long list, such
   as that of thousands of near copies, each is compared with one document, the hub. What
   is similar to the hub is connected. Any other document can only be similar to one
   that differs from the hub in some of the same shingles, so documents are posted again
   under the rarest shingles in which they differ. That finds every pair without trying all.
4. Links are confirmed on the full sets, and connected components name the groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.llm import words as w
from bidlake.llm.components import components
from bidlake.llm.storage import written

COORDINATES = 64
#: Chance that a pair exactly at the similarity asked for agrees on too few coordinates.
MISS = 1e-5
#: A list is short if it has at most so many pairs for each of its documents.
PAIRS_PER_DOCUMENT = 12
#: After so many postings around hubs, what is left is compared pair by pair.
MAX_TURNS = 3
#: What a row of a posting list takes part in.
INDEXED, PROBING = 1, 2


def least_matches(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """Coordinates on which a pair of that similarity agrees but for the chance `miss`."""
    below = 0.0
    for k in range(coordinates + 1):
        below += math.comb(coordinates, k) * similarity**k * (1 - similarity) ** (coordinates - k)
        if below > miss:
            return max(k, 1)
    return coordinates


def shingle_sets(chunk: w.Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and where each text's begin.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    found = w.words(chunk, w.SPACED_FOLDED)
    count = np.diff(found.bounds)
    firsts, hashes = w.windows(found, size)
    text = found.text_of()[firsts]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        whole, all_runs = w.windows(found, n)
        hashes = np.concatenate([hashes, all_runs[np.searchsorted(whole, found.bounds[short])] + np.uint64(n)])
        text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Least value of each coordinate's own hash over every (not empty) set."""
    out = np.empty((len(starts), COORDINATES), np.int32)
    for i in range(COORDINATES):
        salted = (hashes ^ w.mix(np.array([i + 1], np.uint64))[0]) * np.uint64(0x9E3779B97F4A7C15)
        out[:, i] = np.minimum.reduceat((salted >> np.uint64(32)).astype(np.uint32), starts).view(np.int32)
    return out


def _sign(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in w.chunks(batch.column(1)):
                hashes, bounds = shingle_sets(chunk, size)
                counts = np.diff(bounds)
                full = counts > 0
                total = np.concatenate([[0], np.cumsum(hashes, dtype=np.uint64)]).astype(np.uint64)
                mixed = np.concatenate([[0], np.cumsum(w.mix(hashes), dtype=np.uint64)]).astype(np.uint64)
                signature = np.zeros((len(counts), COORDINATES), np.int32)
                if full.any():
                    signature[full] = _signatures(hashes, bounds[:-1][full])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, len(counts)), pa.array(counts),
                    pa.array(w.signed(total[bounds[1:]] - total[bounds[:-1]])),
                    pa.array(w.signed(mixed[bounds[1:]] - mixed[bounds[:-1]])),
                    pa.FixedSizeListArray.from_arrays(pa.array(signature.ravel()), COORDINATES)
                    .cast(pa.list_(pa.int32())),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _two_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle sets of the texts in the third and fourth column, row by row."""
    for at in range(0, len(batch), 256):
        part = batch.slice(at, 256)
        sides = []
        for column in (2, 3):
            texts, place = part.column(column).dictionary_encode(), []
            for chunk in w.chunks(texts.dictionary):
                hashes, bounds = shingle_sets(chunk, size)
                place += [hashes[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            sides.append([place[i] for i in texts.indices.to_pylist()])
        yield from zip(*sides, strict=True)


def _confirm(size: int, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep pairs (a, b, text_a, text_b) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array([_similar(len(a), len(b), len(np.intersect1d(a, b, assume_unique=True)), similarity)
                             for a, b in _two_sets(batch, size)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(mask), batch.column(1).filter(mask)], ["a", "b"])
    return run


def _similar(a: int, b: int, common: int, similarity: float) -> bool:
    return 10_000 * common >= round(10_000 * similarity) * (a + b - common)


def _around_hub(size: int, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For (hub, id, text_hub, text_id): are they similar, and in which shingles do they differ.

    Let D(x) be the difference of x and the hub, and x similar to y though y is not similar
    to the hub. With c = (1 - similarity) / (1 + similarity), the sizes then force D(x) and
    D(y) to share more than (|D(x)| + c * (|hub| - |x|)) / 2 shingles, and for either text t at
    least |D(t)| - |t| * (1 - similarity) / similarity. If all texts order their differences alike,
    a shared shingle must stand among the first |D| - least + 1 of each: n_indexed of x, n_probing
    of y, which is 0 if y is similar to the hub. differ is D, or empty if neither number needs it.
    """
    tenths = round(10_000 * similarity)
    below, above = 10_000 - tenths, 10_000 + tenths

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, lists, indexed, probing = [], [], [], []
            for hub, own in _two_sets(batch, size):
                shingles = np.setxor1d(own, hub, True)
                differ = len(shingles)
                linked.append(_similar(len(hub), len(own), (len(hub) + len(own) - differ) // 2, similarity))
                least = (differ * above + below * (len(hub) - len(own))) // (2 * above) + 1
                reach = min(differ, below * len(own) // tenths + 1)
                indexed.append(max(0, min(reach, differ - least + 1)))
                probing.append(0 if linked[-1] else reach)
                lists.append(shingles if indexed[-1] or probing[-1] else shingles[:0])
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
            values = pa.array(w.signed(np.concatenate([*lists, np.zeros(0, np.uint64)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(indexed, pa.int32()), pa.array(probing, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(offsets), values)], ["hub", "id", "linked", "n_indexed", "n_probing", "differ"])
    return run


def group_size(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The most coordinates per group at which a pair of that similarity agrees on some whole group but for the chance `miss`."""
    sizes = [n for n in range(1, coordinates + 1) if (1 - similarity**n) ** (coordinates // n) <= miss]
    return max(sizes, default=1)


def _postings(classes: DataFrame, size: int) -> DataFrame:
    """(token, id) under the values of each group of `size` coordinates; groups that one class alone has are left out.

    usual tells how common all groups of the signature are: among near copies, the text
    that the others were made from, or the nearest to it, has most.
    """
    groups = F.explode(F.sequence(F.lit(0), F.lit(COORDINATES // size - 1))).alias("group")
    tokens = classes.select("id", "signature", groups).select(
        "id", F.xxhash64("group", F.slice("signature", F.col("group") * size + 1, size)).alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    posted = tokens.join(shared, "token")
    usual = posted.groupBy("id").agg(F.sum(F.log("n")).cast("float").alias("usual"))
    return posted.join(usual, "id").select("id", "usual", "token")


def _differences(around: DataFrame) -> DataFrame:
    """(token, id, role) under the first shingles in which documents differ from their hub.

    The order begins with what fewest documents of the hub share. A hub's own changes, in which all others
    differ from it, thus come last and make no lists. A shingle that one document alone has takes a place too.
    """
    rows = around.select("hub", "id", "n_indexed", "n_probing", F.size("differ").alias("n_differ"),
                         F.explode("differ").alias("shingle")).withColumn("token", F.xxhash64("hub", "shingle"))
    shared = rows.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    from_last = F.row_number().over(Window.partitionBy("hub", "id").orderBy(F.desc("n"), F.desc("token")))
    at = F.col("n_differ") - from_last
    role = (at < F.col("n_indexed")).cast("int") * INDEXED + (at < F.col("n_probing")).cast("int") * PROBING
    return rows.join(shared, "token").select("token", "id", role.alias("role")).where("role > 0")


def _split_lists(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of short lists, and each document of a long list with that list's hub.

    Near copies that lack the same shingle of their original have long lists without it, whose own
    members all differ from one another. So every document proposes the most usual one of all its
    long lists, and a list takes as its hub what most of its documents propose, a member or not.
    """
    has = lambda bit: F.count_if(F.col("role").bitwiseAND(bit) > 0)
    sizes = lists.groupBy("token").agg(
        F.count("*").alias("n"), (has(INDEXED) * has(PROBING)).alias("pairs"),
        F.max(F.struct("usual", "id")).alias("top")).where("pairs > 0 and n > 1")
    rows = lists.join(sizes, "token")
    short = F.col("pairs") <= F.col("n") * PAIRS_PER_DOCUMENT
    long = written(rows.where(~short).select("token", "id", "top"), "long_lists")
    proposed = long.groupBy("id").agg(F.max("top").getField("id").alias("hub"))
    votes = long.join(proposed, "id").groupBy("token", "hub").agg(F.count("*").alias("votes"))
    hubs = votes.groupBy("token").agg(F.max(F.struct("votes", "hub")).getField("hub").alias("hub"))
    return rows.where(short).select(*lists.columns), long.join(hubs, "token").select("hub", "id").where("hub <> id").distinct()


def _pairs(short: DataFrame) -> DataFrame:
    """Pairs of an indexed and a probing document under one token.

    Who is indexed and probes somewhere is not similar to the hub. Two such documents share a
    shingle for which both are indexed, so they meet only there, and once.
    """
    has = lambda bit: F.col("role").bitwiseAND(bit) > 0
    a = short.where(has(INDEXED)).select("token", F.col("id").alias("x"), has(PROBING).alias("x_both"))
    b = short.where(has(PROBING)).select("token", F.col("id").alias("y"), has(INDEXED).alias("y_both"))
    once = a.join(b, "token").where("if(x_both, y_both and x < y, x <> y)")
    return once.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _agreeing(pairs: DataFrame, classes: DataFrame, matches: int) -> DataFrame:
    """Pairs whose signatures agree on enough coordinates."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("signature").alias(f"s_{name}"))
    agree = f"size(filter(zip_with(s_a, s_b, (x, y) -> x = y), m -> m)) >= {matches}"
    return pairs.join(side("a"), "a").join(side("b"), "b").where(agree).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The component of every document (doc_id, text; other columns are ignored).

    Returns doc_id, n_shingles, component_id (least doc_id that links reach) and kept
    (the document is that one). Documents without words, or without a text, have no
    shingles and stay alone. Ids must differ; rows without an id are returned alone,
    with component_id null and kept true. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = written(docs.mapInArrow(_sign(shingle_words), f"doc_id {id_type}, n_shingles long, set_a long, "
                                                           "set_b long, signature array<int>"), "signatures")
    matches = least_matches(similarity)
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "set_a", "set_b"]
    first = usable.groupBy(*same_set).agg(F.min("doc_id").alias("id"))
    classes = written(usable.select(F.col("doc_id").alias("id"), "signature").join(first.select("id"), "id"), "classes")
    lists = written(_postings(classes, group_size(similarity)).withColumn("role", F.lit(INDEXED | PROBING)), "postings")

    # Most documents share no list. The texts of the others are joined many times, so they are set apart once.
    texts = written(docs.join(lists.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")

    def with_texts(pairs: DataFrame, a: str, b: str) -> DataFrame:
        side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
        return pairs.join(side(b), b).join(side(a), a).select(a, b, f"text_{a}", f"text_{b}")

    links, pairs = [], []
    for turn in range(MAX_TURNS + 1):
        short, long = _split_lists(lists)
        if turn == MAX_TURNS:
            pairs.append(_pairs(lists))
            break
        pairs.append(_pairs(short))
        around = written(with_texts(long, "hub", "id").mapInArrow(
            _around_hub(shingle_words, similarity),
            f"hub {id_type}, id {id_type}, linked boolean, n_indexed int, n_probing int, differ array<long>"), "hubs")
        if around.isEmpty():
            break
        links.append(around.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b")))
        usual = lists.select("id", "usual").distinct()
        lists = written(_differences(around).join(usual, "id").select("id", "usual", "token", "role"), "postings")
    candidates = written(_agreeing(reduce(DataFrame.union, pairs).distinct(), classes, matches), "pairs")
    links.append(with_texts(candidates, "a", "b").mapInArrow(
        _confirm(shingle_words, similarity), f"a {id_type}, b {id_type}"))
    roots = components(reduce(DataFrame.union, links))
    found = first.join(roots, "id", "left").withColumn("component_id", F.coalesce("root", "id"))
    linked = signed.select("doc_id", *same_set).join(found.select(*same_set, "component_id"), same_set, "left")
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 0.85)
