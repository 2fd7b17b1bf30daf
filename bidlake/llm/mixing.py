"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each filled by a block of one source. Slot i looks up the
fractional part of i times the golden ratio in the cumulative target shares, which
spreads every source evenly over the mix. A source's texts are shuffled into one long
stream that repeats; the source's target cuts it into blocks of equal word counts, one
for each of its slots. Everything is joins, groupings and window functions; running
totals are taken inside hash ranges first, so no source passes through one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.llm.storage import written

WEIGHTS = (5.0, 2.0, 1.0)
#: Words that the mix takes, as a share of all words there are.
LENGTH = 1.5
#: A text is taken at most so many times.
MOST_REPEATS = 2
BLOCK_WORDS = 4096
CELLS = 1024
GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its number, size, target and its interval of the cumulative target shares.

    Sources come in code point order, null last, and WEIGHTS repeat over them. Targets share
    LENGTH times all words by weight; none exceeds MOST_REPEATS times its source, and what
    that leaves over is shared among the others, again by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    by_fill = everything.orderBy("fill", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    before = lambda c: F.coalesce(F.sum(c).over(by_fill), F.lit(0.0))
    level = F.expr("case when fill >= rate then struct(fill, source_no, rate) end")
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * float(MOST_REPEATS))
            .withColumn("fill", F.col("cap") / F.col("weight"))
            .withColumn("rate", (F.sum("source_size").over(everything) * LENGTH - before("cap"))
                        / (F.sum("weight").over(everything) - before("weight")))
            .withColumn("rate", F.min(level).over(everything).getField("rate"))
            .withColumn("target", F.coalesce(F.least("cap", F.col("rate") * F.col("weight")), "cap"))
            .withColumn("high", F.sum("target").over(everything.orderBy("source_no"))
                        / F.greatest(F.sum("target").over(everything), F.lit(1.0)))
            .withColumn("low", F.coalesce(F.lag("high").over(everything.orderBy("source_no")), F.lit(0.0)))
            .select("source", "source_no", "source_size", "target", F.round("target").cast("long").alias("total"),
                    "low", "high"))


def _running(rows: DataFrame, part: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Add, per source, the sum of value over all rows before. part orders the rows roughly, order within it."""
    rows = rows.withColumn("part", part)
    by_part = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source_no", "part").agg(F.sum(value).alias("inside"))
             .select("source_no", "part", F.coalesce(F.sum("inside").over(by_part), F.lit(0)).alias("before")))
    within = Window.partitionBy("source_no", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum(value).over(within), F.lit(0))).join(parts, ["source_no", "part"])
            .withColumn(name, F.col("before") + F.col("inside")).drop("part", "inside", "before"))


def schedule(sources: DataFrame, words: int, block_words: int) -> DataFrame:
    """Slots of the mix: slot, source_no and turn, the slot's number among those of its source."""
    spark = sources.sparkSession
    slots = max(1, round(words / block_words))
    reach = F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))
    shares = sources.where("total > 0").select("source_no", "low", "high", F.explode(reach).alias("cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.expr(f"pmod(id * {GOLDEN}D, 1D)").alias("point")) \
        .withColumn("cell", F.floor(F.col("point") * CELLS))
    hit = points.join(shares, "cell").where("point >= low and point < high").select("slot", "source_no")
    # A source too small for any point still gets a slot, at the end.
    missed = sources.where("total > 0").join(hit.select("source_no").distinct(), "source_no", "left_anti") \
        .select((F.col("source_no") + slots).cast("long").alias("slot"), "source_no")
    return _running(hit.union(missed).withColumn("one", F.lit(1)), F.floor(F.col("slot") / (math.isqrt(slots) + 1)), ["slot"],
                    "one", "turn").drop("one")


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The mix of docs (doc_id, text, source; other columns are ignored).

    Returns two tables. The first has a row for each row of docs: doc_id, size (words; null
    and empty texts have none), source_size, target and taken (words that the mix takes,
    repeats counted). The second is the mix itself: slot, doc_id, and the words of the text
    from from_word to before to_word. A source null is a source of its own.
    The same rows and seed give the same mix. Repeated rows are taken each on its own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = written(docs.select("doc_id", "source", size.alias("size")), "sizes")
    sources = written(source_targets(sizes), "sources")
    n_rows, words = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    slots = written(schedule(sources, round(words * LENGTH), block_words), "slots")
    turns = slots.groupBy("source_no").agg(F.count("*").alias("turns"))
    facts = sources.join(turns, "source_no", "left").drop("low", "high")
    ranges = math.isqrt(n_rows) + 1  # as many ranges as rows in each
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    stream = sizes.join(facts, sizes.source.eqNullSafe(facts.source)).drop("source").withColumn("order", shuffled)
    # Equal ranges of the hash, in order.
    part = F.floor((F.shiftright("order", 32) + 2**31) / (2**32 / ranges))
    placed = written(_running(stream, part, ["order", "doc_id", "size"], "size", "at"), "placed")

    edge = lambda k: F.when(k >= F.col("turns"), F.col("total")).otherwise(F.floor(k * (F.col("total") / F.col("turns"))))
    block = F.col("total") / F.col("turns")
    again = (placed.where("size > 0 and total > 0")
             .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
             .withColumn("start", F.col("at") + F.col("round") * F.col("source_size"))
             .withColumn("end", F.least(F.col("start") + F.col("size"), "total")).where("start < end"))
    pieces = (again.withColumn("turn", F.explode(F.sequence(
        F.greatest(F.floor(F.col("start") / block) - 1, F.lit(0)),
        F.least(F.floor(F.col("end") / block) + 1, F.col("turns") - 1))))
        .withColumn("from_word", F.greatest("start", edge(F.col("turn"))) - F.col("start"))
        .withColumn("to_word", F.least("end", edge(F.col("turn") + 1)) - F.col("start"))
        .where("from_word < to_word"))
    filled = written(pieces.join(slots, ["source_no", "turn"])
                     .select("slot", "doc_id", "source_no", "at", "size", "from_word", "to_word"), "mix")
    # Rows with words differ in where they begin in their source's stream.
    taken = filled.groupBy("source_no", "at", "size").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    summary = placed.join(taken, ["source_no", "at", "size"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return summary, filled.select("slot", "doc_id", "from_word", "to_word")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Rows of docs as often as the mix takes them, whole.

    A text of which the mix takes a part counts as taken if that is half of it or more.
    Texts without words stay once. Rows that share an id are taken equally often.
    """
    summary, _ = mix(docs)
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    copies = summary.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max(times).alias("taken_times"))
    name = "taken_times"
    while name in docs.columns:
        name += "_"
    copies = copies.withColumnRenamed("taken_times", name)
    rows = docs.join(copies, docs.doc_id.eqNullSafe(copies.taken_id))
    return rows.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), F.col(name))).alias(name)) \
        .select(*[f"`{c}`" for c in docs.columns])


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))[0]
