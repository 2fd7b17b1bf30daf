"""Toxicity by fuzzy lexicon matches, weighed by their context.

Terms come from a short list of common insults and from labelled texts: words and stems
that stand in toxic texts far more often than chance allows, next to many different words
(which tells a term from the vocabulary of a text that was copied often). Every distinct
word runs through one automaton that also accepts terms with a spelling error. A match
counts less inside quotation marks, or where it is named as a word ("the word ..."), and
more where someone is addressed.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm import words as w
from bidlake.llm.language import held_out
from bidlake.llm.lexicon import FuzzyLexicon
from bidlake.llm.storage import written

INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "worthless", "pathetic", "disgusting", "imbecile", "bastard")
#: Labelled texts that terms are learned from, at most about so many.
SAMPLE = 12_000
SHORTEST_STEM, LONGEST_STEM = 4, 12
LEAST_PRECISION = 0.7
LEAST_NEIGHBOURS = 8
#: Accept a term if chance alone would give such counts less often than this.
CHANCE = 1e-9
#: A word with a spelling error says less than the term, and least if it only has to fit a stem that
#: words of clean texts come close to as well.
MISSPELT, MISSPELT_STEM = 0.5, 0.2
WINDOW = 6
QUOTED, ADDRESSED = 0.3, 1.25
QUOTES = frozenset("\"“”„«»‘’'")
#: "The word ..." and the like: one of each, right before a match.
DETERMINERS = frozenset("the a an this that".split())
NAMING = frozenset("word term insult slur expression".split())
ADDRESS = frozenset("you your you're youre u ur".split())
_EDGES = re.compile(r"^\W+|\W+$")


def plain(word: str) -> str:
    return _EDGES.sub("", word.lower())


def _candidates(word: str) -> list[str]:
    """A word itself and its stems, marked by a star."""
    return [word, *(word[:n] + "*" for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (text, toxic) that hold each candidate, by label."""
    for batch in batches:
        counts: Counter = Counter()
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            held = {c for word in {plain(x) for x in text.split()} if len(word) >= SHORTEST_STEM for c in _candidates(word)}
            counts.update((c, toxic) for c in held)
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in counts], pa.string()), pa.array(
            [t for _, t in counts], pa.int32()), pa.array(list(counts.values()), pa.int64())], ["term", "toxic", "n"])


def _neighbours(terms: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct words that stand before each term in toxic texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = [plain(x) for x in text.split()] if toxic else []
                found |= {(c, before) for before, word in zip(["", *words[:-1]], words, strict=False)
                          for c in _candidates(word) if c in terms.value}
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.string()),
                                              pa.array([b for _, b in found], pa.string())], ["term", "before"])
    return run


def _beyond_chance(toxic: int, total: int, share: float) -> bool:
    """Chernoff bound on so many toxic texts among those with a term, if the term meant nothing."""
    p = min(toxic / total, 1 - 1e-9)
    return p > share and -total * (p * math.log(p / share) + (1 - p) * math.log((1 - p) / (1 - share))) < math.log(CHANCE)


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms and the share of toxic ones among the texts that hold them, from (text, toxic)."""
    spark = labelled.sparkSession
    sampled = written(labelled.select("text", "toxic").distinct(), "labelled")
    totals = {r.toxic: r["count"] for r in sampled.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return {}
    share = totals[1] / (totals[0] + totals[1])
    counts = (sampled.mapInArrow(_count_terms, "term string, toxic int, n long").groupBy("term")
              .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum("n").alias("total"))
              .where(f"toxic >= {LEAST_NEIGHBOURS / 2} and toxic >= {LEAST_PRECISION} * total").collect())
    found = {r.term: (r.toxic, r.total) for r in counts if _beyond_chance(r.toxic, r.total, share)}
    near = {r.term: r["count"] for r in sampled.mapInArrow(
        _neighbours(spark.sparkContext.broadcast(frozenset(found))), "term string, before string")
        .distinct().groupBy("term").count().collect()}
    found = {t: c for t, c in found.items() if near.get(t, 0) >= LEAST_NEIGHBOURS}
    return {t: toxic / total for t, (toxic, total) in _narrowest(found).items()}


def _narrowest(found: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
    """Of nested terms the most specific one that still covers nearly all their texts."""
    kept: dict[str, tuple[int, int]] = {}
    stems = {t.rstrip("*") for t in found if t.endswith("*")}
    for term in sorted(found, key=lambda t: (-len(t.rstrip("*")), t.endswith("*"))):
        stem = term.rstrip("*")
        longer = [k for k in kept if k.rstrip("*").startswith(stem)] if term.endswith("*") else []
        if longer and max(found[k][0] for k in longer) >= 0.8 * found[term][0]:
            continue
        if any(stem[:n] in stems and found[stem[:n] + "*"][0] * 0.8 > found[term][0]
               for n in range(SHORTEST_STEM, len(stem) + (not term.endswith("*")))):
            continue
        kept[term] = found[term]
    return kept


def _closes(word: str) -> bool:
    return word.rstrip(".,;:!?")[-1:] in QUOTES


def _quotation(words: list[str], at: int) -> int | None:
    """Where the quotation around a word begins, if it stands in one."""
    opened = None
    for i, word in enumerate(words[:at + 1]):
        if word[:1] in QUOTES:
            opened = i
        if i < at and _closes(word):
            opened = None
    return opened if opened is not None and any(map(_closes, words[at:])) else None


def _context(words: list[str], at: int) -> float:
    """How much a match counts, given the words around it."""
    start = _quotation(words, at)
    if start is not None:
        # 'You "..."' is no quotation.
        return ADDRESSED if start and plain(words[start - 1]) in ADDRESS else QUOTED
    if at > 1 and words[at - 1].lower() in NAMING and plain(words[at - 2]) in DETERMINERS:
        return QUOTED
    return ADDRESSED if {plain(x) for x in words} & ADDRESS else 1.0


def _score(terms: Broadcast, clean: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = list(terms.value.values())
        lexicon, memo = FuzzyLexicon(list(terms.value)), w.Memo()
        close = {match[1] for word in clean.value if (match := lexicon.find(word))}
        doubt = [MISSPELT_STEM if t.endswith("*") and i in close else MISSPELT for i, t in enumerate(terms.value)]

        def weigh(texts: list[str]) -> np.ndarray:
            out = np.zeros(len(texts), np.float32)
            for i, text in enumerate(texts):
                match = lexicon.find(word := plain(text))
                if match and not (match[0] and word in clean.value):
                    out[i] = weights[match[1]] * doubt[match[1]] if match[0] else weights[match[1]]
            return out

        for batch in batches:
            scores = np.zeros(len(batch))
            for chunk in w.chunks(batch.column(1)):
                found = w.words(chunk, w.SPACED_FOLDED)
                distinct, first, kind = np.unique(found.hashes, return_index=True, return_inverse=True)
                each = memo.of(distinct, lambda new, c=chunk, f=found, i=first: weigh(
                    w.spelled(c, f.starts[i[new]], f.ends[i[new]])))[kind]
                hits = defaultdict(list)
                for at in np.flatnonzero(each):
                    hits[int(np.searchsorted(found.bounds, at, side="right")) - 1].append(int(at))
                for text, places in hits.items():
                    start, end = found.bounds[text], found.bounds[text + 1]
                    clear = 1.0
                    for at in places:
                        low, high = max(start, at - WINDOW), min(end, at + WINDOW)
                        around = w.spelled(chunk, found.starts[low:high], found.ends[low:high])
                        clear *= 1 - min(0.98, float(each[at]) * _context(around, int(at - low)))
                    scores[chunk.first + text] = 1 - clear
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])
    return run


def _clean_lookalikes(terms: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words of clean texts that the automaton takes for a misspelt term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(list(terms.value))
        for batch in batches:
            seen = {plain(x) for text, toxic in zip(*(c.to_pylist() for c in batch.columns[:2]), strict=True)
                    if not toxic for x in text.split()}
            yield pa.RecordBatch.from_arrays([pa.array([x for x in seen if (m := lexicon.find(x)) and m[0]], pa.string())], ["word"])
    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of docs; the score is between 0 and 1.

    Terms are learned from labelled (text, toxic), of which a sample will do. Rows there
    without a text or label are ignored. Null and empty texts score 0.
    """
    context = docs.sparkSession.sparkContext
    labelled = labelled.select("text", "toxic").where("text is not null and toxic in (0, 1)")
    terms = dict.fromkeys(INSULTS, 0.9) | learn_terms(labelled)
    shared = context.broadcast(terms)
    lookalikes = labelled.mapInArrow(_clean_lookalikes(shared), "word string").distinct().collect()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _score(shared, context.broadcast(frozenset(r.word for r in lookalikes))), f"doc_id {id_type}, score double")


def sampled_labels(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> DataFrame:
    """Texts of at most about `sample` usable labelled documents, written once."""
    marked = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    size = marked.count()
    if size > sample:
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * sample // size)
    return written(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "toxic"), "labelled")


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labelled = sampled_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out())
    return score_toxicity(docs, labelled).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
