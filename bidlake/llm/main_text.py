"""Main text of web pages, from container paths that a host's pages agree on.

Pages of one host share their layout. Each page scores its containers by the text that
stands in them outside links and votes for the best, named by its path of tags and
classes. Votes are added up per host, and every page is then read again from the
container that its host prefers among those it has. Where that is only a part of the article,
such as a long section or list, the containers around it are taken too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.llm.page_blocks import Block, blocks
from bidlake.llm.storage import written

#: Paths kept for each host, best first; pages with none of them go by their own scores.
PATHS_PER_HOST = 20
LINK_WEIGHT = 2
#: Parts beside the best one belong to the article from this share of its text on.
LONG_PART = 0.25


def best_container(found: list[Block]) -> str | None:
    """Path of the container with most text outside links; half of it also counts for the one around."""
    scores: dict[str, float] = defaultdict(float)
    for block in found:
        value = len(block.text) - LINK_WEIGHT * block.linked
        scores[block.paths[-1]] += value
        if len(block.paths) > 1:
            scores[block.paths[-2]] += value / 2
    return max(scores, key=lambda p: (scores[p], -len(p), p)) if scores else None


def _unlinked(found: list[Block]) -> int:
    return sum(len(b.text) - LINK_WEIGHT * b.linked for b in found)


def whole_article(found: list[Block], path: str) -> str:
    """Path of the outermost container around `path` whose other blocks belong to the same article.

    They do inside an article element. Elsewhere they do if text stands in the container itself, as
    headings and introductions do, or if its other parts are long too. In the body, only text before counts.
    """
    around = next(b.paths[:b.paths.index(path) + 1] for b in found if path in b.paths)
    tags = [p.rsplit(">", 1)[-1].split(".")[0] for p in around]
    at = tags.index("article") if "article" in tags else len(around) - 1
    whole = around[at]
    for outer, tag in zip(around[:at][::-1], tags[:at][::-1], strict=True):
        held = [whole in b.paths for b in found]
        more = [b for b, h in zip(found, held, strict=True) if outer in b.paths and not h]
        if not more:
            continue
        before = found[:held.index(True)] if tag in ("body", "html") else more
        direct = _unlinked([b for b in before if b.paths[-1] == outer]) > 0
        inside = _unlinked([b for b, h in zip(found, held, strict=True) if h])
        long = "article" not in tags and tag not in ("body", "html") and _unlinked(more) >= LONG_PART * inside
        if _unlinked(more) <= 0 or not (direct or long):
            break
        whole = outer
    return whole


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: Counter = Counter()
        for host, page in zip(batch.column(0), batch.column(1), strict=True):
            path = best_container(blocks(page.as_py() or ""))
            if path is not None:
                votes[host.as_py(), path] += 1
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in votes], pa.string()), pa.array(
            [p for _, p in votes], pa.string()), pa.array(list(votes.values()), pa.int64())], ["host", "path", "votes"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, paths in zip(batch.column(2), batch.column(3), strict=True):
            found = blocks(page.as_py() or "")
            present = {p for b in found for p in b.paths}
            path = next((p for p in paths.as_py() or [] if p in present), None) or best_container(found)
            path = whole_article(found, path) if path is not None else None
            texts.append("\n".join(b.text for b in found if path in b.paths))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of pages (page_id, url, html; other columns are ignored).

    Blocks come in page order, joined by a line break. A null or empty page, or one without an
    article, gives an empty text. Pages without a usable url count as one host. Repeated rows
    are extracted each.
    """
    pages = pages.select("page_id", "url", "html").withColumn("host", _host())
    votes = pages.select("host", "html").mapInArrow(_vote, "host string, path string, votes long") \
        .groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    ranked = votes.withColumn("place", F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path")))
    preferred = written(ranked.where(F.col("place") <= PATHS_PER_HOST).groupBy("host").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "path"))), lambda x: x["path"]).alias("paths")), "paths")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.join(preferred, "host", "left").select("page_id", "url", "html", "paths").mapInArrow(
        _extract, f"page_id {id_type}, url string, text string")


def run_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page, and its length."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
