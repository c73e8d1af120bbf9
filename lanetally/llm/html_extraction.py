"""Extract the main text of web pages using a per-host majority vote on the content path.

On a single page, a long comment thread or sidebar can outscore a short article. Pages from the same host share
templates, though, so the DOM path that scores highest on most of them locates the article on all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    posexplode,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from lanetally.llm.columns import url_host
from lanetally.llm.html_outline import DIGEST_BYTES, Outline
from lanetally.llm.words import shard_udf, shards
from lanetally.operators.lookup import LookupTable
from lanetally.operators.numbering import with_row_number
from lanetally.runtime import materialize

MIN_VOTES = 2

_VOTE_TYPE = pa.struct({"choice": pa.string(), "candidates": pa.list_(pa.binary())})


def rank_content_paths(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return each ``host``'s consensus paths: ``path``, ``votes``, the number of ``pages`` containing it, and ``rank``.

    Each page (``url``, ``html``) votes for the generalised tag-class path of its highest-scoring container. A path
    needs at least ``min_votes`` and votes from a majority of the pages that contain it, so each of a host's templates
    can have its own consensus path. Pages with no host or no text do not vote.
    """
    return _rank_paths_by_votes(_collect_page_votes(pages), min_votes)


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, and the ``content_path`` it was extracted from.

    The text contains the article's blocks, one per line, with character references decoded and whitespace collapsed.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. A page that contains
    none of its host's consensus ``paths`` falls back to its own best container, with ``by_consensus`` false. Null or
    empty ``html``, or a page without an article, gives empty text and a null path. Other input columns are dropped.
    Score ties go to the container that closes first, and vote ties are broken alphabetically by path. Duplicate pages
    each count as a vote. Pages are never truncated, so parsing time and memory grow with page size.

    Each page's candidate paths are joined to the consensus paths, so the cost per page does not depend on how many
    its host has. Pages are parsed twice, which is cheaper than persisting them between passes. They are shuffled only
    if the consensus paths or the per-page overrides are too large to broadcast, in which case a large host is spread
    over all tasks to avoid skew.
    """
    page_votes = materialize(_collect_page_votes(pages))
    ranked_paths = (
        _rank_paths_by_votes(page_votes, MIN_VOTES) if paths is None else paths
    )
    unique_paths = ranked_paths.groupBy("host", "path").agg(F.min("rank").alias("rank"))
    consensus_paths = LookupTable(unique_paths.withColumn("candidate", _digest("path")))
    overrides = (
        consensus_paths.join(
            _explode_candidates(page_votes).drop("vote"),
            ["host", "candidate"],
            spread_by="page_id",
        )
        .groupBy("host", "markup")
        .agg(F.min(struct("rank", "path", "place")).alias("elected"))
        .where(col("elected.place") > 0)
        .select("host", "markup", "elected.path")
    )

    typed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    keyed_pages = typed_pages.withColumns(
        {"host": url_host("url"), "markup": _digest("html")}
    )
    with_overrides = (
        LookupTable(overrides)
        .join(keyed_pages, ["host", "markup"], "left", spread_by="page_id")
        .drop("host", "markup")
    )
    texts = with_overrides.mapInArrow(
        _extract_text_batches,
        "page_id long, url string, text string, content_path string",
    )
    keyed_texts = texts.withColumns(
        {"host": url_host("url"), "candidate": _digest("content_path")}
    )
    with_consensus = consensus_paths.join(
        keyed_texts, ["host", "candidate"], "left", spread_by="page_id"
    )
    return with_consensus.select(
        *texts.columns, col("path").isNotNull().alias("by_consensus")
    )


def _digest(col_name: str) -> Column:
    return substring(unhex(sha2(col(col_name).cast("string"), 256)), 1, DIGEST_BYTES)


def _collect_page_votes(pages: DataFrame) -> DataFrame:
    """Return each page's best path (``choice``) and the digests of all its paths (``candidates``), best first.

    Page ids may not be unique, so pages are keyed by ``host`` and the digest of their HTML (``markup``).
    """
    with_host = pages.withColumn("host", url_host("url")).where(col("host") != "")
    id_cols = ["page_id"] if "page_id" in pages.columns else []
    vote_col = shard_udf(
        _compute_shard_votes, "choice string, candidates array<binary>"
    )("html")
    return with_host.select(
        *id_cols, "host", _digest("html").alias("markup"), vote_col.alias("ballot")
    )


def _explode_candidates(page_votes: DataFrame) -> DataFrame:
    """Explode to one row per page and ``candidate``. ``vote`` holds the path where ``place`` is 0, otherwise null."""
    exploded = page_votes.select(
        "*", posexplode("ballot.candidates").alias("place", "candidate")
    )
    return exploded.withColumn(
        "vote", when(col("place") == 0, col("ballot.choice"))
    ).drop("ballot")


def _rank_paths_by_votes(page_votes: DataFrame, min_votes: int) -> DataFrame:
    vote_counts = (
        _explode_candidates(page_votes)
        .groupBy("host", "candidate")
        .agg(
            F.max("vote").alias("path"),
            count("vote").alias("votes"),
            count("*").alias("pages"),
        )
        .where((col("votes") >= min_votes) & (2 * col("votes") > col("pages")))
        .drop("candidate")
    )
    return with_row_number(
        vote_counts, ["host"], [desc("votes"), "path"]
    ).withColumnRenamed("position", "rank")


def _parse_outlines(shard: pa.Array) -> Iterator[Outline]:
    kind_cache = {}
    return (
        Outline(markup.decode(errors="replace"), kind_cache)
        for markup in shard.to_pylist()
    )


def _compute_shard_votes(shard: pa.Array) -> pa.Array:
    votes = []
    for outline in _parse_outlines(shard):
        ranked_containers, digests = (
            sorted(outline.containers, key=lambda container: -container.score),
            outline.path_digests(),
        )
        candidates = list(
            dict.fromkeys(digests[container] for container in ranked_containers)
        )
        votes.append(
            {
                "choice": ranked_containers[0].path() if ranked_containers else None,
                "candidates": candidates,
            }
        )
    return pa.array(votes, _VOTE_TYPE)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in shards(batch["html"]):
            rows = batch[: len(shard)]
            batch = batch[len(shard) :]
            texts, paths = [], []
            for outline, override_path in zip(
                _parse_outlines(shard), rows["path"].to_pylist()
            ):
                article = outline.at(override_path) if override_path else outline.best()
                texts.append(outline.text(article) if article else "")
                paths.append(article.path() if article else None)
            extracted_cols = {
                "text": texts,
                "content_path": pa.array(paths, pa.string()),
            }
            yield pa.record_batch(
                {"page_id": rows["page_id"], "url": rows["url"], **extracted_cols}
            )
