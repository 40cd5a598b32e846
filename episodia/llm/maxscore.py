"""Exact top-k search by integer inner product, with score bounds to skip work.

A query's terms are the components of its vector.  Each shard of the searched vectors keeps the range of every
component, which bounds what a term can add to a score.  Terms are taken by falling bound.  Those at the end that
together stay below the k-th best score found so far are non-essential: no vector gets into the result on their
account.

A shard's vectors are gone through in portions, first those that lead in the query's strongest terms.  The essential terms
choose the candidates of a portion: those whose score on them, with the bound of all others, can still compete.  Only for
these are the other terms probed, and they go on dropping out.  Each portion raises the k-th best score, so more terms become
non-essential for the next.  Vectors are dense, so a term's postings are a row of the shard's matrix.

Queries and searched vectors meet in cells of bounded size, one for each shard and block of queries, and the best of
each cell are merged at the end.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episodia.llm.tables import read

SHARD_ROWS = 8_192
QUERY_ROWS = 16_384
PORTION = 4_096
TERMS_AT_ONCE = 12


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``terms``, floor(scale * component) of each component.

    Rows without an id, null vectors and vectors with a null or non-finite component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("terms"))
    return vectors.where("vec_id is not null and terms is not null").where(F.forall("terms", finite)).select(
        "vec_id", F.transform("terms", lambda x: F.floor(x * scale)).alias("terms"))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column for each vector; short vectors are filled up with zeros."""
    lists = lists.combine_chunks()
    ends = lists.offsets.to_numpy()
    values = lists.values.to_numpy()[ends[0]:ends[-1]]
    lengths = np.diff(ends)
    if (lengths == width).all():
        return values.reshape(-1, width).T
    out = np.zeros((width, len(lengths)), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[np.arange(len(values)) - np.repeat(ends[:-1] - ends[0], lengths), row] = values
    return out


def best(query: np.ndarray, own: int, terms: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
         leaders: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` vectors that score best, ties to smaller ids; ``own`` is left out.

    ``terms`` has a row for each component, ``leaders`` the columns with its largest and smallest values.
    """
    bound = np.maximum(query * low, query * high)
    order = np.argsort(-bound)
    left = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # bound of the terms from each place on
    first = np.unique(leaders[order[:4]])
    first = first[ids[first] != own]
    score = query @ terms[:, first]
    others = ids != own
    others[first] = False
    top, top_score, least = ids[first], score, -np.inf
    for start in range(0, len(ids), PORTION):
        best_ones = np.lexsort((top, -top_score))[:k]
        top, top_score = top[best_ones], top_score[best_ones]
        if len(top) == k:
            least = top_score[-1]
        essential = int(np.argmax(left < least)) if (left < least).any() else len(order)
        portion = terms[:, start:start + PORTION]
        at, done = np.flatnonzero(others[start:start + PORTION]), 0
        score = np.zeros(len(at), terms.dtype)
        while done < len(order) and len(at):
            # Essential terms come in steps too, as a vector may drop out before the last of them.
            step = order[done:min(done + TERMS_AT_ONCE, essential)] if done < essential else order[done:done + 2 * TERMS_AT_ONCE]
            if 2 * len(at) > portion.shape[1]:  # cheaper than picking the candidates first
                score = score + (query[step] @ portion[step])[at]
            else:
                score = score + query[step] @ portion[np.ix_(step, at)]
            done += len(step)
            stay = score + left[done] >= least
            if not stay.all():
                at, score = at[stay], score[stay]
        top, top_score = np.append(top, ids[start + at]), np.append(top_score, score)
    best_ones = np.lexsort((top, -top_score))[:k]
    return top[best_ones], top_score[best_ones]


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, ...]] = []
    if queries.num_rows and vectors.num_rows:
        widths = [int(np.diff(t.column("terms").combine_chunks().offsets.to_numpy()).max()) for t in (queries, vectors)]
        asked, terms = (_matrix(t.column("terms"), max(widths)) for t in (queries, vectors))
        # The narrowest type in which every partial sum is exact.
        most = float(np.abs(asked).max(initial=1)) * float(np.abs(terms).max(initial=1)) * max(1, max(widths)) * 2
        kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
        asked, terms = asked.T.astype(kind), np.ascontiguousarray(terms, kind)
        ids, n = vectors.column("vec_id").to_numpy(), terms.shape[1]
        some = min(n, 4 * k)
        ranked = np.argpartition(terms, (some - 1, n - some), axis=1) if max(widths) else np.zeros((0, n), int)
        leaders = np.hstack([ranked[:, :some], ranked[:, n - some:]])
        low, high = terms.min(axis=1), terms.max(axis=1)
        for own, query in zip(queries.column("vec_id").to_pylist(), asked):
            at, score = best(query, own, terms, ids, low, high, leaders, k)
            found.append((np.full(len(at), own), at, score.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def search(rows: DataFrame, is_query: Column, k: int = 5, shard_rows: int = SHARD_ROWS,
           query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best rows for each query.

    Queries are the rows for which ``is_query`` holds.  They are searched among all rows but their own.  Ties go to
    the smaller ``vec_id``; with fewer than ``k`` other rows all are returned.
    """
    vectors = whole_vectors(rows)
    n = max(1, rows.count())
    shards, blocks = -(-n // shard_rows), -(-rows.where(is_query).count() // query_rows) or 1
    mine = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = vectors.where(is_query).select("*", mine(blocks).alias("block"), every(shards).alias("shard"))
    searched = vectors.select("*", mine(shards).alias("shard"), every(blocks).alias("block"))
    found = asked.groupBy("shard", "block").cogroup(searched.groupBy("shard", "block")).applyInArrow(
        partial(_search, k=k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
