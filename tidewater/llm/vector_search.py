"""Exact top-k search by inner product, with a three-phase uniform threshold.

Vectors are compared block by block:

1. every pair of a query block and a candidate block gathers a short list of
   its best scores per query;
2. the k-th best of all gathered scores is a safe cutoff, since k candidates
   reach it; it goes out with the queries, and the blocks collect every entry
   whose score can reach it, judged by the leading components and a bound on
   the rest;
3. the remaining components of those entries are resolved exactly, and the k
   best by score and smaller id are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import shared_root
from tidewater.sources.tables import read_table

TOP = 20
LOCAL_LIST = 8
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096


def integer_codes(vector: Column, factor: int = 64) -> Column:
    """``floor(factor * x)`` of every component; null if one is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _matrix(codes: Iterable) -> np.ndarray:
    return np.stack([np.asarray(x, np.int64) for x in codes])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is used where it is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**52:
        return a.astype(np.float64) @ b.astype(np.float64).T
    return a @ b.T


def _blocks(vectors: DataFrame, rows: int, name: str, *extra: str) -> DataFrame:
    """Pack vectors of equal length into blocks of about ``rows``."""
    count = vectors.count() // rows + 1
    spread = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id", "codes"), F.lit(count)).cast("int"))
    columns = [F.collect_list(F.struct("vec_id", "codes", *extra)).alias(f"{name}s")]
    return spread.groupBy(F.size("codes").alias("length"), name).agg(*columns)


def search_top_k(queries: DataFrame, vectors: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best candidates of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs hold ``vec_id`` and integer ``codes``.  Rows without codes take
    no part, vectors are compared with those of their own length, and never
    with rows of their own id.  A query with fewer candidates lists them all;
    equal scores go to the smaller ``vec_id``.
    """
    shared_root(vectors.sparkSession)
    queries = queries.where("vec_id is not null and codes is not null").select("vec_id", "codes").dropDuplicates(["vec_id"])
    vectors = vectors.where("vec_id is not null and codes is not null").select("vec_id", "codes")
    candidates = _blocks(vectors, CANDIDATE_BLOCK, "block").checkpoint()
    places = candidates.groupBy("length").agg(F.collect_list("block").alias("blocks"))  # block numbers only

    def spread(packed: DataFrame) -> DataFrame:
        """Send every query block to all candidate blocks of its length, salted over the tasks."""
        sent = packed.join(places, "length").withColumn("block", F.explode("blocks")).drop("blocks")
        return sent.join(candidates, ["length", "block"])

    def gather(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, other = np.array([x["vec_id"] for x in row.query_blocks]), np.array([x["vec_id"] for x in row.blocks])
                scores = _products(_matrix(x["codes"] for x in row.query_blocks), _matrix(x["codes"] for x in row.blocks))
                # the query's own row must not raise its cutoff
                own = ids[:, None] == other[None, :]
                lowest = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
                scores[own] = lowest
                keep = min(LOCAL_LIST, scores.shape[1])
                best = np.partition(scores, scores.shape[1] - keep, axis=1)[:, -keep:]
                lists = [line[line != lowest].astype(np.int64) for line in best]
                yield pd.DataFrame({"vec_id": ids, "scores": lists})

    def collect(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, other = np.array([x["vec_id"] for x in row.query_blocks]), np.array([x["vec_id"] for x in row.blocks])
                a, b = _matrix(x["codes"] for x in row.query_blocks), _matrix(x["codes"] for x in row.blocks)
                cutoff = np.array([np.iinfo(np.int64).min if x["cutoff"] is None else x["cutoff"] for x in row.query_blocks])
                half = a.shape[1] // 2
                length = lambda m: np.linalg.norm(m[:, half:].astype(np.float64), axis=1)
                reach = _products(a[:, :half], b[:, :half]) + length(a)[:, None] * length(b)[None, :] * (1 + 1e-9) + 1
                q, c = np.nonzero((reach >= cutoff[:, None]) & (ids[:, None] != other[None, :]))
                for part in np.array_split(np.arange(len(q)), len(q) // 500_000 + 1):
                    scores = np.einsum("ij,ij->i", a[q[part]], b[c[part]])
                    enough = scores >= cutoff[q[part]]
                    found = pd.DataFrame({"query_id": ids[q[part]][enough], "vec_id": other[c[part]][enough], "score": scores[enough]})
                    # more than ``top`` of one block can only be ties or a low cutoff
                    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                    yield found.groupby("query_id").head(top)

    lists = spread(_blocks(queries, QUERY_BLOCK, "query_block")).mapInPandas(gather, "vec_id long, scores array<long>")
    ranked = F.sort_array(F.flatten(F.collect_list("scores")), asc=False)
    cutoffs = lists.groupBy("vec_id").agg(F.get(ranked, top - 1).alias("cutoff"))
    packed = _blocks(queries.join(cutoffs, "vec_id", "left").checkpoint(), QUERY_BLOCK, "query_block", "cutoff")
    entries = spread(packed).mapInPandas(collect, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", integer_codes(F.col("embedding")).alias("codes"))
    return search_top_k(vectors.where("vec_id % 20 = 0"), vectors)
