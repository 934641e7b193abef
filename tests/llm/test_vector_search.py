"""Nearest vectors against all products."""

import math

from tidewater.llm import vector_search


def plainly(rows, top=20):
    codes = {}
    for vec_id, vector in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            codes[vec_id] = [math.floor(64 * float(x)) for x in vector]
    found = []
    for query in sorted(q for q in codes if q % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(codes[query], code, strict=True)), v) for v, code in codes.items() if v != query)
        found += [(query, rank, v, -score) for rank, (score, v) in enumerate(scores[:top], 1)]
    return found


def test_same_as_comparing_everything(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected = plainly(map(tuple, rows))
    assert sorted(map(tuple, vector_search.vector_search_job(spark, odd).collect())) == expected and expected


def test_ties_go_to_the_smaller_id(spark, tmp_path):
    rows = [(i, [1.0, 0.5] if i % 3 else [0.5, 1.0]) for i in range(90)] + [(90, None), (91, [float("nan"), 1.0]), (92, [None, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert sorted(map(tuple, vector_search.vector_search_job(spark, str(tmp_path)).collect())) == plainly(rows)
