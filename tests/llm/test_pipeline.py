"""The stages' decisions, on the smallest tables."""

import corpus_pipeline


def test_run_writes_every_stage(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 0
