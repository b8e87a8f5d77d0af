"""Streaming ingestion appends exactly the batch job's rows, once, even when rerun."""

import os
import shutil
import tempfile

from ebbtide.plans.transactions import observed_transactions
from ebbtide.streaming import start_ingest


def test_ingest_matches_batch_and_is_idempotent(spark, sf001):
    work = tempfile.mkdtemp(prefix="ingest-test-")
    src = os.path.join(work, "incoming")
    os.makedirs(src)
    shutil.copy(os.path.join(sf001, "trx.parquet"), os.path.join(src, "part-0.parquet"))
    sink, ckpt = os.path.join(work, "observed"), os.path.join(work, "ckpt")
    for _ in range(2):
        q = start_ingest(spark, src, sink, ckpt)
        q.awaitTermination()
    got = spark.read.parquet(sink)
    exp = observed_transactions(spark, sf001)
    assert got.count() == exp.count()
    assert got.exceptAll(exp.select(*got.columns)).count() == 0
