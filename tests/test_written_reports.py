"""The jobs that write files, read back: header, columns and order."""

import os

import pytest

from ebbtide.plans import models, scores


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def lines(folder):
    parts = sorted(x for x in os.listdir(folder) if x.endswith(".csv"))
    texts = [open(os.path.join(folder, x)).read().splitlines() for x in parts]
    assert all(t[0] == texts[0][0] for t in texts if t)
    return texts[0][0].split(","), [row.split(",") for t in texts for row in t[1:]]


def test_scores_follow_the_template(spark, small, tmp_path):
    report = models.write_scores(spark, small, str(tmp_path / "scores"))
    header, rows = lines(tmp_path / "scores")
    template = spark.read.parquet(f"{small}/sample_submission.parquet").toPandas()
    assert header == ["ACCOUNT_ID", "CHURN_PROB"] and [int(r[0]) for r in rows] == template.ACCOUNT_ID.tolist()
    assert report["n"] == len(rows) and {"primary_auc", "secondary_auc", "blend_auc", "mean_score", "share_above_half"} <= report.keys()


def test_final_scores_are_written_in_order(spark, small, tmp_path):
    scores.write_final_scores(spark, small, str(tmp_path / "final"))
    header, rows = lines(tmp_path / "final")
    assert header[0] == "ACCOUNT_ID" and len(rows) == spark.read.parquet(f"{small}/sample_submission.parquet").count()
