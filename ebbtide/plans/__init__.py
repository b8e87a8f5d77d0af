"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the wallet tables as ``trx.parquet``, ``dayend_balance.parquet``,
``kyc.parquet``, ``train_labels.parquet``, ``test_ids.parquet`` and
``sample_submission.parquet``. Reference SQL for a job, where its result can be
stated exactly, sits beside it as ``<job>.sql`` over views of those names.
"""
