"""The command line runs a report and writes it without replacing output."""

import pytest

from feedlens.__main__ import main


def test_cli_writes_report(spark, small_dir, tmp_folder):
    out = tmp_folder + "/counts"
    main(["headline_sentiment_counts", small_dir, "--out", out])
    got = {r.sentiment: r["count"] for r in spark.read.parquet(out).collect()}
    assert sum(got.values()) == spark.read.parquet(small_dir + "/headlines.parquet").count()
    with pytest.raises(Exception):
        main(["headline_sentiment_counts", small_dir, "--out", out])
    main(["headline_sentiment_counts", small_dir, "--out", out, "--replace"])
