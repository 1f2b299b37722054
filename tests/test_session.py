"""Shared folders come from the session's settings; every run writes into its own folder."""

from lineloom.session import OUTPUT_DIR_KEY, checkpoint_dir, materialize, output_dir


def test_folders_follow_the_settings(spark):
    assert "checkpoints" in checkpoint_dir(spark)
    base = spark.conf.get(OUTPUT_DIR_KEY)
    first, second = output_dir(spark, "job"), output_dir(spark, "job")
    assert first.startswith(f"{base}/job/") and second.startswith(f"{base}/job/") and first != second


def test_materialize_keeps_rows(spark):
    df = spark.range(5).selectExpr("id * 2 AS n")
    assert sorted(r.n for r in materialize(df).collect()) == [0, 2, 4, 6, 8]
