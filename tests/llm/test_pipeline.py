"""The whole corpus pipeline over the smallest tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from lineloom.llm import tokens


def test_all_stages_in_a_row(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    encoded = corpus_pipeline.run(spark, tables)
    assert encoded.columns == [*docs.columns, "ids", "is_exact"]
    assert encoded.where("not is_exact or doc_id is null").isEmpty()
    assert 0 < encoded.count() == encoded.select("doc_id").distinct().count() < docs.count()
    # The token ids hold the text as it left the stage before, with the length it then had.
    back = tokens.decode(encoded, tokens.default_ranks())
    assert back.where(F.col("decoded") != F.col("text").cast("binary")).isEmpty()
    assert back.where(F.char_length("text") != F.col("n_chars")).isEmpty()
