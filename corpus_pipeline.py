"""From raw documents to a clean, encoded training corpus, in five stages.

``STAGES`` names the stages in order. Each takes the session, the documents that the stage
before it kept, and the folder of tables, and returns the documents it keeps; the last adds
their token ids. ``run`` writes what each stage returns to the shared output folder and
reads it back for the next, so a failure costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.llm import decontamination, near_duplicates, personal_data, tokens, toxicity
from lineloom.llm.components import join_on_hot_key
from lineloom.llm.words import free_name
from lineloom.session import output_dir
from lineloom.sources.tables import read_table

#: Words in the sequences that near copies share. Shorter ones would also drop texts that differ in many places.
SHINGLE = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose most toxic word is more likely harmless than not."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    into = free_name(docs, "toxicity")
    return toxicity.score(docs, model, into).where(F.col(into).score < 0.5).drop(into)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    linked = near_duplicates.link_near_duplicates(docs, SHINGLE)
    copies = linked.where("doc_id != component_id").select("doc_id").distinct()
    return join_on_hot_key(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty repeats a benchmark passage."""
    into = free_name(docs, "contamination")
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"), into)
    return found.where(~decontamination.is_contaminated(into)).drop(into)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of each address or number in its place."""
    redacted = personal_data.redact(docs, personal_data.fit(docs)).select(*docs.columns)
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids and whether these decode to the text again."""
    found = free_name(docs, "tokens")
    encoded = tokens.encode_and_verify(docs, tokens.default_ranks(), found)
    return encoded.withColumns(
        {free_name(docs, name): F.col(f"{found}.{name}") for name in ("ids", "is_exact")}
    ).drop(found)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the encoded corpus."""
    folder = output_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
