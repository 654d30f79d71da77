"""From raw documents to token files: each stage works on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundlake.llm import leaks, mixture, similar, tokens, toxicity
from fundlake.llm.common import staged, table
from fundlake.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    toxic = toxicity.score_toxicity(docs.select("doc_id", "text"), model).filter("score >= 0.5").select("doc_id")
    return docs.join(staged(toxic, "toxic"), "doc_id", "left_anti").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return leaks.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards the target shares of sources, languages and topics."""
    return mixture.sample_mixture(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return what they hold per document."""
    path = new_work_dir(spark, "tokens")
    tokens.write_store(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.checksums(tokens.read_store(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_similar),
    ("benchmark leaks", drop_leaks),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
