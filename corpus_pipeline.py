"""From raw documents to encoded training text, in five stages.

Each stage reads what the one before kept, written as Parquet:

1. ``toxicity`` drops documents with a toxicity score of 0.5 or more;
2. ``exact_dedup`` keeps one of each group of equal texts, A-Z in either case;
3. ``near_dedup`` keeps one of each class of near copies;
4. ``source_mix`` repeats or leaves out documents until sources have their target shares;
5. ``piece_encoding`` replaces each text by its SentencePiece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import exact_dedup, mixing, near_dedup, pieces, toxicity
from hearth.llm.common import read_table
from hearth.runtime import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the tagger, fitted on the labelled ones among them, does not reject."""
    tagger = toxicity.train_tagger(docs, read_table(spark, folder, "labels").where(~toxicity.held_out()))
    return toxicity.score_texts(docs, tagger).where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A document taken several times appears in as many rows, each with its whole text."""
    return mixing.mixed_rows(docs, mixing.mix(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is kept in the shared folder."""
    docs, path = read_table(spark, folder, "documents"), job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
