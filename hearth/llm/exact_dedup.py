"""Exact deduplication of texts by a 128-bit content hash, checked on the bytes themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import read_table, text_or_empty, unused

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def content_hash(text: Column) -> Column:
    """The 128-bit content hash as 16 bytes."""
    return F.unhex(F.md5(text))


def copy_groups(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", keep: str = "min",
                normalise=ascii_lower, hashed=content_hash) -> DataFrame:
    """Which row stays for every row of ``docs``.

    Rows whose normalised texts have equal bytes form a group; a null text counts
    as empty. The smallest id of a group stays, or the largest with ``keep="max"``.
    Returns one row per input row: the id, ``keep_id``, ``group_size`` (rows),
    ``kept`` and ``text_sha256``. A repeated id with equal text is kept in each
    of its rows; rows with a null id stay only in groups without any id.

    Grouping by hash and text compares the bytes inside each hash group, so texts
    that collide are told apart. Copies are counted before the shuffle: a text
    that fills a third of the table sends one row per task. The way back to the
    rows is a join on digests, without the texts.
    """
    text = normalise(text_or_empty(text_column))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("body"))
    chosen = {"min": F.min, "max": F.max}[keep]("id")
    groups = (
        rows.groupBy(hashed(F.col("body")).alias("content"), "body")
        .agg(chosen.alias("keep_id"), F.count("*").alias("group_size"))
        .select("content", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("id", hashed(F.col("body")).alias("content"), F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["content", "text_sha256"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", normalise=ascii_lower,
                hashed=content_hash) -> DataFrame:
    """One row of every group of equal texts: the one with the smallest id, all columns unchanged.

    Repeated rows with one id count as copies too, so exactly one row remains per
    text. The limit of one row per group applies in each task before the shuffle.
    """
    body = normalise(text_or_empty(text_column))
    order = Window.partitionBy(hashed(body), body).orderBy(F.col(id_column).asc_nulls_last())
    place = unused(docs, "_place_in_group")
    return docs.withColumn(place, F.row_number().over(order)).where(F.col(place) == 1).drop(place)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays: equal apart from the case of A-Z, largest doc_id kept."""
    return copy_groups(read_table(spark, folder, "documents"), keep="max")
