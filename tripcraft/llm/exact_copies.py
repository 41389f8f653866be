"""Find documents with equal text, however many copies a text has.

Copies are combined in three steps, each of which compares whole texts: within
every task before anything moves, then among the rows of a text that share a
salt, then among the winners of all salts. No task ever gets all copies of a
text, and after the first two steps a text is left at most once per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm.batches import read_table

#: Parts into which the copies of one text are dealt.
SALTS = 256


def without_blanks(text: Column) -> Column:
    """The text without spaces and without the characters from tab to carriage return; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def mark_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    whole_rows: bool = False,
    digest: Callable[[Column], Column] = sha256,
    salts: int = SALTS,
) -> DataFrame:
    """Per document: its key, keep_id, group_size, kept and digest, and with whole_rows the document as `row`.

    Texts are equal if they differ in white space only; null and empty texts
    are equal too. Of equal texts, the one with the most characters, white space
    included, stays, then the one with the smallest key, which is a whole number;
    a row without a key stays only if all rows of its group lack one. Rows that
    agree in key, text and length are the same document and are marked alike.
    Texts with the same digest are told apart by their content. No columns but
    the named ones matter, whatever they are called.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("id"),
        without_blanks(F.col(text)).alias("content"),
        F.length(F.coalesce(text, F.lit(""))).alias("chars"),
        F.pmod(F.xxhash64(key), F.lit(salts)).cast("int").alias("salt"),
        *([F.struct("*").alias("row")] if whole_rows else []),
    ).withColumn("digest", digest(F.col("content")))
    # The larger complement belongs to the smaller key, and a null is the least of all.
    best = F.max(F.struct("chars", F.bitwise_not("id").alias("rank")))
    salted = rows.groupBy("digest", "salt", "content").agg(best.alias("best"), F.count("*").alias("size"))
    texts = F.count("*").over(Window.partitionBy("digest"))
    groups = (
        salted.repartition("digest").groupBy("digest", "content")
        .agg(F.max("best").alias("best"), F.sum("size").alias("size"), F.collect_list("salt").alias("salts"))
        .withColumn("told_apart_by", F.when(texts > 1, F.col("content")))
        .select(F.col("digest").alias("of"), "told_apart_by", "best", "size", F.explode("salts").alias("part"))
        .checkpoint()
    )
    same = (F.col("digest") == F.col("of")) & (F.col("salt") == F.col("part"))
    if not groups.where("told_apart_by is not null").isEmpty():
        same &= F.coalesce(F.col("told_apart_by") == F.col("content"), F.lit(True))
    keep = F.bitwise_not("best.rank")
    return rows.join(groups, same).select(
        F.col("id").alias(key),
        keep.alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("id").eqNullSafe(keep) & (F.col("chars") == F.col("best.chars"))).alias("kept"),
        "digest",
        *(["row"] if whole_rows else []),
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all their columns, one for each different text."""
    marked = mark_copies(docs, key, text, whole_rows=True)
    return marked.where("kept").dropDuplicates([key, "digest"]).select("row.*")


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all documents with equal text."""
    return mark_copies(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")
