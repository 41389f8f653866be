"""Turn raw documents into training tokens: filter, de-duplicate, decontaminate and encode them.

Every stage takes (spark, docs, folder) and returns the documents that go on,
with the same columns; the last returns their tokens. The folder holds the
tables `labels` and `benchmark`.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.batches import read_table
from tripcraft.llm.benchmark_overlap import find_overlaps
from tripcraft.llm.pair_index_bpe import encode_texts, tokenizer_definition
from tripcraft.llm.quality_model import quality_of, train_quality
from tripcraft.llm.repeated_passages import cut_repeats
from tripcraft.llm.shingle_join import group_near_copies


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier good than poor."""
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_of("text", model) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies; of equal rows, one.

    Documents without a doc_id all stay. Where a doc_id has several texts, each
    is judged by itself.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("content")))
    marked = docs.select(F.struct("*").alias("document"), row.alias("row"), "doc_id", "text")
    others = group_near_copies(marked, "row").where("row != component_id").select("row").distinct()
    named = marked.where("doc_id is not null").join(others, "row", "left_anti").dropDuplicates(["doc_id", "text"])
    return named.select("document.*").union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that stand more than once in them."""
    length = F.length("cut.kept").cast(docs.schema["n_chars"].dataType)
    shorter = F.col("row").withField("text", F.col("cut.kept")).withField("n_chars", length)
    row = F.when(F.col("cut.n_removed") > 0, shorter).otherwise(F.col("row"))
    return cut_repeats(docs, as_text=True, whole_rows=True).select(row.alias("row")).select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_overlaps(docs, read_table(spark, folder, "benchmark"), whole_rows=True)
    return found.where("n_hit = 0").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, tokenizer_definition()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the folder's documents that pass all stages.

    Each stage's result is written below the session's checkpoint folder, so a
    lost executor never sets the work back by more than one stage.
    """
    place = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    docs = read_table(spark, folder, "documents")
    work = f"{place.rstrip('/')}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
