"""Prepares a training corpus from raw documents, stage by stage.

Documents of poor quality go, one document of each near-duplicate group stays,
passages that an earlier document has are cut, sources are mixed to their
target weights, and what is left is packed into training sequences. Every
stage's result is written and read again before the next one starts.

All stages take null and empty texts, repeated rows, empty tables and further
columns of any name. Texts without a word go when passages are cut or sources
are mixed; of rows with one ``doc_id`` one stays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.common import read, save
from offerlake.llm.mixing import mix
from offerlake.llm.packing import pack, ranks_path
from offerlake.llm.passages import cut_passages, repeated_passages
from offerlake.llm.quality_model import score_quality
from offerlake.llm.simhash import near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    good = score_quality(docs, read(spark, sf_dir, "labels")).where("predicted = 1")
    return docs.join(good, "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, of the smallest id.

    Where that id has several rows, the smallest row stays.
    """
    first = near_duplicates(docs).where("doc_id = component_id")
    rows = docs.join(first, "doc_id", "left_semi")
    rest = F.struct(*(c for c in docs.columns if c != "doc_id"))
    return rows.groupBy("doc_id").agg(F.min(rest).alias("row")).select("doc_id", "row.*").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document shares with one of smaller id."""
    rest = cut_passages(docs, repeated_passages(docs))
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source reaches its target weight."""
    rows = save(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    taken = (mix(rows.select(F.col("row").alias("doc_id"), F.col("doc.doc_id").alias("identity"), "doc.text",
                             F.array("doc.source").alias("sources")), identity="identity")
             .where("taken > 0")
             .select(F.col("doc_id").alias("row"), F.expr("cast(taken div size as int)").alias("copies")))
    return (rows.join(taken, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens, ids included, in sequences of at most 1,024."""
    return pack(docs, ranks_path(), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("simhash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
