"""The stages that turn ``documents`` into training tokens.

Each stage takes the session, the documents that the stage before it wrote and
the folder of tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import byte_bpe, jobs, mixing, private_data, simhash, toxicity
from thermoflow.llm.files import vocabulary
from thermoflow.session import scratch_path, write_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score 0.5 or more for toxicity."""
    found = toxicity.toxicity(F.col("text"), jobs.toxic_words(spark, sf_dir))
    return docs.where(found["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of lowest doc_id of each group of near-duplicates.

    Rows that share this doc_id are copies of one document; one of them stays.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    first = groups.groupBy("component_id").agg(F.min("doc_id").alias("kept_id")).select("kept_id")
    return docs.join(first.hint("merge"), docs["doc_id"] == first["kept_id"], "left_semi").dropDuplicates(["doc_id"])


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    masked = docs.withColumn("text", private_data.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights by repeating or leaving out documents.

    Documents are written in the order of the mix, so that any stretch of the result
    holds all sources in nearly their shares.

    A document comes as often as the mix takes its words, to the nearest whole
    number. Documents without words don't weigh on any source and stay once.
    """
    taken = mixing.words_taken(mixing.mix(docs.select("doc_id", "source", jobs.word_count().alias("size"))))
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    copies = taken.select(F.col("doc_id").alias("mixed_id"), times.alias("times"), F.col("size").alias("mixed_size"), "slots").where("times > 0")
    repeated = docs.join(copies, docs["doc_id"] == copies["mixed_id"])
    # A document without words has no slot, and goes first.
    slot = F.explode(F.when(copies["mixed_size"] == 0, F.array(F.lit(-1).cast("long"))).otherwise(F.slice(copies["slots"], 1, copies["times"])))
    return repeated.select(*(docs[c] for c in docs.columns), slot.alias("mixed_slot")).orderBy("mixed_slot", "doc_id").drop("mixed_slot")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the byte where each token begins."""
    return byte_bpe.encode_rows(docs.select("doc_id", "lang", "source", "text"), vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("mixing sources", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_stage(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
