"""Jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import alignment, byte_bpe, fingerprints, html_text, mixing, packing, private_data, simhash, token_counts, token_store, toxicity, vector_search
from thermoflow.llm.files import vocabulary
from thermoflow.llm.pieces import spelled
from thermoflow.session import scratch_path, write_stage

#: Context length of the model that the corpus is prepared for.
MAX_TOKENS = 4096
#: Length of the training sequences that documents are packed into.
SEQUENCE_TOKENS = 1024


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again.

    Digests of the ids and of the decoded bytes let two runs, or two
    implementations, be compared without storing either.
    """

    def digests(ids: np.ndarray, decoded: bytes) -> tuple[int, str, str]:
        return len(ids), sha256(spelled(ids, 1 << 16)).hexdigest(), sha256(decoded).hexdigest()

    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip(documents(spark, tables_dir), ranks, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the context length."""
    n_tokens = token_counts.token_count(F.col("text"), vocabulary("piece_bpe_32k.model"))
    return (
        documents(spark, tables_dir)
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
    )


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and report each from the stored files.

    The store is written to a new folder under ``spark.checkpoint.dir``.
    """
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(documents(spark, tables_dir), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_store.read_documents(spark, path, "n_tokens long, ids_crc32 long", token_store.size_and_checksum)


def find_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    spans = private_data.private_spans(F.col("text"))

    def of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(some):
        return F.concat_ws(",", F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    base = ("email", "ip", "card", "phone")
    return (
        documents(spark, tables_dir)
        .select("doc_id", spans.alias("spans"))
        .select(
            "doc_id",
            *map(of, base),
            F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
            listed(F.col("spans")).alias("spans"),
        )
    )


def held_out():
    """One row in five by a checksum of its id: kept from training, to test on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_words(spark: SparkSession, tables_dir: str) -> dict[str, float]:
    """Word scores fitted on the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    return toxicity.fit_word_scores(labels, documents(spark, tables_dir).select("doc_id", "text"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, labelled or not."""
    found = toxicity.toxicity(F.col("text"), toxic_words(spark, tables_dir))
    return (
        documents(spark, tables_dir)
        .select("doc_id", held_out().alias("held_out"), found.alias("found"))
        .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.near_duplicates(documents(spark, tables_dir), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def word_count():
    """Runs without ASCII white space in the column text; 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document goes into a mix of all sources."""
    sizes = documents(spark, tables_dir).select("doc_id", "source", word_count().alias("size"))
    sizes = write_stage(sizes, scratch_path(spark, "sizes"))
    taken = mixing.words_taken(mixing.mix(sizes))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "slots")


def compare_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and see how far an edit and a stranger move it."""
    return fingerprints.compare_with_next(documents(spark, tables_dir))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, on a grid of 1/1024.

    Embeddings that are null or hold a null, infinite or NaN value take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    stored = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = stored.where(F.col("embedding").isNotNull() & finite).select("vec_id", grid.alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    found = pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    ranks = byte_bpe.ranks_of(vocabulary("byte_bpe_50k.json"))
    found = alignment.align(documents(spark, tables_dir), ranks, vocabulary("piece_bpe_32k.model"))
    return found.withColumnRenamed("groups", "groups_sha256")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of one length."""
    definition = vocabulary("byte_bpe_50k.json")
    ranks, special = byte_bpe.ranks_of(definition), byte_bpe.special_tokens(definition)
    return packing.pack_documents(documents(spark, tables_dir), ranks, special, end_id=2, size=SEQUENCE_TOKENS, with_ids=False)
