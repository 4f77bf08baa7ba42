"""Entry points that run each operator with its production parameters, given a Spark session and an input folder.

The folder contains ``documents``, ``labels`` and ``embeddings`` as ``<table>.parquet``. Results contain digests instead
of texts and token ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.cross_entropy import cross_entropy_difference
from starmart.llm.embedding_dedup import cluster_by_embedding
from starmart.llm.language_id import identify_languages, train_language_model
from starmart.llm.mixing import plan_mix, repeating_weights
from starmart.llm.neighbours import build_index, search
from starmart.llm.packing import chunk_documents, pack_pieces
from starmart.llm.simhash import cluster_by_simhash
from starmart.llm.suffix_dedup import find_repeated_spans
from starmart.llm.texts import limit_arrow_batch_size
from starmart.llm.token_store import read_token_store, write_token_store
from starmart.llm.tokenizing import resolve_tokenizer_path
from starmart.llm.toxicity import learn_lexicon, score_toxicity
from starmart.operators.skew import broadcast_if_small
from starmart.scratch import new_scratch_path

STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
SEQUENCE_LENGTH = 1024
MIN_REPEAT_BYTES = 200
MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.7
DUPLICATE_COSINE_THRESHOLD = 0.9
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
QUERY_EVERY, NEIGHBOURS = 100, 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder``, limiting the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return true for the holdout split: the third of documents, selected by id hash, excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def addressable_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, token count and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, folder, "documents"),
        store_path,
        resolve_tokenizer_path(STORE_TOKENIZER),
        STORE_END_ID,
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate span statistics and the digest of its deduplicated text."""
    return find_repeated_spans(
        read_table(spark, folder, "documents"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pivotal_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of all sources."""
    plan = plan_mix(
        read_table(spark, folder, "documents"),
        repeating_weights(MIX_WEIGHTS),
        MIX_VOLUME,
        MIX_MAX_EPOCHS,
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def lexicon_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split's labels."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(
        docs,
        learn_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out())),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(), "score", predicted, "n_matches")


def subword_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document against the training documents labelled high quality; lower is more similar."""
    docs = read_table(spark, folder, "documents")
    high_quality_ids = (
        read_table(spark, folder, "labels")
        .filter(~held_out() & (F.col("quality") == 1))
        .select("doc_id")
    )
    target_docs = docs.join(broadcast_if_small(high_quality_ids), "doc_id", "left_semi")
    return cross_entropy_difference(docs, target_docs).withColumn(
        "held_out", held_out()
    )


def shortest_pack_first_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and the checksum of its token ids."""
    docs = read_table(spark, folder, "documents")
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(chunks, SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster, and whether deduplication keeps it."""
    return cluster_by_embedding(
        read_table(spark, folder, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def adaptive_scan_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the approximate nearest neighbours of every hundredth vector."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search(
        build_index(embeddings, NEIGHBOURS), queries, NEIGHBOURS
    ).withColumnRenamed("distance", "score")
