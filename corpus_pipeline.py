"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory. All stages except the last
preserve their input columns. Each stage's output is materialized as Parquet in shared storage, so an executor failure
never recomputes more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.language_id import drop_unidentified_languages, train_language_model
from starmart.llm.mixing import mix_sources, repeating_weights
from starmart.llm.packing import chunk_documents, pack_pieces
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.suffix_dedup import remove_repeated_spans
from starmart.llm.texts import limit_arrow_batch_size
from starmart.llm.tokenizing import resolve_tokenizer_path
from starmart.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the documents' own labels and drop the documents it rejects.

    Documents whose text is null, empty or has no letters are dropped. A null ``lang`` does not exclude a document,
    unless there are no labeled documents to train on.
    """
    limit_arrow_batch_size(spark)
    return drop_unidentified_languages(
        docs, train_language_model(docs.filter(~queries.held_out()))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the smallest id in each group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate spans, drop documents left empty, and recompute ``n_chars``."""
    limit_arrow_batch_size(spark)
    deduped = remove_repeated_spans(docs, queries.MIN_REPEAT_BYTES)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampling emits identical rows."""
    return mix_sources(
        docs,
        repeating_weights(queries.MIX_WEIGHTS),
        queries.MIX_VOLUME,
        queries.MIX_MAX_EPOCHS,
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return packed chunks with token ids, checksums and positions."""
    limit_arrow_batch_size(spark)
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks = chunk_documents(
        docs, tokenizer_path, queries.PACKING_END_ID, queries.SEQUENCE_LENGTH
    )
    return pack_pieces(chunks, queries.SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_source_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
