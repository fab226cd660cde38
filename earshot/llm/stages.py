"""Corpus pipeline stages, configured with production settings.

Each stage takes a SparkSession, the documents output by the previous stage, and the directory containing
the other tables. All but the final stage preserve the input columns. See the operators' docstrings for
how nulls, ties and duplicate rows are handled.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from earshot.llm import classifier, decontamination, packing, secret_scan, simhash
from earshot.llm.tokenizing import tokenize_into_pieces
from earshot.sources.tables import Tables

MIN_QUALITY = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
PIECE_KEY = ("doc_id", "piece", "start", "length", "ids_crc32")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used for evaluation. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> classifier.QualityModel:
    """Train a classifier on the documents' quality labels, excluding the holdout split."""
    train_labels_df = Tables(spark, data_dir).read("labels").filter(~is_held_out())
    return classifier.fit(
        docs, train_labels_df.select("doc_id", col("quality").alias("label"))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept."""
    return train_quality_model(spark, docs, data_dir).keep(docs, MIN_QUALITY)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near-exact match of a benchmark item."""
    return decontamination.drop_leaks(docs, Tables(spark, data_dir).read("benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = docs.withColumn("text", secret_scan.fit(docs).redacted(col("text")))
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack their pieces into training sequences, returning checksums instead of token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return packing.pack_best_fit(
        _pieces(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS, key=PIECE_KEY
    )


def training_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Assemble the ``pack_sequences`` layout into token sequences: ``sequence_id, ids, doc_ids, offsets``."""
    return packing.assemble_sequences(
        packing.pack_best_fit(
            _pieces(docs, tokenizer_dir), SEQUENCE_TOKENS, key=PIECE_KEY
        )
    )


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_file, max_length=SEQUENCE_TOKENS, end_id=END_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))
