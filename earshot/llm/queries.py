"""Queries that run each corpus operator on a full table and summarize the result as flat columns and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
)

from earshot.llm import (
    archive,
    decontamination,
    line_rules,
    repeats,
    secret_scan,
    sharding,
    simhash,
    stages,
    warc,
    wrappers,
)
from earshot.llm.frames import id_column, text_column
from earshot.sources.scratch import scratch_folder
from earshot.sources.tables import Tables

N_SHARDS = 16
REPEAT_BYTES = 100


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of equal row count that preserve the source mix."""
    size = (octet_length(text_column()).cast("long") + 1).alias("size")
    checksum = crc32(text_column().cast("binary")).alias("text_crc32")
    docs = _read_documents(spark, data_dir).select(
        id_column(), size, checksum, "source"
    )
    sharded = sharding.assign_shards(docs, N_SHARDS, key=["doc_id", "text_crc32"])
    # Shards are split by row count, so assignments are not guaranteed to be stable when a shard is added.
    sharding_rule = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        sharding_rule,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir),
        shingle_words=stages.SHINGLE_WORDS,
        max_distance=stages.MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    texts = wrappers.extract_main_text(Tables(spark, data_dir).read("pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those matches, and all detected secrets.

    Secrets are formatted as ``kind:start:end``. ``spans`` lists the full matches, and ``value_spans`` lists
    the parts that redaction replaces.
    """
    docs = _read_documents(spark, data_dir)
    scanned = docs.select(
        id_column(), secret_scan.fit(docs).spans(text_column()).alias("spans")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        return array_join(
            transform(
                spans, lambda s: concat_ws(":", s["kind"], s[start_field], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        format_spans(col("spans"), "value_start").alias("value_spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label, and a holdout flag."""
    docs = _read_documents(spark, data_dir)
    score = stages.train_quality_model(spark, docs, data_dir).score(text_column())
    scored = docs.select(
        id_column(), stages.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= stages.MIN_QUALITY).cast("int")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    deduplicated = repeats.remove_repeats(
        _read_documents(spark, data_dir), REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, the lines removed as frequent in its source, and whether it is kept."""
    return line_rules.apply_rules(_read_documents(spark, data_dir)).drop("text")


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one WARC record per page to ``output`` (default: scratch space), then read back and summarize each."""
    path = output or scratch_folder(spark, "archive")
    archive.store(warc.build_page_records(Tables(spark, data_dir).read("pages")), path)
    return archive.restore_records(spark, path).select(
        warc.header("Page-ID").cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(col("payload")).alias("payload_digest"),
        warc.header("WARC-Type").alias("record_type"),
        warc.header("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate benchmark items in documents, allowing edits in up to 10% of the characters."""
    return decontamination.find_leaks(
        _read_documents(spark, data_dir), Tables(spark, data_dir).read("benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pieces of token ids, with their positions in packed 4,096-token sequences."""
    return stages.pack_sequences(spark, _read_documents(spark, data_dir), data_dir)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents")
