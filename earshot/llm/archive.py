"""Content-addressed archive of WARC records, storing deduplicated payloads separately from the verbatim headers.

A *records* table has the columns ``head`` (all bytes before the payload), ``payload``, ``address`` (the payload's
SHA-256) and ``has_body`` (false for a revisit record, which references the payload without including it).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    raise_error,
    sha2,
    unhex,
    when,
)

from earshot.operators.skew import lookup_join
from earshot.sources.scratch import freeing_shuffles

RECORD_END = b"\r\n\r\n"

HEADERS_SCHEMA = "head binary, has_body boolean, address binary"
PAYLOADS_SCHEMA = "address binary, payload binary"


def content_address(payload: Column) -> Column:
    """Return the SHA-256 digest used as a payload's storage key."""
    return unhex(sha2(payload, 256))


def serialize_record(end: bytes = RECORD_END) -> Column:
    """Serialize a record to its bytes in a WARC file."""
    return concat(
        "head", when(col("has_body"), col("payload")).otherwise(lit(b"")), lit(end)
    )


def store(records: DataFrame, path: str) -> None:
    """Write records to a new archive. Duplicate records each keep their header but share one payload.

    Payloads are deduplicated only if they are byte-identical; different payloads with the same address raise
    ``ValueError``. Headers are written last, so any archive that can be opened is complete.
    """
    with freeing_shuffles(records.sparkSession):
        records.select("address", "payload").distinct().write.parquet(
            f"{path}/payloads", compression="zstd"
        )
    payloads = records.sparkSession.read.schema(PAYLOADS_SCHEMA).parquet(
        f"{path}/payloads"
    )
    if collision := payloads.groupBy("address").count().filter("count > 1").first():
        raise ValueError(
            f"Different payloads have the address {collision.address.hex()}"
        )
    records.select("head", "has_body", "address").write.parquet(
        f"{path}/heads", compression="zstd"
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Restore an archive's records byte for byte. Reading a payload fails if it is missing or its digest mismatches."""
    headers = spark.read.schema(HEADERS_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    integrity_error = raise_error(
        concat(lit("Missing or damaged payload "), lower(F.hex("address")))
    )
    verified = when(
        content_address(col("payload")) == col("address"), col("payload")
    ).otherwise(integrity_error)
    # Force a sort-merge join: compressed size is too poor an estimate of in-memory size to broadcast safely.
    return lookup_join(headers, payloads.hint("merge"), "address", "left").withColumn(
        "payload", verified
    )
