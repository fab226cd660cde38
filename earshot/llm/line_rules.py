"""Rule-based quality filtering using per-document statistics and per-host line frequencies.

Uses only built-in Spark expressions; no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from earshot.llm.frames import id_column, text_column
from earshot.operators.skew import lookup_join
from earshot.sources.scratch import settled

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS_PATTERN = r"[#*$%&|<>]+"
REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for line removal and document filtering.

    A line is removed if it appears in more than ``line_documents`` of its host's documents, regardless of
    host size. Short lines (fewer than ``short_line_words`` words and ``short_line_chars`` non-whitespace
    characters) can recur by chance, so they must also appear in more than ``line_share`` of those documents.

    A document is flagged ``depleted`` if less than ``min_kept_percent`` of its words remain. It fails the base
    checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated n-grams.
    """

    line_documents: int = 3
    line_share: float = 0.01
    min_kept_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50
    short_line_words: int = 3
    short_line_chars: int = 16


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, tokenised on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in 3-grams that occur more than once).
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": octet_length(
                array_join(regexp_extract_all(text, lit(SYMBOLS_PATTERN), 0), "")
            ),
            "n_dup_lines": _let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            "n_repeat_words": when(
                size(words) > REPEAT_NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return _let(_split_words(text), build_stats)


def apply_rules(
    docs: DataFrame, *, host: str = "source", limits: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Remove lines that are frequent on a document's ``host`` and evaluate the quality rules for every row.

    Returns ``doc_id``, the ``text_statistics`` of the input, ``base_failed`` (based only on those statistics),
    ``n_removed_lines, n_removed_words, depleted``, the overall ``kept`` flag and the cleaned ``text``.
    Line comparison ignores case, spacing and numeric values. Blank lines are never removed.

    Identical texts on a host count as one document, so duplicates get the same result and do not inflate
    line frequencies. Rows with a null host are grouped as a single host.
    """
    host_hash = xxhash64(host)
    keyed_docs = docs.select(
        id_column(),
        host_hash.alias("host"),
        unhex(md5(text_column())).alias("doc"),
        text_column().alias("text"),
    )
    # Use a generator expression so the optimizer does not recompute the struct for each field.
    with_stats = keyed_docs.select("*", inline(array(text_statistics(col("text")))))
    removals = settled(_find_frequent_lines(keyed_docs, limits))
    with_removals = lookup_join(with_stats, removals, ["host", "doc"], "left").fillna(
        0, "n_removed_words"
    )
    n_words = col("n_words")
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    depleted = (
        100 * (n_words - col("n_removed_words")) < limits.min_kept_percent * n_words
    )
    return with_removals.select(
        "doc_id",
        *with_stats.columns[len(keyed_docs.columns) :],
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        size(removed_lines).cast("long").alias("n_removed_lines"),
        "n_removed_words",
        depleted.alias("depleted"),
        _remove_lines(col("text"), removed_lines).alias("text"),
    )


def _find_frequent_lines(docs: DataFrame, limits: RuleThresholds) -> DataFrame:
    """Return ``host, doc, removed_lines, n_removed_words`` for each document that contains a frequent line."""
    exploded = docs.select(
        "host", "doc", posexplode(split("text", "\n")).alias("line_no", "content")
    )
    tokenized = exploded.withColumn(
        "words", _split_words(regexp_replace(lower("content"), "[0-9]+", "0"))
    )
    n_words = size("words")
    n_chars = length(array_join("words", ""))
    is_short = (
        (n_words < limits.short_line_words) & (n_chars < limits.short_line_chars)
    ).alias("is_short")
    hashed = tokenized.select(
        "host",
        "doc",
        "line_no",
        xxhash64("words").alias("line"),
        n_words.alias("n"),
        is_short,
    )
    lines = settled(hashed.distinct())
    host_counts = (
        lines.filter("line_no = 0")
        .groupBy("host")
        .agg(F.count("*").alias("host_documents"))
    )
    line_counts = (
        lines.filter("n > 0")
        .groupBy("host", "line", "is_short")
        .agg(count_distinct("doc").alias("documents"))
    )
    candidates = lookup_join(
        line_counts.filter(col("documents") > limits.line_documents),
        host_counts,
        "host",
    )
    frequent_lines = candidates.filter(
        ~col("is_short")
        | (col("documents") > limits.line_share * col("host_documents"))
    )
    removed_by_doc = lookup_join(
        lines, frequent_lines, ["host", "line"], "semi"
    ).groupBy("host", "doc")
    return removed_by_doc.agg(
        collect_list("line_no").alias("removed_lines"),
        F.sum("n").alias("n_removed_words"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is reused or referenced in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams by hash so that duplicates are adjacent."""

    def hash_ngram(start: Column) -> Column:
        tokens = (get(words, start + offset) for offset in range(REPEAT_NGRAM_SIZE))
        return struct(xxhash64(*tokens).alias("hash"), start.alias("start"))

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                get(ngrams, index - 1)["hash"], get(ngrams, index + 1)["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                lit(REPEAT_NGRAM_SIZE), start - get(starts, index - 1)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    sorted_ngrams = sort_array(
        transform(sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE), hash_ngram)
    )
    return _let(_let(sorted_ngrams, find_repeated_starts), count_covered_words)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(
            transform(remaining, lambda line_no: get(lines, line_no)), "\n"
        )

    return when(
        size(line_numbers) > 0, _let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
