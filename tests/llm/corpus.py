"""Small synthetic test corpora, built from random syllables and deliberate edge cases."""

from collections import Counter
from random import Random

import pyarrow as pa

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ño".split()
COMMON_WORDS = "the of and to in is a".split()

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row key label fingerprint doc host draw rank n size count copy start score payload shard offset a.b".split()

TYPES = {
    "doc_id": pa.int64(),
    "page_id": pa.int64(),
    "item_id": pa.int64(),
    "length": pa.int64(),
    "label": pa.int32(),
}


def generate_text(seed, n_words=80):
    rng = Random(seed)

    def generate_word():
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(COMMON_WORDS) if rng.random() < 0.3 else rare_word

    return " ".join(
        generate_word() + rng.choices(["", ",", "."], [20, 1, 2])[0]
        for _ in range(n_words)
    )


def edge_case_rows(n_long_words=30_000):
    """Return ``doc_id, text`` rows with nulls, empty and very long texts, duplicates and an id shared by two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "İ ß ÉÉ \U0001f3b5   x y \x00 日本語"),
        (9005, generate_text("long", n_long_words)),
        (9006, "z" * 20_000),
        *[(9007, generate_text("twice"))] * 2,
        (9008, generate_text("one")),
        (9008, generate_text("other")),
        (None, generate_text("no id")),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def table(spark, rows, names="doc_id text"):
    """Create a DataFrame with up to three partitions and extra columns from ``CONFLICTING_COLUMN_NAMES``."""
    names = names.split()
    columns = {
        name: pa.array([row[i] for row in rows], TYPES.get(name, pa.string()))
        for i, name in enumerate(names)
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if name not in columns
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def collect_row_counts(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
