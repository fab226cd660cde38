"""Structural analysis jobs: k-core, connected components, singular values, similar users and user segments."""

from pyspark.sql import DataFrame, SparkSession

from earshot.models.factors import DEFAULT_SETTINGS, TrainingSettings
from earshot.models.segments import segment_users
from earshot.models.training import fit
from earshot.operators import graph
from earshot.operators.cleaning import clean_links, clean_rows
from earshot.operators.similar_users import similar_users
from earshot.operators.spectrum import singular_values
from earshot.sources.tables import Tables, to_artist_columns


def dense_core(spark: SparkSession, data_dir: str, min_degree: int = 5) -> DataFrame:
    """Compute the k-core by iteratively pruning users and artists with fewer than ``min_degree`` neighbors."""
    return to_artist_columns(
        graph.k_core(clean_links(Tables(spark, data_dir).counts()), min_degree)
    )


def listening_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-artist graph. Collaborative filtering has no signal across them."""
    return to_artist_columns(
        graph.connected_components(clean_links(Tables(spark, data_dir).counts()))
    )


def matrix_spectrum(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Compute the top-k singular values of the preference matrix, to help choose ranks for a grid search."""
    return singular_values(clean_links(Tables(spark, data_dir).counts()), k)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar users and duplicate accounts: pairs whose artist sets have a Jaccard similarity of at least 0.5."""
    return similar_users(clean_links(Tables(spark, data_dir).counts()))


def taste_segments(
    spark: SparkSession,
    data_dir: str,
    n_segments: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster users into taste segments by the cosine similarity of their factor vectors."""
    return to_artist_columns(
        segment_users(
            fit(clean_rows(Tables(spark, data_dir).counts()), settings), n_segments
        )
    )
