"""Jobs that serve scores and recommendations from the factor model.

``model`` is the path to a saved model, such as the output of ``als_fit`` or ``tune_and_compare``. If it is
omitted, the job first trains a model on all cleaned rows using ``settings``.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bround, col, getbit, lit, size, struct

from earshot.models import serving
from earshot.models.explanations import explain_lists
from earshot.models.factors import DEFAULT_SETTINGS, FactorModel, TrainingSettings
from earshot.models.popularity import PopularityModel
from earshot.models.training import Trainer, fit
from earshot.operators.candidates import flag_links
from earshot.operators.catalog import attach_names
from earshot.operators.cleaning import clean_pairs, distinct_ids, prepare_training_pairs
from earshot.operators.indexing import dense_index, pick_items
from earshot.operators.nesting import join_nested_lists, nest_ranked
from earshot.operators.skew import lookup_join
from earshot.operators.splits import split_at_random, split_rows
from earshot.operators.vector_search import find_top_k_matches
from earshot.session import run_concurrently
from earshot.sources.purchases import part_catalog, purchase_pairs
from earshot.sources.scratch import materialize, output_folder, settled
from earshot.sources.store import VersionedStore
from earshot.sources.tables import Tables, to_artist_columns, small_table

RATING_DECIMALS = 3
ANSWER_KINDS = ("user", "artist", "request")


def build_named_recommendations(
    recs: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Nest flat rows into a per-user ``recommendations`` array of catalog artists with names and rounded ratings.

    Every row of ``users`` is preserved, with an empty array if none of its recommended artists is in the catalog.
    """
    named_recs = to_artist_columns(attach_names(recs, catalog, keep_unlisted=False))
    rated_recs = named_recs.withColumn("rating", bround("score", RATING_DECIMALS))
    nested_recs = nest_ranked(
        rated_recs,
        ["user_id"],
        "rank",
        ["artist_id", "artist_name", "rating"],
        "recommendations",
    )
    return join_nested_lists(users, nested_recs, "recommendations")


def build_named_audiences(
    model: FactorModel, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top-k users, with the artist name, for each artist in both the model and the catalog."""
    named_recs = attach_names(
        serving.recommend_users(model, k, catalog), catalog, keep_unlisted=True
    )
    return to_artist_columns(
        named_recs, "artist_id", "artist_name", "rank", "user_id", "score"
    )


def build_selected_audiences(
    model: FactorModel, catalog: DataFrame, selected_items: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top-k users for the ``selected_items`` in the model, numbering the items by id as ``pick_no``."""
    known_items = distinct_ids(selected_items, "item_id").join(
        model.items, "item_id", "semi"
    )
    indexed_items = materialize(
        dense_index(known_items, "item_id").selectExpr(
            "item_id", "int(idx + 1) AS pick_no"
        )
    )
    recs = serving.recommend_users(model, k, indexed_items).join(
        indexed_items, "item_id", "left"
    )
    named_recs = attach_names(recs, catalog, keep_unlisted=True)
    return to_artist_columns(
        named_recs, "pick_no", "rank", "artist_id", "artist_name", "user_id", "score"
    )


def train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean and split the data, fit on the training set, and return each user's top-k artists with names."""
    tables = Tables(spark, data_dir)
    trainer = Trainer(
        split_rows(split_at_random(tables.counts(), settings.seed), "train"),
        settings.factor_rank,
    )
    users = trainer.rows_per_user().withColumnRenamed("n_rows", "n_train")
    return build_named_recommendations(
        serving.recommend_items(trainer.fit_once(settings), k), tables.catalog(), users
    )


def recommend_for_users(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Return the exact top-k artists for each user as flat rows."""
    return to_artist_columns(
        serving.recommend_items(
            _load_or_fit_model(Tables(spark, data_dir), settings, model), k
        )
    )


def recommend_for_artists(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Return the top-k users for each catalog artist."""
    tables = Tables(spark, data_dir)
    return build_named_audiences(
        _load_or_fit_model(tables, settings, model), tables.catalog(), k
    )


def recommend_for_artist_subset(
    spark: SparkSession,
    data_dir: str,
    artist_ids: Sequence[int] | None = None,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Return the top-k users for the given artists, or for three randomly sampled artists by default.

    Ids are deduplicated, and ids unknown to the model are dropped.
    """
    tables = Tables(spark, data_dir)
    factor_model = _load_or_fit_model(tables, settings, model)
    if artist_ids is None:
        selected_items = pick_items(factor_model.items, seed=settings.seed)
    else:
        selected_items = small_table(
            spark, [{"item_id": artist_id} for artist_id in artist_ids], "item_id long"
        )
    return build_selected_audiences(factor_model, tables.catalog(), selected_items, k)


def als_score_pairs(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Score the requests whose user and artist are both in the model, and flag pairs that were already played."""
    tables = Tables(spark, data_dir)
    factor_model, pairs = _get_model_and_pairs(tables, settings, model)
    return to_artist_columns(
        factor_model.transform(
            flag_links(tables.requests().drop("requested_at"), pairs, "is_played")
        )
    )


def recommend_unseen(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Return the top-k unplayed artists for each user."""
    factor_model, pairs = _get_model_and_pairs(Tables(spark, data_dir), settings, model)
    seen_pairs = (
        settled(lookup_join(pairs, factor_model.items, "item_id", "semi"))
        if model
        else pairs
    )
    recs = serving.recommend_unseen_items_with_counts(factor_model, seen_pairs, k)
    return to_artist_columns(
        recs.withColumn(
            "n_candidates", factor_model.items.count() - col("n_seen")
        ).drop("n_seen")
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    n_reasons: int = 3,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each user's top-k unplayed artists, with the played artists that contribute most to each score."""
    factor_model, pairs = _get_model_and_pairs(Tables(spark, data_dir), settings, None)
    explained_recs = explain_lists(
        factor_model,
        pairs,
        serving.recommend_unseen_items(factor_model, pairs, k),
        n_reasons,
    )
    reasons = col("reasons").cast(
        "array<struct<played_artist_id: bigint, contribution: double>>"
    )
    return to_artist_columns(explained_recs.withColumn("reasons", reasons))


def recommend_with_fallback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Publish recommendations for every requesting user, falling back to the most played artists on cold start.

    The table in ``output`` is replaced atomically, so a failed run leaves the previous recommendations live.
    """
    tables = Tables(spark, data_dir)
    factor_model, pairs = _get_model_and_pairs(tables, settings, model)
    recs = serving.items_with_fallback(
        factor_model, PopularityModel.fit(pairs), tables.requests(), k
    )
    store = VersionedStore(spark, output_folder(spark, "serving", output))
    store.commit(replace={"lists": to_artist_columns(recs)})
    return store.read("lists")


def serve_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kinds: Sequence[str] = ANSWER_KINDS,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Serve per-user and per-artist recommendations and request scores from one saved model.

    ``kinds`` selects which of these to serve. Returns one row per user, artist and scorable request, with its
    factor vector (null for requests) and its scored pairs. If ``model`` is omitted, a new model is trained,
    saved to ``output`` and served from there.
    """
    if not kinds or not set(kinds) <= set(ANSWER_KINDS):
        raise ValueError(f"kinds must be some of {ANSWER_KINDS}, not {kinds!r}")
    tables = Tables(spark, data_dir)
    factor_model = _load_or_fit_saved_model(tables, settings, model, output)
    response_dfs = run_concurrently(
        spark,
        [
            partial(_build_responses, factor_model, tables, kind, k)
            for kind in dict.fromkeys(kinds)
        ],
    )
    responses = reduce(DataFrame.unionByName, response_dfs).withColumn(
        "n_answers", size("answers")
    )
    return responses.select("kind", "id", "features", "n_answers", "answers")


def approx_recommend_for_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Return each user's approximate top-k artists from a saved model, scoring only the most likely candidates."""
    factor_model = _load_or_fit_saved_model(
        Tables(spark, data_dir), settings, model, output
    )
    user_counts = factor_model.users.selectExpr("user_id", "n_pairs AS n_items")
    return to_artist_columns(
        serving.recommend_items_approx(factor_model, k).join(
            user_counts, "user_id", "left"
        )
    )


def similar_artists_by_factors(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Return each artist's k nearest neighbors in the latent factor space."""
    factor_model = _load_or_fit_model(Tables(spark, data_dir), settings, model)
    listener_counts = factor_model.items.selectExpr("item_id", "n_pairs AS audience")
    return to_artist_columns(
        serving.similar_items(factor_model, k).join(listener_counts, "item_id", "left")
    )


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Compare how often each artist is recommended with its share of actual listening."""
    factor_model, pairs = _get_model_and_pairs(Tables(spark, data_dir), settings, model)
    exposure = serving.compute_item_exposure(
        serving.recommend_items(factor_model, k), PopularityModel.fit_pairs(pairs)
    )
    return to_artist_columns(
        exposure, "artist_id", "n_listeners", "listening_share", "n_lists", "list_share"
    )


def purchase_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the recommender on order data and return each customer's top-k parts with names."""
    tables = Tables(spark, data_dir)
    model = fit(
        purchase_pairs(tables.read("orders"), tables.read("lineitem")), settings
    )
    user_counts = model.users.selectExpr("user_id", "n_pairs AS n_bought")
    recs = serving.recommend_items(model, k).join(user_counts, "user_id", "left")
    named_recs = attach_names(
        recs, part_catalog(tables.read("part")), keep_unlisted=True
    )
    return named_recs.select(
        "user_id", "rank", "item_id", "item_name", "score", "n_bought"
    )


def factor_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return exact top-k matches in both directions from pretrained embeddings (even ids are users, odd ids artists)."""
    vectors = (
        Tables(spark, data_dir)
        .read("embeddings")
        .selectExpr("vec_id AS id", "embedding AS features")
    )
    is_user = getbit("id", lit(0)) == 0
    users = vectors.filter(is_user)
    artists = vectors.filter(~is_user)
    user_recs, artist_recs = run_concurrently(
        spark,
        [
            lambda: find_top_k_matches(users, artists, k),
            lambda: find_top_k_matches(artists, users, k),
        ],
    )
    return user_recs.selectExpr("'user' AS kind", "*").union(
        artist_recs.selectExpr("'artist' AS kind", "*")
    )


def _load_or_fit_model(
    tables: Tables, settings: TrainingSettings, model_path: str | None
) -> FactorModel:
    if model_path:
        return FactorModel.load(tables.spark, model_path)
    return fit(prepare_training_pairs(tables.counts()), settings, summed=True)


def _load_or_fit_saved_model(
    tables: Tables,
    settings: TrainingSettings,
    model_path: str | None,
    output: str | None,
) -> FactorModel:
    factor_model = _load_or_fit_model(tables, settings, model_path)
    return (
        factor_model
        if model_path
        else factor_model.save(output_folder(tables.spark, "model", output))
    )


def _get_model_and_pairs(
    tables: Tables, settings: TrainingSettings, model_path: str | None
) -> tuple[FactorModel, DataFrame]:
    if model_path:
        return FactorModel.load(tables.spark, model_path), materialize(
            clean_pairs(tables.counts())
        )
    trainer = Trainer(
        prepare_training_pairs(tables.counts()), settings.factor_rank, summed=True
    )
    return trainer.fit_once(settings), trainer.pairs


def _build_responses(
    model: FactorModel, tables: Tables, kind: str, k: int
) -> DataFrame:
    fields = ["user_id", "artist_id", "score"]
    if kind == "request":
        scored_requests = to_artist_columns(
            model.transform(tables.requests())
        ).withColumn("answers", array(struct(*fields)))
        responses = scored_requests.withColumn(
            "features", lit(None).cast("array<float>")
        )
    else:
        recs = (
            serving.recommend_items(model, k)
            if kind == "user"
            else serving.recommend_users(model, k)
        )
        nested_recs = nest_ranked(
            to_artist_columns(recs), [f"{kind}_id"], "rank", fields, "answers"
        )
        responses = nested_recs.join(
            to_artist_columns(model.users if kind == "user" else model.items),
            f"{kind}_id",
            "left",
        )
    return responses.selectExpr(
        f"'{kind}' AS kind", f"{kind}_id AS id", "features", "answers"
    )
