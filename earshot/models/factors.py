"""Matrix factorization model: one vector per user and item, whose dot product estimates preference.

Follows Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (ICDM 2008).
An observed pair has preference 1 with confidence ``1 + alpha * weight``; every other pair has preference 0
with confidence 1. A score is therefore not a play count, and may fall outside [0, 1].
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from earshot.functions.randomness import DEFAULT_SEED
from earshot.functions.vectors import dot
from earshot.operators.cleaning import select_members_by_kind
from earshot.operators.link_blocks import gram_matrix
from earshot.operators.skew import lookup_join
from earshot.sources.store import VersionedStore

VECTOR_COLUMNS = ["kind", "id", "n_pairs", "features"]


def to_member_vectors(factors: DataFrame, kind: str) -> DataFrame:
    """Convert user or item factors to the shared ``kind, id, n_pairs, features`` schema."""
    return factors.selectExpr(
        f"'{kind}' AS kind", f"{kind}_id AS id", "n_pairs", "features"
    )


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Each vector's L2 penalty is ``reg_param * n_pairs`` times its squared norm."""

    factor_rank: int = 10
    alpha: float = 1.0
    reg_param: float = 0.01
    max_iter: int = 5
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            self.factor_rank < 1
            or self.max_iter < 1
            or self.alpha < 0
            or self.reg_param <= 0
        ):
            raise ValueError(
                f"Rank, iterations and regularization must be positive, alpha not negative: {self}"
            )


DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class FactorModel:
    """A trained model. ``vectors`` has columns ``kind, id, n_pairs, features`` and keeps the original ids."""

    vectors: DataFrame
    settings: TrainingSettings

    @property
    def users(self) -> DataFrame:
        """User factors as ``user_id, n_pairs, features``."""
        return select_members_by_kind(self.vectors, "user")

    @property
    def items(self) -> DataFrame:
        """Item factors as ``item_id, n_pairs, features``."""
        return select_members_by_kind(self.vectors, "item")

    def gram(self, kind: str) -> np.ndarray:
        """Compute the Gram matrix of the user or item factors."""
        return gram_matrix(
            select_members_by_kind(self.vectors, kind), self.settings.factor_rank
        )

    def transform(self, pairs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score to each pair. Pairs whose user or item was not seen in training are dropped."""
        for kind in ("item", "user"):
            factors = select_members_by_kind(self.vectors, kind).selectExpr(
                f"{kind}_id", f"features AS _{kind}"
            )
            pairs = lookup_join(pairs, factors, f"{kind}_id")
        return pairs.withColumn(
            output_col, dot("_user", "_item", self.settings.factor_rank)
        ).drop("_user", "_item")

    def save(self, path: str, run: dict | None = None) -> "FactorModel":
        """Commit the model as the next version at ``path`` and return it reloaded from the store.

        ``run`` records the model's provenance, so that a rerun of the job can detect its earlier output.
        """
        store = VersionedStore(self.vectors.sparkSession, path)
        store.commit(
            replace={"vectors": self.vectors},
            info={"settings": asdict(self.settings), "run": run},
        )
        return self.from_store(store)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "FactorModel":
        """Load the given ``version`` of the model saved at ``path``, defaulting to the latest."""
        return cls.from_store(VersionedStore(spark, path, version=version))

    @classmethod
    def from_store(cls, store: VersionedStore) -> "FactorModel":
        """Load the model from an open store."""
        return cls(
            store.read("vectors").select(*VECTOR_COLUMNS),
            TrainingSettings(**store.info["settings"]),
        )
