"""Dense-matrix reference implementation of the matrix factorization model."""

import numpy as np


def weight_matrix(rows, users, items):
    user_index, item_index = (
        {id_: index for index, id_ in enumerate(ids)} for ids in (users, items)
    )
    weights = np.zeros((len(users), len(items)))
    for user, item, weight in rows:
        weights[user_index[user], item_index[item]] += weight
    return weights


def solve_weighted_ridge(weights, fixed_factors, settings):
    """Solve a weighted ridge regression per row, avoiding normal equations, which huge weights make ill-conditioned."""
    solutions = []
    for row in weights:
        sqrt_confidence = np.sqrt(1 + settings.alpha * row)
        ridge = np.sqrt(settings.reg_param * np.count_nonzero(row)) * np.eye(
            settings.factor_rank
        )
        targets = np.append(sqrt_confidence * (row > 0), np.zeros(settings.factor_rank))
        solutions.append(
            np.linalg.lstsq(
                np.vstack([sqrt_confidence[:, None] * fixed_factors, ridge]), targets
            )[0]
        )
    return np.array(solutions)


def compute_loss_terms(rows, model):
    """Return the model's fit loss and regularization penalty on ``rows``, using zero vectors for unknown ids."""
    factors = {(row.kind, row.id): row.features for row in model.vectors.collect()}
    users = sorted({row[0] for row in rows})
    items = sorted({row[1] for row in rows})
    user_vectors, item_vectors = (
        np.array(
            [
                factors.get((kind, id_), [0.0] * model.settings.factor_rank)
                for id_ in ids
            ]
        )
        for kind, ids in (("user", users), ("item", items))
    )
    weights = weight_matrix(rows, users, items)
    played = weights > 0
    fit_loss = (
        (1 + model.settings.alpha * weights)
        * (played - user_vectors @ item_vectors.T) ** 2
    ).sum()
    l2_penalty = played.sum(axis=1) @ (user_vectors**2).sum(axis=1) + played.sum(
        axis=0
    ) @ (item_vectors**2).sum(axis=1)
    return fit_loss, model.settings.reg_param * l2_penalty


def assert_top_k_lists(results, query_ids, candidate_ids, scores, k=10, tolerance=1e-5):
    """Assert that ``results`` holds (query id, rank, candidate id, score) for each query's top ``k`` finite scores."""
    candidate_index = {id_: index for index, id_ in enumerate(candidate_ids)}
    by_query = {}
    for query_id, *entry in sorted(results):
        by_query.setdefault(query_id, []).append(entry)
    assert set(by_query) == {
        query_id for query_id, row in zip(query_ids, scores) if np.isfinite(row).any()
    }
    for query_id, row in zip(query_ids, scores):
        expected_scores = np.sort(row[np.isfinite(row)])[::-1][:k]
        ranks, actual_ids, actual_scores = (
            zip(*by_query[query_id]) if len(expected_scores) else ((), (), ())
        )
        assert ranks == tuple(range(1, len(expected_scores) + 1))
        assert len(set(actual_ids)) == len(actual_ids)
        np.testing.assert_allclose(actual_scores, expected_scores, atol=tolerance)
        np.testing.assert_allclose(
            actual_scores,
            [row[candidate_index[id_]] for id_ in actual_ids],
            atol=tolerance,
        )
