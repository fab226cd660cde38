-- The ten largest dot products between even and odd vectors, both ways, from all pairs.
WITH vectors AS (
    SELECT if(vec_id % 2 = 0, 'user', 'artist') AS kind, vec_id AS id, embedding::DOUBLE[] AS features
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT a.kind, a.id, b.id AS match_id, list_dot_product(a.features, b.features) AS score
    FROM vectors a JOIN vectors b ON len(a.features) = len(b.features) AND a.kind <> b.kind
)
SELECT kind, id, row_number() OVER (PARTITION BY id ORDER BY score DESC, match_id)::INT AS rank, match_id, score
FROM scores QUALIFY rank <= 10
