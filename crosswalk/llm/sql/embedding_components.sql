-- Every pair of usable vectors by its cosine, and the lowest id that the links reach from each vector.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
      AND len(list_filter(embedding, lambda value: value <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other_id FROM reached r JOIN links l ON l.vec_id = r.reached_id
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(reached_id) AS component_id, vec_id = min(reached_id) AS kept
FROM reached r
GROUP BY vec_id
