"""DuckDB reference queries for the vector plans that involve no model fitting."""

from convolytics.plans import shared_sql as sql
from convolytics.plans.shared_sql import PAIR_KEY

STAGE_TEXT_EMBEDDINGS = sql.build_query(
    sql.CLEAN,
    sql.staged_cte(),
    f"used AS (SELECT {PAIR_KEY}, stage, unnest({sql.words(sql.MESSAGE)}) AS word FROM staged)",
    """weights AS (
    SELECT word, generate_subscripts(embedding, 1) AS i, unnest(embedding)::DOUBLE AS x
    FROM word_vectors)""",
    f"""components AS (
    SELECT {PAIR_KEY}, stage, i, count(*) AS known_words, sum(x) AS x
    FROM used JOIN weights USING (word) GROUP BY ALL)""",
    f"""sums AS (
    SELECT {PAIR_KEY}, stage, known_words, list(x ORDER BY i) AS total, sqrt(sum(x * x)) AS norm
    FROM components GROUP BY ALL)""",
    f"""SELECT {PAIR_KEY}, stage, coalesce(known_words, 0) AS known_words,
       CASE WHEN norm > 0 THEN list_transform(total, lambda x: x / norm)
            ELSE list_transform(range(32), lambda x: 0) END::FLOAT[] AS embedding
FROM (SELECT DISTINCT {PAIR_KEY}, stage FROM staged) LEFT JOIN sums USING ({PAIR_KEY}, stage)""",
)

FUSED_STAGE_VECTORS = sql.build_query(
    sql.VALID_VECTORS,
    f"""SELECT {PAIR_KEY}, stage,
       list_concat(vector, list_transform(
           [profile_feature1, profile_feature2], lambda x: CASE WHEN NOT isnan(x) THEN x ELSE 0 END
       ))::FLOAT[] AS embedding
FROM usable LEFT JOIN pair_features USING ({PAIR_KEY})""",
)

NEAREST_ANCHOR_LABELS = sql.build_query(
    sql.LABELS,
    f"""SELECT {PAIR_KEY}, stage, labelled.cluster_id, labelled.distance,
       runner_up.cluster_id AS runner_up_id, runner_up.distance AS runner_up_distance
FROM stage_vectors LEFT JOIN labelled USING ({PAIR_KEY}, stage)
LEFT JOIN (SELECT * FROM anchor_ranks WHERE place = 2) runner_up USING ({PAIR_KEY}, stage)""",
)

CLUSTER_EXEMPLARS = sql.build_query(
    sql.LABELS,
    """means AS (
    SELECT cluster_id, list(x ORDER BY i) AS centre
    FROM (SELECT cluster_id, i, avg(x) AS x
          FROM (SELECT cluster_id, generate_subscripts(vector, 1) AS i, unnest(vector) AS x
                FROM labelled)
          GROUP BY ALL)
    GROUP BY ALL)""",
    f"""measured AS (
    SELECT cluster_id, {PAIR_KEY}, stage, list_distance(vector, centre) AS distance
    FROM labelled JOIN means USING (cluster_id))""",
    f"""SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY distance, {PAIR_KEY}, stage)::INT
           AS exemplar_rank,
       {PAIR_KEY}, stage, distance
FROM measured QUALIFY exemplar_rank <= 5""",
)

SIMILAR_STAGE_SEARCH = sql.build_query(
    sql.VALID_VECTORS,
    f"buyers AS (SELECT DISTINCT {PAIR_KEY}, true AS bought FROM chat_log WHERE purchased)",
    f"""candidates AS (
    SELECT * FROM usable LEFT JOIN buyers USING ({PAIR_KEY})
    WHERE list_max(vector) > 0 OR list_min(vector) < 0)""",
    """scored AS (
    SELECT request_id, fan_id, c.model_name, stage,
           list_cosine_similarity(vector, embedding::DOUBLE[]) AS similarity
    FROM search_requests r JOIN candidates c
      ON coalesce(r.model_name = c.model_name, true) AND (bought OR NOT buyers_only))""",
    f"""SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, {PAIR_KEY}, stage)::INT
           AS hit_rank,
       {PAIR_KEY}, stage, similarity
FROM scored QUALIFY hit_rank <= 5""",
)

STAGE_WORD_COUNTS = sql.build_query(
    sql.CLEAN,
    sql.staged_cte(),
    f"""SELECT *, count(*) AS word_count
FROM (SELECT {sql.PAIR_KEY}, stage, unnest(list_append({sql.words(sql.MESSAGE)}, NULL)) AS word
      FROM staged)
GROUP BY ALL""",
)
