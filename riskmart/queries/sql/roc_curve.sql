-- uses: scored_outcomes
SELECT DISTINCT model_version, score AS threshold,
       (sum(label) OVER falling)::BIGINT AS bads_above, (sum(1 - label) OVER falling)::BIGINT AS goods_above,
       bads_above / nullif(sum(label) OVER model, 0) AS tpr, goods_above / nullif(sum(1 - label) OVER model, 0) AS fpr
FROM scored_outcomes
WINDOW model AS (PARTITION BY model_version), falling AS (model ORDER BY score DESC)
