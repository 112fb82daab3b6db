-- uses: champion_contributions
WITH sizes AS (
    SELECT feature, model_version, feature_group, avg(abs(contribution)) AS mean_abs_contribution,
           count(DISTINCT z) > 1 AND count(DISTINCT contribution) > 1
               AND covar_pop(z, contribution) > 0 AS higher_value_raises_risk
    FROM champion_contributions
    GROUP BY feature, model_version, feature_group
), shares AS (
    SELECT *, (row_number() OVER (ORDER BY mean_abs_contribution DESC, feature))::INT AS driver_rank,
           mean_abs_contribution / nullif(sum(mean_abs_contribution) OVER (), 0) AS share
    FROM sizes
)
SELECT *, sum(share) OVER (ORDER BY driver_rank) AS cumulative_share FROM shares
