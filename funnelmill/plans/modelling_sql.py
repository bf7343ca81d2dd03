"""DuckDB reference SQL for the only query in :mod:`funnelmill.plans.modelling` with an exact result."""

from funnelmill.plans.common_sql import ratio

_ITERATION_CTES = ", ".join(
    f"""ads_{iteration} AS MATERIALIZED (
        SELECT ad_id, {ratio("sum(clicks)", "sum(impressions * factor)")} AS factor
        FROM delivery_history JOIN regions_{iteration - 1} USING (country, state) GROUP BY ALL),
    regions_{iteration} AS MATERIALIZED (
        SELECT country, state, {ratio("sum(clicks)", "sum(impressions * factor)")} AS factor
        FROM delivery_history JOIN ads_{iteration} USING (ad_id) GROUP BY ALL)"""
    for iteration in range(1, 11)
)

REGION_EFFECTS_NET_OF_ADS = f"""
WITH regions_0 AS (SELECT DISTINCT country, state, 1::DOUBLE AS factor FROM delivery_history), {_ITERATION_CTES}
SELECT country, state, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(clicks) / sum(impressions) / (SELECT sum(clicks) / sum(impressions) FROM delivery_history) AS raw_index,
       factor AS adjusted_index
FROM delivery_history JOIN regions_10 USING (country, state) GROUP BY country, state, factor
"""
