"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`funnelmill.plans.reporting`."""

from funnelmill.plans import common_sql as sql
from funnelmill.plans.common_sql import (
    KNOWN_AD,
    KNOWN_CAMPAIGN,
    GEO_COLUMNS,
    known,
    ratio,
)

_METRICS = f"{sql.sums()}, {sql.rates()}"
_DATED_FACTS = "(FROM delivery_history WHERE date IS NOT NULL)"
_KNOWN_CAMPAIGN_AD_FACTS = (
    f"(FROM delivery_history WHERE {KNOWN_CAMPAIGN} AND {KNOWN_AD})"
)
_GEO_LEVEL = f"['zipcode', 'city', 'state', 'country', 'total'][1 + bit_count(grouping({GEO_COLUMNS}))]"

CAMPAIGN_SUMMARY = sql.build_campaign_summary("delivery_history")

DAILY_PERFORMANCE = sql.build_daily_performance("delivery_history")

CREATIVE_PERFORMANCE = f"""
SELECT ad_id, campaign_id, brand, {GEO_COLUMNS}, date, {sql.sums("total_")}, {sql.rates(cpm=sql.TRUNCATED_CPM)}
FROM delivery_history GROUP BY ALL
"""

CAMPAIGN_PERFORMANCE = f"""
SELECT campaign_id, brand, {GEO_COLUMNS}, date, {sql.sums()}, {sql.rates(cpm=sql.TRUNCATED_CPM)}
FROM delivery_history GROUP BY ALL
"""

FACTS_IN_PLACES = """
SELECT * FROM delivery_history WHERE country IN ('XA', 'XB') AND state IN ('Velquor', 'North Ombrel', 'Tarnvesk')
"""

GEO_FILTERED_DAILY_PERFORMANCE = sql.build_daily_performance(f"({FACTS_IN_PLACES})")

GEO_BREAKDOWN = f"""
SELECT {_GEO_LEVEL} AS level, {GEO_COLUMNS}, {_METRICS} FROM delivery_history GROUP BY ROLLUP ({GEO_COLUMNS})
"""

CAMPAIGN_GEO_BREAKDOWN = f"""
WITH places AS (
    SELECT campaign_id, {_GEO_LEVEL} AS level, {GEO_COLUMNS}, {_METRICS}
    FROM delivery_history GROUP BY campaign_id, ROLLUP ({GEO_COLUMNS})),
paths AS (SELECT *, list_filter([{GEO_COLUMNS}], lambda name: name IS NOT NULL) AS path FROM places)
SELECT child.* EXCLUDE (path), {ratio("child.impressions", "parent.impressions")} AS parent_share,
       {ratio("child.ctr", "campaign.ctr")} AS ctr_index
FROM paths child
JOIN paths parent ON parent.campaign_id = child.campaign_id AND parent.path = array_pop_back(child.path)
JOIN paths campaign ON campaign.campaign_id = child.campaign_id AND campaign.level = 'total'
WHERE child.level <> 'total'
"""

RANK_REGIONS = f"""
WITH regions AS (
    SELECT country, state, city, {_METRICS} FROM delivery_history
    WHERE {known("country")} AND {known("state")} AND {known("city")}
    GROUP BY ALL HAVING sum(impressions) >= 100000)
SELECT 'high' AS side, (row_number() OVER (ORDER BY ctr DESC, country, state, city))::INT AS rank, *
FROM regions QUALIFY rank <= 5
UNION ALL
SELECT 'low', (row_number() OVER (ORDER BY ctr, country, state, city))::INT AS rank, *
FROM regions QUALIFY rank <= 5
"""

BRAND_PERFORMANCE = f"""
SELECT brand, count(DISTINCT ad_id) AS ads, count(DISTINCT campaign_id) AS campaigns, {_METRICS}
FROM delivery_history GROUP BY brand
"""

AD_SPEND = f"""
SELECT ad_id, count(DISTINCT campaign_id) AS campaigns, {_METRICS} FROM delivery_history GROUP BY ad_id
"""

CPM_TRUNCATION_GAP = f"""
SELECT campaign_id, count(*) AS cells, count(*) - count(cpm) AS undefined_cells,
       avg(total_spend / total_impressions * 1000) FILTER (cpm IS NOT NULL) AS mean_exact_cpm,
       avg(cpm) AS mean_truncated_cpm,
       max(total_impressions / nullif(total_impressions // 1000 * 1000, 0)) AS max_factor
FROM ({CREATIVE_PERFORMANCE}) GROUP BY campaign_id
"""

DASHBOARD_CUBE = f"""
SELECT grouping(campaign_id, brand, country, date)::INT AS rolled_up, campaign_id, brand, country, date,
       count(DISTINCT ad_id) AS ads, {_METRICS}
FROM delivery_history GROUP BY CUBE (campaign_id, brand, country, date)
"""

TOP_CREATIVES = f"""
SELECT brand, (row_number() OVER (PARTITION BY brand ORDER BY ctr DESC, ad_id))::INT AS rank, * EXCLUDE (brand)
FROM (SELECT brand, ad_id, {_METRICS} FROM delivery_history GROUP BY ALL) QUALIFY rank <= 3
"""

CREATIVE_SIGNIFICANCE_TEST = f"""
WITH ads AS (SELECT campaign_id, ad_id, {_METRICS} FROM {_KNOWN_CAMPAIGN_AD_FACTS} GROUP BY ALL),
controls AS (SELECT DISTINCT ON (campaign_id) * FROM ads ORDER BY impressions DESC, ad_id),
tests AS (
    SELECT campaign_id, a.ad_id, c.ad_id AS control_ad_id, a.impressions, a.clicks, a.ctr, c.ctr AS control_ctr,
           (a.clicks + c.clicks) / (a.impressions + c.impressions) AS p,
           (a.ctr - c.ctr) / sqrt(nullif(p * (1 - p) * (1 / a.impressions + 1 / c.impressions), 0)) AS z
    FROM ads a JOIN controls c USING (campaign_id) WHERE a.ad_id <> c.ad_id)
SELECT * EXCLUDE (p), CASE WHEN z >= 1.96 THEN 'better' WHEN z <= -1.96 THEN 'worse' ELSE 'unclear' END AS verdict
FROM tests
"""

CREATIVE_FATIGUE = f"""
WITH weeks AS (
    SELECT ad_id, ((date - first_date) // 7)::INT AS age_week, first_date, {_METRICS}
    FROM (SELECT *, min(date) OVER (PARTITION BY ad_id) AS first_date FROM {_DATED_FACTS} WHERE {KNOWN_AD})
    GROUP BY ALL)
SELECT ad_id, age_week, first_date, impressions, clicks,
       (sum(impressions) OVER so_far - impressions)::BIGINT AS impressions_before,
       ctr, {ratio("ctr", "first(ctr) OVER so_far")} AS ctr_retained
FROM weeks WINDOW so_far AS (PARTITION BY ad_id ORDER BY age_week)
"""

ROLLING_CAMPAIGN_KPIS = f"""
WITH days AS (SELECT campaign_id, date, {sql.sums()} FROM {_DATED_FACTS} GROUP BY ALL),
calendar AS (
    SELECT campaign_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY campaign_id),
series AS (
    SELECT campaign_id, day AS date, sum(if(days.date = day, spend, 0)) AS day_spend, sum(spend) AS spend_to_date,
           sum(if(days.date > day - 7, impressions, 0))::BIGINT AS impressions_7d,
           sum(if(days.date > day - 7, clicks, 0))::BIGINT AS clicks_7d,
           sum(if(days.date > day - 7, conversions, 0))::BIGINT AS conversions_7d,
           sum(if(days.date > day - 7, spend, 0)) AS spend_7d
    FROM calendar JOIN days USING (campaign_id) WHERE days.date <= day GROUP BY campaign_id, day)
SELECT *, {ratio("clicks_7d", "impressions_7d")} AS ctr_7d, {ratio("spend_7d", "clicks_7d")} AS cpc_7d,
       {ratio("spend_7d", "impressions_7d")} * 1000 AS cpm_7d,
       {ratio("conversions_7d", "clicks_7d")} AS conversion_rate_7d
FROM series
"""

WEEKLY_BRAND_CHANGE = f"""
WITH weeks AS (
    SELECT brand, date_trunc('week', date)::DATE AS week_start, {sql.sums()},
           {ratio("sum(clicks)", "sum(impressions)")} AS ctr
    FROM {_DATED_FACTS} GROUP BY ALL),
ranked AS (SELECT *, (rank() OVER (PARTITION BY week_start ORDER BY conversions DESC))::INT AS rank FROM weeks)
SELECT now.*, previous.rank AS previous_rank, previous.ctr AS previous_ctr,
       if(previous.spend >= 0.005, now.spend / previous.spend, NULL) AS spend_ratio
FROM ranked now
LEFT JOIN ranked previous ON previous.brand = now.brand AND previous.week_start = now.week_start - 7
"""

DAILY_SPEND_ANOMALIES = f"""
WITH days AS (
    SELECT campaign_id, date, sum(round(spend::VARCHAR::DECIMAL(34, 18), 2) * 100)::BIGINT AS spend_cents
    FROM {_DATED_FACTS} GROUP BY ALL),
baselines AS (
    SELECT day.*, earlier.spend_cents AS earlier_cents,
           quantile_disc(earlier.spend_cents, 0.5) OVER (PARTITION BY campaign_id, day.date) AS median_cents
    FROM days day JOIN days earlier USING (campaign_id) WHERE day.date - earlier.date BETWEEN 1 AND 14)
SELECT campaign_id, date, spend_cents, count(*)::INT AS baseline_days, median_cents,
       quantile_disc(abs(earlier_cents - median_cents), 0.5) AS mad_cents,
       if(spend_cents > median_cents, 'high', 'low') AS direction
FROM baselines GROUP BY campaign_id, date, spend_cents, median_cents
HAVING baseline_days >= 7 AND mad_cents > 0 AND abs(spend_cents - median_cents) > 5 * mad_cents
"""

LATE_ARRIVAL_PROFILE = """
SELECT country, lag_days, count(*) AS fact_rows, sum(impressions)::BIGINT AS impressions, sum(spend) AS spend,
       if(lag_days IS NULL, NULL, max(share)) AS arrived_share
FROM (
    SELECT *, (partition_date::DATE - date)::INT AS lag_days,
           cume_dist() OVER (PARTITION BY country, date IS NULL ORDER BY lag_days) AS share
    FROM delivery_history)
GROUP BY country, lag_days
"""

DAILY_RESTATEMENTS = f"""
WITH versions AS (
    SELECT date, campaign_id, (row_number() OVER arrivals)::INT AS version, partition_date AS valid_from,
           lead(partition_date) OVER arrivals AS valid_to
    FROM (SELECT DISTINCT date, campaign_id, partition_date FROM delivery_history)
    WINDOW arrivals AS (PARTITION BY date, campaign_id ORDER BY partition_date))
SELECT v.*, {_METRICS}
FROM versions v JOIN delivery_history h
  ON h.campaign_id = v.campaign_id AND h.date IS NOT DISTINCT FROM v.date AND h.partition_date <= v.valid_from
GROUP BY ALL
"""

CAMPAIGN_AD_OVERLAP = f"""
WITH slots AS (SELECT DISTINCT campaign_id, ad_id, country, date FROM {_KNOWN_CAMPAIGN_AD_FACTS}),
ads AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS ads
    FROM (SELECT DISTINCT campaign_id, ad_id FROM slots)),
shared AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.ads AS ads_a, b.ads AS ads_b,
           count(*) AS shared_ads
    FROM ads a JOIN ads b USING (ad_id) WHERE a.campaign_id < b.campaign_id GROUP BY ALL),
together AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS slots
    FROM slots a JOIN slots b USING (ad_id, country, date) GROUP BY ALL)
SELECT shared.*, shared_ads / (ads_a + ads_b - shared_ads) AS jaccard, coalesce(slots, 0) AS shared_slots
FROM shared LEFT JOIN together USING (campaign_a, campaign_b)
"""

CAMPAIGN_FAMILIES = f"""
WITH RECURSIVE runs AS (SELECT campaign_id, ad_id, sum(spend) AS spend FROM {_KNOWN_CAMPAIGN_AD_FACTS} GROUP BY ALL),
links AS (SELECT DISTINCT a.campaign_id, b.campaign_id AS linked FROM runs a JOIN runs b USING (ad_id)),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.campaign_id, links.linked FROM reach JOIN links ON links.campaign_id = reach.linked),
members AS (SELECT campaign_id, min(linked) AS family_id FROM reach GROUP BY campaign_id),
families AS (
    SELECT family_id, count(DISTINCT campaign_id) AS family_campaigns, count(DISTINCT ad_id) AS family_ads,
           sum(spend) AS family_spend
    FROM members JOIN runs USING (campaign_id) GROUP BY family_id)
SELECT * FROM members JOIN families USING (family_id)
"""

ALLOCATE_UNKNOWN_CAMPAIGN_SPEND = f"""
WITH unassigned AS (
    SELECT ad_id, date, sum(spend) AS spend FROM delivery_history WHERE NOT {KNOWN_CAMPAIGN} GROUP BY ALL),
day_shares AS (
    SELECT ad_id, date, campaign_id, impressions / sum(impressions) OVER (PARTITION BY ad_id, date) AS share
    FROM {_KNOWN_CAMPAIGN_AD_FACTS}),
ad_shares AS (
    SELECT ad_id, campaign_id, impressions / sum(impressions) OVER (PARTITION BY ad_id) AS share FROM {_KNOWN_CAMPAIGN_AD_FACTS}),
charges AS (
    SELECT campaign_id, spend AS own, 0::DOUBLE AS allocated FROM delivery_history WHERE {KNOWN_CAMPAIGN}
    UNION ALL
    SELECT campaign_id, 0, spend * share FROM unassigned JOIN day_shares USING (ad_id, date)
    UNION ALL
    SELECT coalesce(campaign_id, 'unknown_campaign'), 0, spend * coalesce(share, 1)
    FROM (FROM unassigned ANTI JOIN day_shares USING (ad_id, date)) LEFT JOIN ad_shares USING (ad_id))
SELECT campaign_id, sum(own) AS own_spend, sum(allocated) AS allocated_spend, sum(own + allocated) AS total_spend
FROM charges GROUP BY campaign_id
"""

RECONCILE_SPEND_WITH_BUDGETS = """
WITH budgets AS (
    SELECT campaign_id, period_start, sum(round(amount::VARCHAR::DECIMAL(30, 15) * 100))::BIGINT AS budget_cents
    FROM campaign_budgets WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
charged AS (
    SELECT facts.campaign_id, period_start, coalesce(budget_cents, 0) AS budget_cents, date, partition_date,
           round(spend::VARCHAR::DECIMAL(30, 15) * 100)::BIGINT AS cents
    FROM delivery_history AS facts
    LEFT JOIN budgets ON facts.campaign_id = budgets.campaign_id AND date - period_start BETWEEN 0 AND 13
    WHERE date IS NOT NULL),
running AS (
    SELECT *, sum(cents) OVER (PARTITION BY campaign_id, period_start ORDER BY date) AS delivered,
           sum(cents) OVER (PARTITION BY campaign_id, period_start ORDER BY partition_date) AS arrived
    FROM charged)
SELECT campaign_id, period_start, budget_cents, coalesce(sum(cents), 0)::BIGINT AS spend_cents,
       min(date) FILTER (delivered > budget_cents) AS exceeded_on,
       min(partition_date) FILTER (arrived > budget_cents) AS visible_on
FROM (FROM running UNION ALL BY NAME FROM budgets) GROUP BY ALL
"""
