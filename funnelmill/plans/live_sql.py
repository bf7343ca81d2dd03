"""DuckDB reference SQL for the final results of the queries in :mod:`funnelmill.plans.live`."""

from funnelmill.plans import common_sql as sql

STREAM_INGEST_RAW_FILES = f"SELECT * FROM {sql.FILE_FACTS}"

_RECORDS_WITH_DEFAULT_DATE = f"""(
    SELECT * REPLACE (coalesce(date, '2026-03-12') AS date) FROM {sql.parse_records(sql.NOTIFIED_LINES)})"""

STREAM_INGEST_FROM_NOTICES = f"SELECT * FROM {sql.with_rates(sql.with_imputed_spend(_RECORDS_WITH_DEFAULT_DATE))}"

STREAM_FEED_TO_DAILY_PERFORMANCE = sql.build_daily_performance(sql.PAYLOAD_FACTS)

STREAM_CAMPAIGN_SUMMARY = f"""
SELECT campaign_id, {sql.sums("total_", sql.REPORT_MEASURE_ORDER)}, {sql.rates("campaign_")},
       max(partition_date || '/' || partition_time) AS last_batch
FROM delivery_history GROUP BY campaign_id
"""

STREAM_TOP_CREATIVES = f"""
SELECT date, country,
       (row_number() OVER (PARTITION BY date, country ORDER BY sum(conversions) DESC, ad_id))::INT AS rank,
       ad_id, {sql.sums(order="conversions clicks spend")}
FROM delivery_history WHERE date IS NOT NULL GROUP BY date, country, ad_id QUALIFY rank <= 3
"""

STREAM_AD_FLIGHTS = f"""
WITH days AS (SELECT campaign_id, ad_id, date, {sql.sums()} FROM delivery_history WHERE date IS NOT NULL GROUP BY ALL),
starts AS (
    SELECT campaign_id, ad_id, date, date AS start_date FROM days
    QUALIFY coalesce(date - lag(date) OVER (PARTITION BY campaign_id, ad_id ORDER BY date) > 3, true))
SELECT campaign_id, ad_id, start_date, max(days.date) AS end_date, count(*)::INT AS active_days, {sql.sums()}
FROM days ASOF JOIN starts USING (campaign_id, ad_id, date) GROUP BY ALL
"""

STREAM_FEED_HEALTH = f"""
WITH records AS (
    SELECT (partition_date || ' ' || partition_time[:2] || ':00:00+00')::TIMESTAMPTZ
               - to_hours(unnest([0, 1, 2])) AS window_start,
           coalesce(country, 'Unknown') AS country, coalesce({sql.VALID_COUNTERS_FILTER}, false) AS kept,
           {sql.NUMERIC_SPEND} AS spend
    FROM delivery_records)
SELECT window_start, country, count(*) AS records, count(*) FILTER (NOT kept) AS rejected,
       count(*) FILTER (kept AND spend IS NULL) AS missing_spend, rejected / count(*) AS rejected_share
FROM records GROUP BY window_start, country
"""

STREAM_NEW_FILE_NOTICES = f"""
SELECT object_key, {sql.PATH_BATCH}, min(sent_at) AS first_sent_at, count(DISTINCT notice_id) AS notices
FROM {sql.NOTIFIED_KEYS} GROUP BY object_key
"""
