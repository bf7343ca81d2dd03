"""DuckDB reference SQL for the queries in :mod:`funnelmill.plans.ingestion`."""

from funnelmill.plans import common_sql as sql
from funnelmill.plans.common_sql import BATCH_COLUMNS, GEO_COLUMNS

LAND_FEED_PAYLOADS = f"""
SELECT * REPLACE ({sql.NUMERIC_SPEND} AS spend)
FROM (SELECT {sql.FEED_FIELDS}, {BATCH_COLUMNS} FROM {sql.parse_records(sql.PAYLOAD_LINES)})
"""

TRANSFORM_RAW_FILES = f"SELECT * FROM {sql.FILE_FACTS}"

TRANSFORM_NOTIFIED_FILES = f"SELECT * FROM {sql.with_rates(sql.with_imputed_spend(sql.parse_records(sql.NOTIFIED_LINES)))}"

BACKFILL_DELIVERY_RECORDS = f"SELECT * FROM {sql.RECORD_FACTS}"

REGISTER_FACT_TABLE = f"SELECT * FROM {sql.HISTORY_FACTS}"

RESUME_MISSING_BATCHES = f"""
SELECT {BATCH_COLUMNS}, 'stored' AS origin, count(*) AS fact_rows, {sql.sums()} FROM delivery_history GROUP BY ALL
UNION ALL
SELECT {BATCH_COLUMNS}, 'loaded', count(*), {sql.sums()}
FROM {sql.RECORD_FACTS} ANTI JOIN delivery_history USING ({BATCH_COLUMNS}) GROUP BY ALL
"""

REPLACE_REPROCESSED_BATCHES = f"""
SELECT {BATCH_COLUMNS}, 'stored' AS origin, count(*) AS fact_rows, {sql.sums()}
FROM delivery_history ANTI JOIN delivery_records USING ({BATCH_COLUMNS}) GROUP BY ALL
UNION ALL
SELECT {BATCH_COLUMNS}, 'loaded', count(*), {sql.sums()} FROM {sql.RECORD_FACTS} GROUP BY ALL
"""

PUBLISH_FACT_CHANGES = f"""
SELECT {sql.CLEANED_FIELDS}, {BATCH_COLUMNS}, sum(copies)::BIGINT AS change FROM (
    SELECT *, 1 AS copies FROM {sql.RECORD_FACTS}
    UNION ALL BY NAME
    SELECT *, -1 AS copies FROM delivery_history SEMI JOIN delivery_records USING ({BATCH_COLUMNS}))
GROUP BY ALL HAVING change <> 0
"""

PUBLISH_REPORT_VIEWS = f"""
WITH campaigns AS (
    SELECT campaign_id, {sql.sums()},
           1::BIGINT AS campaign_summary,
           count(DISTINCT row(date)) AS daily_performance,
           count(DISTINCT row(date, brand, {GEO_COLUMNS})) AS campaign_performance,
           count(DISTINCT row(date, brand, {GEO_COLUMNS}, ad_id)) AS creative_performance
    FROM delivery_history GROUP BY campaign_id)
SELECT view_name, campaign_id, view_rows, impressions, clicks, conversions, spend
FROM campaigns UNPIVOT (
    view_rows FOR view_name IN (campaign_summary, daily_performance, campaign_performance, creative_performance))
"""

FEED_TO_CAMPAIGN_SUMMARY = sql.build_campaign_summary(sql.PAYLOAD_FACTS)

UNDO_REPLAYED_BATCHES = f"""
WITH batches AS (
    SELECT {BATCH_COLUMNS}, list_reduce(list(DISTINCT copies), lambda a, b: gcd(a, b)) AS loads,
           sum(copies)::BIGINT AS fact_rows, sum(spend * copies) AS spend
    FROM (SELECT *, count(*) AS copies FROM delivery_history GROUP BY ALL) GROUP BY {BATCH_COLUMNS})
SELECT {BATCH_COLUMNS}, loads, fact_rows AS rows_before, fact_rows // loads AS rows_after,
       spend AS spend_before, spend / loads AS spend_after
FROM batches
"""

COMPACT_FACTS_BY_DAY = f"""
SELECT date, count(*) AS fact_rows, count(DISTINCT ({BATCH_COLUMNS})) AS batches, {sql.sums()}
FROM delivery_history GROUP BY date
"""

UPSERT_DAILY_PERFORMANCE = f"""
SELECT date, campaign_id, {sql.sums("daily_", sql.REPORT_MEASURE_ORDER)}, {sql.rates("daily_")},
       max(partition_date) AS last_arrival
FROM delivery_history GROUP BY ALL
"""
