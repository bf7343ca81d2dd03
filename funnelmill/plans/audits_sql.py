"""DuckDB reference SQL for the queries in :mod:`funnelmill.plans.audits`."""

from funnelmill.plans import common_sql as sql
from funnelmill.plans.common_sql import (
    BATCH_COLUMNS,
    FEED_FIELDS,
    KNOWN_AD,
    GEO_COLUMNS,
    blank,
    known,
    ratio,
)

VALIDATE_FEED_PAYLOADS = f"""
WITH payloads AS (
    SELECT *, try_cast(body AS JSON) AS document, coalesce(json_type(document, '$[*]'), []) AS types,
           CASE WHEN body IS NULL OR {blank("body")} THEN 'missing'
                WHEN document IS NULL THEN 'malformed'
                WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
                WHEN len(types) = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM feed_payloads)
SELECT payload_id, status, len(list_filter(types, lambda kind: kind = 'OBJECT')) AS records,
       len(types) - records AS other_elements,
       if(status = 'ok', nullif(first(payload_id) OVER copies, payload_id), NULL) AS repeat_of
FROM payloads WINDOW copies AS (PARTITION BY body ORDER BY fetched_at, payload_id)
"""

QUARANTINE_BROKEN_LINES = f"""
SELECT object_key, line_number, if(json_valid(line), 'not_object', 'malformed') AS reason, line
FROM {sql.FILE_LINES} WHERE NOT {blank("line")} AND {sql.LINE_TYPE} IS DISTINCT FROM 'OBJECT'
"""

RAW_SCHEMA_DRIFT = f"""
WITH records AS MATERIALIZED (FROM {sql.FILE_LINES} WHERE {sql.LINE_TYPE} = 'OBJECT'),
fields AS (
    SELECT *, string_split('{FEED_FIELDS}', ', ') AS feed_fields,
           unnest(list_distinct(json_keys(line) || feed_fields)) AS field
    FROM records),
typed AS (SELECT *, json_type(line, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind FROM fields)
SELECT partition_date, field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(kind), 'absent') END AS json_type,
       list_contains(feed_fields, field) AS declared,
       count(*) AS records, count(DISTINCT object_key) AS files, min(landed_at) AS first_landed_at
FROM typed GROUP BY ALL
"""

RECONCILE_FILES_AND_NOTICES = f"""
SELECT object_key,
       CASE WHEN landed_at IS NULL THEN 'missing_file' WHEN count(notice_id) = 0 THEN 'unannounced'
            WHEN count(DISTINCT notice_id) = 1 THEN 'ok' ELSE 'repeated' END AS status,
       count(DISTINCT notice_id) AS notices,
       (epoch_us(min(sent_at)) - epoch_us(landed_at)) / 1e6 AS delay_seconds
FROM raw_files FULL JOIN {sql.NOTIFIED_KEYS} USING (object_key) GROUP BY object_key, landed_at
"""

MISSING_HOURLY_BATCHES = """
WITH hours AS (
    SELECT (partition_date || ' ' || partition_time[:2] || ':00:00+00')::TIMESTAMPTZ AS hour, count(*) AS records
    FROM delivery_records GROUP BY ALL)
SELECT hour + INTERVAL 1 HOUR AS gap_start, lead(hour) OVER by_hour AS resumed_at,
       (epoch(lead(hour) OVER by_hour) - epoch(hour))::BIGINT // 3600 - 1 AS missing_hours,
       records AS records_before, lead(records) OVER by_hour AS records_after
FROM hours WINDOW by_hour AS (ORDER BY hour) QUALIFY missing_hours > 0
"""

_BATCH_AD_KEYS = f"{BATCH_COLUMNS}, coalesce(ad_id, 'unknown_ad')"
_BATCH_BRAND_KEYS = f"{BATCH_COLUMNS}, coalesce(brand, 'Unknown')"
_RECORD_OUTCOMES = f"""(
    SELECT * EXCLUDE (donates),
           CASE WHEN impressions IS NULL OR clicks IS NULL OR conversions IS NULL THEN 'null_counter'
                WHEN impressions <= 0 OR clicks <= 0 THEN 'not_positive'
                WHEN clicks > impressions OR conversions > clicks THEN 'broken_funnel'
                WHEN donates THEN 'spend_observed'
                WHEN bool_or(donates) OVER (PARTITION BY {_BATCH_AD_KEYS}, coalesce(country, 'Unknown'))
                    THEN 'filled_ad_country'
                WHEN bool_or(donates) OVER (PARTITION BY {_BATCH_AD_KEYS}) THEN 'filled_ad'
                WHEN bool_or(donates) OVER (PARTITION BY {_BATCH_BRAND_KEYS}, coalesce(country, 'Unknown'))
                    THEN 'filled_brand_country'
                WHEN bool_or(donates) OVER (PARTITION BY {_BATCH_BRAND_KEYS}) THEN 'filled_brand'
                ELSE 'no_median' END AS reason
    FROM (SELECT *, {sql.VALID_COUNTERS_FILTER} AND {sql.NUMERIC_SPEND} IS NOT NULL AS donates FROM delivery_records))"""

QUARANTINE_REJECTED_RECORDS = f"""
SELECT * FROM {_RECORD_OUTCOMES} WHERE reason IN ('null_counter', 'not_positive', 'broken_funnel', 'no_median')
"""

BATCH_QUALITY_AUDIT = f"""
PIVOT (SELECT {BATCH_COLUMNS}, count(*) OVER (PARTITION BY {BATCH_COLUMNS}) AS records, reason FROM {_RECORD_OUTCOMES})
ON reason IN ('null_counter', 'not_positive', 'broken_funnel', 'spend_observed', 'filled_ad_country',
              'filled_ad', 'filled_brand_country', 'filled_brand', 'no_median')
USING count(*) GROUP BY {BATCH_COLUMNS}, records
"""

FIELD_COMPLETENESS_PROFILE = f"""
WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR, {sql.VALID_DATE} AS parsed_date, {sql.NUMERIC_SPEND} AS parsed_spend
    FROM delivery_records),
profiles AS (
    SELECT {BATCH_COLUMNS}, field, count(*) AS records, count(*) - count(text) AS null_values,
           count(*) FILTER ({blank("text")}) AS blank_values,
           count(*) FILTER (NOT {blank("text")} AND CASE field
               WHEN 'date' THEN parsed_date IS NULL WHEN 'spend' THEN parsed_spend IS NULL
               ELSE field IN ('impressions', 'clicks', 'conversions') AND text LIKE '-%' END) AS invalid_values
    FROM texts UNPIVOT INCLUDE NULLS (text FOR field IN ({FEED_FIELDS})) GROUP BY ALL)
SELECT *, null_values / records AS null_share,
       sum(null_values) OVER other_batches / sum(records) OVER other_batches AS usual_null_share
FROM profiles
WINDOW other_batches AS (
    PARTITION BY field ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""

RESENT_RECORDS = f"""
SELECT {FEED_FIELDS}, count(*) AS copies, count(DISTINCT batch) AS batches,
       min(batch) AS first_batch, max(batch) AS last_batch
FROM (SELECT *, partition_date || '/' || partition_time AS batch FROM delivery_records)
GROUP BY ALL HAVING copies > 1
"""

_AD_BRANDS = f"""(
    SELECT ad_id, brand, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY ad_id) AS share,
           row_number() OVER (PARTITION BY ad_id ORDER BY count(*) DESC, brand) = 1 AS is_main
    FROM source WHERE {KNOWN_AD} AND {known("brand")} GROUP BY ad_id, brand)"""

AD_BRAND_CONFLICTS = (
    f"WITH source AS (FROM delivery_records) SELECT * FROM {_AD_BRANDS} WHERE share < 1"
)

ZERO_CLICK_BIAS = f"""
SELECT coalesce(campaign_id, 'unknown_campaign') AS campaign_id, count(*) FILTER (clicks = 0) AS hidden_rows,
       sum(if(clicks > 0, impressions, 0))::BIGINT AS reported_impressions,
       sum(if(clicks = 0, impressions, 0))::BIGINT AS hidden_impressions,
       coalesce(sum({sql.NUMERIC_SPEND}) FILTER (clicks = 0), 0) AS hidden_spend,
       {ratio("sum(clicks)", "reported_impressions")} AS reported_ctr,
       {ratio("sum(clicks)", "sum(impressions)")} AS full_ctr
FROM delivery_records WHERE impressions > 0 AND clicks BETWEEN 0 AND impressions AND conversions <= clicks
GROUP BY 1
"""

IMPUTE_SPEND_ACROSS_BATCHES = f"""
SELECT * FROM {sql.with_imputed_spend("delivery_records", scope="true")} WHERE spend IS NOT NULL
"""

_MEDIAN = "quantile_disc(spend, 0.5)"

RESCUE_SPENDLESS_RECORDS = f"""
WITH priced AS (
    SELECT * REPLACE (coalesce(by_ad_country, by_ad, by_brand_country, by_brand) AS spend)
    FROM {sql.with_imputed_spend("delivery_records")}
    NATURAL LEFT JOIN (SELECT ad_id, country, {_MEDIAN} AS by_ad_country FROM delivery_history GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT ad_id, {_MEDIAN} AS by_ad FROM delivery_history GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT brand, country, {_MEDIAN} AS by_brand_country FROM delivery_history GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT brand, {_MEDIAN} AS by_brand FROM delivery_history GROUP BY ALL)
    WHERE spend_source IS NULL)
SELECT {sql.CLEANED_FIELDS}, {BATCH_COLUMNS},
       CASE WHEN by_ad_country IS NOT NULL THEN 'ad_country' WHEN by_ad IS NOT NULL THEN 'ad'
            WHEN by_brand_country IS NOT NULL THEN 'brand_country' ELSE 'brand' END AS spend_source
FROM priced WHERE spend IS NOT NULL
"""

IMPUTED_SPEND_SHARE = f"""
SELECT campaign_id, count(*) FILTER (spend_source = 'observed') AS observed_rows, count(donors) AS imputed_rows,
       count(*) - count(spend) AS dropped_rows,
       coalesce(sum(spend) FILTER (donors IS NULL), 0) AS observed_spend,
       coalesce(sum(spend) FILTER (donors > 0), 0) AS imputed_spend,
       {ratio("imputed_spend", "(observed_spend + imputed_spend)")} AS imputed_share
FROM {sql.with_imputed_spend("delivery_records")} GROUP BY campaign_id
"""

_LEAVE_ONE_OUT_FRAME = (
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW"
)

IMPUTATION_BACKTEST = f"""
WITH medians AS (
    SELECT partition_date, spend,
           quantile_disc(spend, 0.5) OVER (PARTITION BY {BATCH_COLUMNS}, ad_id, country {_LEAVE_ONE_OUT_FRAME}) AS by_ad_country,
           quantile_disc(spend, 0.5) OVER (PARTITION BY {BATCH_COLUMNS}, ad_id {_LEAVE_ONE_OUT_FRAME}) AS by_ad,
           quantile_disc(spend, 0.5) OVER (PARTITION BY {BATCH_COLUMNS}, brand, country {_LEAVE_ONE_OUT_FRAME}) AS by_brand_country,
           quantile_disc(spend, 0.5) OVER (PARTITION BY {BATCH_COLUMNS}, brand {_LEAVE_ONE_OUT_FRAME}) AS by_brand,
           coalesce(by_ad_country, by_ad, by_brand_country, by_brand) AS estimate
    FROM {sql.CLEANED_RECORDS} WHERE spend IS NOT NULL)
SELECT partition_date,
       CASE WHEN by_ad_country IS NOT NULL THEN 'ad_country' WHEN by_ad IS NOT NULL THEN 'ad'
            WHEN by_brand_country IS NOT NULL THEN 'brand_country' WHEN by_brand IS NOT NULL THEN 'brand'
            ELSE 'none' END AS level,
       count(*) AS records, sum(spend) AS actual_spend, sum(estimate) AS estimated_spend,
       avg(abs(estimate - spend)) AS mean_abs_error
FROM medians GROUP BY ALL
"""

REPAIR_UNKNOWN_BRANDS = f"""
WITH source AS (FROM delivery_history)
SELECT source.* REPLACE (coalesce(main.brand, source.brand) AS brand), main.brand IS NOT NULL AS brand_repaired
FROM source
LEFT JOIN (FROM {_AD_BRANDS} WHERE is_main) main
  ON main.ad_id = if({known("source.brand")}, NULL, source.ad_id)
"""

REPAIR_UNKNOWN_PLACES = f"""
WITH paths AS (
    SELECT {GEO_COLUMNS}, {known("country")} AS has_country, {known("state")} AS has_state,
           {known("city")} AS has_city, {known("zipcode", "000000")} AS has_zipcode, count(*) AS fact_rows
    FROM delivery_history GROUP BY ALL),
complete AS (FROM paths WHERE has_country AND has_state AND has_city AND has_zipcode)
SELECT p.country, p.state, p.city, p.zipcode, p.fact_rows, count(c.city) OVER path AS candidates,
       c.country AS best_country, c.state AS best_state, c.city AS best_city, c.zipcode AS best_zipcode
FROM (FROM paths EXCEPT FROM complete) p
LEFT JOIN complete c ON (p.has_city OR p.has_zipcode)
    AND (c.country = p.country OR NOT p.has_country) AND (c.state = p.state OR NOT p.has_state)
    AND (c.city = p.city OR NOT p.has_city) AND (c.zipcode = p.zipcode OR NOT p.has_zipcode)
WINDOW path AS (PARTITION BY p.country, p.state, p.city, p.zipcode)
QUALIFY row_number() OVER (path ORDER BY c.fact_rows DESC, c.country, c.state, c.city, c.zipcode) = 1
"""

COMPLETE_UNKNOWN_PLACES = f"""
SELECT facts.* REPLACE (
           coalesce(best_country, country) AS country, coalesce(best_state, state) AS state,
           coalesce(best_city, city) AS city, coalesce(best_zipcode, zipcode) AS zipcode),
       candidates IS NOT NULL AS place_repaired
FROM delivery_history AS facts LEFT JOIN (FROM ({REPAIR_UNKNOWN_PLACES}) WHERE candidates = 1) USING ({GEO_COLUMNS})
"""
