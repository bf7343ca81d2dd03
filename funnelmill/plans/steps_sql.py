"""DuckDB reference SQL for the queries in :mod:`funnelmill.plans.steps`."""

from funnelmill.plans import common_sql as sql
from funnelmill.plans import ingestion_sql
from funnelmill.plans.common_sql import BATCH_COLUMNS


def _batch_totals(relation: str) -> str:
    return f"SELECT {BATCH_COLUMNS}, count(*) AS fact_rows, {sql.sums()} FROM {relation} GROUP BY ALL"


def _compute_medians(group_keys: str) -> str:
    return f"""
        SELECT {BATCH_COLUMNS}, {group_keys}, count(*) AS donors, quantile_disc(spend, 0.5) AS median
        FROM {sql.CLEANED_RECORDS} WHERE spend IS NOT NULL GROUP BY ALL"""


def _join_medians(group_keys: str) -> str:
    return f"""
        SELECT *, nullif(count(spend) OVER same, 0) AS donors, quantile_disc(spend, 0.5) OVER same AS median
        FROM {sql.CLEANED_RECORDS} WINDOW same AS (PARTITION BY {BATCH_COLUMNS}, {group_keys})"""


def _raw_group_rate(rate_name: str, rate_exprs: str = sql.rates()) -> str:
    return f"""
        SELECT {BATCH_COLUMNS}, ad_id, {rate_name} FROM (
            SELECT {BATCH_COLUMNS}, ad_id, {rate_exprs}
            FROM (SELECT * REPLACE ({sql.NUMERIC_SPEND} AS spend) FROM delivery_records) GROUP BY ALL)"""


UNNEST_PAYLOADS = f"SELECT {sql.FEED_FIELDS}, payload_id, fetched_at FROM {sql.parse_records(sql.PAYLOAD_LINES)}"
STAMP_BATCH = f"SELECT payload_id, fetched_at, {sql.FETCH_BATCH} FROM feed_payloads"
LAND_RAW = (
    f"SELECT {BATCH_COLUMNS}, count(*) AS lines FROM {sql.PAYLOAD_LINES} GROUP BY ALL"
)
READ_RAW = f"SELECT {sql.FEED_FIELDS}, {BATCH_COLUMNS} FROM {sql.parse_records(sql.FILE_LINES)}"
SKIP_EMPTY = f"""
SELECT object_key, count(*) FILTER ({sql.LINE_TYPE} = 'OBJECT') AS records, records = 0 AS skipped
FROM {sql.FILE_LINES} GROUP BY object_key
"""
BATCH_FROM_PATH = f"SELECT object_key, landed_at, {sql.PATH_BATCH} FROM raw_files"

WRITE_PROCESSED = _batch_totals("delivery_history")
SCAN_PROCESSED = f"SELECT * FROM {sql.HISTORY_FACTS}"
REGISTER_TABLE = (
    f"SELECT partition_date, {sql.sums()} FROM delivery_history GROUP BY ALL"
)
RECOVER_PARTITIONS = _batch_totals("delivery_history")
REGISTER_VIEWS = ingestion_sql.PUBLISH_REPORT_VIEWS

CAST_IDS = f"""
SELECT payload_id, line ->> 'campaign_id' AS campaign_id, line ->> 'ad_id' AS ad_id,
       coalesce(json_type(line, 'ad_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS numeric_ad_id
FROM {sql.PAYLOAD_LINES} WHERE {sql.LINE_TYPE} = 'OBJECT'
"""
CAST_SPEND = f"SELECT * REPLACE ({sql.NUMERIC_SPEND} AS spend), spend AS sent_spend FROM delivery_records"
REQUIRE_COUNTERS = "SELECT * FROM delivery_records WHERE COLUMNS('impressions|clicks|conversions') IS NOT NULL"
FILL_DIMENSIONS = f"SELECT * REPLACE ({sql.FILLED_DIMENSIONS}) FROM delivery_records"
RESOLVE_DATE = f"SELECT * REPLACE ({sql.RESOLVED_DATE} AS date), date AS sent_date FROM delivery_records"
FILTER_POSITIVE = "SELECT * FROM delivery_records WHERE impressions > 0 AND clicks > 0"
FILTER_FUNNEL = (
    "SELECT * FROM delivery_records WHERE clicks BETWEEN conversions AND impressions"
)
CLEAN = f"SELECT * FROM {sql.CLEANED_RECORDS}"

SPEND_DONORS = f"{CLEAN} WHERE spend IS NOT NULL"
MEDIAN_AD_COUNTRY = _compute_medians("ad_id, country")
MEDIAN_AD = _compute_medians("ad_id")
MEDIAN_BRAND_COUNTRY = _compute_medians("brand, country")
MEDIAN_BRAND = _compute_medians("brand")
JOIN_AD_COUNTRY = _join_medians("ad_id, country")
JOIN_AD = _join_medians("ad_id")
JOIN_BRAND_COUNTRY = _join_medians("brand, country")
JOIN_BRAND = _join_medians("brand")
SPEND_FALLBACK = f"SELECT * FROM {sql.with_imputed_spend('delivery_records')}"
DROP_UNIMPUTED = f"{SPEND_FALLBACK} WHERE spend IS NOT NULL"
IMPUTE_SPEND = f"SELECT * EXCLUDE (spend_source, donors) FROM ({DROP_UNIMPUTED})"

ROW_CTR = (
    f"SELECT {BATCH_COLUMNS}, ad_id, clicks, impressions, ctr FROM {sql.HISTORY_FACTS}"
)
ROW_CPC = f"SELECT {BATCH_COLUMNS}, ad_id, spend, clicks, cpc FROM {sql.HISTORY_FACTS}"
ROW_CPM = (
    f"SELECT {BATCH_COLUMNS}, ad_id, spend, impressions, cpm FROM {sql.HISTORY_FACTS}"
)
ROW_CONVERSION_RATE = f"SELECT {BATCH_COLUMNS}, ad_id, conversions, clicks, conversion_rate FROM {sql.HISTORY_FACTS}"

GROUP_CTR = _raw_group_rate("ctr")
GROUP_CPC = _raw_group_rate("cpc")
GROUP_CPM = _raw_group_rate("cpm")
GROUP_CPM_TRUNCATED = _raw_group_rate("cpm", sql.rates(cpm=sql.TRUNCATED_CPM))
GROUP_CONVERSION_RATE = _raw_group_rate("conversion_rate")

PROCESS = f"SELECT * FROM {sql.RECORD_FACTS}"
RUN_BATCH = _batch_totals(sql.FILE_FACTS)
INCREMENTAL_INGEST = _batch_totals(sql.FILE_FACTS)
