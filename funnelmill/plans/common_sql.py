"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour clarity over scalability and share no code with the Spark implementation, so
the two can be checked against each other. They expect each input table to be registered as a view of the
same name.
"""

BATCH_COLUMNS = "partition_date, partition_time"
GEO_COLUMNS = "country, state, city, zipcode"
FEED_FIELDS = f"campaign_id, ad_id, brand, date, {GEO_COLUMNS}, impressions, clicks, spend, conversions"
CLEANED_FIELDS = f"campaign_id, ad_id, date, brand, {GEO_COLUMNS}, impressions, clicks, spend, conversions"
VALID_COUNTERS_FILTER = "clicks > 0 AND clicks <= impressions AND conversions <= clicks"

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"


def blank(text: str) -> str:
    """Return a predicate that checks whether ``text`` contains only spaces, tabs and line breaks."""
    return f"(trim({text}, {_WHITESPACE}) = '')"


def known(text: str, placeholder: str = "Unknown") -> str:
    """Return a predicate that checks whether ``text`` is neither blank nor equal to ``placeholder``."""
    return f"(NOT {blank(text)} AND {text} <> '{placeholder}')"


def ratio(numerator: str, denominator: str) -> str:
    """Return a safe division expression that evaluates to 0 unless the denominator is positive."""
    return f"if({denominator} > 0, {numerator} / {denominator}, 0)"


def sums(prefix: str = "", order: str = "impressions clicks conversions spend") -> str:
    """Return a sum expression for each measure in ``order``, aliased with ``prefix``."""
    sql_types = {
        name: "DOUBLE" if name == "spend" else "BIGINT" for name in order.split()
    }
    return ", ".join(
        f"sum({name})::{sql_type} AS {prefix}{name}"
        for name, sql_type in sql_types.items()
    )


def rates(prefix: str = "", cpm: str = "sum(spend) / sum(impressions) * 1000") -> str:
    """Return aggregate expressions for CTR, CPC, CPM and conversion rate, aliased with ``prefix``."""
    return f"""{ratio("sum(clicks)", "sum(impressions)")} AS {prefix}ctr,
        {ratio("sum(spend)", "sum(clicks)")} AS {prefix}cpc,
        if(sum(impressions) > 0, {cpm}, 0) AS {prefix}cpm,
        {ratio("sum(conversions)", "sum(clicks)")} AS {prefix}conversion_rate"""


def rounded(value: str, scale: int) -> str:
    """Return an expression that rounds a double via its decimal string, with ties rounded away from zero."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), {scale})::DOUBLE"


REPORT_MEASURE_ORDER = "impressions clicks spend conversions"
TRUNCATED_CPM = "sum(spend) / nullif(sum(impressions) // 1000, 0)"
KNOWN_AD = known("ad_id", "unknown_ad")
KNOWN_CAMPAIGN = known("campaign_id", "unknown_campaign")

NUMERIC_SPEND = rf"""if(
    regexp_full_match(trim(spend, {_WHITESPACE}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast(spend AS DOUBLE)), try_cast(spend AS DOUBLE), NULL)"""

VALID_DATE = rf"""try_strptime(
    regexp_extract(trim(date, {_WHITESPACE}) || '$', '^(\d{{4}}(-\d\d?){{2}}[T $]|\d{{4}}(-\d\d?)?\$)', 1)[:-2],
    ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE"""

RESOLVED_DATE = f"if(date IS NULL, partition_date::DATE, {VALID_DATE})"

FILLED_DIMENSIONS = """coalesce(campaign_id, 'unknown_campaign') AS campaign_id,
    coalesce(ad_id, 'unknown_ad') AS ad_id, coalesce(brand, 'Unknown') AS brand,
    coalesce(country, 'Unknown') AS country, coalesce(state, 'Unknown') AS state,
    coalesce(city, 'Unknown') AS city, coalesce(zipcode, '000000') AS zipcode"""

FETCH_BATCH = """strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS partition_date,
    strftime(fetched_at AT TIME ZONE 'UTC', '%H-%M') AS partition_time"""

PATH_BATCH = """string_split(object_key, '/')[-3] AS partition_date,
    if(object_key LIKE '%/%/%', string_split(object_key, '/')[-2], NULL) AS partition_time"""

LINE_TYPE = "json_type(try_cast(line AS JSON))"

PAYLOAD_LINES = f"""(
    SELECT payload_id, fetched_at, {FETCH_BATCH}, unnest(try_cast(body AS JSON) -> '$[*]')::VARCHAR AS line
    FROM feed_payloads)"""

FILE_LINES = f"""(
    SELECT object_key, landed_at, {PATH_BATCH}, unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_number
    FROM raw_files)"""

NOTIFIED_KEYS = """(
    SELECT notice_id, sent_at, try(url_decode(replace(entry.object_key, '+', ' '))) AS object_key
    FROM (SELECT notice_id, sent_at, unnest(entries) AS entry FROM file_notices)
    WHERE regexp_full_match(entry.object_key, '([^%]|%[0-9A-Fa-f]{2})*') AND object_key IS NOT NULL)"""

NOTIFIED_LINES = (
    f"(FROM {FILE_LINES} WHERE object_key IN (SELECT object_key FROM {NOTIFIED_KEYS}))"
)


def parse_records(lines: str) -> str:
    """Return a subquery that parses the feed fields from lines containing a JSON object."""
    text_fields = f"campaign_id, ad_id, brand, date, {GEO_COLUMNS}, spend".split(", ")
    text_exprs = ", ".join(f"line ->> '{name}' AS {name}" for name in text_fields)
    counter_exprs = ", ".join(
        f"if(json_type(line, '{name}') LIKE '%BIGINT', try_cast(line ->> '{name}' AS BIGINT), NULL) AS {name}"
        for name in ("impressions", "clicks", "conversions")
    )
    return f"""(
        SELECT {text_exprs}, {counter_exprs}, * EXCLUDE (line)
        FROM (SELECT * REPLACE (try_cast(line AS JSON) AS line) FROM {lines}) WHERE json_type(line) = 'OBJECT')"""


def clean_records(records: str) -> str:
    """Return a subquery that keeps valid records, casts types and fills null dimensions with placeholders."""
    return f"""(
        SELECT {CLEANED_FIELDS}, {BATCH_COLUMNS} FROM (
            SELECT * REPLACE ({FILLED_DIMENSIONS}, {NUMERIC_SPEND} AS spend, {RESOLVED_DATE} AS date)
            FROM {records} WHERE {VALID_COUNTERS_FILTER}))"""


def with_imputed_spend(records: str, scope: str = BATCH_COLUMNS) -> str:
    """Return a subquery that cleans records and imputes missing spend, adding its source and sample size."""
    levels = {
        "ad_country": "ad_id, country",
        "ad": "ad_id",
        "brand_country": "brand, country",
        "brand": "brand",
    }
    windows = {
        level: f"OVER (PARTITION BY {scope}, {keys})" for level, keys in levels.items()
    }
    medians = ", ".join(
        f"quantile_disc(spend, 0.5) {window}" for window in windows.values()
    )
    source_cases = " ".join(
        f"WHEN count(spend) {window} > 0 THEN '{level}'"
        for level, window in windows.items()
    )
    sample_sizes = ", ".join(
        f"nullif(count(spend) {window}, 0)" for window in windows.values()
    )
    return f"""(
        SELECT * REPLACE (coalesce(spend, {medians}) AS spend),
               CASE WHEN spend IS NOT NULL THEN 'observed' {source_cases} END AS spend_source,
               if(spend IS NULL, coalesce({sample_sizes}), NULL) AS donors
        FROM {clean_records(records)})"""


def with_rates(records: str) -> str:
    """Return a subquery that drops records with null spend and adds the fact table's rate columns."""
    return f"""(
        SELECT {CLEANED_FIELDS},
               {rounded("clicks / impressions", 4)} AS ctr, {rounded("spend / clicks", 2)} AS cpc,
               {rounded("spend / impressions * 1000", 2)} AS cpm,
               {rounded("conversions / clicks", 4)} AS conversion_rate, {BATCH_COLUMNS}
        FROM {records} WHERE spend IS NOT NULL)"""


def build_campaign_summary(facts: str) -> str:
    """Return a query that aggregates totals and rates per campaign."""
    return f"SELECT campaign_id, {sums('total_', REPORT_MEASURE_ORDER)}, {rates('campaign_')} FROM {facts} GROUP BY ALL"


def build_daily_performance(facts: str) -> str:
    """Return a query that aggregates totals and rates per day and campaign."""
    return f"SELECT date, campaign_id, {sums('daily_', REPORT_MEASURE_ORDER)}, {rates('daily_')} FROM {facts} GROUP BY ALL"


CLEANED_RECORDS = clean_records("delivery_records")
RECORD_FACTS = with_rates(with_imputed_spend("delivery_records"))
FILE_FACTS = with_rates(with_imputed_spend(parse_records(FILE_LINES)))
PAYLOAD_FACTS = with_rates(with_imputed_spend(parse_records(PAYLOAD_LINES)))
HISTORY_FACTS = with_rates("delivery_history")
