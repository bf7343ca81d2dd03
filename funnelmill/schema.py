"""Column groups, placeholder values and explicit schemas for each stage of the pipeline."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A batch holds all records that arrived in the same UTC minute. Formats: yyyy-MM-dd and HH-mm.
BATCH_COLUMNS = ("partition_date", "partition_time")

# Geographic hierarchy, from coarsest to finest.
GEO_COLUMNS = ("country", "state", "city", "zipcode")

# Funnel stages, from top to bottom.
COUNTERS = ("impressions", "clicks", "conversions")

MEASURES = (*COUNTERS, "spend")

# Default values for dimensions that are missing from the feed.
PLACEHOLDERS = {
    "campaign_id": "unknown_campaign",
    "ad_id": "unknown_ad",
    "brand": "Unknown",
    "country": "Unknown",
    "state": "Unknown",
    "city": "Unknown",
    "zipcode": "000000",
}


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A raw feed record. Date and spend remain strings so that the cleaning step decides which values are parseable.
RAW_SCHEMA = _struct(
    campaign_id=StringType(),
    ad_id=StringType(),
    brand=StringType(),
    date=StringType(),
    **dict.fromkeys(GEO_COLUMNS, StringType()),
    impressions=LongType(),
    clicks=LongType(),
    spend=StringType(),
    conversions=LongType(),
)
FEED_FIELDS = tuple(RAW_SCHEMA.names)

_BATCH_SCHEMA = _struct(**dict.fromkeys(BATCH_COLUMNS, StringType()))
_CLEANED_BASE_SCHEMA = _struct(
    campaign_id=StringType(),
    ad_id=StringType(),
    date=DateType(),
    brand=StringType(),
    **dict.fromkeys(GEO_COLUMNS, StringType()),
    impressions=LongType(),
    clicks=LongType(),
    spend=DoubleType(),
    conversions=LongType(),
)
_RATES_SCHEMA = _struct(
    ctr=DoubleType(), cpc=DoubleType(), cpm=DoubleType(), conversion_rate=DoubleType()
)

# Raw records with their batch partition columns.
RECORDS_SCHEMA = StructType([*RAW_SCHEMA, *_BATCH_SCHEMA])

# Cleaned records: fact rows without the rate columns.
CLEANED_SCHEMA = StructType([*_CLEANED_BASE_SCHEMA, *_BATCH_SCHEMA])

# The stored fact table.
FACTS_SCHEMA = StructType([*_CLEANED_BASE_SCHEMA, *_RATES_SCHEMA, *_BATCH_SCHEMA])

# Change records: fact rows without the rate columns, plus the number of copies inserted or deleted.
CHANGES_SCHEMA = StructType([*CLEANED_SCHEMA, *_struct(change=LongType())])

# Lines of raw files, and the manifest of loaded raw files.
LINES_SCHEMA = StructType(
    [*_struct(line=StringType(), path=StringType()), *_BATCH_SCHEMA]
)
LOADED_FILES_SCHEMA = StructType([*_struct(path=StringType()), *_BATCH_SCHEMA])

# A budget entry for the campaign period that begins on ``period_start``.
BUDGETS_SCHEMA = _struct(
    budget_id=LongType(),
    campaign_id=StringType(),
    period_start=DateType(),
    amount=DoubleType(),
)

# A feed response. The body is expected to be a JSON array of records.
PAYLOADS_SCHEMA = _struct(
    payload_id=LongType(), fetched_at=TimestampType(), body=StringType()
)

# A landed file. The body is expected to be newline-delimited JSON.
FILES = _struct(object_key=StringType(), landed_at=TimestampType(), body=StringType())

# A storage event notification, which references files by URL-encoded object key.
NOTICES = _struct(
    notice_id=LongType(),
    sent_at=TimestampType(),
    entries=ArrayType(_struct(bucket=StringType(), object_key=StringType())),
)
