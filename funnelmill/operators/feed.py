"""Parsing of raw inputs: feed responses, JSON Lines files and storage notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.generators import explode_non_null
from funnelmill.functions.strict_json import element_texts, inline_json_object
from funnelmill.functions.text import decode_key
from funnelmill.functions.times import (
    batch_columns_from_path,
    batch_columns_from_timestamp,
)
from funnelmill.schema import RAW_SCHEMA


def with_batch_from_timestamp(
    df: DataFrame, timestamp_col: str = "fetched_at"
) -> DataFrame:
    """Add batch columns derived from the UTC minute of the arrival timestamp."""
    return df.withColumns(batch_columns_from_timestamp(timestamp_col))


def with_batch_from_path(df: DataFrame, path_col: str = "object_key") -> DataFrame:
    """Add batch columns from the last two directories in ``path_col``, either plain or Hive-style ``name=value``."""
    path_segments = batch_columns_from_path(F.col(path_col))
    return df.withColumns(
        {
            name: F.substring_index(segment, "=", -1)
            for name, segment in path_segments.items()
        }
    )


def explode_payload_lines(payloads_df: DataFrame, body_col: str = "body") -> DataFrame:
    """Explode ``body_col`` into one JSON ``line`` per array element. Anything but a valid array yields no rows."""
    return payloads_df.withColumn(
        "line", F.explode(element_texts(F.col(body_col)))
    ).drop(body_col)


def explode_file_lines(files_df: DataFrame, body_col: str = "body") -> DataFrame:
    """Split ``body_col`` on line feeds and replace it with a 1-based ``line_number`` and ``line``."""
    lines_df = files_df.select(
        "*", F.posexplode(F.split(body_col, "\n")).alias("line_number", "line")
    ).drop(body_col)
    return lines_df.withColumn("line_number", F.col("line_number").cast("long") + 1)


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into the fields of the raw schema. Lines that are not JSON objects are dropped."""
    other_cols = [name for name in lines_df.columns if name != "line"]
    return lines_df.select(
        *other_cols, inline_json_object(F.col("line"), RAW_SCHEMA)
    ).select(*RAW_SCHEMA.names, *other_cols)


def unnest_payloads(payloads_df: DataFrame, body_col: str = "body") -> DataFrame:
    """Return one row per record in each JSON array, keeping the payload's other columns."""
    return parse_records(explode_payload_lines(payloads_df, body_col))


def parse_notifications(notifications_df: DataFrame) -> DataFrame:
    """Return ``notice_id``, ``sent_at`` and the decoded ``object_key`` for each decodable notification entry."""
    entries_df = notifications_df.select(
        "notice_id", "sent_at", F.explode("entries.object_key").alias("encoded")
    )
    return entries_df.select(
        "notice_id",
        "sent_at",
        explode_non_null(decode_key(F.col("encoded"))).alias("object_key"),
    )
