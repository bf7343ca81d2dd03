"""Data quality checks for feed responses, landed files and file notifications."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.functions.generators import explode_non_null
from funnelmill.functions.strict_json import element_types, field_types, json_type
from funnelmill.functions.text import is_blank
from funnelmill.functions.times import arrival_minute
from funnelmill.operators.feed import (
    parse_notifications,
    explode_file_lines,
    with_batch_from_path,
)
from funnelmill.operators.skew import look_up
from funnelmill.schema import BATCH_COLUMNS, FEED_FIELDS

# Responses with these statuses contain no records, and the request should be retried.
FAILED_STATUSES = ("missing", "malformed", "not_array")


def inspect_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each response once and return its status, element counts and fingerprint for downstream checks.

    Only failed responses keep their ``body``, so the result is small enough to stage.
    """
    body, types = F.col("body"), F.col("types")
    status = (
        F.when(body.isNull() | is_blank(body), "missing")
        .when(F.array_size(types) > 0, "ok")
        .when(types.isNotNull(), "empty")
        .when(json_type(body).isNull(), "malformed")
        .otherwise("not_array")
    )
    non_object_count = F.zeroifnull(F.array_size(F.array_remove(types, "object"))).cast(
        "long"
    )
    inspected_payloads = payloads.withColumn("types", element_types(body)).withColumn(
        "status", status
    )
    return inspected_payloads.select(
        "payload_id",
        "fetched_at",
        "status",
        (F.zeroifnull(F.array_size(types)) - non_object_count).alias("records"),
        non_object_count.alias("other_elements"),
        F.when(F.col("status") == "ok", F.sha2(body, 256)).alias("fingerprint"),
        F.when(F.col("status").isin(*FAILED_STATUSES), body).alias("body"),
    )


def get_failed_payloads(inspected_payloads: DataFrame) -> DataFrame:
    """Return the failed responses to quarantine, including their bodies."""
    failed_payloads = inspected_payloads.filter(F.col("status").isin(*FAILED_STATUSES))
    return failed_payloads.select("payload_id", "fetched_at", "status", "body")


def build_payload_report(inspected_payloads: DataFrame) -> DataFrame:
    """Return each response's status and counts. ``repeat_of`` is the earliest response with an identical body."""
    duplicate_groups = (
        inspected_payloads.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            F.min(F.struct("fetched_at", "payload_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    repeat_of = F.nullif("first.payload_id", "payload_id").alias("repeat_of")
    joined = look_up(inspected_payloads, duplicate_groups, ["fingerprint"])
    return joined.select("payload_id", "status", "records", "other_elements", repeat_of)


def find_malformed_lines(files: DataFrame) -> DataFrame:
    """Return non-blank lines that are not a single JSON object, with their file, line number and ``reason``."""
    lines = explode_file_lines(files.select("object_key", "body")).filter(
        ~is_blank("line")
    )
    typed_lines = lines.withColumn("json_type", json_type(F.col("line")))
    invalid_lines = typed_lines.filter(~F.col("json_type").eqNullSafe("object"))
    reason = F.when(F.isnull("json_type"), "malformed").otherwise("not_object")
    return invalid_lines.select(
        "object_key", "line_number", reason.alias("reason"), "line"
    )


def count_records_per_file(files: DataFrame) -> DataFrame:
    """Count the ``records`` in each file."""
    record_count = F.size(
        F.filter(F.split("body", "\n"), lambda line: json_type(line) == "object")
    )
    return files.select("object_key", record_count.cast("long").alias("records"))


def schema_drift(files: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types observed in the records for each arrival date.

    A declared field missing from a record is reported as ``absent``. Duplicate keys use their last value.
    """
    file_columns = ["object_key", "landed_at"]
    records = explode_file_lines(files).select(
        *file_columns,
        "line",
        explode_non_null(field_types(F.col("line"))).alias("types")
    )
    # Prepend the declared fields as absent defaults, so a reverse search finds any actual value first.
    names = F.concat(F.lit(list(FEED_FIELDS)), F.json_object_keys("line"))
    types = F.concat(F.array_repeat(F.lit("absent"), len(FEED_FIELDS)), "types")
    last_type = F.element_at(
        "types", F.array_position("names", F.col("field")).cast("int")
    )
    type_counts_per_file = (
        records.select(
            *file_columns,
            F.reverse(names).alias("names"),
            F.reverse(types).alias("types")
        )
        .withColumn("field", F.explode(F.array_distinct("names")))
        .groupBy(*file_columns, "field", last_type.alias("json_type"))
        .agg(F.count("*").alias("records"))
    )
    is_declared = F.col("field").isin(*FEED_FIELDS).alias("declared")
    return (
        with_batch_from_path(type_counts_per_file)
        .groupBy("partition_date", "field", "json_type", is_declared)
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )


def reconcile_files_and_notices(
    files: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Return the status, distinct notification count and notification delay for each object key in either input."""
    notification_stats = (
        parse_notifications(notifications)
        .groupBy("object_key")
        .agg(
            F.count_distinct("notice_id").alias("notices"),
            F.min("sent_at").alias("first_sent_at"),
        )
    )
    status = (
        F.when(F.isnull("landed_at"), "missing_file")
        .when(F.isnull("notices"), "unannounced")
        .when(F.col("notices") == 1, "ok")
        .otherwise("repeated")
    )
    delay = (F.unix_micros("first_sent_at") - F.unix_micros("landed_at")) / 1e6
    return files.join(notification_stats, "object_key", "full").select(
        "object_key",
        status.alias("status"),
        F.zeroifnull("notices").alias("notices"),
        delay.alias("delay_seconds"),
    )


def missing_hours(records: DataFrame) -> DataFrame:
    """Find gaps of consecutive UTC hours with no arrivals, with the record counts of the hours before and after."""
    batch_counts = records.groupBy(*BATCH_COLUMNS).agg(F.count("*").alias("records"))
    hourly_counts = batch_counts.groupBy(
        F.floor(arrival_minute() / 60).alias("hour")
    ).agg(F.sum("records").alias("records"))
    # The unpartitioned window runs in one task, but sorts at most 8,784 rows per year regardless of feed volume.
    with_next_hour = hourly_counts.withColumn(
        "next", F.lead(F.struct("hour", "records")).over(Window.orderBy("hour"))
    )
    return with_next_hour.filter("next.hour > hour + 1").select(
        F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("gap_start"),
        F.timestamp_seconds(F.col("next.hour") * 3600).alias("resumed_at"),
        (F.col("next.hour") - F.col("hour") - 1).alias("missing_hours"),
        F.col("records").alias("records_before"),
        F.col("next.records").alias("records_after"),
    )
