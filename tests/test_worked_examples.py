"""Test reports and audits on small synthetic datasets against hand-calculated results.

Unless overridden, each row has 1,000 impressions, 10 clicks, 1 conversion and a spend of 5.
"""

import pytest
from pytest import approx

from funnelmill.operators.cleaning import cast_ids
from funnelmill.plans import audits, modelling, reporting, steps
from funnelmill.schema import GEO_COLUMNS
from tests.odd_tables import write_tables
from tests.support import day, make_fact, line, make_record, parse_utc, values


@pytest.fixture
def on_tables(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


@pytest.fixture
def on_facts(on_tables):
    return lambda query, *rows: on_tables(query, delivery_history=rows)


@pytest.fixture
def on_records(on_tables):
    return lambda query, *rows: on_tables(query, delivery_records=rows)


def collect_rows(df):
    return values(df, *df.columns)


def make_raw_file(name, *lines, minute=0):
    landed_at = parse_utc(f"2026-03-02 10:{minute:02}:00")
    return {
        "object_key": f"2026-03-02/10-00/{name}",
        "landed_at": landed_at,
        "body": "\n".join(lines),
    }


def test_geo_breakdown_separates_same_city_name_by_state(on_facts):
    result = on_facts(
        reporting.geo_breakdown,
        make_fact(),
        make_fact(),
        make_fact(state="Unknown", clicks=40, spend=-1.0),
    )
    assert values(result, "level", "state", "city", "clicks", "spend", "ctr") == [
        ("city", "North", "Harbour", 20, 10.0, 0.01),
        ("city", "Unknown", "Harbour", 40, -1.0, 0.04),
        ("country", None, None, 60, 9.0, 0.02),
        ("state", "North", None, 20, 10.0, 0.01),
        ("state", "Unknown", None, 40, -1.0, 0.04),
        ("total", None, None, 60, 9.0, 0.02),
        ("zipcode", "North", "Harbour", 20, 10.0, 0.01),
        ("zipcode", "Unknown", "Harbour", 40, -1.0, 0.04),
    ]


def test_geo_share_and_ctr_index_are_computed_per_campaign(on_facts):
    rows = (
        make_fact(),
        make_fact(state="", impressions=3000, clicks=70),
        make_fact(campaign_id="c2", clicks=500),
    )
    result = on_facts(reporting.campaign_geo_breakdown, *rows).filter(
        "level IN ('country', 'state')"
    )
    assert values(result, "campaign_id", "state", "parent_share", "ctr_index") == [
        ("c1", "", 0.75, approx(7 / 6)),
        ("c1", "North", 0.25, 0.5),
        ("c1", None, 1.0, 1.0),
        ("c2", "North", 1.0, 1.0),
        ("c2", None, 1.0, 1.0),
    ]


def test_brand_performance_does_not_impute_unknown_brand(on_facts):
    rows = (
        make_fact(),
        make_fact(campaign_id="c2", clicks=30, date=None),
        make_fact(brand="Unknown", conversions=-2),
    )
    assert collect_rows(on_facts(reporting.brand_performance, *rows)) == [
        ("Brisk", 1, 2, 2000, 40, 2, 10.0, 0.02, 0.25, 5.0, 0.05),
        ("Unknown", 1, 1, 1000, 10, -2, 5.0, 0.01, 0.5, 5.0, -0.2),
    ]


def test_ad_ids_are_compared_as_strings(on_facts):
    rows = (
        make_fact(ad_id="7"),
        make_fact(ad_id="7", campaign_id=" ", spend=-5.0),
        make_fact(ad_id="007"),
    )
    assert collect_rows(on_facts(reporting.ad_spend, *rows)) == [
        ("007", 1, 1000, 10, 1, 5.0, 0.01, 0.5, 5.0, 0.1),
        ("7", 2, 2000, 20, 2, 0.0, 0.01, 0.0, 0.0, 0.1),
    ]


def test_cube_distinguishes_null_date_from_date_rollup(on_facts):
    rows = (
        make_fact(),
        make_fact(ad_id="a2"),
        make_fact(date=None),
        make_fact(date=day(-30_000), country="XB"),
    )
    cube = on_facts(reporting.dashboard_cube, *rows)
    assert cube.count() == 4 * 9
    assert values(
        cube.filter("rolled_up >= 13"), "rolled_up", "country", "date", "ads", "spend"
    ) == [
        (13, "XA", None, 2, 15.0),
        (13, "XB", None, 1, 5.0),
        (14, None, day(-30_000), 1, 5.0),
        (14, None, day(0), 2, 10.0),
        (14, None, None, 1, 5.0),
        (15, None, None, 2, 20.0),
    ]


def test_truncating_impressions_to_thousands_overstates_cpm(on_facts):
    rows = (
        make_fact(),
        make_fact(impressions=600, spend=3.0),
        make_fact(date=None),
        make_fact(campaign_id="c2", impressions=999),
    )
    assert collect_rows(on_facts(reporting.cpm_truncation_gap, *rows)) == [
        ("c1", 2, 0, 5.0, 6.5, 1.6),
        ("c2", 1, 1, None, None, None),
    ]


def test_control_creative_tie_on_impressions_is_broken_by_ad_id(on_facts):
    clicks_by_ad = {"a": 100, "b": 300, "c": 100, "d": 25, "unknown_ad": 1}
    result = on_facts(
        reporting.creative_significance_test,
        *(make_fact(ad_id=ad, clicks=n) for ad, n in clicks_by_ad.items()),
    )
    assert values(result, "ad_id", "control_ad_id", "z", "verdict") == [
        ("b", "a", approx(11.1803, abs=1e-4), "better"),
        ("c", "a", 0.0, "unclear"),
        ("d", "a", approx(-6.9282, abs=1e-4), "worse"),
    ]


def test_ad_age_is_whole_weeks_since_first_delivery(on_facts):
    rows = (
        make_fact(),
        make_fact(date=day(6), clicks=30),
        make_fact(date=day(14)),
        make_fact(date=None),
        make_fact(ad_id=" "),
    )
    assert collect_rows(on_facts(reporting.creative_fatigue, *rows)) == [
        ("a1", 0, day(0), 2000, 40, 0, 0.02, 1.0),
        ("a1", 2, day(0), 1000, 10, 2000, 0.01, 0.5),
    ]


def test_tied_brands_share_rank_and_missing_prior_week_yields_nulls(on_facts):
    first_week = (
        make_fact(brand="a"),
        make_fact(brand="b", date=day(6)),
        make_fact(brand="c", conversions=0),
    )
    other_rows = (
        make_fact(brand="c", date=day(7), spend=15.0),
        make_fact(brand="a", date=day(14)),
        make_fact(date=None),
    )
    result = on_facts(reporting.weekly_brand_change, *first_week, *other_rows)
    assert values(
        result, "brand", "week_start", "rank", "previous_rank", "spend_ratio"
    ) == [
        ("a", day(0), 1, None, None),
        ("a", day(14), 1, None, None),
        ("b", day(0), 1, None, None),
        ("c", day(0), 3, None, None),
        ("c", day(7), 1, 3, 3.0),
    ]


def test_arrived_share_is_cumulative_by_lag(on_facts):
    rows = (
        make_fact(date=day(1)),
        make_fact(),
        make_fact(),
        make_fact(date=day(-3)),
        make_fact(date=None),
    )
    result = on_facts(reporting.late_arrival_profile, *rows)
    assert values(result, "lag_days", "arrived_share") == [
        (-1, 0.25),
        (0, 0.75),
        (3, 1.0),
        (None, None),
    ]


def test_late_arriving_row_creates_new_version_of_daily_totals(on_facts):
    rows = (
        make_fact(),
        make_fact(partition_time="11-00"),
        make_fact(partition_date="2026-03-05", spend=-4.0),
        make_fact(date=None),
    )
    assert values(
        on_facts(reporting.daily_restatements, *rows),
        "date",
        "version",
        "valid_to",
        "clicks",
        "spend",
    ) == [
        (day(0), 1, "2026-03-05", 20, 10.0),
        (day(0), 2, None, 30, 6.0),
        (None, 1, None, 10, 5.0),
    ]


LINKED_CAMPAIGNS = [
    *(
        make_fact(campaign_id=campaign, ad_id=ad)
        for campaign, ad in ("ax", "ax", "bx", "by", "dz")
    ),
    *(make_fact(campaign_id=campaign, ad_id="unknown_ad") for campaign in "ad"),
    make_fact(campaign_id="c", ad_id="y", date=None),
]


def test_campaign_overlap_ignores_unknown_ads(on_facts):
    result = on_facts(reporting.campaign_ad_overlap, *LINKED_CAMPAIGNS)
    assert collect_rows(result) == [
        ("a", "b", 1, 2, 1, 0.5, 1),
        ("b", "c", 2, 1, 1, 0.5, 0),
    ]


def test_campaign_families_are_connected_components_over_shared_ads(on_facts):
    result = on_facts(reporting.campaign_families, *LINKED_CAMPAIGNS)
    assert collect_rows(result) == [
        *((campaign, "a", 3, 2, 25.0) for campaign in "abc"),
        ("d", "d", 1, 1, 5.0),
    ]


def test_budget_overrun_is_reported_by_event_date_and_arrival_date(on_tables):
    budget_rows = [
        ("c1", day(0), 12.0),
        ("c1", day(0), -2.995),
        ("idle", day(0), 1.0),
        ("c1", None, 99.0),
    ]
    budgets = [
        dict(zip(("budget_id", "campaign_id", "period_start", "amount"), (1, *row)))
        for row in budget_rows
    ]
    late = make_fact(partition_date="2026-03-09")
    refund = make_fact(date=day(13), spend=-8.0, partition_date="2026-03-15")
    history = [
        make_fact(date=day(1)),
        late,
        refund,
        make_fact(date=day(14), spend=1.005),
        make_fact(date=None),
    ]
    result = on_tables(
        reporting.reconcile_spend_with_budgets,
        delivery_history=history,
        campaign_budgets=budgets,
    )
    assert collect_rows(result) == [
        ("c1", day(0), 900, 200, day(1), "2026-03-09"),
        ("c1", None, 0, 101, day(14), "2026-03-02"),
        ("idle", day(0), 100, 0, None, None),
    ]


def test_invalid_payloads_are_quarantined_with_their_bodies(spark, tmp_path):
    bodies = ["[{}, null]", "[{}, null]", "[]", " ", None, "[{", '{"error": 1}']
    payloads = [
        {
            "payload_id": payload_id,
            "fetched_at": parse_utc(f"2026-03-02 10:0{9 - payload_id}"),
            "body": body,
        }
        for payload_id, body in enumerate(bodies)
    ]
    result = audits.validate_feed_payloads(
        spark, write_tables(tmp_path, {"feed_payloads": payloads}), str(tmp_path)
    )
    assert collect_rows(result)[:3] == [
        (0, "ok", 1, 1, 1),
        (1, "ok", 1, 1, None),
        (2, "empty", 0, 0, None),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/quarantine/payloads"),
        "payload_id",
        "status",
        "body",
    ) == [
        (3, "missing", " "),
        (4, "missing", None),
        (5, "malformed", "[{"),
        (6, "not_array", '{"error": 1}'),
    ]


def test_schema_drift_counts_raw_json_types_and_uses_last_duplicate_key(on_tables):
    files = [
        make_raw_file("a", '{"clicks": 1, "x": {"clicks": null}}', "{}", "[1]"),
        make_raw_file("b", '{"clicks": 2}'),
    ]
    files.append(make_raw_file("c", '{"clicks": 1, "clicks": "1"}'))
    result = on_tables(audits.raw_schema_drift, raw_files=files).filter(
        "field IN ('clicks', 'x')"
    )
    assert values(result, "field", "json_type", "declared", "records", "files") == [
        ("clicks", "absent", True, 1, 1),
        ("clicks", "number", True, 2, 2),
        ("clicks", "string", True, 1, 1),
        ("x", "object", False, 1, 1),
    ]


def test_redelivered_notices_are_deduplicated(on_tables):
    def make_notice(notice_id, *file_names):
        entries = [{"object_key": f"2026-03-02/10-00/{name}"} for name in file_names]
        return {
            "notice_id": notice_id,
            "sent_at": parse_utc(f"2026-03-02 10:00:0{notice_id}.5"),
            "entries": entries,
        }

    files = [make_raw_file("a b"), make_raw_file("b", minute=1), make_raw_file("c")]
    notices = [
        make_notice(1, "a+b", "b"),
        make_notice(1, "a+b", "b"),
        make_notice(2, "b", "d", "%"),
    ]
    result = on_tables(
        audits.reconcile_files_and_notices, raw_files=files, file_notices=notices
    )
    expected = [
        ("ok", 1, 1.5),
        ("repeated", 2, -58.5),
        ("unannounced", 0, None),
        ("missing_file", 1, None),
    ]
    assert [row[1:] for row in collect_rows(result)] == expected


def test_detects_outage_spanning_midnight(on_records):
    before = make_record(partition_time="22-00"), make_record(
        partition_time="22-59", clicks=None
    )
    after = make_record(partition_date="2026-03-03", partition_time="02-30")
    (outage,) = (
        on_records(audits.missing_hourly_batches, *before, after).toArrow().to_pylist()
    )
    assert list(outage.values()) == [
        parse_utc("2026-03-02 23:00"),
        parse_utc("2026-03-03 02:00"),
        3,
        2,
        1,
    ]


def test_quality_audit_counts_each_record_under_first_matching_rule(on_records):
    rejected = (
        make_record(clicks=None, impressions=0),
        make_record(clicks=0, conversions=5),
        make_record(conversions=11),
    )
    overrides = [
        {},
        {"country": None},
        {"ad_id": None},
        {"ad_id": "a2", "country": "XB"},
        {"ad_id": "", "brand": None},
    ]
    records = [
        *rejected,
        make_record(),
        *(make_record(spend="n/a", **fields) for fields in overrides),
    ]
    assert collect_rows(on_records(audits.batch_quality_audit, *records)) == [
        ("2026-03-02", "10-00", 9, *[1] * 9)
    ]


def test_null_blank_and_invalid_values_are_counted_separately(on_records):
    batch = (
        make_record(spend=None),
        make_record(spend=" "),
        make_record(spend="12,5", clicks=-1),
        make_record(date="2026-02-30"),
    )
    result = on_records(
        audits.field_completeness_profile,
        *batch,
        make_record(partition_time="11-00", spend=None),
    )
    assert [
        row[2:]
        for row in collect_rows(
            result.filter("partition_time = '10-00' AND invalid_values > 0")
        )
    ] == [
        ("clicks", 4, 0, 0, 1, 0.0, 0.0),
        ("date", 4, 0, 0, 1, 0.0, 0.0),
        ("spend", 4, 1, 1, 1, 0.25, 1.0),
    ]


def test_duplicate_records_are_matched_on_raw_values(on_records):
    rows = [
        make_record(brand=None),
        make_record(brand=None),
        make_record(brand=None, partition_time="09-00"),
    ]
    result = on_records(
        audits.resent_records,
        *rows,
        make_record(brand=None, spend="5.0"),
        make_record(brand="Unknown"),
    )
    assert [row[-4:] for row in collect_rows(result)] == [
        (3, 2, "2026-03-02/09-00", "2026-03-02/10-00")
    ]


def test_brand_conflicts_are_case_sensitive_and_ignore_placeholders(on_records):
    records = [
        make_record(brand=brand) for brand in ("brisk", "Brisk", "Unknown", " ", None)
    ]
    result = on_records(
        audits.ad_brand_conflicts,
        *records,
        make_record(ad_id="a2"),
        make_record(ad_id="a2", brand="Unknown"),
    )
    assert collect_rows(result) == [
        ("a1", "Brisk", 1, 0.5, True),
        ("a1", "brisk", 1, 0.5, False),
    ]


def test_zero_click_bias_reports_dropped_spend_and_impressions(on_records):
    dropped = [
        make_record(clicks=0, conversions=0, **fields)
        for fields in ({}, {"impressions": 3000, "spend": None})
    ]
    result = on_records(
        audits.zero_click_bias,
        make_record(),
        make_record(clicks=0),
        *dropped,
        dropped[0] | {"campaign_id": None},
    )
    assert collect_rows(result) == [
        ("c1", 2, 1000, 4000, 5.0, 0.01, 0.002),
        ("unknown_campaign", 1, 0, 1000, 5.0, 0.0, 0.0),
    ]


def test_spend_is_imputed_with_median_across_campaigns(on_records):
    c2_records = [
        make_record(campaign_id="c2", **fields)
        for fields in ({"spend": "15"}, {"spend": None})
    ]
    result = on_records(
        audits.imputed_spend_share,
        make_record(),
        *c2_records,
        make_record(spend="", ad_id="a2", brand=None),
    )
    assert collect_rows(result) == [
        ("c1", 1, 0, 1, 5.0, 0.0, 0.0),
        ("c2", 1, 1, 0, 15.0, 5.0, 0.25),
    ]


PARTIAL_LOCATION_FACTS = [
    make_fact(),
    make_fact(zipcode="00099"),
    make_fact(state=" "),
    make_fact(zipcode="000000"),
    make_fact(city="Unknown", zipcode="000000"),
]


def test_location_repair_breaks_ties_by_smallest_candidate(on_facts):
    assert [
        row[1:]
        for row in collect_rows(
            on_facts(audits.repair_unknown_places, *PARTIAL_LOCATION_FACTS)
        )
    ] == [
        (" ", "Harbour", "00100", 1, 1, "XA", "North", "Harbour", "00100"),
        ("North", "Harbour", "000000", 1, 2, "XA", "North", "Harbour", "00099"),
        ("North", "Unknown", "000000", 1, 0, None, None, None, None),
    ]


def test_location_is_imputed_only_from_unique_match(on_facts):
    result = on_facts(audits.complete_unknown_places, *PARTIAL_LOCATION_FACTS)
    assert values(result.filter("place_repaired"), *GEO_COLUMNS) == [
        ("XA", "North", "Harbour", "00100")
    ]
    assert values(result, "zipcode") == ["000000", "000000", "00099", "00100", "00100"]


def test_spend_is_imputed_from_history_when_batch_has_no_median(on_tables):
    records = [
        make_record(spend=None),
        make_record(spend=None, ad_id="a2", country="XB"),
        make_record(partition_time="11-00"),
    ]
    history = [make_fact(), make_fact(spend=3.0)]
    result = on_tables(
        audits.rescue_spendless_records,
        delivery_records=records,
        delivery_history=history,
    )
    assert values(result, "ad_id", "spend", "spend_source") == [
        ("a1", 3.0, "ad_country"),
        ("a2", 3.0, "brand"),
    ]


def test_adjusted_region_index_controls_for_ad_mix(on_facts):
    result = on_facts(
        modelling.region_effects_net_of_ads,
        make_fact(),
        make_fact(ad_id="a2", state="South", clicks=30),
    )
    assert values(result, "raw_index", "adjusted_index") == [
        (0.5, approx(1)),
        (1.5, approx(1)),
    ]


def test_integer_ids_are_cast_to_strings_without_precision_loss(spark):
    integer_ids_df = spark.createDataFrame(
        [(7, 2**62 + 1)], "campaign_id int, ad_id long"
    )
    assert collect_rows(cast_ids(integer_ids_df)) == [("7", "4611686018427387905")]


def test_load_skips_only_files_without_records(on_tables):
    files = [
        make_raw_file("a"),
        make_raw_file("b", "", "timed out"),
        make_raw_file("c 1+%", line(clicks=0), line()),
    ]
    result = on_tables(steps.skip_empty, raw_files=files)
    assert [row[1:] for row in collect_rows(result)] == [
        (0, True),
        (0, True),
        (2, False),
    ]
