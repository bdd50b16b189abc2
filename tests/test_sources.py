"""Tests for source readers: lookback window, schema validation and supported source types."""

import math
from datetime import date, timedelta
from pathlib import Path

import pytest

from gridseer.functions.dates import Period, weekday_name
from gridseer.schema import DELIVERIES_SCHEMA, REGIONS_SCHEMA, WEEKDAYS
from gridseer.sources.panel import load_panel
from gridseer.sources.tables import SchemaError, read_regions, read_stream
from tests.support import assert_same_rows, configured, make_df, make_observation


def test_panel_covers_preceding_year_excluding_run_date(spark):
    days = [
        "20231231",
        "20240101",
        "20240229",
        "20240230",
        "2024-06-01",
        "20240601 ",
        "20241231",
        "20250101",
        None,
    ]
    rows = [make_observation(stdr_de=day) for day in days] + [
        make_observation(thing_cd=2)
    ]
    panel_df = load_panel(spark, make_df(spark, rows), "20250101", [1])
    assert sorted(row.stdr_de for row in panel_df.collect()) == [
        "20240101",
        "20240229",
        "20241231",
    ]


@pytest.mark.parametrize(
    "run_date, months, start",
    [
        ("20240229", 12, "20230228"),
        ("20240331", 1, "20240229"),
        ("20240115", 3, "20231015"),
    ],
)
def test_lookback_starts_on_valid_date(run_date, months, start):
    assert Period.before(run_date, months) == Period(start, run_date)


@pytest.mark.parametrize(
    "run_date", ["20250230", "2025-01-01", "2025011", "20250101\n", "", None, 20250101]
)
def test_rejects_invalid_run_date(spark, run_date):
    with pytest.raises(ValueError):
        load_panel(spark, make_df(spark, []), run_date, [1])


def test_weekday_name_resolves_all_valid_dates_and_no_others(spark):
    years = [1, 4, 400, 1900, 2000, 2023, 2024, 2096, 2100, 9998]
    df = spark.range(10_000).selectExpr(
        f"explode(array(0, {', '.join(map(str, years))})) AS year", "id"
    )
    result_df = df.selectExpr("format_string('%04d%04d', year, id) AS text").withColumn(
        "day", weekday_name("text")
    )
    days = [
        date(year, 1, 1) + timedelta(offset) for year in years for offset in range(366)
    ]
    expected = {
        day.isoformat().replace("-", ""): WEEKDAYS[day.weekday()]
        for day in days
        if day.year in years
    }
    assert dict(result_df.dropna().collect()) == expected


def test_non_finite_values_become_null(spark):
    df = make_df(
        spark,
        [
            make_observation(
                hd_val=math.nan, atp_val=-math.inf, dcr_estn_scr=math.inf, falpha_co=-1
            )
        ],
    )
    assert load_panel(spark, df, "20250101", [1]).first()[-4:] == (None, None, None, -1)


def test_catalog_table_partitioned_path_and_dataframe_load_same_panel(spark, output):
    df = make_df(spark, [make_observation(), make_observation(thing_cd=2)])
    df.write.partitionBy("thing_cd", "stdr_de").parquet(output)
    df.write.saveAsTable("observed")
    expected_df = load_panel(spark, df, "20250101", [1])
    for source in (
        "observed",
        "default.observed",
        output,
        spark.sql("SELECT * FROM observed"),
    ):
        assert_same_rows(load_panel(spark, source, "20250101", [1]), expected_df)


def test_schema_error_lists_missing_and_mistyped_columns(spark, output):
    df = make_df(spark, [make_observation()])
    df.drop("hd_val").withColumn("mtr_no", df.mtr_no.cast("string")).write.parquet(
        output
    )
    with pytest.raises(
        SchemaError, match="mtr_no is string, not bigint; hd_val is missing"
    ):
        load_panel(spark, output, "20250101", [1])
    with pytest.raises(SchemaError):
        read_stream(spark, output, DELIVERIES_SCHEMA)


def test_corrupt_file_fails_job(spark, output):
    make_df(spark, [make_observation()]).write.parquet(output)
    Path(output, "zz.parquet").write_text(
        "This file is made up for the test and is no Parquet."
    )
    with configured(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="zz.parquet"):
            load_panel(spark, output, "20250101", [1]).collect()


def test_read_stream_accepts_empty_directory(spark, tmp_path):
    assert read_stream(spark, str(tmp_path), DELIVERIES_SCHEMA).isStreaming


def test_rejects_duplicate_regions(spark):
    with pytest.raises(ValueError):
        read_regions(
            spark,
            make_df(spark, [{"thing_cd": 1, "thing_nm": "Name"}] * 2, REGIONS_SCHEMA),
        )
