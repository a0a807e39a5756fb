"""Ingestion, snapshots, staging and views."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.jobs import housing, retail
from tablewright.sources import (
    DEATH_PANEL,
    PROPERTY_SALES,
    RETAIL_LINES,
    HeaderCollision,
    ingest,
    ingest_csv,
    load_export,
    publish_view,
    read_export,
    scan_table,
    stage_table,
    trim_headers,
    write_snapshot,
)
from tablewright.session import output_path, shared_dir


def test_csv_export_gets_trimmed_headers_declared_types_and_extras(spark, scratch):
    # A made-up export with padded headers and an extra column.
    path = f"{scratch}/deaths.csv"
    with open(path, "w") as f:
        f.write(" iso_code ,continent,location ,date,population,total_cases,new_cases,total_deaths,new_deaths, note\n")
        f.write("AAAA,Asia,Kaka stan,2020-03-01 00:00:00,100,5,1,'7 ',,x\n")
        f.write("AGG_W,,World,2020-03-01 00:00:00,,,,,,\n")
    df = read_export(spark, path, DEATH_PANEL, fmt="csv")
    assert df.columns == [*DEATH_PANEL.names, "note"]
    assert [f.dataType for f in df.schema.fields[:9]] == [f.dataType for f in DEATH_PANEL.fields]
    first = df.orderBy("iso_code").first()
    assert first.location == "Kaka stan" and first.population == 100.0
    stored = load_export(spark, path, DEATH_PANEL, f"{scratch}/typed", fmt="csv")
    assert stored.count() == 2
    assert load_export(spark, path, DEATH_PANEL, f"{scratch}/typed", fmt="csv").count() == 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_value_that_does_not_fit_its_type_fails_the_load(spark, scratch, ansi):
    # A made-up export whose population is not a number.
    path = f"{scratch}/bad.csv"
    with open(path, "w") as f:
        f.write("iso_code,continent,location,date,population,total_cases,new_cases,total_deaths,new_deaths\n")
        f.write("AAAA,Asia,Kakastan,2020-03-01 00:00:00,many,5,1,7,\n")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="population is not a double"):
            read_export(spark, path, DEATH_PANEL, fmt="csv").collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_colliding_headers_are_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`a` int, `a ` int")
    with pytest.raises(HeaderCollision):
        trim_headers(df)


def test_snapshot_refuses_its_own_input(spark, scratch):
    df = spark.range(3)
    write_snapshot(df, f"{scratch}/a")
    with pytest.raises(ValueError):
        write_snapshot(spark.read.parquet(f"{scratch}/a"), f"{scratch}/a", inputs=[f"{scratch}/a"])


def test_staging_rounds_halves_away_from_zero(spark):
    schema = T.StructType([T.StructField("x", T.DecimalType(18, 0)), T.StructField("t", T.StringType())])
    df = spark.createDataFrame([(2.5, "a"), (-2.5, "b"), (2.4, "c")], "v double, s string")
    staged = stage_table(spark, df.select(F.round("v", 0), "s"), "rounding_stage", schema)
    assert [int(r.x) for r in staged.orderBy("t").collect()] == [3, -3, 2]
    assert spark.table("rounding_stage").columns == ["x", "t"]


def test_views_and_shared_folder(spark):
    publish_view(spark.range(2), "two_rows")
    assert spark.table("two_rows").count() == 2
    assert output_path(spark, "job", "/data/x").startswith(shared_dir(spark))
    assert output_path(spark, "job", "/data/x") != output_path(spark, "job", "/data/y")


def test_parquet_export_with_padded_headers_and_extra_columns(spark, scratch):
    # Made-up sales whose headers are padded, with a column that no schema declares.
    sales = spark.createDataFrame([(1, "P1", "x")], "UniqueID long, ParcelID string, note string")
    for name in PROPERTY_SALES.names[2:]:
        sales = sales.withColumn(name, F.lit(None).cast(PROPERTY_SALES[name].dataType))
    sales.write.parquet(f"{scratch}/plain/property_sales.parquet")
    padded = sales.withColumnRenamed("ParcelID", " ParcelID ")
    padded.write.parquet(f"{scratch}/padded/property_sales.parquet")
    loaded = housing.load_property_sales(spark, f"{scratch}/padded", target=f"{scratch}/typed")
    assert loaded.columns == [*PROPERTY_SALES.names, "note"]
    assert loaded.first().ParcelID == "P1"
    assert housing.standardize_sale_date(spark, f"{scratch}/plain").columns == [*sales.columns, "Sale_Date"]


def test_load_jobs_read_csv(spark, data_root, scratch):
    lines = scan_table(spark, f"{data_root}/odd", "retail_lines").select("*").limit(50)
    lines.write.option("header", True).csv(f"{scratch}/retail_lines.csv")
    loaded = retail.load_retail_lines(spark, scratch, target=f"{scratch}/typed", fmt="csv")
    assert loaded.count() == lines.count() and loaded.schema == RETAIL_LINES


def test_csv_ingest_keeps_odd_text_and_sets_bad_records_aside(spark, scratch):
    # Made-up lines: padded headers, quotes, breaks and empty text, then deliberately broken records.
    header = ", ".join(RETAIL_LINES.names) + "\n"
    good = '1,A,"say ""hi"", \\\nthen go ",2,2011-05-02T08:09:10.123456,0.1,7,France\n2,007,"",1,2011-05-02T00:00:00,3,,\n'
    bad = "3,B,x,many,2011-05-02T00:00:00,3,,\n4,C\n"
    for name, body in (("a", good), ("b", bad)):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(header + body)
    for _ in range(2):
        table = ingest_csv(spark, f"{scratch}/*.csv", RETAIL_LINES, f"{scratch}/typed", f"{scratch}/bad")
    first, second = table.orderBy("InvoiceNo").collect()
    assert first.Description == 'say "hi", \\\nthen go ' and first.UnitPrice == 0.1
    assert first.InvoiceDate == dt.datetime(2011, 5, 2, 8, 9, 10, 123456)
    assert (second.StockCode, second.Description, second.CustomerID, second.Country) == ("007", "", None, None)
    aside = spark.read.parquet(f"{scratch}/bad").orderBy("InvoiceNo").collect()
    assert [r.raw_record.strip() for r in aside] == bad.splitlines()
    assert table.schema == RETAIL_LINES


def test_csv_ingest_parses_only_files_with_bad_records_again(spark, scratch, monkeypatch):
    written = []

    def remember(df, *args, **kwargs):
        written.append(df)
        return write_snapshot(df, *args, **kwargs)

    def csv_files_read(df):
        df.collect()
        scans = df._jdf.queryExecution().executedPlan().collectLeaves().mkString()
        if "csv" not in scans.lower():
            return 0
        return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numFiles").value()

    monkeypatch.setattr(ingest, "write_snapshot", remember)
    # Made-up lines; the second folder has a file with a deliberately broken record.
    header, good = ", ".join(RETAIL_LINES.names) + "\n", "1,A,x,2,2011-05-02T00:00:00,3,,\n"
    for folder, bodies in (("all good", [good] * 3), ("one bad", [good, good, good + "4,C\n"])):
        os.makedirs(f"{scratch}/{folder}")
        for i, body in enumerate(bodies):
            with open(f"{scratch}/{folder}/100% {i}.csv", "w") as f:
                f.write(header + body)
        table = ingest_csv(spark, f"{scratch}/{folder}", RETAIL_LINES, f"{scratch}/typed", f"{scratch}/bad")
        assert table.count() == 3
        aside = spark.read.parquet(f"{scratch}/bad")
        assert aside.columns == [*RETAIL_LINES.names, "raw_record"]
        assert [r.raw_record for r in aside.collect()] == (["4,C"] if folder == "one bad" else [])
    assert [sorted(csv_files_read(df) for df in written[i : i + 2]) for i in (0, 2)] == [[0, 3], [1, 3]]
