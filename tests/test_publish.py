"""All-or-nothing publishing: readers see the old or the new rows, never a mix."""

import tempfile

import pytest
from pyspark.sql import functions as F

from meteoloom import schemas
from meteoloom.operators import metrics as M
from meteoloom.operators import staging as S
from meteoloom.plans.replay import refresh_metrics_incrementally
from meteoloom.sources.extract import export_extract, read_extract
from meteoloom.sources import extract
from meteoloom.sources.parts import PartedTable, by_city
from meteoloom.sources.publish import Warehouse
from tests.helpers import assert_same_rows


def test_failed_write_leaves_the_old_table_and_raises(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    wh = Warehouse(spark, root, "t_publish_fail")
    wh.publish(spark.range(5).withColumn("v", F.col("id") * 2), "numbers")
    # The new rows fail midway through evaluation (made-up failure for the test).
    bad = spark.range(100).withColumn(
        "v", F.when(F.col("id") == 57, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception, match="boom"):
        wh.publish(bad, "numbers")
    assert sorted(r.v for r in wh.table("numbers").collect()) == [0, 2, 4, 6, 8]


def test_source_may_be_the_table_being_replaced(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    wh = Warehouse(spark, root, "t_publish_self")
    wh.publish(spark.range(3), "t")
    wh.publish(wh.table("t").withColumn("id", F.col("id") + 10), "t")
    assert sorted(r.id for r in wh.table("t").collect()) == [10, 11, 12]
    first = wh.location("t")
    wh.publish(wh.table("t"), "t")
    assert wh.location("t") != first  # every publish lands in a fresh folder


def test_new_columns_and_new_processes_see_the_last_version(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    wh = Warehouse(spark, root, "t_publish_columns")
    for size in range(1, 13):
        wh.publish(spark.range(size), "t")
    assert wh.publish(spark.range(2).withColumn("added", F.lit("x")), "t").columns == ["id", "added"]
    # A catalog that knows none of the tables stands for a new process.
    again = Warehouse(spark, root, "t_publish_columns_again")
    assert [tuple(r) for r in again.table("t").orderBy("id").collect()] == [(0, "x"), (1, "x")]
    again.publish(spark.range(7), "t")
    assert Warehouse(spark, root, "t_publish_columns_third").table("t").count() == 7


def test_a_new_extract_replaces_the_one_in_its_folder(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    with pytest.raises(FileNotFoundError):
        read_extract(spark, folder, schemas.RAW)
    rows = spark.createDataFrame([("Rio\nde \"Janeiro\", ", 1), ("", 2), (None, 3)], "city string, n int")
    export_extract(rows.union(rows), folder, rows.schema)
    found = export_extract(rows, folder, rows.schema)
    assert sorted(found.collect(), key=lambda r: r.n) == rows.collect()
    assert read_extract(spark, folder, rows.schema).count() == 3


def test_a_load_of_one_city_rewrites_only_its_part(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="parts-"), "t_parts")
    days = spark.range(40).select(F.date_add(F.lit("2026-01-01").cast("date"), F.col("id").cast("int")).alias("weather_date"), F.col("id").cast("double").alias("t"))

    def raw_rows(cities, shift, loaded):
        values = {"latitude": F.lit(1.0), "longitude": F.lit(2.0), "is_forecast": F.lit(False), "ingested_at": F.lit(loaded).cast("timestamp_ntz")}
        city = F.explode(F.array(*map(F.lit, cities))).alias("city")
        return days.select(city, "weather_date", "t").select(*[
            values.get(c, F.col(c) if c in schemas.KEY else F.col("t") + shift).alias(c) for c in schemas.RAW_COLUMNS
        ])

    cities = [f"city {i}" for i in range(12)]
    raw, metrics = (PartedTable(wh, name, schema, by_city(8)) for name, schema in (("raw", schemas.RAW), ("metrics", schemas.METRICS)))
    assert raw.read().count() == 0
    metrics.replace(M.daily_metrics(S.stage(raw.replace(raw_rows(cities, 0, "2026-03-01 00:00:00")))))
    before = [table.folders() for table in (raw, metrics)]
    load = raw_rows(cities[:1], 5, "2026-03-02 00:00:00").where("weather_date >= '2026-01-20'")
    found = refresh_metrics_incrementally(raw, metrics, load)
    touched = raw.parts_of(load)
    assert len(touched) == 1
    for table, old in zip((raw, metrics), before):
        assert {part for part, folder in table.folders().items() if old[part] != folder} == touched
    assert_same_rows(found, M.daily_metrics(S.stage(raw.read())).toPandas())
    with pytest.raises(ValueError):
        raw.replace(raw_rows(cities, 9, "2026-03-03 00:00:00"), touched)
    again = PartedTable(Warehouse(spark, wh.root, "t_parts_again"), "raw", schemas.RAW, by_city(8))
    assert again.read().where("ingested_at = '2026-03-02 00:00:00'").count() == 21
    assert again.read().count() == 480


def test_extract_files_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extract, "ROWS_PER_FILE", 3)
    rows = spark.range(10).coalesce(1)
    found = extract.export_extract(rows, str(tmp_path), rows.schema)
    assert sorted(r.id for r in found.collect()) == list(range(10))
    assert len(found.inputFiles()) == 4
