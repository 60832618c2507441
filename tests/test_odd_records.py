"""Records that sources publish now and then: repeated local times, odd headers, padded day numbers.

All rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from gridspark.functions.parsing import day_first_or_serial_date
from gridspark.plans import frequency
from gridspark.plans.market import latest_revisions, unit_quantity_map
from gridspark.sources.tender_files import distinct_headers, read_tender_folder


def test_periods_of_one_local_time_are_added_up(spark):
    rows = [(i, "2022-10-30", period, local, unit, unit, quantity, 1, dt.datetime(2022, 11, 1))
            for i, (period, local, unit, quantity) in enumerate([
                (3, "2022-10-30T01:00:00", "T_A-1", "1.5"), (5, "2022-10-30T01:00:00", "T_A-1", "2.25"),
                (3, "2022-10-30T01:00:00", "T_B-1", None), (7, "2022-10-30T02:00:00", "T_B-1", "4")])]
    feed = spark.createDataFrame(rows, "record_id long, settlement_date string, settlement_period int, local_datetime string, "
                                 "ngc_bm_unit_id string, bm_unit_id string, quantity string, doc_revision int, published_at timestamp")
    found = {r.local_datetime.hour: r.unit_quantity for r in unit_quantity_map(latest_revisions(feed), feed).collect()}
    assert found == {1: {"T_A1": 3.75, "T_B1": 0.0}, 2: {"T_A1": 0.0, "T_B1": 4.0}}


def test_columns_with_equal_or_empty_headers_stay(spark, tmp_path):
    assert distinct_headers(["Note", "Note ", "", "", "note_2"]) == ["note", "note_2", "column", "column_2", "note_2_2"]
    (tmp_path / "report.csv").write_text("Company Name,Note,Note ,\nAcme,first,second,third\n")
    bids, rejects = read_tender_folder(spark, str(tmp_path))
    row = bids.first()
    assert (row["company_name"], row["note"], row["note_2"], row["column"]) == ("Acme", "first", "second", "third")
    assert rejects.count() == 0


def test_day_numbers_of_any_length(spark):
    texts = ["44470", "00044470", "0000000000044470", "99999999", "01/10/2021", "x"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(day_first_or_serial_date(F.col("t"))).collect()]
    assert found == [dt.date(2021, 10, 1)] * 3 + [None, dt.date(2021, 10, 1), None]


def test_validation_writes_its_counts(spark, sf0001, tmp_path):
    counts = frequency.run_validate_frequency(spark, sf0001, str(tmp_path / "run"))
    written = {r["outcome"]: r["n"] for r in spark.read.parquet(str(tmp_path / "run" / "counts")).collect()}
    assert written == {k: n for k, n in counts.items() if n} and sum(written.values()) == spark.read.parquet(f"{sf0001}/freq_readings.parquet").count()
