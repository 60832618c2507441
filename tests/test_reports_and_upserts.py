"""Published tender reports, keyed upserts and bounded parsing; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.parsing import number_text
from gridspark.operators.upsert import read_versions, upsert_partitions
from gridspark.sources.tender_files import read_tender_folder

HEADER = ('﻿Tender Ref,Status,"Tendered Unit \n(BMU/Unit ID)",TO connection  /  DNO connection,Start Date,'
          'Tendered Prices - Availability Fee (£/h),Primary Response (max.) @ 0.2Hz (MW),'
          'Primary Response (max.) @ 0.5Hz (MW),Primary Response (max.) @ 0.8Hz (MW),'
          'Secondary Response (max.) @ 0.2/0.2Hz (MW),Secondary Response (max.) @ 0.5/0.5Hz (MW),'
          'High Frequency Response (max.) @ 0.2Hz (MW),High Frequency Response (max.) @ 0.5Hz (MW),New Column')


def test_published_headers_fill_the_table(spark, tmp_path):
    row = "901.001,Accepted,UNIT-1,DNO connection,31/08/2021,10.5,1,2,3,4,5,6,7,kept"
    (tmp_path / "report.csv").write_bytes(f"{HEADER}\r\n{row}\r\n".encode())
    bids, rejects = read_tender_folder(spark, str(tmp_path))
    found = bids.first().asDict()
    assert rejects.count() == 0
    assert [v for k, v in found.items() if "response_0" in k] == [1, 2, 3, 4, 5, 6, 7]
    assert (found["tendered_unit"], found["availability_fee"], found["new_column"]) == ("UNIT-1", "10.5", "kept")


def test_null_partitions_survive_the_next_batch(spark, tmp_path):
    schema = T.StructType.fromDDL("id long, version int, day date")
    for batch in ([(1, 1, None), (2, 1, dt.date(2023, 1, 1))], [(3, 1, None), (2, 2, dt.date(2023, 1, 1))]):
        upsert_partitions(spark, str(tmp_path / "t"), spark.createDataFrame(batch, schema), schema,
                          ["id"], [F.desc("version")], "day")
    found = read_versions(spark, str(tmp_path / "t"), schema).select("id", "version").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 2), (3, 1)]


def test_an_unfinished_version_changes_nothing(spark, tmp_path):
    schema = T.StructType.fromDDL("id long, version int, day date")
    target, day = str(tmp_path / "t"), dt.date(2023, 1, 1)
    batches = [spark.createDataFrame([(i, v, day)], schema) for i, v in ((1, 1), (1, 2), (2, 1))]
    upsert_partitions(spark, target, batches[0], schema, ["id"], [F.desc("version")], "day")
    # A stopped write: rows are there, the completion marker is not.
    batches[1].write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .partitionBy("day").parquet(f"{target}/upsert_version=2")
    assert [r["version"] for r in read_versions(spark, target, schema).collect()] == [1]
    for _ in range(2):
        upsert_partitions(spark, target, batches[2], schema, ["id"], [F.desc("version")], "day")
    assert sorted(tuple(r)[:2] for r in read_versions(spark, target, schema).collect()) == [(1, 1), (2, 1)]


def test_numbers_are_finite(spark):
    texts = spark.createDataFrame([("1e999",), ("1e3",), ("-",)], "t string")
    assert [r[0] for r in texts.select(number_text(F.col("t"))).collect()] == [None, 1000.0, None]
