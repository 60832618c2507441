"""Folders of post-tender report CSV files with drifting headers and encodings.

The reader never lets Spark bind columns by position across files with different
headers. Instead:

1. A ``binaryFile`` scan classifies every file: UTF-16 (byte-order mark, or the NUL-byte
   pattern of one saved without a mark), UTF-8, or unreadable (neither), and pulls out
   its header record with a small per-file parse.
2. Files are grouped by (encoding, normalised header, line separator); each group is one CSV scan with
   ``multiLine`` on, so quoted headers holding line breaks parse correctly.
3. Header names are normalised to snake case, known long names are mapped to the
   table's names, values are cast leniently to the declared types, and each row is
   tagged with its file name.
4. Groups are stacked by name; columns a group lacks are NULL. Unreadable files are
   returned as a rejects table instead of failing the job.

Duplicate files are kept (each row is tagged with its own file name).
"""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.sources.tables import TENDER_REPORTS

# Published report headers in snake case, where they differ from the table's column name.
HEADER_ALIASES = {
    "tendered_unit_bmu_unit_id": "tendered_unit",
    "to_connection_dno_connection": "connection_type",
    "tendered_period_dd_mm_yy_dd_mm_yy": "tendered_period",
    "applicable_ffr_capability_data_table": "capability_table",
    "tendered_frames_per_service_day_from_mon_fri": "from_weekday",
    "tendered_frames_per_service_day_to_mon_fri": "to_weekday",
    "tendered_frames_per_service_day_duration_mon_fri": "duration_weekday",
    "tendered_frames_per_service_day_from_saturday": "from_saturday",
    "tendered_frames_per_service_day_to_saturday": "to_saturday",
    "tendered_frames_per_service_day_duration_saturday": "duration_saturday",
    "tendered_frames_per_service_day_from_sunday_bank_holidays": "from_sunday",
    "tendered_frames_per_service_day_to_sunday_bank_holidays": "to_sunday",
    "tendered_frames_per_service_day_duration_sunday_bank_hol": "duration_sunday",
    "tendered_prices_availability_fee_h": "availability_fee",
    "tendered_prices_nomination_fee_h": "nomination_fee",
    "tendered_prices_window_initiation_fee_window": "window_fee",
    "maximum_part_load_point_mw": "max_part_load_mw",
    "minimum_part_load_point_mw": "min_part_load_mw",
    "minimum_mel_mw": "min_mel_mw",
    "maximum_sel_mw": "max_sel_mw",
    "primary_response_max_0_2hz_mw": "primary_response_0_2hz_mw",
    "primary_response_max_0_5hz_mw": "primary_response_0_5hz_mw",
    "primary_response_max_0_8hz_mw": "primary_response_0_8hz_mw",
    "secondary_response_max_0_2_0_2hz_mw": "secondary_response_0_2hz_mw",
    "secondary_response_max_0_5_0_5hz_mw": "secondary_response_0_5hz_mw",
    "high_frequency_response_max_0_2hz_mw": "high_response_0_2hz_mw",
    "high_frequency_response_max_0_5hz_mw": "high_response_0_5hz_mw",
    "are_you_adding_volume_as_per_detail_change_provision": "adding_volume",
    "please_state_the_accepted_tender_that_you_are_stacking_onto": "stacking_onto",
    "please_state_if_this_is_an_all_or_nothing_bid": "all_or_nothing",
    "please_indicate_if_this_is_a_mutually_exclusive_tender": "mutually_exclusive",
    "automatic_response_energy_deliverable_by_10s_mw": "response_10s",
    "automatic_response_energy_deliverable_by_30s_mw": "response_30s",
}
UTF16 = "UTF-16"
UTF16LE = "UTF-16LE"
UTF16BE = "UTF-16BE"
UTF8 = "UTF-8"
_PY_CODECS = {UTF16: "utf-16", UTF16LE: "utf-16-le", UTF16BE: "utf-16-be", UTF8: "utf-8-sig"}


def normalise_header(name: str) -> str:
    """Lower-case snake case: runs of non-alphanumerics become one underscore."""
    snake = re.sub(r"[^0-9a-z]+", "_", name.replace("﻿", "").strip().lower()).strip("_")
    return HEADER_ALIASES.get(snake, snake)


def distinct_headers(header: list[str]) -> list[str]:
    """Normalised names of a file's columns, each different: empty ones are called ``column``, and
    equal ones but the first are numbered from 2."""
    names: list[str] = []
    for name in (normalise_header(h) or "column" for h in header):
        number, unique = 1, name
        while unique in names:
            number += 1
            unique = f"{name}_{number}"
        names.append(unique)
    return names


def _first_record(content: bytes, encoding: str, sep: str) -> tuple[list[str] | None, str]:
    """The header record and the file's line separator (CRLF or LF)."""
    try:
        text = content.decode(_PY_CODECS[encoding])
    except UnicodeDecodeError:
        return None, ""
    # The header may hold quoted line breaks, so the separator is what ends its record.
    lines = io.StringIO(text, newline="")
    try:
        header = next(csv.reader(iter(lines.readline, ""), delimiter=sep))
    except (StopIteration, csv.Error):
        return None, "\n"
    return header, "\r\n" if text[:lines.tell()].endswith("\r\n") else "\n"


_CLASS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("line_sep", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _classify(batches):
    for b in batches:
        out = []
        for path, content in zip(b["path"], b["content"]):
            raw = bytes(content) if content is not None else b""
            if raw[:2] in (b"\xff\xfe", b"\xfe\xff"):
                enc, sep = UTF16, "\t"
            elif len(raw) > 1 and raw[1] == 0 and raw[0] != 0:
                # UTF-16 saved without a byte-order mark: ASCII text has NUL high bytes.
                enc, sep = UTF16LE, "\t"
            elif len(raw) > 1 and raw[0] == 0 and raw[1] != 0:
                enc, sep = UTF16BE, "\t"
            else:
                enc, sep = UTF8, ","
            header, line_sep = _first_record(raw, enc, sep)
            if not header or len(header) < 2:
                out.append((path, None, None, None, "undecodable or no header"))
            else:
                out.append((path, enc, "|".join(distinct_headers(header)), line_sep, None))
        yield pd.DataFrame(out, columns=["path", "encoding", "header", "line_sep", "reason"])


def classify_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """One row per file: path, encoding, normalised header (``|``-joined) or a reason."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", "content").mapInPandas(_classify, _CLASS_SCHEMA)


def _read_group(spark: SparkSession, paths: list[str], encoding: str, header: str,
                line_sep: str) -> DataFrame:
    sep = "," if encoding == UTF8 else "\t"
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("encoding", encoding).option("sep", sep).option("lineSep", line_sep)
           .csv(paths))
    names = header.split("|")
    renamed = raw.select("*", F.col("_metadata.file_name").alias("_file")).toDF(*names, "_file")
    types = {f.name: f.dataType for f in TENDER_REPORTS.fields}
    cols = []
    for n in names:
        t = types.get(n, T.StringType())
        c = F.col(f"`{n}`")
        cols.append((F.trim(c).try_cast(t) if not isinstance(t, T.StringType) else c).alias(n))
    return renamed.select(*cols, F.url_decode(F.col("_file")).alias("source_file_read"))


def read_tender_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(bids, rejects). Bids carry every declared column (NULL where a file lacks it), then
    columns of the files that the table doesn't declare, as text."""
    classes = classify_files(spark, folder).collect()
    rejects = [(r["path"], r["reason"]) for r in classes if r["reason"]]
    groups: dict[tuple[str, str, str], list[str]] = {}
    for r in classes:
        if not r["reason"]:
            groups.setdefault((r["encoding"], r["header"], r["line_sep"]), []).append(r["path"])
    frames = [_read_group(spark, paths, enc, hdr, ls) for (enc, hdr, ls), paths in sorted(groups.items())]
    names = [f.name for f in TENDER_REPORTS.fields if f.name != "source_file"]
    if frames:
        bids = frames[0]
        for f in frames[1:]:
            bids = bids.unionByName(f, allowMissingColumns=True)
        for n in names:
            if n not in bids.columns:
                bids = bids.withColumn(n, F.lit(None).cast(TENDER_REPORTS[n].dataType))
        others = [c for c in bids.columns if c not in names and c != "source_file_read"]
        bids = bids.select(*names, F.col("source_file_read").alias("source_file"), *others)
    else:
        bids = spark.createDataFrame([], TENDER_REPORTS)
    rejected = spark.createDataFrame(rejects, "path string, reason string")
    return bids, rejected
