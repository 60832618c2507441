"""Declared schemas and readers for the raw landed tables.

Readers never infer: each table has a declared ``StructType`` so a drifting file fails
at the scan instead of silently changing types downstream, and Catalyst can prune
columns and push filters into the Parquet scan. Text columns stay text here; parsing is
the validation step's job so bad rows can be quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FREQ_READINGS = _struct(
    ("reading_id", _L), ("meter_id", _S), ("dtm", _S), ("f", _S), ("resource_id", _S),
    ("received_at", _TS),
)

# The national feed's archive: one row a minute, readings in thousandths of a hertz.
NATIONAL_FREQUENCY = _struct(("minute_start", _TS), ("f_mhz", T.ArrayType(_I)))

DAY_AHEAD_PRICES = _struct(("date_time", _S), ("value", _S))

AUCTION_RESULTS = _struct(
    ("service", _S), ("service_type", _S), ("auction_id", _L), ("efa_date", _S), ("efa", _I),
    ("delivery_start", _S), ("delivery_end", _S), ("cleared_volume", _D), ("clearing_price", _D),
)

UNIT_GENERATION = _struct(
    ("record_id", _L), ("settlement_date", _S), ("settlement_period", _I), ("local_datetime", _S),
    ("ngc_bm_unit_id", _S), ("bm_unit_id", _S), ("quantity", _S), ("doc_revision", _I),
    ("published_at", _TS),
)

RESPONSE_COLUMNS = (
    "primary_response_0_2hz_mw", "primary_response_0_5hz_mw", "primary_response_0_8hz_mw",
    "secondary_response_0_2hz_mw", "secondary_response_0_5hz_mw",
    "high_response_0_2hz_mw", "high_response_0_5hz_mw",
)

TENDER_REPORTS = _struct(
    ("tender_ref", _S), ("status", _S), ("rejection_codes", _S), ("company_name", _S),
    ("tendered_unit", _S), ("connection_type", _S), ("generation_type", _S),
    ("start_date", _S), ("end_date", _S), ("tendered_period", _S), ("capability_table", _S),
    ("from_weekday", _S), ("to_weekday", _S), ("duration_weekday", _D),
    ("from_saturday", _S), ("to_saturday", _S), ("duration_saturday", _D),
    ("from_sunday", _S), ("to_sunday", _S), ("duration_sunday", _D),
    ("availability_fee", _S), ("nomination_fee", _S), ("window_fee", _S), ("bmus_only", _S),
    ("max_part_load_mw", _D), ("min_part_load_mw", _D), ("min_mel_mw", _D), ("max_sel_mw", _D),
    *[(c, _D) for c in RESPONSE_COLUMNS],
    ("adding_volume", _S), ("stacking_onto", _S), ("all_or_nothing", _S),
    ("mutually_exclusive", _S), ("response_10s", _S), ("response_30s", _D),
    ("post_code", _S), ("comments", _S), ("source_file", _S),
)

DC_AWARDS = _struct(
    ("award_id", _L), ("auction_id", _L), ("company", _S), ("unit_name", _S), ("service", _S),
    ("efa", _I), ("delivery_start", _TS), ("delivery_end", _TS), ("cleared_volume", _D),
    ("clearing_price", _D),
)

BANK_HOLIDAYS = _struct(("holiday_date", T.DateType()), ("region", _S), ("holiday_name", _S))

# Base tables: identifiers, eleven regional prices, then weather per town and field.
PRICE_ZONES = tuple(f"zone_{z}_price" for z in "abcdefghijk")
WEATHER_TOWNS = ("Ostmere", "Brackwell", "Tullan")
WEATHER_FIELDS = (
    "temperature_2m", "relativehumidity_2m", "dewpoint_2m", "apparent_temperature",
    "precipitation", "cloudcover", "cloudcover_low", "cloudcover_mid", "cloudcover_high",
    "windspeed_10m", "winddirection_10m",
)
WEATHER_META_NUMERIC = ("latitude", "longitude", "elevation", "utc_offset_seconds",
                        "generationtime_ms")


def _base_schema(with_target: bool) -> T.StructType:
    fields = [("id", _L), ("utc_settlement_datetime", _S)]
    fields += [(p, _D) for p in PRICE_ZONES]
    for town in WEATHER_TOWNS:
        fields += [(f"{w}{town}_weather", _D) for w in WEATHER_FIELDS]
        fields += [(f"{m}{town}_weather", _D) for m in WEATHER_META_NUMERIC]
        fields += [(f"timezone{town}_weather", _S)]
    if with_target:
        fields += [("battery_output", _D)]
    return _struct(*fields)


BASE_TRAIN = _base_schema(True)
BASE_TEST = _base_schema(False)

SCHEMAS = {
    "freq_readings": FREQ_READINGS,
    "national_frequency": NATIONAL_FREQUENCY,
    "day_ahead_prices": DAY_AHEAD_PRICES,
    "auction_results": AUCTION_RESULTS,
    "unit_generation": UNIT_GENERATION,
    "tender_reports": TENDER_REPORTS,
    "dc_awards": DC_AWARDS,
    "bank_holidays": BANK_HOLIDAYS,
    "base_train": BASE_TRAIN,
    "base_test": BASE_TEST,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
