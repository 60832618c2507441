"""Reference SQL (DuckDB dialect) stating what the base-table jobs return."""

from gridspark.sources.tables import BASE_TRAIN

_BOTH = r"""
both_rows AS (
    SELECT id, 'train' AS split, utc_settlement_datetime,
           try_strptime(trim(utc_settlement_datetime), '%m/%d/%Y %H:%M') AS t
    FROM base_train
    UNION ALL
    SELECT id, 'test' AS split, utc_settlement_datetime,
           try_strptime(trim(utc_settlement_datetime), '%d/%m/%Y %H:%M') AS t
    FROM base_test
)
"""

_KEPT = ("temperature_2mOstmere_weather", "dewpoint_2mOstmere_weather",
         "apparent_temperatureOstmere_weather", "precipitationOstmere_weather",
         "cloudcoverOstmere_weather", "cloudcover_lowOstmere_weather",
         "cloudcover_highOstmere_weather", "windspeed_10mOstmere_weather",
         "winddirection_10mOstmere_weather")

PREPARE_BASE_SQL = """
WITH stacked AS (
    SELECT 'train' AS split, id, utc_settlement_datetime, {cols}, battery_output FROM base_train
    UNION ALL
    SELECT 'test' AS split, id, utc_settlement_datetime, {cols}, NULL AS battery_output FROM base_test
)
SELECT split, utc_settlement_datetime,
{filled}
FROM stacked
""".replace("{cols}", ", ".join(_KEPT)).replace("{filled}", ",\n".join(
    f"    last_value({c} IGNORE NULLS) OVER (PARTITION BY split ORDER BY id "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
    for c in (*_KEPT, "battery_output")))

DATETIME_FEATURES_SQL = "WITH " + _BOTH + r""",
hol AS (SELECT DISTINCT holiday_date FROM bank_holidays WHERE region = 'ENG'),
f AS (
    SELECT b.id, b.t, month(b.t) AS month, hour(b.t) AS hour, minute(b.t) AS minute, day(b.t) AS day,
           CASE WHEN h.holiday_date IS NULL THEN 0 ELSE 1 END AS Holiday
    FROM both_rows b LEFT JOIN hol h ON CAST(b.t AS DATE) = h.holiday_date
)
SELECT id, year(t) AS year, (month % 12) // 3 + 1 AS season,
       CASE WHEN (month % 12) // 3 + 1 = 4 THEN 1 ELSE 0 END AS is_winter,
       month, weekofyear(t) AS week_of_year, day, isodow(t) - 1 AS dayofweek, hour, minute,
       CASE WHEN isodow(t) >= 6 THEN 1 ELSE 0 END AS is_wknd,
       CASE WHEN hour BETWEEN 8 AND 19 THEN 1 ELSE 0 END AS is_working_hr,
       CASE WHEN hour = 13 THEN 1 ELSE 0 END AS is_lunch_hr,
       Holiday,
       hour + minute / 60.0 AS hourmin,
       sin(15.0 * (hour + minute / 60.0)) AS hour_x, cos(15.0 * (hour + minute / 60.0)) AS hour_y,
       sin((360.0 / 31) * day) AS day_x, cos((360.0 / 31) * day) AS day_y,
       sin(30.0 * month) AS month_x, cos(30.0 * month) AS month_y
FROM f
"""

CALENDAR_FEATURES_CORRECTED_SQL = "WITH " + _BOTH + r"""
SELECT id,
       CASE WHEN month(t) IN (12, 1, 2) THEN 1 ELSE 0 END AS is_winter,
       sin(2 * pi() * (hour(t) + minute(t) / 60.0) / 24) AS hour_x,
       cos(2 * pi() * (hour(t) + minute(t) / 60.0) / 24) AS hour_y,
       sin(2 * pi() * day(t) / day(last_day(t))) AS day_x,
       cos(2 * pi() * day(t) / day(last_day(t))) AS day_y,
       sin(2 * pi() * month(t) / 12) AS month_x,
       cos(2 * pi() * month(t) / 12) AS month_y
FROM both_rows
"""

PERIOD_FLAG_DX_SQL = "WITH " + _BOTH + r""",
periods(s, e) AS (VALUES (DATE '2022-08-05', DATE '2022-08-31'), (DATE '2022-11-01', DATE '2022-11-30'),
                         (DATE '2023-02-02', DATE '2023-02-28'), (DATE '2023-06-01', DATE '2023-07-01'))
SELECT id,
       CASE WHEN EXISTS (SELECT 1 FROM periods WHERE t BETWEEN CAST(s AS TIMESTAMP) AND CAST(e AS TIMESTAMP))
            THEN 1 ELSE 0 END AS in_dx,
       CASE WHEN EXISTS (SELECT 1 FROM periods WHERE CAST(t AS DATE) BETWEEN s AND e)
            THEN 1 ELSE 0 END AS in_dx_whole_day
FROM both_rows
"""

SIGMA_CLIP_OUTPUTS_SQL = r"""
WITH s AS (SELECT avg(battery_output) AS m, stddev_samp(battery_output) AS sd FROM base_train)
SELECT id, battery_output, m AS clip_mean, sd AS clip_std
FROM base_train, s
WHERE battery_output BETWEEN m - 4 * sd AND m + 4 * sd
"""

REGRESSION_METRICS_SQL = r"""
WITH pairs AS (
    SELECT a.battery_output AS y, b.battery_output AS p
    FROM base_train a JOIN base_train b ON b.id = a.id - 1
    WHERE a.battery_output IS NOT NULL AND b.battery_output IS NOT NULL
),
m AS (SELECT avg(y) AS ybar FROM pairs)
SELECT count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       1 - sum((y - p) * (y - p)) / sum((y - ybar) * (y - ybar)) AS r2
FROM pairs, m
"""


def _profile_sql() -> str:
    numeric = {"bigint", "int", "double"}
    parts = []
    for f in BASE_TRAIN.fields:
        t = f.dataType.simpleString()
        name = f.name
        if t in numeric:
            stats = (f"avg(CAST({name} AS DOUBLE)), stddev_samp(CAST({name} AS DOUBLE)), "
                     f"min(CAST({name} AS DOUBLE)), max(CAST({name} AS DOUBLE))")
        else:
            stats = "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{name}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, "
            f"count(*) - count({name}) AS n_null, {stats} FROM base_train")
    body = "\nUNION ALL\n".join(parts)
    return ("SELECT column_name, data_type, n_rows, n_null, c4 AS mean, c5 AS stddev, c6 AS min, "
            "c7 AS max FROM (" + body + ") AS t(column_name, data_type, n_rows, n_null, c4, c5, c6, c7)")


PROFILE_TABLE_SQL = _profile_sql()

BASE_SQL = {
    "prepare_base": PREPARE_BASE_SQL,
    "datetime_features": DATETIME_FEATURES_SQL,
    "calendar_features_corrected": CALENDAR_FEATURES_CORRECTED_SQL,
    "period_flag_dx": PERIOD_FLAG_DX_SQL,
    "sigma_clip_outputs": SIGMA_CLIP_OUTPUTS_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "profile_table": PROFILE_TABLE_SQL,
}
