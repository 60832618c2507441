"""Reference SQL (DuckDB dialect) stating what the frequency jobs return.

Each constant is a complete query over the raw tables registered as views under their
own names; the tests run it beside the Spark job and compare the rows.
"""

VALID_READINGS_CTE = r"""
checked AS (
    SELECT reading_id, meter_id,
        CASE WHEN regexp_full_match(trim(dtm), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
             THEN try_cast(substr(trim(dtm), 1, 10) || ' ' || substr(trim(dtm), 12, 8) AS TIMESTAMP)
        END AS dtm_ts,
        CASE WHEN regexp_full_match(trim(f), '[+-]?(\d+(\.\d*)?|\.\d+)')
             THEN try_cast(trim(f) AS DECIMAL(18, 9))
        END AS f_dec
    FROM freq_readings
),
valid AS (
    SELECT meter_id, dtm_ts AS dtm, min(reading_id) AS reading_id,
           arg_min(f_dec, reading_id) AS f_dec
    FROM checked
    WHERE dtm_ts IS NOT NULL AND year(dtm_ts) >= 1 AND f_dec BETWEEN 45 AND 55
    GROUP BY meter_id, dtm_ts
),
dev AS (
    SELECT *, CAST(f_dec AS DOUBLE) AS f, CAST(f_dec - 50 AS DOUBLE) AS d FROM valid
),
curves AS (
    SELECT *,
        CASE WHEN d <= -0.5 THEN 100.0
             WHEN d <= -0.2 THEN CAST(-316.7 AS DOUBLE) * d + CAST(-58.3 AS DOUBLE)
             WHEN d <= -0.015 THEN CAST(-27 AS DOUBLE) * d + CAST(-0.4 AS DOUBLE)
             ELSE 0.0 END AS disp_dcl_percent,
        CASE WHEN d <= 0.015 THEN 0.0
             WHEN d < 0.2 THEN CAST(-27 AS DOUBLE) * d + CAST(0.4 AS DOUBLE)
             WHEN d < 0.5 THEN CAST(-316.7 AS DOUBLE) * d + CAST(58.3 AS DOUBLE)
             ELSE 100.0 END AS disp_dch_percent,
        CASE WHEN d <= -0.5 THEN 100.0
             WHEN d <= -0.015 THEN CAST(-206.19 AS DOUBLE) * d + CAST(-3.0928 AS DOUBLE)
             WHEN d <= 0.015 THEN 0.0
             ELSE CAST(-206.19 AS DOUBLE) * d + CAST(3.0928 AS DOUBLE) END AS disp_ffr_percent
    FROM dev
)
"""

VALIDATE_FREQUENCY_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT reading_id, meter_id, dtm, f FROM dev
"""

CONTAINMENT_DISPATCH_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT meter_id, dtm, d AS delta_freq, disp_dcl_percent, disp_dch_percent, disp_ffr_percent,
       disp_dcl_percent / 1800.0 AS disp_dcl_percent_kWh_per_kW,
       disp_dch_percent / 1800.0 AS disp_dch_percent_kWh_per_kW,
       disp_ffr_percent / 1800.0 AS disp_ffr_percent_kWh_per_kW
FROM curves
"""

CONTAINMENT_DISPATCH_ROUNDED_SQL = "WITH " + VALID_READINGS_CTE + """,
r AS (SELECT meter_id, dtm, CAST(round_even(f_dec * 32, 0) / 32 AS DOUBLE) AS f16 FROM valid),
rd AS (SELECT *, f16 - 50.0 AS d FROM r)
SELECT meter_id, dtm, f16, d AS delta_freq,
    CASE WHEN d <= -0.5 THEN 100.0
         WHEN d <= -0.2 THEN CAST(-316.7 AS DOUBLE) * d + CAST(-58.3 AS DOUBLE)
         WHEN d <= -0.015 THEN CAST(-27 AS DOUBLE) * d + CAST(-0.4 AS DOUBLE)
         ELSE 0.0 END AS disp_dcl_percent,
    CASE WHEN d <= 0.015 THEN 0.0
         WHEN d < 0.2 THEN CAST(-27 AS DOUBLE) * d + CAST(0.4 AS DOUBLE)
         WHEN d < 0.5 THEN CAST(-316.7 AS DOUBLE) * d + CAST(58.3 AS DOUBLE)
         ELSE 100.0 END AS disp_dch_percent,
    CASE WHEN d <= -0.5 THEN 100.0
         WHEN d <= -0.015 THEN CAST(-206.19 AS DOUBLE) * d + CAST(-3.0928 AS DOUBLE)
         WHEN d <= 0.015 THEN 0.0
         ELSE CAST(-206.19 AS DOUBLE) * d + CAST(3.0928 AS DOUBLE) END AS disp_ffr_percent
FROM rd
"""

MODERATION_REGULATION_DISPATCH_SQL = "WITH " + VALID_READINGS_CTE + """,
m AS (
    SELECT meter_id, dtm,
        CASE WHEN d <= -0.2 THEN 100.0
             WHEN d <= -0.1 THEN CAST(-950 AS DOUBLE) * d + CAST(-90 AS DOUBLE)
             WHEN d <= -0.015 THEN CAST(-58.82 AS DOUBLE) * d + CAST(-0.882 AS DOUBLE)
             ELSE 0.0 END AS disp_dml_percent,
        CASE WHEN d <= 0.015 THEN 0.0
             WHEN d < 0.2 THEN CAST(-58.82 AS DOUBLE) * d + CAST(0.882 AS DOUBLE)
             WHEN d < 0.5 THEN CAST(-950 AS DOUBLE) * d + CAST(90 AS DOUBLE)
             ELSE -100.0 END AS disp_dmh_percent,
        CASE WHEN d <= -0.2 THEN 100.0
             WHEN d <= -0.015 THEN CAST(-540.541 AS DOUBLE) * d + CAST(-8.1081 AS DOUBLE)
             ELSE 0.0 END AS disp_drl_percent,
        CASE WHEN d >= 0.015 THEN CAST(-540.541 AS DOUBLE) * d + CAST(8.1081 AS DOUBLE)
             ELSE 0.0 END AS disp_drh_percent
    FROM dev
)
SELECT meter_id, dtm, disp_dml_percent, disp_dmh_percent, disp_drl_percent, disp_drh_percent,
       disp_dml_percent / 1800.0 AS disp_dml_percent_kWh_per_kW,
       disp_dmh_percent / 1800.0 AS disp_dmh_percent_kWh_per_kW,
       disp_drl_percent / 1800.0 AS disp_drl_percent_kWh_per_kW,
       disp_drh_percent / 1800.0 AS disp_drh_percent_kWh_per_kW
FROM m
"""

DISPATCH_SYMMETRIC_SQL = "WITH " + VALID_READINGS_CTE + """,
s AS (SELECT meter_id, dtm, d, -d AS nd FROM dev)
SELECT meter_id, dtm,
    -(CASE WHEN nd <= -0.5 THEN 100.0
           WHEN nd <= -0.2 THEN CAST(-316.7 AS DOUBLE) * nd + CAST(-58.3 AS DOUBLE)
           WHEN nd <= -0.015 THEN CAST(-27 AS DOUBLE) * nd + CAST(-0.4 AS DOUBLE)
           ELSE 0.0 END) AS disp_dch_sym,
    -(CASE WHEN nd <= -0.2 THEN 100.0
           WHEN nd <= -0.1 THEN CAST(-950 AS DOUBLE) * nd + CAST(-90 AS DOUBLE)
           WHEN nd <= -0.015 THEN CAST(-58.82 AS DOUBLE) * nd + CAST(-0.882 AS DOUBLE)
           ELSE 0.0 END) AS disp_dmh_sym,
    -(CASE WHEN nd <= -0.2 THEN 100.0
           WHEN nd <= -0.015 THEN CAST(-540.541 AS DOUBLE) * nd + CAST(-8.1081 AS DOUBLE)
           ELSE 0.0 END) AS disp_drh_sym,
    (CASE WHEN d <= -0.5 THEN 100.0
          WHEN d <= -0.015 THEN CAST(-206.19 AS DOUBLE) * d + CAST(-3.0928 AS DOUBLE)
          ELSE 0.0 END)
    - (CASE WHEN nd <= -0.5 THEN 100.0
            WHEN nd <= -0.015 THEN CAST(-206.19 AS DOUBLE) * nd + CAST(-3.0928 AS DOUBLE)
            ELSE 0.0 END) AS disp_ffr_sym
FROM s
"""

HALFHOUR_DISPATCH_MW_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT meter_id, time_bucket(INTERVAL '30 minutes', dtm) AS dtm,
       count(*) AS n_readings,
       sum(disp_ffr_percent) / 1800.0 / 100.0 * 32.0 AS disp_ffr_MW,
       sum(disp_dcl_percent) / 1800.0 / 100.0 * 32.0 AS disp_dcl_MW,
       sum(disp_dch_percent) / 1800.0 / 100.0 * 32.0 AS disp_dch_MW
FROM curves
GROUP BY 1, 2
"""

HALFHOUR_FREQUENCY_STATS_SQL = "WITH " + VALID_READINGS_CTE + """,
b AS (
    SELECT meter_id, time_bucket(INTERVAL '30 minutes', dtm) AS bin, d FROM dev
),
agg AS (
    SELECT meter_id, bin, count(*) AS n, sum(d) AS s, avg(d) AS mean, max(d) AS mx, min(d) AS mn,
           stddev_samp(d) AS sd,
           CASE WHEN count(*) < 3 THEN NULL WHEN max(d) = min(d) THEN 0.0 ELSE skewness(d) END AS sk
    FROM b GROUP BY 1, 2
),
bounds AS (SELECT meter_id, min(bin) AS lo, max(bin) AS hi FROM agg GROUP BY 1),
grid AS (
    SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL '30 minutes')) AS bin FROM bounds
)
SELECT g.meter_id, g.bin AS dtm, coalesce(a.n, 0) AS n_readings,
       coalesce(a.s, 0.0) AS delta_freq_sum, a.mean AS delta_freq_mean, a.mx AS delta_freq_max,
       a.mn AS delta_freq_min, a.sd AS delta_freq_std, a.sk AS delta_freq_skew
FROM grid g LEFT JOIN agg a ON g.meter_id = a.meter_id AND g.bin = a.bin
"""

EFA_COUNTERS_SQL = "WITH " + VALID_READINGS_CTE + """,
bins AS (SELECT DISTINCT meter_id, time_bucket(INTERVAL '30 minutes', dtm) AS bin FROM dev),
bounds AS (SELECT meter_id, min(bin) AS lo, max(bin) AS hi FROM bins GROUP BY 1),
grid AS (
    SELECT meter_id, lo, unnest(generate_series(lo, hi, INTERVAL '30 minutes')) AS bin FROM bounds
),
idx AS (
    SELECT meter_id, bin, CAST(date_diff('minute', lo, bin) // 30 AS BIGINT) AS i FROM grid
)
SELECT meter_id, bin AS dtm, i AS bin_index,
       CAST(CASE WHEN i < 2 THEN 5 ELSE ((i - 2) // 8) % 12 END AS INTEGER) AS EFA_Block_Count,
       CAST(CASE WHEN i = 0 THEN 6 WHEN i = 1 THEN 7 ELSE (i - 2) % 8 END AS INTEGER) AS EFA_HH_Count,
       CAST(((hour(bin) + 1) % 24) // 4 + 1 AS INTEGER) AS efa_block,
       CAST(((hour(bin) + 1) % 4) * 2 + minute(bin) // 30 AS INTEGER) AS efa_hh
FROM idx
"""

EFA_BLOCK_FREQUENCY_MEAN_SQL = "WITH " + VALID_READINGS_CTE + """,
b AS (
    SELECT *, time_bucket(INTERVAL '4 hours', dtm, TIMESTAMP '2000-01-01 03:00:00') AS block_start
    FROM curves
)
SELECT meter_id, block_start, CAST(block_start + INTERVAL '1 hour' AS DATE) AS efa_date,
       count(*) AS n_readings, avg(f) AS f_mean,
       avg(disp_dcl_percent) AS disp_dcl_percent_mean, avg(disp_dch_percent) AS disp_dch_percent_mean
FROM b GROUP BY meter_id, block_start
"""

LAGGED_FEATURES_SQL = "WITH " + VALID_READINGS_CTE + """,
mw AS (
    SELECT meter_id, time_bucket(INTERVAL '30 minutes', dtm) AS dtm,
           sum(disp_ffr_percent) / 1800.0 / 100.0 * 32.0 AS disp_ffr_MW,
           sum(disp_dcl_percent) / 1800.0 / 100.0 * 32.0 AS disp_dcl_MW,
           sum(disp_dch_percent) / 1800.0 / 100.0 * 32.0 AS disp_dch_MW
    FROM curves GROUP BY 1, 2
),
feat AS (
    SELECT meter_id, dtm, disp_ffr_MW, disp_dcl_MW, disp_dch_MW,
{features}
    FROM mw
    WINDOW w AS (PARTITION BY meter_id ORDER BY dtm),
           w48 AS (PARTITION BY meter_id ORDER BY dtm ROWS BETWEEN 47 PRECEDING AND CURRENT ROW),
           w8 AS (PARTITION BY meter_id ORDER BY dtm ROWS BETWEEN 7 PRECEDING AND CURRENT ROW),
           w24 AS (PARTITION BY meter_id ORDER BY dtm ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT * FROM feat WHERE {not_null}
"""


def _lag_feature_sql() -> tuple[str, str]:
    lines, names = [], []
    for c in ("disp_ffr_MW", "disp_dcl_MW", "disp_dch_MW"):
        full = {48: f"count({c}) OVER w48 = 48", 8: f"count({c}) OVER w8 = 8",
                24: f"count({c}) OVER w24 = 24"}
        items = [
            (f"{c}_lag30m", f"lag({c}, 1) OVER w"),
            (f"{c}_lag1h", f"lag({c}, 2) OVER w"),
            (f"{c}_daily_avg_lag24h", f"CASE WHEN {full[48]} THEN avg({c}) OVER w48 END"),
            (f"{c}_daily_max_lag24h", f"CASE WHEN {full[48]} THEN max({c}) OVER w48 END"),
            (f"{c}_daily_min_lag24h", f"CASE WHEN {full[48]} THEN min({c}) OVER w48 END"),
            (f"{c}_daily_sum_lag24h", f"CASE WHEN {full[48]} THEN sum({c}) OVER w48 END"),
            (f"{c}_avg_lag4h", f"CASE WHEN {full[8]} THEN avg({c}) OVER w8 END"),
            (f"{c}_sum_lag4h", f"CASE WHEN {full[8]} THEN sum({c}) OVER w8 END"),
            (f"{c}_avg_lag12h", f"CASE WHEN {full[24]} THEN avg({c}) OVER w24 END"),
            (f"{c}_sum_lag12h", f"CASE WHEN {full[24]} THEN sum({c}) OVER w24 END"),
            (f"{c}_diff1", f"{c} - lag({c}, 1) OVER w"),
            (f"{c}_diff2", f"{c} - lag({c}, 2) OVER w"),
        ]
        for name, expr in items:
            lines.append(f"        {expr} AS {name}")
            names.append(name)
    return ",\n".join(lines), " AND ".join(f"{n} IS NOT NULL" for n in names)


_feat, _nn = _lag_feature_sql()
LAGGED_FEATURES_SQL = LAGGED_FEATURES_SQL.replace("{features}", _feat).replace("{not_null}", _nn)

SYSTEM_FEED_CTE = VALID_READINGS_CTE + r""",
packed AS (
    SELECT minute_start, unnest(f_mhz) AS mhz, unnest(range(len(f_mhz))) AS second FROM national_frequency
),
system_feed AS (
    SELECT dtm, coalesce(max(landed), max(archived)) AS f_dec
    FROM (SELECT dtm, f_dec AS landed, NULL AS archived FROM valid WHERE meter_id = 'NAT-0001'
          UNION ALL
          SELECT minute_start + to_seconds(second), NULL, CAST(mhz AS DECIMAL(18, 9)) / 1000
          FROM packed WHERE mhz BETWEEN 45000 AND 55000)
    GROUP BY dtm
)
"""

FREQUENCY_EVENTS_SQL = "WITH " + SYSTEM_FEED_CTE + r""",
beyond AS (
    SELECT meter_id, dtm, CAST(f_dec AS DOUBLE) AS f, CASE WHEN round(f_dec, 6) < 49.8 THEN 'low' ELSE 'high' END AS direction
    FROM (SELECT meter_id, dtm, f_dec FROM valid WHERE meter_id <> 'NAT-0001'
          UNION ALL SELECT 'NAT-0001', dtm, f_dec FROM system_feed)
    WHERE round(f_dec, 6) < 49.8 OR round(f_dec, 6) > 50.2
),
numbered AS (
    SELECT *, epoch(dtm) - row_number() OVER (PARTITION BY meter_id, direction ORDER BY dtm) AS run FROM beyond
)
SELECT meter_id, direction, min(dtm) AS start_ts, max(dtm) AS end_ts, count(*) AS seconds,
       CASE WHEN direction = 'low' THEN min(f) ELSE max(f) END AS extreme_f
FROM numbered GROUP BY meter_id, direction, run
"""

FREQUENCY_SQL = {
    "validate_frequency": VALIDATE_FREQUENCY_SQL,
    "containment_dispatch": CONTAINMENT_DISPATCH_SQL,
    "containment_dispatch_rounded": CONTAINMENT_DISPATCH_ROUNDED_SQL,
    "moderation_regulation_dispatch": MODERATION_REGULATION_DISPATCH_SQL,
    "dispatch_symmetric": DISPATCH_SYMMETRIC_SQL,
    "halfhour_dispatch_mw": HALFHOUR_DISPATCH_MW_SQL,
    "halfhour_frequency_stats": HALFHOUR_FREQUENCY_STATS_SQL,
    "efa_counters": EFA_COUNTERS_SQL,
    "efa_block_frequency_mean": EFA_BLOCK_FREQUENCY_MEAN_SQL,
    "lagged_features": LAGGED_FEATURES_SQL,
    "frequency_events": FREQUENCY_EVENTS_SQL,
}

# Streaming dispatch, final state: a reading counts in its half-hour only if its first
# arrival (smallest reading_id among the valid copies) came within 90 minutes of the
# half-hour's start.
FREQUENCY_STREAM_DISPATCH_SQL = r"""
WITH checked AS (
    SELECT reading_id, meter_id, received_at,
        CASE WHEN regexp_full_match(trim(dtm), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
             THEN try_cast(substr(trim(dtm), 1, 10) || ' ' || substr(trim(dtm), 12, 8) AS TIMESTAMP)
        END AS dtm_ts,
        CASE WHEN regexp_full_match(trim(f), '[+-]?(\d+(\.\d*)?|\.\d+)')
             THEN try_cast(trim(f) AS DECIMAL(18, 9))
        END AS f_dec
    FROM freq_readings
),
firsts AS (
    SELECT meter_id, dtm_ts AS dtm, arg_min(f_dec, reading_id) AS f_dec,
           arg_min(received_at, reading_id) AS first_arrival
    FROM checked
    WHERE dtm_ts IS NOT NULL AND year(dtm_ts) >= 1 AND f_dec BETWEEN 45 AND 55
    GROUP BY meter_id, dtm_ts
),
counted AS (
    SELECT meter_id, time_bucket(INTERVAL '30 minutes', dtm) AS bin, CAST(f_dec - 50 AS DOUBLE) AS d
    FROM firsts
    WHERE first_arrival <= time_bucket(INTERVAL '30 minutes', dtm) + INTERVAL '90 minutes'
)
SELECT meter_id, bin AS dtm, count(*) AS n_readings,
    sum(CASE WHEN d <= -0.5 THEN 100.0
             WHEN d <= -0.015 THEN CAST(-206.19 AS DOUBLE) * d + CAST(-3.0928 AS DOUBLE)
             WHEN d <= 0.015 THEN 0.0
             ELSE CAST(-206.19 AS DOUBLE) * d + CAST(3.0928 AS DOUBLE) END) / 1800.0 / 100.0 * 32.0 AS disp_ffr_MW,
    sum(CASE WHEN d <= -0.5 THEN 100.0
             WHEN d <= -0.2 THEN CAST(-316.7 AS DOUBLE) * d + CAST(-58.3 AS DOUBLE)
             WHEN d <= -0.015 THEN CAST(-27 AS DOUBLE) * d + CAST(-0.4 AS DOUBLE)
             ELSE 0.0 END) / 1800.0 / 100.0 * 32.0 AS disp_dcl_MW,
    sum(CASE WHEN d <= 0.015 THEN 0.0
             WHEN d < 0.2 THEN CAST(-27 AS DOUBLE) * d + CAST(0.4 AS DOUBLE)
             WHEN d < 0.5 THEN CAST(-316.7 AS DOUBLE) * d + CAST(58.3 AS DOUBLE)
             ELSE 100.0 END) / 1800.0 / 100.0 * 32.0 AS disp_dch_MW
FROM counted GROUP BY meter_id, bin
"""


def _features_sql() -> str:
    measures = ("f", "delta_freq", "disp_dcl_percent", "disp_dch_percent", "disp_ffr_percent",
                "disp_dcl_percent_kWh_per_kW", "disp_dch_percent_kWh_per_kW", "disp_ffr_percent_kWh_per_kW")
    no_skew = {"disp_dcl_percent", "disp_dch_percent", "disp_ffr_percent"}
    aggs, outs = [], []
    for m in measures:
        aggs += [f"sum({m}) AS {m}_sum", f"avg({m}) AS {m}_mean", f"max({m}) AS {m}_max",
                 f"min({m}) AS {m}_min", f"stddev_samp({m}) AS {m}_std",
                 f"CASE WHEN count(*) < 3 THEN NULL WHEN max({m}) = min({m}) THEN 0.0 "
                 f"ELSE skewness({m}) END AS {m}_skew"]
        stats = ["sum", "mean", "max", "min", "std"] + ([] if m in no_skew else ["skew"])
        outs += [f"coalesce(p.{m}_sum, 0.0) AS {m}_sum" if s == "sum" else f"p.{m}_{s} AS {m}_{s}"
                 for s in stats]
    mw = [f"coalesce(p.disp_{s}_percent_kWh_per_kW_sum, 0.0) / 100.0 * 32.0 AS disp_{s}_MW"
          for s in ("ffr", "dcl", "dch")]
    names = [o.rsplit(" AS ", 1)[1] for o in outs + mw]
    return ("WITH " + VALID_READINGS_CTE + """,
m AS (
    SELECT meter_id, time_bucket(INTERVAL '30 minutes', dtm) AS bin, f, d AS delta_freq,
           disp_dcl_percent, disp_dch_percent, disp_ffr_percent,
           disp_dcl_percent / 1800.0 AS disp_dcl_percent_kWh_per_kW,
           disp_dch_percent / 1800.0 AS disp_dch_percent_kWh_per_kW,
           disp_ffr_percent / 1800.0 AS disp_ffr_percent_kWh_per_kW
    FROM curves
),
b AS (SELECT meter_id, bin, """ + ", ".join(aggs) + """ FROM m GROUP BY meter_id, bin),
bounds AS (SELECT meter_id, min(bin) AS lo, max(bin) AS hi FROM b GROUP BY meter_id),
grid AS (SELECT meter_id, lo, unnest(generate_series(lo, hi, INTERVAL '30 minutes')) AS bin FROM bounds),
g AS (
    SELECT grid.meter_id, grid.bin AS dtm, CAST(date_diff('minute', grid.lo, grid.bin) // 30 AS BIGINT) AS i,
           """ + ", ".join(outs + mw) + """
    FROM grid LEFT JOIN b p ON p.meter_id = grid.meter_id AND p.bin = grid.bin - INTERVAL '30 minutes'
)
SELECT meter_id, dtm, """ + ", ".join(names) + """,
       CAST(CASE WHEN i < 2 THEN 5 ELSE ((i - 2) // 8) % 12 END AS INTEGER) AS EFA_Block_Count,
       CAST(CASE WHEN i = 0 THEN 6 WHEN i = 1 THEN 7 ELSE (i - 2) % 8 END AS INTEGER) AS EFA_HH_Count
FROM g WHERE """ + " AND ".join(f"{n} IS NOT NULL" for n in names))


FREQUENCY_HALFHOUR_FEATURES_SQL = _features_sql()
FREQUENCY_SQL["frequency_halfhour_features"] = FREQUENCY_HALFHOUR_FEATURES_SQL

FREQUENCY_EXCURSIONS_SQL = "WITH " + VALID_READINGS_CTE + """
SELECT meter_id, CAST(dtm AS DATE) AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE abs(d) > 0.2) AS n_beyond_operational,
       count(*) FILTER (WHERE abs(d) > 0.5) AS n_beyond_statutory,
       min(d) AS min_deviation, max(d) AS max_deviation
FROM dev GROUP BY meter_id, CAST(dtm AS DATE)
"""

DAILY_DISPATCH_ENERGY_SQL = """
WITH hh AS (""" + HALFHOUR_DISPATCH_MW_SQL + """)
SELECT meter_id, CAST(dtm AS DATE) AS day, count(*) AS n_halfhours,
       sum(disp_ffr_MW) * 0.5 AS disp_ffr_MWh, sum(disp_dcl_MW) * 0.5 AS disp_dcl_MWh,
       sum(disp_dch_MW) * 0.5 AS disp_dch_MWh
FROM hh GROUP BY meter_id, CAST(dtm AS DATE)
"""
FREQUENCY_SQL["frequency_excursions"] = FREQUENCY_EXCURSIONS_SQL
FREQUENCY_SQL["daily_dispatch_energy"] = DAILY_DISPATCH_ENERGY_SQL
