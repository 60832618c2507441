"""Reference SQL (DuckDB dialect) stating what the market jobs return."""

MARKET_RESULTS_BY_SERVICE_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM auction_results),
p AS (
    SELECT service, CAST(efa_date AS DATE) AS efa_date, efa,
           CAST(substr(delivery_start, 1, 10) || ' ' || substr(delivery_start, 12, 8) AS TIMESTAMP) AS delivery_start,
           CAST(substr(delivery_end, 1, 10) || ' ' || substr(delivery_end, 12, 8) AS TIMESTAMP) AS delivery_end,
           cleared_volume, clearing_price
    FROM r
),
k AS (
    SELECT * FROM p
    WHERE delivery_start BETWEEN TIMESTAMP '2021-12-31 23:00:00' AND TIMESTAMP '2022-12-31 19:00:00'
)
SELECT service, efa_date, efa, delivery_start, delivery_end, cleared_volume, clearing_price,
       CAST(dense_rank() OVER (ORDER BY efa_date) - 1 AS INTEGER) AS date_number
FROM k
"""

PREPARE_AUCTION_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM auction_results),
p AS (
    SELECT service,
           CAST(substr(delivery_start, 1, 10) || ' ' || substr(delivery_start, 12, 8) AS TIMESTAMP) AS ds,
           cleared_volume, clearing_price
    FROM r WHERE service IN ('DCL', 'DCH')
),
b AS (SELECT service, min(ds) AS lo, max(ds) AS hi FROM p GROUP BY service),
g AS (
    SELECT service, unnest(generate_series(time_bucket(INTERVAL '30 minutes', lo),
                                           time_bucket(INTERVAL '30 minutes', hi),
                                           INTERVAL '30 minutes')) AS t
    FROM b
),
f AS (
    SELECT g.service, g.t, p.cleared_volume, p.clearing_price
    FROM g ASOF LEFT JOIN p ON g.service = p.service AND g.t >= p.ds
),
dcl AS (SELECT * FROM f WHERE service = 'DCL'),
dch AS (SELECT * FROM f WHERE service = 'DCH')
SELECT dcl.t AS delivery_start,
       coalesce(dcl.cleared_volume, 0.0) AS cleared_volume_dcl,
       coalesce(dcl.clearing_price, 0.0) AS clearing_price_dcl,
       coalesce(dch.cleared_volume, 0.0) AS cleared_volume_dch,
       coalesce(dch.clearing_price, 0.0) AS clearing_price_dch
FROM dcl LEFT JOIN dch ON dcl.t = dch.t
"""

PREPARE_DAY_AHEAD_SQL = r"""
WITH p AS (
    SELECT try_strptime(trim(date_time), '%d/%m/%Y %H:%M') AS t,
           CASE WHEN regexp_full_match(trim(value), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trim(value) AS DOUBLE) END AS v
    FROM day_ahead_prices
),
h AS (SELECT t, max(v) AS v FROM p WHERE t IS NOT NULL GROUP BY t),
o AS (SELECT t, v, row_number() OVER (ORDER BY t) AS pos FROM h),
n AS (
    SELECT t, v, pos,
        last_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS)
            OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
        last_value(v IGNORE NULLS)
            OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        first_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS)
            OVER (ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np,
        first_value(v IGNORE NULLS)
            OVER (ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
    FROM o
),
filled AS (
    SELECT t, CASE WHEN v IS NOT NULL THEN v
                   WHEN pp IS NULL THEN NULL
                   WHEN np IS NULL THEN pv
                   ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS v
    FROM n
),
b AS (SELECT min(t) AS lo, max(t) AS hi FROM filled),
g AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL '30 minutes', lo),
                                  time_bucket(INTERVAL '30 minutes', hi),
                                  INTERVAL '30 minutes')) AS t FROM b
),
a AS (SELECT g.t, filled.v FROM g ASOF LEFT JOIN filled ON g.t >= filled.t)
SELECT t AS date_time, v AS value,
       CASE WHEN t <= TIMESTAMP '2022-11-10 23:30:00' THEN 'train' ELSE 'test' END AS split
FROM a WHERE t <= TIMESTAMP '2023-06-05 23:30:00'
"""

GENERATION_LATEST_REVISION_SQL = r"""
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY ngc_bm_unit_id, settlement_date, settlement_period
                                 ORDER BY doc_revision DESC, published_at DESC, record_id DESC) AS rk
    FROM unit_generation
)
SELECT ngc_bm_unit_id, CAST(settlement_date AS DATE) AS settlement_date, settlement_period,
       CAST(replace(local_datetime, 'T', ' ') AS TIMESTAMP) AS local_datetime,
       CASE WHEN regexp_full_match(trim(quantity), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(trim(quantity) AS DOUBLE) END AS quantity,
       doc_revision, published_at, record_id
FROM r WHERE rk = 1
"""

# One row per period with a map of every unit's kept quantity, 0 where the unit has no row.
PREPARE_GENERATION_SQL = r"""
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY ngc_bm_unit_id, settlement_date, settlement_period
                                 ORDER BY doc_revision DESC, published_at DESC, record_id DESC) AS rk
    FROM unit_generation
),
k AS (
    SELECT regexp_replace(ngc_bm_unit_id, '[^A-Za-z0-9_]', '', 'g') AS unit,
           CAST(replace(local_datetime, 'T', ' ') AS TIMESTAMP) AS local_datetime,
           coalesce(CASE WHEN regexp_full_match(trim(quantity), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                         THEN CAST(trim(quantity) AS DOUBLE) END, 0.0) AS q
    FROM r WHERE rk = 1
),
units AS (SELECT DISTINCT unit FROM k),
periods AS (SELECT DISTINCT local_datetime FROM k),
cells AS (
    SELECT p.local_datetime, u.unit, coalesce(k.q, 0.0) AS q
    FROM periods p CROSS JOIN units u
    LEFT JOIN k ON k.local_datetime = p.local_datetime AND k.unit = u.unit
)
SELECT local_datetime, map_from_entries(list((unit, q) ORDER BY unit)) AS unit_quantity
FROM cells GROUP BY local_datetime
"""

MARKET_SQL = {
    "market_results_by_service": MARKET_RESULTS_BY_SERVICE_SQL,
    "prepare_auction": PREPARE_AUCTION_SQL,
    "prepare_day_ahead": PREPARE_DAY_AHEAD_SQL,
    "generation_latest_revision": GENERATION_LATEST_REVISION_SQL,
}

AUCTION_DAILY_SUMMARY_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM auction_results)
SELECT service, CAST(efa_date AS DATE) AS efa_date, count(*) AS n_blocks,
       sum(cleared_volume) AS cleared_volume_total,
       sum(CASE WHEN clearing_price IS NOT NULL THEN cleared_volume * clearing_price END)
         / nullif(sum(CASE WHEN clearing_price IS NOT NULL THEN cleared_volume END), 0) AS clearing_price_vwap
FROM r GROUP BY service, CAST(efa_date AS DATE)
"""
MARKET_SQL["auction_daily_summary"] = AUCTION_DAILY_SUMMARY_SQL
