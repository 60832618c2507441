"""Reference SQL (DuckDB dialect) stating what the contract jobs return.

The tabulations here expand every contract into every day or hour it covers, the
brute-force reading of the definitions, to check the sweep-line jobs.
"""

from gridspark.plans.frequency_sql import SYSTEM_FEED_CTE

_RESPONSES = ("primary_response_0_2hz_mw", "primary_response_0_5hz_mw", "primary_response_0_8hz_mw",
              "secondary_response_0_2hz_mw", "secondary_response_0_5hz_mw",
              "high_response_0_2hz_mw", "high_response_0_5hz_mw")

_LEDGER = r"""
ledger AS (
    SELECT 'FFR' AS source, tender_ref, status, company_name, tendered_unit AS bmu_unit_id,
           CAST(coalesce(
               CASE WHEN regexp_full_match(trim(start_date), '\d{1,2}/\d{1,2}/\d{4}')
                    THEN CAST(try_strptime(trim(start_date), '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(trim(start_date), '\d{1,7}')
                    THEN DATE '1899-12-30' + CAST(trim(start_date) AS INTEGER) END) AS TIMESTAMP) AS start_ts,
           CAST(coalesce(
               CASE WHEN regexp_full_match(trim(end_date), '\d{1,2}/\d{1,2}/\d{4}')
                    THEN CAST(try_strptime(trim(end_date), '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(trim(end_date), '\d{1,7}')
                    THEN DATE '1899-12-30' + CAST(trim(end_date) AS INTEGER) END) AS TIMESTAMP) AS end_ts,
           source_file AS filename, 'FFR' AS service,
           {responses}, CAST(NULL AS DOUBLE) AS dc_volume
    FROM tender_reports WHERE start_date IS NOT NULL
    UNION ALL
    SELECT 'DC', NULL, 'Accepted', company, unit_name, delivery_start, delivery_end, NULL, service,
           {nulls}, cleared_volume
    FROM dc_awards
),
contracts AS (SELECT * FROM ledger WHERE start_ts IS NOT NULL)
""".replace("{responses}", ", ".join(_RESPONSES)).replace(
    "{nulls}", ", ".join("CAST(NULL AS DOUBLE)" for _ in _RESPONSES))

CONTRACT_LEDGER_SQL = "WITH " + _LEDGER + "SELECT * FROM contracts"

_SERVICES = ("FFR", "DCL", "DCH", "DML", "DMH", "DRL", "DRH")
_PIVOT = ", ".join(
    f"CASE WHEN count(*) FILTER (WHERE service = '{s}') > 0 "
    f"THEN count(*) FILTER (WHERE service = '{s}') END AS {s}" for s in _SERVICES)

CONTRACT_DAILY_COUNTS_SQL = "WITH " + _LEDGER + r""",
v AS (SELECT * FROM contracts WHERE start_ts <= end_ts),
days AS (
    SELECT service, CAST(unnest(generate_series(start_ts, end_ts, INTERVAL '1 day')) AS DATE) AS date
    FROM v
)
SELECT date, """ + _PIVOT + " FROM days GROUP BY date"

CONTRACT_HOURLY_COUNTS_SQL = "WITH " + _LEDGER + r""",
v AS (SELECT * FROM contracts WHERE start_ts <= end_ts),
hours AS (
    SELECT service, unnest(generate_series(start_ts, end_ts, INTERVAL '1 hour')) AS hour FROM v
)
SELECT hour, """ + _PIVOT + " FROM hours GROUP BY hour"

CONTRACT_DAILY_VOLUME_SQL = "WITH " + _LEDGER + r""",
acc AS (SELECT * FROM contracts WHERE status = 'Accepted'),
spine AS (
    SELECT CAST(unnest(generate_series(DATE '2021-07-01', DATE '2023-12-31', INTERVAL '1 day')) AS DATE) AS date
)
SELECT s.date, """ + ", ".join(
    f"coalesce(sum(coalesce(a.{c}, 0.0)), 0.0) AS {c}" for c in (*_RESPONSES, "dc_volume")) + r"""
FROM spine s LEFT JOIN acc a ON a.start_ts <= CAST(s.date AS TIMESTAMP) AND CAST(s.date AS TIMESTAMP) <= a.end_ts
GROUP BY s.date
"""

UNIT_TENDERS_SQL = "SELECT * FROM tender_reports WHERE tendered_unit = 'E_HLDN-1'"

AWARD_RESPONSE_ENERGY_SQL = "WITH " + SYSTEM_FEED_CTE + r""",
once AS (
    SELECT DISTINCT award_id, unit_name, service, cleared_volume,
           timezone('UTC', timezone('Europe/London', delivery_start)) AS s,
           timezone('UTC', timezone('Europe/London', delivery_end)) AS e
    FROM dc_awards
),
seconds AS (
    SELECT once.*, dtm, CASE WHEN service LIKE '%L' THEN 1 ELSE -1 END AS side,
           CASE WHEN service LIKE '%L' THEN 1 ELSE -1 END * CAST(f_dec - 50 AS DOUBLE) AS d
    FROM once LEFT JOIN system_feed ON dtm >= s AND dtm < e
)
SELECT award_id, unit_name, service, count(dtm) AS seconds_read,
    coalesce(sum(side * CASE
        WHEN service LIKE 'DC_' THEN CASE WHEN d <= -0.5 THEN 100 WHEN d <= -0.2 THEN -316.7 * d - 58.3
                                          WHEN d <= -0.015 THEN -27 * d - 0.4 ELSE 0 END
        WHEN service LIKE 'DM_' THEN CASE WHEN d <= -0.2 THEN 100 WHEN d <= -0.1 THEN -950 * d - 90
                                          WHEN d <= -0.015 THEN -58.82 * d - 0.882 ELSE 0 END
        ELSE CASE WHEN d <= -0.2 THEN 100 WHEN d <= -0.015 THEN -540.541 * d - 8.1081 ELSE 0 END
    END), 0) / 100 * any_value(cleared_volume) / 3600 AS response_mwh
FROM seconds GROUP BY award_id, unit_name, service
"""

COMPANY_AWARD_REVENUE_SQL = r"""
WITH once AS (SELECT DISTINCT * FROM dc_awards),
earned AS (
    SELECT CAST(date_trunc('month', delivery_start) AS DATE) AS month, service, lower(trim(company)) AS company,
           coalesce(cleared_volume * (epoch(delivery_end) - epoch(delivery_start)) / 3600, 0) AS mwh, clearing_price
    FROM once
),
totals AS (
    SELECT month, service, company, count(*) AS awards, sum(mwh) AS mw_hours, sum(mwh * clearing_price) AS revenue_gbp
    FROM earned GROUP BY ALL
)
SELECT *, revenue_gbp / nullif(sum(revenue_gbp) OVER (PARTITION BY month, service), 0) AS revenue_share FROM totals
"""

CONTRACTS_SQL = {
    "contract_ledger": CONTRACT_LEDGER_SQL,
    "contract_daily_counts": CONTRACT_DAILY_COUNTS_SQL,
    "contract_hourly_counts": CONTRACT_HOURLY_COUNTS_SQL,
    "contract_daily_volume": CONTRACT_DAILY_VOLUME_SQL,
    "unit_tenders": UNIT_TENDERS_SQL,
    "award_response_energy": AWARD_RESPONSE_ENERGY_SQL,
    "company_award_revenue": COMPANY_AWARD_REVENUE_SQL,
}
