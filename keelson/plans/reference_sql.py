"""DuckDB reference SQL for the jobs in this package."""

# Days of 2024-01-08 to 2024-01-16 without a complete load, with the status of their latest attempt.
PENDING_DAYS = """
WITH days AS (SELECT CAST(d AS DATE) AS ais_date
              FROM generate_series(DATE '2024-01-08', DATE '2024-01-16', INTERVAL 1 DAY) t(d)),
per AS (SELECT ais_date, bool_or(status = 'complete') AS done, arg_max(status, load_id) AS last_status
        FROM load_log GROUP BY ais_date)
SELECT d.ais_date, strftime(d.ais_date, 'AIS_%Y_%m_%d.zip') AS zip_name, p.last_status
FROM days d LEFT JOIN per p USING (ais_date) WHERE NOT coalesce(p.done, false)
"""
