-- Daily bars minus 2025-03-03 and 2025-03-04 for UPCoM symbols and KXT (DuckDB).
SELECT * FROM daily_bars
WHERE NOT (CAST(time AS DATE) IN (DATE '2025-03-03', DATE '2025-03-04')
           AND symbol IN (SELECT symbol FROM listings WHERE exchange = 'upcom_stock' UNION SELECT 'KXT'))
