-- Daily bars for which 'volume < 100000 OR close > 60' is not true (DuckDB).
SELECT * FROM daily_bars WHERE NOT coalesce(volume < 100000 OR close > 60, false)
