-- One corporate action per (symbol, ex_date): the latest inserted (DuckDB).
WITH current AS (
    SELECT * FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY inserted_at DESC) = 1
)
SELECT * FROM current
