-- A copy of the corporate actions, every row kept (DuckDB).
SELECT * FROM corporate_actions
