-- fact money in full load: DuckDB statement of the expected rows.
WITH
{fact}
SELECT * FROM fact
