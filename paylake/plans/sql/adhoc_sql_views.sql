-- adhoc sql views: DuckDB statement of the expected rows.
WITH
{fact}
SELECT CompanyID, count(*) AS n FROM fact WHERE Currency = 'EUR' GROUP BY CompanyID
