-- tag policy columns: DuckDB statement of the expected rows.
SELECT CustomerID, CountryCode, Segment, UpdateDate FROM customer_profiles
