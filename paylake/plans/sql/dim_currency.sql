-- dim currency: DuckDB statement of the expected rows.
WITH
dim_currency AS (
  SELECT coalesce(u.Currency, k.CurrencyCode) AS CurrencyCode, k.CurrencyName, k.Region, k.MinorUnits,
         u.Currency IS NOT NULL AS in_transactions
  FROM (SELECT DISTINCT Currency FROM (SELECT Currency FROM card_money_in UNION ALL SELECT Currency FROM account_money_in) WHERE Currency IS NOT NULL) u
  FULL OUTER JOIN currency_codes k ON k.CurrencyCode = u.Currency
)
SELECT * FROM dim_currency
