pooled AS (
  SELECT TransactionID, CustomerID, CAST(TransactionDate AS DATE) AS TransactionDate, Currency, Amount,
         CompanyID, CompanyCategory, UpdateDate, 'CARD' AS Transaction_Source
  FROM card_money_in WHERE UpdateDate IS NOT NULL
  UNION ALL
  SELECT TransactionID, CustomerID, CAST(TransactionDate AS DATE), Currency, Amount,
         CompanyID, CompanyCategory, UpdateDate, 'ACCOUNT'
  FROM account_money_in WHERE UpdateDate IS NOT NULL
),
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY UpdateDate DESC,
      Transaction_Source ASC NULLS FIRST, Amount ASC NULLS FIRST, CustomerID ASC NULLS FIRST,
      CompanyID ASC NULLS FIRST, CompanyCategory ASC NULLS FIRST, Currency ASC NULLS FIRST,
      TransactionDate ASC NULLS FIRST) AS rn
    FROM pooled) WHERE rn = 1
),
det AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TransactionID, TransactionMethod, In_fee, UpdateDate,
      row_number() OVER (PARTITION BY TransactionID ORDER BY UpdateDate DESC,
        TransactionMethod ASC NULLS FIRST, In_fee ASC NULLS FIRST) AS rn
    FROM money_in_details WHERE UpdateDate IS NOT NULL) WHERE rn = 1
),
usd_rates AS (
  SELECT CurrencyFrom, Rate_Date, Rate FROM (
    SELECT CurrencyFrom, CAST("Date" AS DATE) AS Rate_Date, Rate,
      row_number() OVER (PARTITION BY CurrencyFrom, CAST("Date" AS DATE) ORDER BY "Date" DESC, Rate DESC NULLS LAST) AS rn
    FROM currency_rates WHERE CurrencyTo = 'USD') WHERE rn = 1
),
asof_day AS (
  SELECT b.TransactionID, max(r.Rate_Date) AS Rate_Date
  FROM base b JOIN usd_rates r ON r.CurrencyFrom = b.Currency AND r.Rate_Date <= b.TransactionDate
  GROUP BY b.TransactionID
),
conv AS (
  SELECT b.*, d.TransactionMethod, d.In_fee, a.Rate_Date, r.Rate,
    CASE WHEN b.Currency = 'USD' THEN CAST(b.Amount AS DECIMAL(38,4))
         ELSE round(CAST(b.Amount AS DECIMAL(28,4)) * r.Rate, 4) END AS wide
  FROM base b
  LEFT JOIN det d USING (TransactionID)
  LEFT JOIN asof_day a USING (TransactionID)
  LEFT JOIN usd_rates r ON r.CurrencyFrom = b.Currency AND r.Rate_Date = a.Rate_Date
),
transformed AS (
  SELECT TransactionID, Transaction_Source,
    CAST(strftime(TransactionDate, '%Y%m%d') AS INTEGER) AS TransactionDate_SK,
    CustomerID, CompanyID, CompanyCategory, TransactionMethod, Currency, Amount,
    In_fee AS In_Fee,
    CASE WHEN abs(wide) < 100000000000000 THEN CAST(wide AS DECIMAL(18,4)) END AS Amount_USD,
    CASE WHEN Currency = 'USD' THEN CAST(1 AS DECIMAL(18,6)) ELSE Rate END AS Exchange_Rate_Used,
    CASE WHEN Currency = 'USD' THEN TransactionDate ELSE Rate_Date END AS Exchange_Rate_Date,
    UpdateDate,
    list_sort(list_filter([
      CASE WHEN CustomerID IS NULL THEN 'not_null_customer' END,
      CASE WHEN CompanyID IS NULL THEN 'not_null_company' END,
      CASE WHEN Currency IS NULL THEN 'not_null_currency' END,
      CASE WHEN Amount IS NULL THEN 'not_null_amount' END,
      CASE WHEN length(TransactionID) > 50 THEN 'len_transaction_id' END,
      CASE WHEN length(CustomerID) > 50 THEN 'len_customer_id' END,
      CASE WHEN length(CompanyID) > 50 THEN 'len_company_id' END,
      CASE WHEN length(TransactionMethod) > 50 THEN 'len_method' END,
      CASE WHEN length(CompanyCategory) > 100 THEN 'len_category' END,
      CASE WHEN length(Currency) <> 3 THEN 'len_currency' END,
      CASE WHEN abs(wide) >= 100000000000000 THEN 'overflow_amount_usd' END
    ], lambda x: x IS NOT NULL)) AS failed_rules
  FROM conv
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY TransactionID) AS BIGINT) AS Fact_MoneyIn_SK,
    TransactionID, Transaction_Source, TransactionDate_SK, CustomerID, CompanyID, CompanyCategory,
    TransactionMethod, Currency, Amount, In_Fee, Amount_USD, Exchange_Rate_Used, Exchange_Rate_Date,
    UpdateDate, TIMESTAMP '2025-01-01 00:00:00' AS ETL_Load_Timestamp, 'b1' AS ETL_Batch_ID
  FROM transformed WHERE len(failed_rules) = 0
)
