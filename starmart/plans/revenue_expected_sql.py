"""SQL stating the expected results of the payment jobs, for checking them on another engine.

Standalone DuckDB queries over the raw ``payment`` table.  The repaired amount
is the trimmed text as DECIMAL(10,2) when it is a plain decimal number; the
payment time is the local time minus the written hour offset, NULL unless
the text has the full ``yyyy-MM-dd HH:mm:ss[.ffffff]±HH`` form and a real date.
"""

_TS = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?)([+-]\d{2})$"

_REPAIRED = rf"""
repaired AS (
  SELECT payment_id, customer_id, staff_id, rental_id,
         CASE WHEN regexp_matches(trim(amount), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN CAST(trim(amount) AS DECIMAL(10,2)) END AS amount,
         CASE WHEN regexp_matches(payment_date, '{_TS}')
              THEN try_strptime(regexp_extract(payment_date, '{_TS}', 1),
                                ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
                   - to_hours(CAST(regexp_extract(payment_date, '{_TS}', 3) AS INTEGER))
         END AS paid_at
  FROM payment
)"""

REPAIR_PAYMENT_TYPES_SQL = f"WITH {_REPAIRED} SELECT * FROM repaired"

PAYMENT_MONTH_SQL = f"WITH {_REPAIRED} SELECT payment_id, paid_at, CAST(month(paid_at) AS INTEGER) AS month FROM repaired"

MONTHLY_REVENUE_SQL = f"""WITH {_REPAIRED}
SELECT CAST(month(paid_at) AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
       count(*) AS payments
FROM repaired GROUP BY 1"""

MONTHLY_REVENUE_TYPED_SQL = r"""
WITH typed AS (
  SELECT CASE WHEN regexp_matches(trim(amount), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(amount) AS DOUBLE) END AS amount,
         CASE WHEN regexp_matches(substr(payment_date, 1, 10), '^\d{4}-\d{2}-\d{2}$')
              THEN CAST(try_strptime(substr(payment_date, 1, 10), '%Y-%m-%d') AS DATE) END AS payment_date
  FROM payment
)
SELECT CAST(month(payment_date) AS INTEGER) AS month,
       CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS revenue, count(*) AS payments
FROM typed GROUP BY 1"""

SQL_OVER_VIEW_SQL = f"""WITH {_REPAIRED}
SELECT staff_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM repaired GROUP BY staff_id"""

REVENUE_RUNNING_BY_DAY_SQL = f"""WITH {_REPAIRED},
daily AS (
  SELECT CAST(paid_at AS DATE) AS pay_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue
  FROM repaired WHERE paid_at IS NOT NULL GROUP BY 1
)
SELECT pay_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY pay_date) AS DECIMAL(20,2)) AS cumulative_revenue
FROM daily"""

TOP_CUSTOMERS_BY_MONTH_SQL = f"""WITH {_REPAIRED},
per_customer AS (
  SELECT CAST(month(paid_at) AS INTEGER) AS month, customer_id,
         CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
  FROM repaired WHERE paid_at IS NOT NULL AND amount IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank
  FROM per_customer
)
SELECT month, rank, customer_id, revenue FROM ranked WHERE rank <= 5"""

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM payment"
