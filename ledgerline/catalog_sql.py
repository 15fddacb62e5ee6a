"""Reference SQL for the catalog's reports, in DuckDB's dialect.

Each constant states what one report returns, over views named after the
tables (``invoice_lines``, ``invoice_line_revisions``, ``category_codes``). The
tests run them in DuckDB and compare with the Spark reports. Money is summed
exactly (as decimals) with NaN kept, as ``ledgerline.functions.sums`` does.
"""

from __future__ import annotations


def _sum(c: str) -> str:
    # NaN is detected from the plain double sum: after a filter such as
    # ``sale_dollars > 0`` DuckDB's range statistics fold ``isnan(sale_dollars)``
    # to false although NaN rows pass. TRY_CAST turns NaN into null, so the
    # decimal sum sees finite values only.
    return f"CASE WHEN isnan(SUM({c})) THEN 'NaN'::DOUBLE ELSE SUM(TRY_CAST({c} AS DECIMAL(38,6)))::DOUBLE END"


BRONZE_CTE = """bronze AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
  FROM invoice_lines
)"""

GOLD_CTE = BRONZE_CTE + """,
gold AS (
  SELECT *,
         CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
         CAST(quarter(date) AS INTEGER) AS quarter,
         CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
         sale_dollars / NULLIF(bottles_sold, 0) AS price_per_bottle,
         volume_sold_liters / NULLIF(bottles_sold, 0) AS volume_per_bottle
  FROM (SELECT DISTINCT * FROM bronze
        WHERE sale_dollars > 0 AND bottles_sold > 0 AND volume_sold_liters > 0)
)"""

VALID = "sale_dollars > 0 AND bottles_sold > 0 AND volume_sold_liters > 0"

LINE_COLUMNS_SQL = (
    "invoice_line_id, date, store_number, store_name, address, city, zip_code, store_location, county, "
    "category, category_name, vendor_number, vendor_name, item_number, item_description, pack, "
    "bottle_volume_ml, state_bottle_cost, state_bottle_retail, bottles_sold, sale_dollars, "
    "volume_sold_liters, volume_sold_gallons"
)

TOP_CATEGORIES_SQL = f"""
SELECT category, {_sum('sale_dollars')} AS sales, COUNT(*) AS tx
FROM invoice_lines GROUP BY category
ORDER BY sales DESC NULLS LAST, category ASC NULLS LAST LIMIT 10
"""

TOP_STORES_SQL = f"""
SELECT store_number, city, {_sum('sale_dollars')} AS sales
FROM invoice_lines GROUP BY store_number, city
ORDER BY sales DESC NULLS LAST, store_number ASC NULLS LAST, city ASC NULLS LAST LIMIT 10
"""

CATEGORY_TOTALS_SQL = f"""
SELECT category, {_sum('sale_dollars')} AS sales, COUNT(*) AS tx FROM invoice_lines GROUP BY category
"""

STORE_CITY_TOTALS_SQL = f"""
SELECT store_number, city, {_sum('sale_dollars')} AS sales, COUNT(*) AS tx
FROM invoice_lines GROUP BY store_number, city
"""

MONTHLY_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, {_sum('sale_dollars')} AS sales, COUNT(*) AS tx
FROM invoice_lines GROUP BY 1
"""

RECENT_MONTHS_SQL = f"""
SELECT * FROM (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, {_sum('sale_dollars')} AS sales
  FROM invoice_lines WHERE date IS NOT NULL GROUP BY 1 ORDER BY month DESC LIMIT 36
) ORDER BY month
"""

LATEST_ROWS_SQL = """
SELECT date, store_number, city, category, item_number, sale_dollars, bottles_sold
FROM invoice_lines
ORDER BY date DESC NULLS LAST, store_number ASC NULLS LAST, item_number ASC NULLS LAST,
         category ASC NULLS LAST, city ASC NULLS LAST, sale_dollars ASC NULLS LAST,
         bottles_sold ASC NULLS LAST
LIMIT 5
"""

COMPLETENESS_SQL = """
WITH c AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE sale_dollars IS NULL) AS s,
         COUNT(*) FILTER (WHERE category IS NULL) AS k,
         COUNT(*) FILTER (WHERE city IS NULL) AS t
  FROM invoice_lines
), r AS (
  SELECT 'sale_dollars' AS field, s AS null_count, n FROM c UNION ALL
  SELECT 'category', k, n FROM c UNION ALL
  SELECT 'city', t, n FROM c UNION ALL
  SELECT 'total', s + k + t, n FROM c
)
SELECT field, CAST(null_count AS BIGINT) AS null_count,
       100.0 * null_count / NULLIF(n, 0) AS null_percentage,
       100.0 - 100.0 * null_count / NULLIF(n, 0) AS complete_percentage
FROM r
"""

RANKED_TOP_CATEGORIES_SQL = f"""
WITH t AS ({TOP_CATEGORIES_SQL}), r AS (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
         category, sales, tx, false AS is_total FROM t
)
SELECT * FROM r
UNION ALL
SELECT NULL, NULL, SUM(sales), CAST(COALESCE(SUM(tx), 0) AS BIGINT), true FROM t
"""

DATE_SPAN_SQL = """
SELECT MIN(date) AS min_date, MAX(date) AS max_date,
       round(date_diff('day', MIN(date), MAX(date)) / 365.25, 1) AS span_years
FROM invoice_lines
"""

PROFILE_COUNTS_SQL = """
SELECT COUNT(*) AS row_count, MIN(date) AS min_date, MAX(date) AS max_date,
       COUNT(DISTINCT store_number) AS stores, COUNT(DISTINCT city) AS cities,
       COUNT(DISTINCT item_number) AS items, COUNT(DISTINCT category) AS categories,
       COUNT(*) FILTER (WHERE sale_dollars IS NULL) AS sale_nulls,
       COUNT(*) FILTER (WHERE category IS NULL) AS cat_nulls,
       COUNT(*) FILTER (WHERE city IS NULL) AS city_nulls
FROM {table}
"""

CALENDAR_FEATURES_SQL = """
SELECT invoice_line_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CAST(date_trunc('month', date) AS DATE) AS month_start
FROM invoice_lines
"""

UNIT_RATIOS_SQL = """
SELECT invoice_line_id, sale_dollars, bottles_sold, volume_sold_liters,
       sale_dollars / NULLIF(bottles_sold, 0) AS price_per_bottle,
       volume_sold_liters / NULLIF(bottles_sold, 0) AS volume_per_bottle
FROM invoice_lines
"""

KEEP_VALID_SQL = f"SELECT * FROM invoice_lines WHERE {VALID}"

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM invoice_lines"

INVALID_ROWS_QUARANTINE_SQL = f"""
SELECT *, list_filter([
    CASE WHEN sale_dollars IS NULL OR NOT sale_dollars > 0 THEN 'sale_dollars' END,
    CASE WHEN bottles_sold IS NULL OR NOT bottles_sold > 0 THEN 'bottles_sold' END,
    CASE WHEN volume_sold_liters IS NULL OR NOT volume_sold_liters > 0 THEN 'volume_sold_liters' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM invoice_lines WHERE NOT ({VALID}) OR sale_dollars IS NULL OR bottles_sold IS NULL OR volume_sold_liters IS NULL
"""

REMOVAL_BREAKDOWN_SQL = f"""
WITH f AS (
  SELECT COUNT(*) AS records_read,
         COUNT(*) FILTER (WHERE sale_dollars IS NULL OR NOT sale_dollars > 0) AS bad_sale_dollars,
         COUNT(*) FILTER (WHERE bottles_sold IS NULL OR NOT bottles_sold > 0) AS bad_bottles_sold,
         COUNT(*) FILTER (WHERE volume_sold_liters IS NULL OR NOT volume_sold_liters > 0) AS bad_volume,
         COUNT(*) FILTER (WHERE NOT COALESCE({VALID}, false)) AS invalid_rows
  FROM invoice_lines
), d AS (SELECT COUNT(*) AS records_cleaned FROM (SELECT DISTINCT * FROM invoice_lines WHERE {VALID}))
SELECT records_read, bad_sale_dollars, bad_bottles_sold, bad_volume, invalid_rows,
       records_read - invalid_rows - records_cleaned AS duplicates_removed, records_cleaned
FROM f, d
"""

RESTATED_LINES_SQL = """
WITH v AS (SELECT invoice_line_id, COUNT(*) AS copies FROM invoice_lines GROUP BY ALL_COLUMNS)
SELECT invoice_line_id, COUNT(*) AS versions, SUM(copies)::BIGINT AS rows
FROM v GROUP BY invoice_line_id HAVING COUNT(*) >= 2
""".replace(
    "GROUP BY ALL_COLUMNS", "GROUP BY " + LINE_COLUMNS_SQL
)

STORE_MULTI_CITY_SQL = """
SELECT store_number, list_sort(list(c)) AS cities, COUNT(*) AS city_count
FROM (SELECT DISTINCT store_number, upper(trim(city)) AS c FROM invoice_lines WHERE city IS NOT NULL)
GROUP BY store_number HAVING COUNT(*) >= 2
"""

STORE_HISTORY_SQL = """
WITH counts AS (
  SELECT store_number, date, upper(trim(store_name)) AS store_name, upper(trim(address)) AS address, upper(trim(city)) AS city, COUNT(*) AS n
  FROM invoice_lines WHERE date IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL GROUP BY ALL
), days AS (
  SELECT * EXCLUDE n FROM counts
  QUALIFY row_number() OVER (PARTITION BY store_number, date ORDER BY n DESC, store_name, address, city) = 1
), marked AS (
  SELECT *, (store_name, address, city) IS DISTINCT FROM lag((store_name, address, city)) OVER (PARTITION BY store_number ORDER BY date) AS starts
  FROM days
), runs AS (
  SELECT *, SUM(starts::INT) OVER (PARTITION BY store_number ORDER BY date) AS run FROM marked
), periods AS (
  SELECT store_number, MIN(date) AS valid_from, store_name, address, city, COUNT(*) AS days
  FROM runs GROUP BY store_number, run, store_name, address, city
)
SELECT store_number, valid_from, lead(valid_from) OVER (PARTITION BY store_number ORDER BY valid_from) - 1 AS valid_to,
       store_name, address, city, days
FROM periods
"""

CITY_SPELLING_VARIANTS_SQL = """
SELECT upper(trim(city)) AS city_key, list_sort(list(city)) AS spellings, SUM(n)::BIGINT AS rows
FROM (SELECT city, COUNT(*) AS n FROM invoice_lines WHERE city IS NOT NULL GROUP BY city)
GROUP BY 1 HAVING COUNT(*) >= 2
"""

CATEGORY_CODE_CHECK_SQL = """
WITH s AS (
  SELECT category, COUNT(*) AS rows FROM invoice_lines WHERE category IS NOT NULL GROUP BY category
), u AS (
  SELECT * FROM s WHERE category NOT IN (SELECT category FROM category_codes)
)
SELECT u.category, regexp_replace(trim(u.category), '\\.0$', '') AS normalized,
       c.category IS NOT NULL AS known, c.retired, u.rows
FROM u LEFT JOIN category_codes c ON regexp_replace(trim(u.category), '\\.0$', '') = c.category
"""

GOLD_TOP_CATEGORIES_SQL = f"""
WITH {GOLD_CTE}
SELECT category, {_sum('sale_dollars')} AS sales, COUNT(*) AS tx FROM gold GROUP BY category
ORDER BY sales DESC NULLS LAST, category ASC NULLS LAST LIMIT 10
"""

GOLD_TOP_STORES_SQL = f"""
WITH {GOLD_CTE}
SELECT store_number, city, {_sum('sale_dollars')} AS sales FROM gold GROUP BY store_number, city
ORDER BY sales DESC NULLS LAST, store_number ASC NULLS LAST, city ASC NULLS LAST LIMIT 10
"""

GOLD_MONTHLY_TOTALS_SQL = f"""
WITH {GOLD_CTE}
SELECT year, month, {_sum('sale_dollars')} AS sales, COUNT(*) AS tx, SUM(bottles_sold)::BIGINT AS bottles
FROM gold GROUP BY year, month
"""

GOLD_SUMMARY_SQL = f"""
WITH {GOLD_CTE}
SELECT COUNT(*) AS gold_rows, COUNT(*) FILTER (WHERE date IS NULL) AS null_date_rows,
       COUNT(*) FILTER (WHERE is_weekend = 1) AS weekend_rows,
       COUNT(*) FILTER (WHERE year >= 2022) AS rows_since_2022,
       MIN(date) AS min_date, MAX(date) AS max_date,
       {_sum('sale_dollars')} AS total_sales, SUM(bottles_sold)::BIGINT AS total_bottles
FROM gold
"""

WEEKDAY_TOTALS_SQL = f"""
WITH {GOLD_CTE}
SELECT day_of_week, CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
       {_sum('sale_dollars')} AS sales, COUNT(*) AS tx, ({_sum('sale_dollars')}) / COUNT(*) AS avg_sale
FROM gold GROUP BY day_of_week
"""

QUARTERLY_TOTALS_SQL = f"""
WITH {GOLD_CTE}
SELECT year, quarter, {_sum('sale_dollars')} AS sales, COUNT(*) AS tx FROM gold GROUP BY year, quarter
"""

YEARLY_TOTALS_SQL = f"""
WITH {GOLD_CTE}, y AS (
  SELECT year, {_sum('sale_dollars')} AS sales, COUNT(*) AS tx FROM gold WHERE year IS NOT NULL GROUP BY year
)
SELECT y.year, y.sales, y.tx,
       CASE WHEN p.sales IS NOT NULL AND p.sales <> 0 THEN (y.sales - p.sales) / p.sales END AS growth
FROM y LEFT JOIN y p ON p.year = y.year - 1
"""

CATEGORY_UNIT_PRICES_SQL = f"""
WITH {GOLD_CTE}
SELECT category, AVG(price_per_bottle) AS avg_price,
       COALESCE(MIN(price_per_bottle) FILTER (WHERE NOT isnan(price_per_bottle)), MIN(price_per_bottle)) AS min_price,
       MAX(price_per_bottle) AS max_price, SUM(bottles_sold)::BIGINT AS bottles, {_sum('sale_dollars')} AS sales
FROM gold GROUP BY category
"""

TOP_ITEMS_SQL = f"""
WITH {GOLD_CTE}
SELECT item_number, {_sum('sale_dollars')} AS sales, SUM(bottles_sold)::BIGINT AS bottles, COUNT(*) AS tx
FROM gold GROUP BY item_number
ORDER BY sales DESC NULLS LAST, item_number ASC NULLS LAST LIMIT 10
"""

MONTHLY_CATEGORY_TOTALS_SQL = f"""
WITH {GOLD_CTE}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, category, {_sum('sale_dollars')} AS sales,
       SUM(bottles_sold)::BIGINT AS bottles, COUNT(*) AS tx
FROM gold WHERE date IS NOT NULL GROUP BY 1, 2
"""

STORE_ITEM_DAILY_TOTALS_SQL = f"""
WITH {GOLD_CTE}
SELECT store_number, item_number, date, {_sum('sale_dollars')} AS sales, SUM(bottles_sold)::BIGINT AS bottles,
       {_sum('volume_sold_liters')} AS liters, COUNT(*) AS lines
FROM gold GROUP BY store_number, item_number, date
"""

LARGE_TICKET_SHARE_SQL = f"""
WITH {GOLD_CTE}
SELECT year, month, COUNT(*) AS lines, COUNT(*) FILTER (WHERE sale_dollars > 300) AS large_lines,
       COUNT(*) FILTER (WHERE sale_dollars > 300) / COUNT(*) AS share
FROM gold GROUP BY year, month
"""

FAMILY_TOTALS_SQL = f"""
WITH {GOLD_CTE}, g AS (
  SELECT sale_dollars, regexp_replace(trim(category), '\\.0$', '') AS code FROM gold
)
SELECT c.family, {_sum('g.sale_dollars')} AS sales, COUNT(*) AS tx, COUNT(DISTINCT g.code) AS categories
FROM g LEFT JOIN category_codes c ON g.code = c.category GROUP BY c.family
"""

GOLD_SINCE_YEAR_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold WHERE year >= 2022"

BUILD_GOLD_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold"

BUILD_BRONZE_SQL = f"WITH {BRONZE_CTE} SELECT * FROM bronze"

CLEANING_AUDIT_SQL = f"""
WITH {BRONZE_CTE}, c AS (
  SELECT (SELECT COUNT(*) FROM bronze) AS records_read,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze WHERE {VALID})) AS records_cleaned
)
SELECT records_read, records_cleaned, records_read - records_cleaned AS records_removed,
       round(100.0 * (records_read - records_cleaned) / NULLIF(records_read, 0), 2) AS removal_percentage,
       ['day_of_week', 'quarter', 'is_weekend', 'price_per_bottle', 'volume_per_bottle'] AS features_added
FROM c
"""

CLEANING_AUDIT_BY_MONTH_SQL = f"""
WITH {BRONZE_CTE},
r AS (SELECT year, month, COUNT(*) AS records_read FROM bronze GROUP BY year, month),
k AS (SELECT year, month, COUNT(*) AS records_cleaned
      FROM (SELECT DISTINCT * FROM bronze WHERE {VALID}) GROUP BY year, month)
SELECT r.year, r.month, r.records_read, COALESCE(k.records_cleaned, 0) AS records_cleaned,
       r.records_read - COALESCE(k.records_cleaned, 0) AS records_removed,
       round(100.0 * (r.records_read - COALESCE(k.records_cleaned, 0)) / r.records_read, 2) AS removal_percentage
FROM r LEFT JOIN k ON r.year IS NOT DISTINCT FROM k.year AND r.month IS NOT DISTINCT FROM k.month
"""

KEYED_SPLIT_SQL = f"""
WITH {GOLD_CTE}
SELECT invoice_line_id, date, sale_dollars,
       ('0x' || substr(md5('42:' || invoice_line_id), 1, 8))::BIGINT % 100 < 80 AS is_train
FROM gold
WHERE bottles_sold IS NOT NULL AND NOT isnan(volume_sold_liters) AND day_of_week IS NOT NULL
  AND quarter IS NOT NULL AND is_weekend IS NOT NULL AND price_per_bottle IS NOT NULL
  AND NOT isnan(price_per_bottle) AND volume_per_bottle IS NOT NULL AND NOT isnan(volume_per_bottle)
"""

SPLIT_COUNTS_SQL = f"""
WITH s AS ({KEYED_SPLIT_SQL})
SELECT COUNT(*) FILTER (WHERE is_train) AS train_records, COUNT(*) FILTER (WHERE NOT is_train) AS test_records FROM s
"""


def gold_cte(source: str, name: str = "gold") -> str:
    """Gold rules over any relation with the 23 line columns."""
    return f"""{name}_bronze AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM {source}
),
{name} AS (
  SELECT *,
         CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
         CAST(quarter(date) AS INTEGER) AS quarter,
         CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
         sale_dollars / NULLIF(bottles_sold, 0) AS price_per_bottle,
         volume_sold_liters / NULLIF(bottles_sold, 0) AS volume_per_bottle
  FROM (SELECT DISTINCT * FROM {name}_bronze WHERE {VALID})
)"""


REVISION_CTES = """revs AS (
  SELECT * FROM invoice_line_revisions QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY delivered_at) = 1
),
last AS (
  SELECT *, lower(trim(change_kind)) AS kind FROM revs
  QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY delivered_at DESC, revision_id DESC) = 1
)"""

APPLY_REVISIONS_SQL = f"""
WITH {REVISION_CTES}
SELECT {LINE_COLUMNS_SQL}, CAST(NULL AS BIGINT) AS revision_id
FROM invoice_lines WHERE invoice_line_id NOT IN (SELECT invoice_line_id FROM last)
UNION ALL
SELECT {LINE_COLUMNS_SQL}, revision_id FROM last WHERE kind = 'upsert'
"""

MERGE_REVISIONS_INTO_GOLD_SQL = f"""
WITH {REVISION_CTES},
current_lines AS (
  SELECT {LINE_COLUMNS_SQL} FROM invoice_lines WHERE invoice_line_id NOT IN (SELECT invoice_line_id FROM last)
  UNION ALL
  SELECT {LINE_COLUMNS_SQL} FROM last WHERE kind = 'upsert'
),
{gold_cte('current_lines')}
SELECT * FROM gold
"""

REFRESH_GOLD_MONTHS_SQL = MERGE_REVISIONS_INTO_GOLD_SQL

REVISION_LAG_STATS_SQL = """
WITH revs AS (
  SELECT * FROM invoice_line_revisions QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY delivered_at) = 1
)
SELECT CAST(year(delivered_at) AS INTEGER) AS year, CAST(month(delivered_at) AS INTEGER) AS month,
       COUNT(*) AS changes,
       COUNT(*) FILTER (WHERE lower(trim(change_kind)) = 'upsert') AS upserts,
       COUNT(*) FILTER (WHERE lower(trim(change_kind)) = 'delete') AS deletes,
       CAST(MIN(date_diff('day', date, CAST(delivered_at AS DATE))) AS INTEGER) AS min_lag,
       CAST(MAX(date_diff('day', date, CAST(delivered_at AS DATE))) AS INTEGER) AS max_lag,
       AVG(date_diff('day', date, CAST(delivered_at AS DATE))) AS avg_lag,
       COUNT(*) FILTER (WHERE invoice_line_id NOT IN (SELECT invoice_line_id FROM invoice_lines)) AS new_lines
FROM revs GROUP BY 1, 2
"""

REVISION_COLUMNS_SQL = "revision_id, delivered_at, change_kind, " + LINE_COLUMNS_SQL

DISTINCT_REVISIONS_CTE = """revs AS (
  SELECT * FROM invoice_line_revisions QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY delivered_at) = 1
)"""

LAND_REVISIONS_SQL = f"""
WITH {DISTINCT_REVISIONS_CTE}
SELECT {REVISION_COLUMNS_SQL}, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM revs
"""

STREAM_DEDUPE_REVISIONS_SQL = f"WITH {DISTINCT_REVISIONS_CTE} SELECT {REVISION_COLUMNS_SQL} FROM revs"

VALID_UPSERTS_CTE = DISTINCT_REVISIONS_CTE + f""",
ups AS (SELECT * FROM revs WHERE lower(trim(change_kind)) = 'upsert' AND {VALID})"""

STREAM_MONTHLY_TOTALS_SQL = f"""
WITH {VALID_UPSERTS_CTE}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, {_sum('sale_dollars')} AS sales, COUNT(*) AS changes
FROM ups GROUP BY 1
"""

STREAM_DELIVERY_DAILY_COUNTS_SQL = f"""
WITH {DISTINCT_REVISIONS_CTE}
SELECT date_trunc('day', delivered_at) AS window_start,
       COUNT(*) FILTER (WHERE lower(trim(change_kind)) = 'upsert') AS upserts,
       COUNT(*) FILTER (WHERE lower(trim(change_kind)) = 'delete') AS deletes,
       COUNT(*) AS total
FROM revs GROUP BY 1
"""

STREAM_GOLD_LINES_SQL = f"""
WITH {VALID_UPSERTS_CTE}
SELECT revision_id, delivered_at, {LINE_COLUMNS_SQL},
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       sale_dollars / NULLIF(bottles_sold, 0) AS price_per_bottle,
       volume_sold_liters / NULLIF(bottles_sold, 0) AS volume_per_bottle
FROM ups
"""

VALIDATE_EXPORT_SQL = """
SELECT COUNT(*) AS source_records, COUNT(*) AS bronze_records, true AS counts_match, true AS files_readable,
       true AS schema_match, CAST([] AS VARCHAR[]) AS missing_columns, CAST([] AS VARCHAR[]) AS extra_columns,
       true AS passed
FROM invoice_lines
"""

COMPARE_GOLD_RUNS_SQL = f"""
WITH {GOLD_CTE}
SELECT COUNT(*) AS rows_a, COUNT(*) AS rows_b, CAST(0 AS BIGINT) AS only_in_a, CAST(0 AS BIGINT) AS only_in_b,
       true AS identical
FROM gold
"""

VENDOR_TOTALS_SQL = f"""
WITH {GOLD_CTE}
SELECT vendor_number, {_sum('sale_dollars')} AS sales, SUM(bottles_sold)::BIGINT AS bottles, COUNT(*) AS tx,
       COUNT(DISTINCT item_number) AS items
FROM gold GROUP BY vendor_number
"""

COUNTY_MONTH_TOTALS_SQL = f"""
WITH {GOLD_CTE}
SELECT county, CAST(date_trunc('month', date) AS DATE) AS month, {_sum('sale_dollars')} AS sales, COUNT(*) AS tx
FROM gold WHERE date IS NOT NULL GROUP BY 1, 2
"""

ITEM_PRICE_HISTORY_SQL = f"""
WITH {GOLD_CTE}, m AS (
  SELECT item_number, CAST(date_trunc('month', date) AS DATE) AS month,
         ({_sum('state_bottle_retail')}) / COUNT(state_bottle_retail) AS avg_retail,
         MIN(state_bottle_retail) AS min_retail, MAX(state_bottle_retail) AS max_retail, COUNT(*) AS lines
  FROM gold WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT *, lag(avg_retail) OVER (PARTITION BY item_number ORDER BY month) AS prev_avg_retail,
       avg_retail - lag(avg_retail) OVER (PARTITION BY item_number ORDER BY month) AS price_change
FROM m
"""

RETURN_LINES_SQL = f"""
SELECT store_number, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS returned_lines,
       CAST(-SUM(bottles_sold) AS BIGINT) AS returned_bottles, -({_sum('sale_dollars')}) AS refund_dollars
FROM invoice_lines WHERE bottles_sold < 0 GROUP BY 1, 2
"""

VENDOR_SHARE_BY_CATEGORY_SQL = f"""
WITH {GOLD_CTE},
v AS (SELECT year, category, vendor_number, {_sum('sale_dollars')} AS sales
      FROM gold WHERE year IS NOT NULL GROUP BY year, category, vendor_number),
c AS (SELECT year, category, {_sum('sale_dollars')} AS category_sales
      FROM gold WHERE year IS NOT NULL GROUP BY year, category)
SELECT v.year, v.category, v.vendor_number, v.sales, c.category_sales,
       CASE WHEN c.category_sales <> 0 THEN v.sales / c.category_sales END AS share
FROM v JOIN c ON v.year = c.year AND v.category IS NOT DISTINCT FROM c.category
"""

STORE_ACTIVITY_GAPS_SQL = f"""
WITH {GOLD_CTE},
sm AS (SELECT DISTINCT store_number, CAST(date_trunc('month', date) AS DATE) AS month FROM gold WHERE date IS NOT NULL),
t AS (SELECT month, row_number() OVER (ORDER BY month) - 1 AS i FROM (SELECT DISTINCT month FROM sm)),
s AS (SELECT store_number, MIN(month) AS first_month, MAX(month) AS last_month, COUNT(*) AS active_months
      FROM sm GROUP BY store_number),
s2 AS (SELECT s.*, CAST(tl.i - tf.i + 1 AS BIGINT) AS span_months
       FROM s JOIN t tf ON tf.month = s.first_month JOIN t tl ON tl.month = s.last_month),
miss AS (SELECT s2.store_number, t.month FROM s2 JOIN t ON t.month BETWEEN s2.first_month AND s2.last_month
         WHERE NOT EXISTS (SELECT 1 FROM sm WHERE sm.store_number = s2.store_number AND sm.month = t.month))
SELECT s2.store_number, s2.first_month, s2.last_month, s2.active_months, s2.span_months,
       list_sort(list(miss.month)) AS missing_months
FROM s2 JOIN miss ON miss.store_number = s2.store_number
WHERE s2.span_months > s2.active_months
GROUP BY s2.store_number, s2.first_month, s2.last_month, s2.active_months, s2.span_months
"""

ITEM_AFFINITIES_SQL = f"""
WITH {GOLD_CTE},
ordered AS (SELECT DISTINCT left(invoice_line_id, length(invoice_line_id) - 2) AS invoice, item_number AS item FROM gold),
items AS (SELECT item, COUNT(*) AS n FROM ordered GROUP BY item),
everything AS (SELECT COUNT(DISTINCT invoice) AS total FROM ordered),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS invoices
  FROM ordered a JOIN ordered b ON a.invoice = b.invoice AND a.item < b.item GROUP BY ALL
)
SELECT item_a, item_b, invoices, invoices / total AS support, invoices / a.n AS a_to_b, invoices / b.n AS b_to_a,
       invoices / a.n / (b.n / total) AS lift
FROM pairs JOIN items a ON a.item = item_a JOIN items b ON b.item = item_b, everything
WHERE invoices / total >= 0.001
"""
