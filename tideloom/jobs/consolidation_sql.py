"""DuckDB reference query for the expected result of a CSV round trip, used to test the job."""

from tideloom.plans.common_sql import is_finite_sql

INVOICE_CSV_ROUND_TRIP = f"""
SELECT nullif(invoice, '') AS invoice, nullif(stock_code, '') AS stock_code, nullif(description, '') AS description,
       quantity, invoice_date, CASE WHEN {is_finite_sql("price")} THEN price END AS price, customer_id,
       nullif(country, '') AS country, nullif(sheet, '') AS sheet
FROM invoice_lines
"""
