"""DuckDB reference SQL for the customer query."""

from feedmill.functions.sql import stripped

CUSTOMER_SUMMARY = f"""
SELECT customer_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
    nullif(word, '') IN ('true', 't', 'yes', 'y', 'on', '1') AS is_active
FROM (SELECT *, lower({stripped("ifnull(is_active, '')")}) AS word FROM raw_customers)
WHERE word IN ('', 'true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0')
"""
