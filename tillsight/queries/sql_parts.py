"""Shared fragments for the queries' reference SQL.

They are kept simple and independent of the Spark code and its settings so they can validate both.
"""

from __future__ import annotations

HOME_MARKET_FILTER = "country = 'United Kingdom'"
AMOUNT = "unit_price::DECIMAL(38,4) * quantity"
MONTH = "(year(invoice_ts) * 100 + month(invoice_ts))::INT"
HAS_INVOICE_TS = "invoice_ts IS NOT NULL"

FEED = "(SELECT DISTINCT * FROM invoice_feed)"
LEDGER_AND_FEED = f"""(
    SELECT NULL::BIGINT AS line_id, * FROM invoice_lines
    UNION ALL BY NAME SELECT * EXCLUDE (sent_at) FROM {FEED})"""

# Latin-1 bytes equal their code points, so blob byte escapes can be parsed as JSON Unicode escapes.
_DECODE_LATIN_1 = r"""json_extract_string('"' || replace(content::VARCHAR, '\x', '\u00') || '"', '$')"""
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]+(?:"[^,"]*"[^,"]*)*|)'
_PARSE_INTEGER = r"TRY_CAST(regexp_extract({}, '^(-?\d+)(\.0)?$', 1) AS BIGINT)"
CURRENT_FILES = (
    "(SELECT file_name, max(file_id) AS file_id FROM invoice_files GROUP BY 1)"
)
PARSED_RECORDS = rf"""(
    WITH texts AS (
        SELECT file_id, unnest(string_split_regex({_DECODE_LATIN_1}, '\r?\n')[2:]) AS text
        FROM invoice_files),
    fields AS (
        SELECT file_id, regexp_full_match(text || ',', '({_CSV_FIELD_PATTERN},){{8}}') AS has_shape,
               [nullif(nullif(nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), ''), 'NA'),
                       'NaN') FOR x IN regexp_extract_all(text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS f
        FROM texts WHERE text != '')
    SELECT file_id, {_PARSE_INTEGER.format("f[1]")} AS invoice_no, f[2] AS stock_code, f[3] AS description,
           {_PARSE_INTEGER.format("f[4]")} AS quantity,
           try_strptime(f[5], ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) AS invoice_ts,
           TRY_CAST(regexp_extract(f[6], '^-?\d+(\.\d{{1,4}}0*)?$') AS DECIMAL(18,4)) AS unit_price,
           {_PARSE_INTEGER.format("f[7]")} AS customer_id, f[8] AS country,
           CASE WHEN NOT has_shape THEN 'bad_shape'
                WHEN invoice_ts IS NULL AND f[5] IS NOT NULL THEN 'bad_date'
                WHEN list_count([invoice_no, quantity, unit_price, customer_id])
                     < list_count([f[1], f[4], f[6], f[7]]) THEN 'bad_number'
                ELSE 'accepted' END AS outcome
    FROM fields)"""
LOADED_RECORDS = f"""(
    SELECT * EXCLUDE (outcome) FROM {PARSED_RECORDS} SEMI JOIN {CURRENT_FILES} USING (file_id)
    WHERE outcome = 'accepted')"""


def between(start_month: str, end_month: str) -> str:
    """Build an `invoice_ts` predicate from `start_month` (inclusive) to `end_month` (exclusive)."""
    return f"invoice_ts >= TIMESTAMP '{start_month}-01' AND invoice_ts < TIMESTAMP '{end_month}-01'"


def bought(condition: str = "true", table: str = "invoice_lines") -> str:
    """Select home-market lines that have a customer ID and match `condition`."""
    return f"(SELECT * FROM {table} WHERE {HOME_MARKET_FILTER} AND customer_id IS NOT NULL AND {condition})"


def net_revenue(condition: str = "true") -> str:
    """Build the net revenue aggregate over lines matching `condition`."""
    return f"coalesce(sum({AMOUNT}) FILTER ({condition}), 0)::DECIMAL(38,4)"


def revenue_growth(partition_clause: str = "") -> str:
    """Build an expression for `revenue` growth since the previous month present in the data."""
    previous_revenue = f"lag(revenue) OVER ({partition_clause} ORDER BY year_month)"
    return (
        f"revenue::DOUBLE / nullif({previous_revenue}, 0)::DOUBLE - 1 AS monthly_growth"
    )


def monthly_kpis(table: str) -> str:
    """Select the five monthly KPIs: revenue, growth and the three home-market activity metrics."""
    return f"""(
    SELECT year_month, revenue, {revenue_growth()}, active_customers, quantity, avg_line_revenue
    FROM (SELECT {MONTH} AS year_month, {net_revenue()} AS revenue FROM {table} WHERE {HAS_INVOICE_TS} GROUP BY 1)
    LEFT JOIN {monthly_activity(table)} USING (year_month))"""


def monthly_activity(table: str) -> str:
    """Select monthly active customers, quantity and average line revenue for the home market."""
    return f"""(
    SELECT {MONTH} AS year_month, count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, avg({AMOUNT}) AS avg_line_revenue
    FROM {table} WHERE {HAS_INVOICE_TS} AND {HOME_MARKET_FILTER} GROUP BY 1)"""


def rfm(lines: str, group_by: str = "") -> str:
    """Select first and last purchase and RFM measures per customer, optionally within `group_by`."""
    group_key, partition_clause = (
        (f"{group_by},", f"PARTITION BY {group_by}") if group_by else ("", "")
    )
    return f"""(
    SELECT {group_key} customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
           date_sub('day', max(invoice_ts), max(max(invoice_ts)) OVER ({partition_clause})) AS recency,
           count(invoice_ts) AS frequency, {net_revenue()} AS revenue
    FROM {lines} GROUP BY {group_key} customer_id)"""


def unpivot_measures(customers: str) -> str:
    """Unpivot the RFM columns to one row per customer and `measure`, with the value in `x`."""
    return f"""(
    SELECT unnest(['recency', 'frequency', 'revenue']) AS measure,
           unnest([recency, frequency, revenue]::DECIMAL(38,4)[]) AS x
    FROM {customers} WHERE frequency > 0)"""


def lloyd_kmeans(values: str, initial_centres: str, keep_empty: bool) -> str:
    """Build a subquery that runs Lloyd's k-means on the output of `unpivot_measures`.

    `initial_centres` must have `measure`, `cluster` and `centre` columns.
    """
    assignment_template = """(
        SELECT measure, arg_min(cluster, (abs(x::DOUBLE - centre), centre)) AS cluster, x, weight
        FROM points JOIN {} USING (measure) GROUP BY ALL)"""
    return f"""(
    WITH RECURSIVE points AS (SELECT measure, x, count(*) AS weight FROM {values} GROUP BY ALL),
    steps(step, measure, cluster, centre, moved) AS (
        SELECT 0, measure, cluster, centre::DOUBLE, true FROM {initial_centres}
        UNION ALL
        SELECT step + 1, measure, cluster, coalesce(mean, centre),
               bool_or(mean != centre) OVER (PARTITION BY measure)
        FROM steps {"LEFT" if keep_empty else "INNER"} JOIN (
            SELECT measure, cluster, sum(x * weight)::DOUBLE / sum(weight) AS mean
            FROM {assignment_template.format("steps")} GROUP BY ALL) USING (measure, cluster)
        WHERE moved AND step < 300),
    settled AS (SELECT * FROM steps QUALIFY step = max(step) OVER (PARTITION BY measure))
    SELECT measure, cluster, centre, coalesce(sum(weight), 0)::BIGINT AS customers
    FROM settled LEFT JOIN {assignment_template.format("settled")} USING (measure, cluster) GROUP BY ALL)"""


def with_segments(customers: str) -> str:
    """Add clusters, score and segment, using midpoints between quarterly centres as thresholds."""
    return f"""(
    SELECT * EXCLUDE (first_ts, last_ts),
           (recency <= 63)::INT + (recency <= 38)::INT + (recency <= 16)::INT AS recency_cluster,
           (frequency > 15)::INT + (frequency > 45)::INT + (frequency > 232.5)::INT
               AS frequency_cluster,
           (revenue > 300)::INT + (revenue > 1000)::INT + (revenue > 5250)::INT AS revenue_cluster,
           recency_cluster + frequency_cluster + revenue_cluster AS overall_score,
           CASE WHEN overall_score <= 2 THEN 'Low-Value' WHEN overall_score <= 4 THEN 'Mid-Value'
                ELSE 'High-Value' END AS segment
    FROM {customers})"""


def day_gaps(lines: str, keys: str = "customer_id") -> str:
    """Select each purchase date with the previous three and the number of days since each."""
    return f"""(
    SELECT *, invoice_day - prev_day_1 AS day_diff_1, invoice_day - prev_day_2 AS day_diff_2,
           invoice_day - prev_day_3 AS day_diff_3
    FROM (SELECT *, lag(invoice_day, 1) OVER w AS prev_day_1,
                 lag(invoice_day, 2) OVER w AS prev_day_2, lag(invoice_day, 3) OVER w AS prev_day_3
          FROM (SELECT {keys}, invoice_ts::DATE AS invoice_day, min(invoice_ts) AS first_ts
                FROM {lines} WHERE {HAS_INVOICE_TS} GROUP BY ALL)
          WINDOW w AS (PARTITION BY {keys} ORDER BY invoice_day)))"""


def cadence(lines: str, keys: str = "customer_id", min_days: int = 4) -> str:
    """Select purchase cadence features for customers with at least `min_days` purchase days."""
    return f"""(
    SELECT {keys}, count(*) AS purchase_days, max(invoice_day) AS last_day,
           arg_max(g.day_diff_1, invoice_day) AS day_diff_1,
           arg_max(g.day_diff_2, invoice_day) AS day_diff_2,
           arg_max(g.day_diff_3, invoice_day) AS day_diff_3,
           avg(g.day_diff_1) AS day_diff_mean, stddev_samp(g.day_diff_1) AS day_diff_std
    FROM {day_gaps(lines, keys)} g GROUP BY {keys} HAVING count(*) >= {min_days})"""


def wait_class(days: str) -> str:
    """Build an expression that buckets days to next purchase into a class label."""
    return f"CASE WHEN {days} <= 20 THEN 2 WHEN {days} <= 50 THEN 1 ELSE 0 END"


def with_wait(customers: str) -> str:
    """Add the days from `last_ts` to `next_ts` and the corresponding class label."""
    return f"""(
    SELECT *, coalesce(date_sub('day', last_ts, next_ts), 999) AS next_purchase_days,
           {wait_class("next_purchase_days")} AS next_purchase_class
    FROM {customers})"""


def waits(observed_lines: str, target_lines: str, keys: str = "customer_id") -> str:
    """Label each observed customer with the days until their first purchase in `target_lines`."""
    return with_wait(f"""(
    SELECT * FROM (SELECT {keys}, max(invoice_ts) AS last_ts FROM {observed_lines} GROUP BY ALL)
    LEFT JOIN (SELECT {keys}, min(invoice_ts) AS next_ts FROM {target_lines} GROUP BY ALL)
    USING ({keys}))""")


def join_study_windows(task_name: str, start_col: str, end_col: str) -> str:
    """Range-join lines to a task's study windows on `invoice_ts` in [`start_col`, `end_col`)."""
    return f"""(
    SELECT * FROM {bought()} JOIN study_windows
    ON task_name = '{task_name}' AND invoice_ts >= {start_col} AND invoice_ts < {end_col})"""
