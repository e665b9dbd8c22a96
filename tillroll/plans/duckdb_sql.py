"""DuckDB SQL stating what the deterministic queries return.

Used to test the Spark jobs: each statement reads the raw delivery tables
registered as DuckDB views under their own names (articles, customers,
transactions_train, transactions_delta) and restates the cleaning, staging,
star-schema and mart rules in plain SQL, row at a time, with global window
functions where Spark uses a distributed plan.

Statements are composed from shared fragments (the cleaning expressions and
a chain of named subqueries), so every query applies identical rules.
"""

from __future__ import annotations

from tillroll.functions.text import FIRST_PASS_NULL_TOKENS, SECOND_PASS_NULL_TOKENS, STRIP_CHARACTERS
from tillroll.operators.positions import DEFAULT_BATCH_SIZE
from tillroll.schemas import ARTICLE_CODE_COLUMNS, ARTICLE_COLUMNS, CUSTOMER_COLUMNS

# --- scalar fragments ----------------------------------------------------------


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_FIRST_TOKENS = ", ".join(_lit(t) for t in FIRST_PASS_NULL_TOKENS)
_SECOND_TOKENS = ", ".join(_lit(t) for t in SECOND_PASS_NULL_TOKENS)
_STRIP = "||".join(f"chr({ord(c)})" for c in STRIP_CHARACTERS)
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"
_DAY = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def first_pass(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_FIRST_TOKENS}) THEN NULL ELSE {x} END)"


def stripped(x: str) -> str:
    return f"trim({first_pass(x)}, {_STRIP})"


def norm(x: str) -> str:
    s = stripped(x)
    return f"(CASE WHEN {s} IN ({_SECOND_TOKENS}) THEN NULL ELSE {s} END)"


def number_text(x: str) -> str:
    s = stripped(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN {s} END)"


def truncated(x: str, sql_type: str) -> str:
    d = f"TRY_CAST({number_text(x)} AS DECIMAL(38,18))"
    return f"TRY_CAST((CASE WHEN {d} >= 0 THEN floor({d}) ELSE ceil({d}) END) AS {sql_type})"


def price(x: str) -> str:
    return f"TRY_CAST({number_text(x)} AS DECIMAL(18,10))"


def day(x: str) -> str:
    s = stripped(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_DAY}') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)"


def strict_int(x: str) -> str:
    n = norm(x)
    return f"(CASE WHEN regexp_full_match({n}, '{_INTEGER}') THEN TRY_CAST({n} AS INTEGER) END)"


def lenient_int_text(x: str) -> str:
    d = f"TRY_CAST({number_text(norm(x))} AS DECIMAL(38,18))"
    return f"CAST(TRY_CAST((CASE WHEN {d} = floor({d}) THEN floor({d}) END) AS INTEGER) AS VARCHAR)"


def zero_pad(x: str) -> str:
    return (
        f"(CASE WHEN length({x}) >= 10 THEN {x} "
        f"WHEN starts_with({x}, '-') THEN '-' || lpad(substr({x}, 2), 9, '0') "
        f"ELSE lpad({x}, 10, '0') END)"
    )


def truncated_avg(total: str, n: str) -> str:
    micro = f"(CAST({total} * 100 AS HUGEINT) * 10000 // {n})"
    return f"CAST(CAST({micro} AS DECIMAL(38,6)) * 0.000001 AS DECIMAL(38,6))"


def thousands(x: str) -> str:
    return f"format('{{:,}}', CAST({x} AS BIGINT))"


def percent4(n: str, rows: str) -> str:
    units = f"(CASE WHEN {rows} > 0 THEN (CAST({n} AS HUGEINT) * 2000000 + {rows}) // (2 * CAST({rows} AS HUGEINT)) ELSE 0 END)"
    return f"(CAST({units} // 10000 AS VARCHAR) || '.' || lpad(CAST({units} % 10000 AS VARCHAR), 4, '0') || '%')"


# --- shared subqueries -----------------------------------------------------------


def _lines(table: str = "transactions_train") -> str:
    return f"""
parsed AS (
  SELECT CAST(line_no AS BIGINT) AS line_no,
         t_dat AS raw_t_dat, customer_id AS raw_customer_id, article_id AS raw_article_id,
         price AS raw_price, sales_channel_id AS raw_sales_channel_id,
         {day('t_dat')} AS t_dat,
         {norm('customer_id')} AS customer_id,
         {norm('article_id')} AS article_id,
         {price('price')} AS price,
         {truncated('sales_channel_id', 'SMALLINT')} AS sales_channel_id
  FROM {table}
),
lines AS (
  SELECT *,
         t_dat IS NULL AS bad_date, customer_id IS NULL AS no_customer,
         article_id IS NULL AS no_article, price IS NULL AS bad_price,
         (t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL AND price IS NOT NULL) AS kept,
         CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS position
  FROM parsed
),
batched AS (
  SELECT *, CAST(position // {DEFAULT_BATCH_SIZE} + 1 AS INTEGER) AS batch_id FROM lines
),
staged AS (
  SELECT line_no, t_dat, customer_id, {zero_pad('article_id')} AS article_id, price, sales_channel_id, batch_id,
         CAST(row_number() OVER (PARTITION BY batch_id ORDER BY line_no) AS INTEGER) AS row_num_in_batch
  FROM batched WHERE kept
),
ledger AS (
  SELECT batch_id, CAST(count(*) AS BIGINT) AS raw_count, CAST(count_if(kept) AS BIGINT) AS clean_count,
         CAST(count(*) - count_if(kept) AS BIGINT) AS removed_count
  FROM batched GROUP BY batch_id
),
bounds AS (
  SELECT min(t_dat) AS min_date, max(t_dat) AS max_date,
         CAST(date_trunc('month', min(t_dat)) + INTERVAL 1 MONTH AS DATE) AS keep_start_date,
         CAST(last_day(CAST(max(t_dat) - INTERVAL 1 MONTH AS DATE)) AS DATE) AS keep_end_date
  FROM staged
),
trimmed AS (
  SELECT s.* FROM staged s, bounds b WHERE s.t_dat BETWEEN b.keep_start_date AND b.keep_end_date
),
fact AS (
  SELECT t_dat AS transaction_date, customer_id, article_id,
         CAST(CAST(price AS DECIMAL(18,6)) AS DECIMAL(18,10)) AS price,
         CAST(CAST(price AS DECIMAL(18,6)) * 1000 AS DECIMAL(18,2)) AS price_amount,
         CAST(nullif(sales_channel_id, 0) AS SMALLINT) AS sales_channel_id,
         CAST(year(t_dat) AS INTEGER) AS transaction_year,
         CAST(month(t_dat) AS INTEGER) AS transaction_month,
         strftime(t_dat, '%Y-%m') AS transaction_ym
  FROM trimmed
)"""


_STG_ARTICLES = (
    "stg_articles AS (SELECT CAST(line_no AS BIGINT) AS source_position, "
    + ", ".join(f"{norm(c)} AS {c}" for c in ARTICLE_COLUMNS)
    + " FROM articles)"
)


def _dim_articles(pad: bool = False) -> str:
    key = zero_pad("article_id") if pad else "article_id"
    cols = ", ".join(
        f"{strict_int(c)} AS {c}" if c in ARTICLE_CODE_COLUMNS else c for c in ARTICLE_COLUMNS if c != "article_id"
    )
    return f"""
dim_articles AS (
  SELECT article_id, {cols} FROM (
    SELECT * REPLACE ({key} AS article_id),
           row_number() OVER (PARTITION BY {key} ORDER BY source_position) AS rn
    FROM stg_articles WHERE article_id IS NOT NULL
  ) WHERE rn = 1
)"""


_STG_CUSTOMERS = f"""
stg_customers AS (
  SELECT CAST(line_no AS BIGINT) AS source_position,
         {norm('customer_id')} AS customer_id, {norm('FN')} AS FN, {norm('Active')} AS Active,
         {norm('club_member_status')} AS club_member_status,
         {norm('fashion_news_frequency')} AS fashion_news_frequency,
         {truncated('age', 'INTEGER')} AS age,
         {norm('postal_code')} AS postal_code
  FROM customers
)"""


def _dim_customers(lenient: bool = False) -> str:
    flag = lenient_int_text if lenient else (lambda c: f"CAST({strict_int(c)} AS VARCHAR)")
    return f"""
dim_customers AS (
  SELECT customer_id, {flag('FN')} AS FN, {flag('Active')} AS Active,
         nullif(club_member_status, '') AS club_member_status,
         nullif(fashion_news_frequency, '') AS fashion_news_frequency,
         nullif(age, 0) AS age, nullif(postal_code, '') AS postal_code,
         coalesce(nullif(age, 0), 0) AS clean_age
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_position) AS rn
    FROM stg_customers WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)


_AGG_SALES = f"""
agg_sales AS (
  SELECT transaction_ym, sales_channel_id,
         CAST(count(*) AS BIGINT) AS transaction_count,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
         CAST(count(DISTINCT article_id) AS BIGINT) AS article_count,
         CAST(sum(price_amount) AS DECIMAL(38,2)) AS total_sales_amount,
         {truncated_avg('sum(price_amount)', 'count(*)')} AS avg_price_amount
  FROM fact GROUP BY transaction_ym, sales_channel_id
)"""

_AGG_ARTICLE = """
agg_article AS (
  SELECT g.transaction_ym, g.article_id, d.prod_name, d.product_group_name, d.product_type_name,
         d.colour_group_name, g.transaction_count, g.customer_count, g.total_sales_amount
  FROM (
    SELECT transaction_ym, article_id, CAST(count(*) AS BIGINT) AS transaction_count,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
           CAST(sum(price_amount) AS DECIMAL(38,2)) AS total_sales_amount
    FROM fact GROUP BY transaction_ym, article_id
  ) g LEFT JOIN dim_articles d ON g.article_id = d.article_id
)"""

_AGG_CUSTOMER = f"""
agg_customer AS (
  SELECT g.transaction_ym, g.customer_id, d.age, d.club_member_status, d.fashion_news_frequency,
         g.transaction_count, g.article_count, g.total_sales_amount,
         {truncated_avg('g.total_sales_amount', 'g.transaction_count')} AS avg_price_amount
  FROM (
    SELECT transaction_ym, customer_id, CAST(count(*) AS BIGINT) AS transaction_count,
           CAST(count(DISTINCT article_id) AS BIGINT) AS article_count,
           CAST(sum(price_amount) AS DECIMAL(38,2)) AS total_sales_amount
    FROM fact GROUP BY transaction_ym, customer_id
  ) g LEFT JOIN dim_customers d ON g.customer_id = d.customer_id
)"""

_LINES = _lines()
_STAR = (_LINES, _STG_ARTICLES, _dim_articles(), _STG_CUSTOMERS, _dim_customers())
_MARTS = (*_STAR, _AGG_SALES, _AGG_ARTICLE, _AGG_CUSTOMER)

_PROFILE_COLS = ("t_dat", "customer_id", "article_id", "price", "sales_channel_id", "batch_id", "row_num_in_batch")


def _null_rows(source: str, cols, extra_select: str = "", group: str = "") -> str:
    """UNION ALL of one row per column with its null count over ``source``."""
    parts = []
    for i, c in enumerate(cols, start=1):
        parts.append(
            f"SELECT {extra_select}{i} AS column_order, '{c}' AS column_name, "
            f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count "
            f"FROM {source}{group}"
        )
    return "\nUNION ALL\n".join(parts)


def _ratio(n: str, rows: str) -> str:
    return f"(CASE WHEN {rows} = 0 THEN 0.0 ELSE CAST({n} AS DOUBLE) / {rows} END)"


def _run_summary(source_lines: str = "") -> str:
    return f"""
SELECT CAST(p.column_order AS INTEGER) AS column_order, p.column_name, p.null_count,
       {_ratio('p.null_count', 't.clean_count')} AS null_ratio,
       t.raw_count, t.clean_count, t.removed_count
FROM ({_null_rows('staged', _PROFILE_COLS)}) p,
     (SELECT CAST(coalesce(sum(raw_count), 0) AS BIGINT) AS raw_count,
             CAST(coalesce(sum(clean_count), 0) AS BIGINT) AS clean_count,
             CAST(coalesce(sum(removed_count), 0) AS BIGINT) AS removed_count FROM ledger) t"""


def _batch_profile() -> str:
    raw = []
    for i, c in enumerate(("t_dat", "customer_id", "article_id", "price", "sales_channel_id"), start=1):
        missing = f"(raw_{c} IS NULL OR raw_{c} IN ({_FIRST_TOKENS}))"
        raw.append(
            f"SELECT batch_id, 'raw' AS stage, {i} AS column_order, '{c}' AS column_name, "
            f"CAST(count_if({missing}) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count "
            f"FROM batched GROUP BY batch_id"
        )
    clean = []
    for i, c in enumerate(_PROFILE_COLS, start=1):
        clean.append(
            f"SELECT l.batch_id, 'clean' AS stage, {i} AS column_order, '{c}' AS column_name, "
            f"CAST(count_if(s.line_no IS NOT NULL AND s.{c} IS NULL) AS BIGINT) AS null_count, "
            f"CAST(count(s.line_no) AS BIGINT) AS row_count "
            f"FROM ledger l LEFT JOIN staged s ON s.batch_id = l.batch_id GROUP BY l.batch_id"
        )
    return "\nUNION ALL\n".join(raw + clean)


def _report_lines() -> str:
    art_cols = ARTICLE_COLUMNS
    cust_cols = CUSTOMER_COLUMNS

    def table_lines(name: str, source: str, cols) -> str:
        counts = f"""
SELECT '{name}' AS report, item, line_no, {thousands('n')} AS value_text FROM (
  SELECT 'raw_count' AS item, 1 AS line_no, count(*) AS n FROM {source}
  UNION ALL SELECT 'clean_count', 2, count(*) FROM {source}
  UNION ALL SELECT 'removed_count', 3, 0)"""
        cols_sql = f"""
SELECT '{name}' AS report, column_name AS item, CAST(column_order + 3 AS INTEGER) AS line_no,
       'Null=' || {thousands('null_count')} || ', Ratio=' || {percent4('null_count', 'row_count')} AS value_text
FROM ({_null_rows(source, cols)})"""
        return counts + "\nUNION ALL\n" + cols_sql

    batch_name = "'transactions_batch_' || CAST(batch_id AS VARCHAR) || '_summary'"
    batch_counts = f"""
SELECT {batch_name} AS report, item, line_no, {thousands('n')} AS value_text FROM (
  SELECT batch_id, 'raw_count' AS item, 1 AS line_no, raw_count AS n FROM ledger
  UNION ALL SELECT batch_id, 'clean_count', 2, clean_count FROM ledger
  UNION ALL SELECT batch_id, 'removed_count', 3, removed_count FROM ledger)"""
    batch_cols = f"""
SELECT {batch_name} AS report, column_name AS item, CAST(column_order + 3 AS INTEGER) AS line_no,
       'Null=' || {thousands('null_count')} || ', Ratio=' || {percent4('null_count', 'row_count')} AS value_text
FROM ({_batch_profile()}) WHERE stage = 'clean'"""
    summary_counts = f"""
SELECT 'summary' AS report, item, line_no, {thousands('n')} AS value_text FROM (
  SELECT 'raw_count' AS item, 1 AS line_no, coalesce(sum(raw_count), 0) AS n FROM ledger
  UNION ALL SELECT 'clean_count', 2, coalesce(sum(clean_count), 0) FROM ledger
  UNION ALL SELECT 'removed_count', 3, coalesce(sum(removed_count), 0) FROM ledger)"""
    summary_cols = f"""
SELECT 'summary' AS report, column_name AS item, CAST(column_order + 3 AS INTEGER) AS line_no,
       'Null=' || {thousands('null_count')} || ', Ratio=' || {percent4('null_count', 'row_count')} AS value_text
FROM ({_null_rows('staged', _PROFILE_COLS)})"""
    return "\nUNION ALL\n".join(
        [
            table_lines("articles_summary", "stg_articles", art_cols),
            table_lines("customers_summary", "stg_customers", cust_cols),
            batch_counts,
            batch_cols,
            summary_counts,
            summary_cols,
        ]
    )


def _duplicates(table: str, source: str, key: str, cols) -> str:
    compared = ", ".join(cols)
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, CAST(sum(n) AS BIGINT) AS copies,
       CAST(count(*) AS BIGINT) AS versions, CAST(min(p) AS BIGINT) AS kept_position
FROM (SELECT {compared}, count(*) AS n, min(source_position) AS p FROM {source}
      WHERE {key} IS NOT NULL GROUP BY {compared})
GROUP BY {key} HAVING sum(n) >= 2"""


def _violations() -> str:
    from tillroll.schemas import DECLARED_LENGTHS, NOT_NULL_COLUMNS, PRIMARY_KEYS

    parts = []
    sources = {"dim_articles": "dim_articles", "dim_customers": "dim_customers", "fact_transactions": "fact"}
    for table, src in sources.items():
        for c in NOT_NULL_COLUMNS.get(table, ()):
            parts.append(
                f"SELECT '{table}' AS table_name, 'not_null' AS constraint_name, '{c}' AS column_name, "
                f"CAST(NULL AS VARCHAR) AS offending_value, CAST(count(*) AS BIGINT) AS violation_count "
                f"FROM {src} WHERE {c} IS NULL HAVING count(*) > 0"
            )
        key = PRIMARY_KEYS.get(table)
        if key:
            parts.append(
                f"SELECT '{table}', 'unique', '{key}', CAST({key} AS VARCHAR), CAST(count(*) AS BIGINT) "
                f"FROM {src} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
            )
        for c, n in DECLARED_LENGTHS.get(table, {}).items():
            parts.append(
                f"SELECT '{table}', 'max_length', '{c}', {c}, CAST(count(*) AS BIGINT) "
                f"FROM {src} WHERE length({c}) > {n} GROUP BY {c}"
            )
    return "\nUNION ALL\n".join(parts)


_FACT_COLS = (
    "transaction_date, customer_id, article_id, price, price_amount, sales_channel_id, "
    "transaction_year, transaction_month, transaction_ym"
)

ORACLE_SQL: dict[str, str] = {
    "normalize_text": "SELECT CAST(line_no AS BIGINT) AS line_no, "
    + ", ".join(f"{norm(c)} AS {c}" for c in CUSTOMER_COLUMNS)
    + " FROM customers",
    "zero_pad_id": f"SELECT line_no, a AS article_id_raw, {zero_pad('a')} AS article_id_padded FROM "
    f"(SELECT CAST(line_no AS BIGINT) AS line_no, {norm('article_id')} AS a FROM transactions_train) WHERE a IS NOT NULL",
    "coerce_numeric": f"SELECT CAST(line_no AS BIGINT) AS line_no, {price('price')} AS price_value, "
    f"{truncated('sales_channel_id', 'SMALLINT')} AS channel_value FROM transactions_train",
    "coerce_date": f"SELECT CAST(line_no AS BIGINT) AS line_no, {day('t_dat')} AS purchase_date FROM transactions_train",
    "safe_int_cast": "SELECT CAST(line_no AS BIGINT) AS line_no, "
    + ", ".join(f"{strict_int(c)} AS {c}" for c in ARTICLE_CODE_COLUMNS)
    + " FROM articles",
    "nullif_rules": f"""SELECT CAST(line_no AS BIGINT) AS line_no,
        CAST({strict_int('FN')} AS VARCHAR) AS fn_flag, CAST({strict_int('Active')} AS VARCHAR) AS active_flag,
        nullif({norm('club_member_status')}, '') AS club_member_status,
        nullif({norm('fashion_news_frequency')}, '') AS fashion_news_frequency,
        nullif({norm('postal_code')}, '') AS postal_code,
        nullif({truncated('age', 'INTEGER')}, 0) AS age FROM customers""",
    "clean_age": _with(_STG_CUSTOMERS, _dim_customers()) + "\nSELECT customer_id, age, clean_age FROM dim_customers",
    "price_amount": _with(_LINES)
    + "\nSELECT batch_id, row_num_in_batch, price, CAST(price AS DECIMAL(18,6)) AS price6, "
    "CAST(CAST(price AS DECIMAL(18,6)) * 1000 AS DECIMAL(18,2)) AS price_amount FROM staged",
    "calendar_columns": _with(_LINES)
    + "\nSELECT batch_id, row_num_in_batch, t_dat AS transaction_date, CAST(year(t_dat) AS INTEGER) AS transaction_year, "
    "CAST(month(t_dat) AS INTEGER) AS transaction_month, strftime(t_dat, '%Y-%m') AS transaction_ym FROM staged",
    "batch_ledger": _with(_LINES) + "\nSELECT batch_id, raw_count, clean_count, removed_count FROM ledger",
    "run_qa_summary": _with(_LINES) + _run_summary(),
    "dim_articles": _with(_STG_ARTICLES, _dim_articles()) + "\nSELECT * FROM dim_articles",
    "dim_customers": _with(_STG_CUSTOMERS, _dim_customers()) + "\nSELECT * FROM dim_customers",
    "dim_customers_lenient_flags": _with(_STG_CUSTOMERS, _dim_customers(lenient=True)) + "\nSELECT * FROM dim_customers",
    "fact_transactions": _with(_LINES) + f"\nSELECT {_FACT_COLS} FROM fact",
    "agg_sales_monthly": _with(_LINES, _AGG_SALES) + "\nSELECT * FROM agg_sales",
    "agg_article_monthly": _with(*_MARTS) + "\nSELECT * FROM agg_article",
    "agg_article_monthly_padded": _with(_LINES, _STG_ARTICLES, _dim_articles(pad=True), _AGG_ARTICLE)
    + "\nSELECT * FROM agg_article",
    "agg_customer_monthly": _with(*_MARTS) + "\nSELECT * FROM agg_customer",
    "sales_preview": _with(_LINES, _AGG_SALES)
    + "\nSELECT CAST(row_number() OVER (ORDER BY transaction_ym, sales_channel_id NULLS FIRST) AS INTEGER) AS rank, * "
    "FROM agg_sales ORDER BY transaction_ym, sales_channel_id NULLS FIRST LIMIT 10",
    "export_small": _with(_LINES, _AGG_SALES) + "\nSELECT * FROM agg_sales",
    "export_large": _with(_LINES) + f"\nSELECT {_FACT_COLS} FROM fact",
    "refresh_after_delta": _with(
        _lines(
            "(SELECT line_no, t_dat, customer_id, article_id, price, sales_channel_id FROM transactions_train "
            "UNION ALL SELECT line_no, t_dat, customer_id, article_id, price, sales_channel_id FROM transactions_delta)"
        ),
        _AGG_SALES,
    )
    + "\nSELECT * FROM agg_sales",
    "reject_reasons_by_batch": _with(_LINES)
    + "\nSELECT batch_id, CAST(count_if(NOT kept) AS BIGINT) AS removed_count, "
    "CAST(count_if(NOT kept AND bad_date) AS BIGINT) AS bad_date, "
    "CAST(count_if(NOT kept AND no_customer) AS BIGINT) AS no_customer, "
    "CAST(count_if(NOT kept AND no_article) AS BIGINT) AS no_article, "
    "CAST(count_if(NOT kept AND bad_price) AS BIGINT) AS bad_price FROM batched GROUP BY batch_id",
    "page_fetch": _with(_LINES)
    + "\nSELECT CAST(row_number() OVER (ORDER BY transaction_date, customer_id, article_id, price, "
    "sales_channel_id NULLS FIRST, price_amount) - 1 AS BIGINT) AS row_position, "
    + _FACT_COLS
    + " FROM fact ORDER BY transaction_date, customer_id, article_id, price, sales_channel_id NULLS FIRST, "
    "price_amount LIMIT 100",
    "fact_lookup": _with(_LINES)
    + f"\nSELECT {_FACT_COLS} FROM fact WHERE transaction_ym = (SELECT max(transaction_ym) FROM fact)",
    "export_manifest": _with(*_MARTS)
    + "\nSELECT 'dim_articles' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_articles "
    "UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers "
    "UNION ALL SELECT 'fact_transactions', count(*) FROM fact "
    "UNION ALL SELECT 'agg_sales_monthly', count(*) FROM agg_sales "
    "UNION ALL SELECT 'agg_article_monthly', count(*) FROM agg_article "
    "UNION ALL SELECT 'agg_customer_monthly', count(*) FROM agg_customer",
    "full_refresh": _with(*_MARTS)
    + "\nSELECT 'stg_articles' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_articles "
    "UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers "
    "UNION ALL SELECT 'stg_transactions', count(*) FROM staged "
    "UNION ALL SELECT 'dim_articles', count(*) FROM dim_articles "
    "UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers "
    "UNION ALL SELECT 'fact_transactions', count(*) FROM fact "
    "UNION ALL SELECT 'agg_sales_monthly', count(*) FROM agg_sales "
    "UNION ALL SELECT 'agg_article_monthly', count(*) FROM agg_article "
    "UNION ALL SELECT 'agg_customer_monthly', count(*) FROM agg_customer",
    "required_filter": _with(_LINES)
    + "\nSELECT line_no, t_dat, customer_id, article_id, price, sales_channel_id FROM lines WHERE kept",
    "transaction_rejects": _with(_LINES)
    + "\nSELECT line_no, batch_id, raw_t_dat AS t_dat, raw_customer_id AS customer_id, raw_article_id AS article_id, "
    "raw_price AS price, raw_sales_channel_id AS sales_channel_id, bad_date, no_customer, no_article, bad_price "
    "FROM batched WHERE NOT kept",
    "assign_batches": _with(_LINES) + "\nSELECT line_no, position, batch_id FROM batched",
    "row_num_in_batch": _with(_LINES) + "\nSELECT line_no, batch_id, row_num_in_batch FROM staged",
    "date_bounds": _with(_LINES) + "\nSELECT * FROM bounds",
    "full_month_trim": _with(_LINES) + "\nSELECT batch_id, row_num_in_batch, t_dat FROM trimmed",
    "drop_lineage": _with(_LINES) + "\nSELECT t_dat, customer_id, article_id, price, sales_channel_id FROM staged",
    "join_articles": _with(*_STAR)
    + "\nSELECT f.transaction_ym, f.customer_id, f.article_id, f.price_amount, d.prod_name, d.product_group_name, "
    "d.product_type_name, d.colour_group_name FROM fact f LEFT JOIN dim_articles d ON f.article_id = d.article_id",
    "join_customers": _with(*_STAR)
    + "\nSELECT f.transaction_ym, f.customer_id, f.article_id, f.price_amount, d.age, d.club_member_status, "
    "d.fashion_news_frequency, d.clean_age FROM fact f LEFT JOIN dim_customers d ON f.customer_id = d.customer_id",
    "null_profile": _with(_STG_CUSTOMERS)
    + f"\nSELECT CAST(column_order AS INTEGER) AS column_order, column_name, null_count, "
    f"{_ratio('null_count', 'row_count')} AS null_ratio FROM ({_null_rows('stg_customers', CUSTOMER_COLUMNS)})",
    "article_null_profile": _with(_STG_ARTICLES)
    + f"\nSELECT CAST(column_order AS INTEGER) AS column_order, column_name, null_count, "
    f"{_ratio('null_count', 'row_count')} AS null_ratio FROM ({_null_rows('stg_articles', ARTICLE_COLUMNS)})",
    "dedup_by_key": "WITH norm AS (SELECT CAST(line_no AS BIGINT) AS line_no, "
    + ", ".join(f"{norm(c)} AS {c}" for c in CUSTOMER_COLUMNS)
    + " FROM customers)\nSELECT customer_id, line_no, FN, Active, club_member_status, fashion_news_frequency, age, "
    "postal_code FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS rn FROM norm "
    "WHERE customer_id IS NOT NULL) WHERE rn = 1",
    "conform_schema": "SELECT CAST(line_no AS BIGINT) AS line_no, t_dat, customer_id, article_id, price, "
    "sales_channel_id FROM transactions_delta",
    "layer_row_counts": _with(*_STAR)
    + "\nSELECT 'stg_articles' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_articles "
    "UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers "
    "UNION ALL SELECT 'stg_transactions', count(*) FROM staged "
    "UNION ALL SELECT 'dim_articles', count(*) FROM dim_articles "
    "UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers "
    "UNION ALL SELECT 'fact_transactions', count(*) FROM fact",
    "batch_null_profile": _with(_LINES)
    + f"\nSELECT CAST(batch_id AS INTEGER) AS batch_id, stage, column_name, null_count, "
    f"{_ratio('null_count', 'row_count')} AS null_ratio FROM ({_batch_profile()})",
    "qa_report_lines": _with(*_STAR) + "\n" + _report_lines(),
    "duplicate_keys": _with(_STG_ARTICLES, _STG_CUSTOMERS)
    + _duplicates("stg_articles", "stg_articles", "article_id", ARTICLE_COLUMNS)
    + "\nUNION ALL"
    + _duplicates("stg_customers", "stg_customers", "customer_id", CUSTOMER_COLUMNS),
    "orphan_lines": _with(*_STAR)
    + """
SELECT f.transaction_ym, CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count_if(a.article_id IS NULL) AS BIGINT) AS unknown_article_lines,
       CAST(coalesce(sum(CASE WHEN a.article_id IS NULL THEN f.price_amount END), 0) AS DECIMAL(38,2)) AS unknown_article_amount,
       CAST(count_if(c.customer_id IS NULL) AS BIGINT) AS unknown_customer_lines,
       CAST(coalesce(sum(CASE WHEN c.customer_id IS NULL THEN f.price_amount END), 0) AS DECIMAL(38,2)) AS unknown_customer_amount
FROM fact f
LEFT JOIN (SELECT article_id FROM dim_articles) a ON f.article_id = a.article_id
LEFT JOIN (SELECT customer_id FROM dim_customers) c ON f.customer_id = c.customer_id
GROUP BY f.transaction_ym""",
    "mart_reconciliation": _with(*_MARTS)
    + """
, fm AS (SELECT transaction_ym, CAST(count(*) AS BIGINT) AS fact_lines, CAST(sum(price_amount) AS DECIMAL(38,2)) AS fact_amount
         FROM fact GROUP BY transaction_ym),
m AS (SELECT 'agg_sales_monthly' AS mart_name, transaction_ym, transaction_count, total_sales_amount FROM agg_sales
      UNION ALL SELECT 'agg_article_monthly', transaction_ym, transaction_count, total_sales_amount FROM agg_article
      UNION ALL SELECT 'agg_customer_monthly', transaction_ym, transaction_count, total_sales_amount FROM agg_customer),
ms AS (SELECT mart_name, transaction_ym, CAST(sum(transaction_count) AS BIGINT) AS mart_lines,
              CAST(sum(total_sales_amount) AS DECIMAL(38,2)) AS mart_amount FROM m GROUP BY mart_name, transaction_ym),
names AS (SELECT * FROM (VALUES ('agg_sales_monthly'), ('agg_article_monthly'), ('agg_customer_monthly')) v(mart_name))
SELECT n.mart_name, fm.transaction_ym, CAST(coalesce(ms.mart_lines, 0) AS BIGINT) AS mart_lines,
       CAST(coalesce(ms.mart_amount, 0) AS DECIMAL(38,2)) AS mart_amount, fm.fact_lines, fm.fact_amount,
       (coalesce(ms.mart_lines, 0) = fm.fact_lines AND coalesce(ms.mart_amount, 0) = fm.fact_amount) AS matches
FROM names n CROSS JOIN fm LEFT JOIN ms ON ms.mart_name = n.mart_name AND ms.transaction_ym = fm.transaction_ym""",
    "constraint_check": _with(*_STAR) + "\n" + _violations(),
    "delta_month_changes": "WITH b AS ("
    + _with(_LINES)
    + "\nSELECT transaction_ym, count(*) AS n, sum(price_amount) AS amt FROM fact GROUP BY transaction_ym), a AS ("
    + _with(
        _lines(
            "(SELECT line_no, t_dat, customer_id, article_id, price, sales_channel_id FROM transactions_train "
            "UNION ALL SELECT line_no, t_dat, customer_id, article_id, price, sales_channel_id FROM transactions_delta)"
        )
    )
    + "\nSELECT transaction_ym, count(*) AS n, sum(price_amount) AS amt FROM fact GROUP BY transaction_ym)\n"
    "SELECT coalesce(b.transaction_ym, a.transaction_ym) AS transaction_ym, b.n IS NOT NULL AS published_before, "
    "CAST(coalesce(b.n, 0) AS BIGINT) AS lines_before, CAST(coalesce(a.n, 0) AS BIGINT) AS lines_after, "
    "CAST(coalesce(b.amt, 0) AS DECIMAL(38,2)) AS amount_before, CAST(coalesce(a.amt, 0) AS DECIMAL(38,2)) AS amount_after "
    "FROM b FULL JOIN a ON a.transaction_ym = b.transaction_ym",
    "customer_value_scores": _with(_LINES)
    + """, values_ AS (
  SELECT customer_id, CAST((SELECT keep_end_date FROM bounds) - max(transaction_date) AS INTEGER) AS recency_days,
    count(DISTINCT transaction_date) AS purchase_days, CAST(sum(price_amount) AS DECIMAL(38,2)) AS total_sales_amount
  FROM fact GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_sales_amount) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM values_""",
    "resent_sales": f"""WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY line_no) - row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS block
  FROM transactions_train),
marked AS (
  SELECT {day('t_dat')} AS d, {norm('customer_id')} AS c, {norm('article_id')} AS a, {price('price')} AS p,
    block > min(block) OVER (PARTITION BY source_file, t_dat, customer_id, article_id, price, sales_channel_id) AS resent
  FROM numbered),
kept AS (SELECT * FROM marked WHERE d IS NOT NULL AND c IS NOT NULL AND a IS NOT NULL AND p IS NOT NULL),
amounts AS (
  SELECT strftime(d, '%Y-%m') AS transaction_ym, resent,
    CAST(CAST(p AS DECIMAL(18,6)) * 1000 AS DECIMAL(18,2)) AS amount
  FROM kept WHERE date_trunc('month', d) > (SELECT date_trunc('month', min(d)) FROM kept)
    AND date_trunc('month', d) < (SELECT date_trunc('month', max(d)) FROM kept))
SELECT transaction_ym, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_sales_amount,
  count(*) FILTER (resent) AS resent_count, CAST(coalesce(sum(amount) FILTER (resent), 0) AS DECIMAL(38,2)) AS resent_amount
FROM amounts GROUP BY transaction_ym""",
    "last_known_price": "WITH "
    + ", ".join(
        f"""{name} AS (SELECT line_no, d AS t_dat, {zero_pad('a')} AS article_id,
    CAST(CAST(p AS DECIMAL(18,6)) * 1000 AS DECIMAL(18,2)) AS price_amount
  FROM (SELECT CAST(line_no AS BIGINT) AS line_no, {day('t_dat')} AS d, {norm('customer_id')} AS c, {norm('article_id')} AS a,
    {price('price')} AS p FROM {table})
  WHERE d IS NOT NULL AND c IS NOT NULL AND a IS NOT NULL AND p IS NOT NULL)"""
        for name, table in (("history", "transactions_train"), ("delivered", "transactions_delta"))
    )
    + """, counted AS (SELECT article_id, t_dat, price_amount, count(*) AS n FROM history GROUP BY ALL),
daily AS (SELECT article_id, t_dat, price_amount FROM counted
  QUALIFY row_number() OVER (PARTITION BY article_id, t_dat ORDER BY n DESC, price_amount DESC) = 1)
SELECT l.line_no, l.article_id, l.t_dat, l.price_amount, p.t_dat AS known_date, p.price_amount AS known_amount,
  CAST(l.price_amount - p.price_amount AS DECIMAL(18,2)) AS price_change
FROM delivered l ASOF LEFT JOIN daily p ON l.article_id = p.article_id AND l.t_dat >= p.t_dat""",
    "similar_articles": _with(_STG_ARTICLES, _dim_articles())
    + """, worded AS (
  SELECT article_id, list_distinct(regexp_extract_all(lower(concat_ws(' ', prod_name, detail_desc)), '[\\p{L}\\p{Nd}]+')) AS words
  FROM dim_articles),
pairs AS (
  SELECT a.article_id AS article_a, b.article_id AS article_b, len(list_intersect(a.words, b.words)) AS common,
    len(a.words) + len(b.words) AS both_lengths
  FROM worded a JOIN worded b ON a.article_id < b.article_id AND len(a.words) > 0 AND len(b.words) > 0)
SELECT article_a, article_b, common / (both_lengths - common) AS similarity FROM pairs WHERE 180 * common >= 80 * both_lengths""",
}
