"""Data-quality checks of the warehouse tables, each returning findings as rows.

Parquet stores accept nulls in required columns, over-long text and
dangling references, so the declared rules are enforced by these jobs before
a load is published. Each check is one or a few aggregations:

* rules that a row meets by itself (nulls, values, types, volume) are counted by one
  aggregation per table, which a load can take from the rows while it writes them;
* uniqueness groups by the compared key with partial aggregation, so a hot
  key is counted map-side;
* reference checks reduce the child to (key, count) pairs first, so only
  distinct keys meet the parent table, never every child row.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.keys import natural_key
from tallystar.operators.calendar import Calendar
from tallystar.schema import (FOREIGN_KEYS, INTEGER_RANGES, MAX_DISCOUNT, MAX_LENGTHS,
                              MIN_FACT_ROWS, NATURAL_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot(counts: DataFrame, labels: list[str], label_col: str, value_col: str,
             **fixed: str) -> DataFrame:
    """Turn one row of counts (columns ``c0..cn``) into one row per label."""
    pairs = F.array(*[F.struct(F.lit(lbl).alias(label_col),
                               F.col(f"c{i}").cast("bigint").alias(value_col))
                      for i, lbl in enumerate(labels)])
    out = counts.select(F.inline(pairs))
    for name, value in fixed.items():
        out = out.withColumn(name, F.lit(value))
    return out


def _count_where(conditions: list[Column]) -> list[Column]:
    return [F.count(F.when(c, 1)).alias(f"c{i}") for i, c in enumerate(conditions)]


# -- required columns ---------------------------------------------------------

def check_not_null(tables: dict[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    """Null count of every required column, zeros included."""
    frames = []
    for table, cols in REQUIRED_COLUMNS.items():
        if only is not None and table not in only:
            continue
        counts = tables[table].agg(*_count_where([F.col(c).isNull() for c in cols]))
        frames.append(_unpivot(counts, cols, "column_name", "null_count", table_name=table))
    return _union(frames).select("table_name", "column_name", "null_count")


# -- uniqueness --------------------------------------------------------------------

def check_unique(tables: dict[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    """Every key value held by more than one row, with its number of rows.

    Surrogate keys compare exactly; text natural keys compare lower-cased
    without trailing spaces. Rows with a null key part are not counted.
    """
    frames = []
    specs = [(t, cols, False) for t, cols in PRIMARY_KEYS.items()]
    specs += [(t, cols, True) for t, cols in NATURAL_KEYS.items()]
    specs = [spec for spec in specs if only is None or spec[0] in only]
    for table, cols, natural in specs:
        df = tables[table]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        parts = [(natural_key(c) if natural else F.col(c)).alias(f"_p{i}")
                 for i, c in enumerate(cols)]
        counted = (df.where(present).groupBy(*parts)
                   .agg(F.count(F.lit(1)).alias("occurrences"))
                   .where(F.col("occurrences") > 1)
                   .withColumn("key_value",
                               F.concat_ws(" | ", *[F.col(f"_p{i}").cast("string") for i in range(len(cols))])))
        frames.append(counted.select(F.lit(table).alias("table_name"),
                                     F.lit(",".join(cols)).alias("key_name"),
                                     "key_value", "occurrences"))
    return _union(frames)


# -- references ---------------------------------------------------------------------

def dangling_counts(child: DataFrame, specs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``_kind`` and ``violations`` for every spec (child column, parent, parent column).

    One pass over the child: each row contributes a tagged (column, key)
    pair per checked column, reduced to counts per distinct pair by partial
    aggregation; one anti join against the tagged parent keys keeps the
    dangling pairs, whose counts are summed per column. Checks without a
    dangling key are absent (callers fill zeros).
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("_kind"), F.col(c).cast("long").alias("_k"))
                      for i, (c, _, _) in enumerate(specs)])
    per_key = (child.select(F.inline(pairs)).where(F.col("_k").isNotNull())
               .groupBy("_kind", "_k").agg(F.count(F.lit(1)).alias("_n")))
    parents = reduce(lambda a, b: a.unionByName(b), [
        p.select(F.lit(i).alias("_kind"), F.col(pc).cast("long").alias("_k"))
        for i, (_, p, pc) in enumerate(specs)]).where(F.col("_k").isNotNull())
    return (per_key.join(parents, ["_kind", "_k"], "left_anti")
            .groupBy("_kind").agg(F.sum("_n").cast("bigint").alias("violations")))


def check_references(spark: SparkSession, tables: dict[str, DataFrame],
                     calendar: Calendar, only: set[str] | None = None) -> DataFrame:
    """Six rows: dangling references of the fact's five keys and the customer's region."""
    parents = dict(tables)
    parents["dim_date"] = calendar.frame(spark).select("date_key")
    frames = []
    for child in dict.fromkeys(c for c, _, _, _ in FOREIGN_KEYS):
        if only is not None and child not in only:
            continue
        fks = [(col, parent, pcol) for c, col, parent, pcol in FOREIGN_KEYS if c == child]
        specs = spark.createDataFrame([(i, child, col) for i, (col, _, _) in enumerate(fks)],
                                      "_kind int, table_name string, column_name string")
        counts = dangling_counts(tables[child], [(col, parents[p], pc) for col, p, pc in fks])
        frames.append(F.broadcast(specs).join(counts, "_kind", "left").select(
            "table_name", "column_name", F.coalesce("violations", F.lit(0)).cast("bigint")
            .alias("violations")))
    return _union(frames)


# -- value rules ------------------------------------------------------------------------

RULES = ["quantity_positive", "price_not_negative", "discount_range"]


def rule_breaks(prefix: str = "") -> list[Column]:
    """Conditions that break each rule in :data:`RULES` (null values break none)."""
    q, p, d = (F.col(prefix + c) for c in ("quantity", "unit_price", "discount"))
    return [q <= 0, p < 0, (d < 0) | (d > F.lit(Decimal(MAX_DISCOUNT)))]


def check_rules(fact: DataFrame) -> DataFrame:
    """Three rows: sale lines breaking each value rule."""
    counts = fact.agg(*_count_where(rule_breaks()))
    return _unpivot(counts, RULES, "rule_name", "violations").select("rule_name", "violations")


# -- declared types ------------------------------------------------------------------------

def check_types(tables: dict[str, DataFrame], only: set[str] | None = None) -> DataFrame:
    """Values longer than the declared text length or outside the integer range."""
    frames = []
    for table, lengths in MAX_LENGTHS.items():
        if only is not None and table not in only:
            continue
        cols = list(lengths)
        counts = tables[table].agg(*_count_where([F.length(c) > n for c, n in lengths.items()]))
        frames.append(_unpivot(counts, cols, "column_name", "violations", table_name=table))
    for table, ranges in INTEGER_RANGES.items():
        if only is not None and table not in only:
            continue
        cols = list(ranges)
        conds = [(F.col(c) < lo) | (F.col(c) > hi) for c, (lo, hi) in ranges.items()]
        counts = tables[table].agg(*_count_where(conds))
        frames.append(_unpivot(counts, cols, "column_name", "violations", table_name=table))
    return _union(frames).select("table_name", "column_name", "violations")


# -- volume -----------------------------------------------------------------------------------

def check_min_rows(fact: DataFrame, minimum: int = MIN_FACT_ROWS) -> DataFrame:
    """One row: the fact's row count and whether it is below ``minimum`` (a warning)."""
    return fact.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "warning", F.col("row_count") < F.lit(int(minimum)))


# -- all checks ---------------------------------------------------------------------------------------

def _row_rules(table: str) -> dict[tuple[str, str], Column]:
    """The condition that breaks each rule of single rows, by check and subject."""
    rules = {("not_null", c): F.col(c).isNull() for c in REQUIRED_COLUMNS[table]}
    rules |= {("types", c): F.length(c) > n for c, n in MAX_LENGTHS.get(table, {}).items()}
    rules |= {("types", c): (F.col(c) < lo) | (F.col(c) > hi)
              for c, (lo, hi) in INTEGER_RANGES.get(table, {}).items()}
    if table == "fact_sales":
        rules |= {("rules", name): broken for name, broken in zip(RULES, rule_breaks())}
    return rules


def row_counts(table: str) -> list[Column]:
    """Aggregates that :func:`row_findings` judges: rows, and rows that break each rule."""
    return [F.count(F.lit(1)).alias("row_count"), *_count_where(list(_row_rules(table).values()))]


def row_findings(table: str, counts: DataFrame, minimum: int = MIN_FACT_ROWS) -> DataFrame:
    """The findings that follow from the one row of :func:`row_counts`."""
    def finding(check, subject, count, found, blocking=True):
        return F.struct(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                        F.lit(subject).alias("subject"), F.col(count).cast("bigint").alias("violations"),
                        F.lit(blocking).alias("blocking"), found.alias("_found"))

    findings = [finding(*rule, f"c{i}", F.col(f"c{i}") > 0) for i, rule in enumerate(_row_rules(table))]
    if table == "fact_sales":
        findings.append(finding("min_rows", "row_count", "row_count", F.col("row_count") < int(minimum), False))
    return counts.select(F.inline(F.array(*findings))).where("_found").drop("_found")


def validate_warehouse(spark: SparkSession, tables: dict[str, DataFrame], calendar: Calendar,
                       minimum: int = MIN_FACT_ROWS, only: set[str] | None = None,
                       counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Every non-zero finding of all checks; only the volume warning is not blocking.

    ``only`` restricts the checks to findings of the named tables (their
    references are still resolved against every table). ``counted`` holds the
    :func:`row_counts` of tables for which they are known, so that these aren't scanned for them.
    """
    def counts_of(table):
        known = (counted or {}).get(table)
        if known is None:
            return tables[table].agg(*row_counts(table))
        return spark.range(1).select(*[F.lit(n).alias(name) for name, n in known.items()])

    def shape(df, check, subject, count):
        return df.select(F.lit(check).alias("check_name"), "table_name",
                         subject.alias("subject"), F.col(count).cast("bigint").alias("violations"),
                         F.lit(True).alias("blocking"))

    return _union([
        *[row_findings(t, counts_of(t), minimum) for t in REQUIRED_COLUMNS if only is None or t in only],
        shape(check_references(spark, tables, calendar, only).where(F.col("violations") > 0),
              "references", F.col("column_name"), "violations"),
        shape(check_unique(tables, only), "unique",
              F.concat_ws(" = ", "key_name", "key_value"), "occurrences")])


class ValidationError(RuntimeError):
    """Raised when a load has blocking findings; nothing is published."""


def enforce(findings: DataFrame, log=print) -> None:
    """Fail on any blocking finding; log non-blocking ones (the volume warning).

    Only the findings themselves reach the driver, and at most a bounded
    sample of them is shown in the error.
    """
    rows = findings.orderBy(F.col("blocking").asc()).limit(200).collect()
    for r in rows:
        if not r["blocking"]:
            log(f"warning: {r['check_name']} {r['table_name']} {r['subject']} = {r['violations']}")
    sample = [r.asDict() for r in rows if r["blocking"]][:20]
    if sample:
        raise ValidationError(f"blocking findings, for example: {sample}")


# -- further audits -----------------------------------------------------------------------------------

def fact_duplicates(fact: DataFrame, business_columns: list[str]) -> DataFrame:
    """Sale keys held by two or more rows, with the number of distinct versions.

    A version is a distinct row ignoring ``loaded_at`` (nulls compare equal);
    more than one version marks a conflict.
    """
    body = F.struct(*[F.col(c) for c in business_columns])
    return (fact.groupBy("fact_sales_key")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(body).alias("versions"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("copies") >= 2))


def shared_emails(customer: DataFrame) -> DataFrame:
    """Emails (trimmed, lower-cased) held by two or more customer rows.

    The id list of an email is part of the result, so it is built only for
    emails that are shared; counts are found first with partial aggregation.
    """
    from tallystar.functions.keys import trimmed_lower
    keyed = customer.select(trimmed_lower("email").alias("email"), "customer_id")
    shared = (keyed.groupBy("email").agg(F.count(F.lit(1)).alias("customers"))
              .where(F.col("customers") >= 2))
    ids = (keyed.join(shared.select("email"), "email", "left_semi")
           .groupBy("email").agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids")))
    return shared.join(ids, "email").select("email", "customers", "customer_ids")


def derived_email(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """first.last@example.com with every space removed, lower-cased."""
    raw = F.concat(F.col(first) if isinstance(first, str) else first, F.lit("."),
                   F.col(last) if isinstance(last, str) else last, F.lit("@example.com"))
    return F.lower(F.replace(raw, F.lit(" "), F.lit("")))


def customer_emails(customer: DataFrame) -> DataFrame:
    """Each customer's standard email and whether the stored email equals it."""
    derived = derived_email()
    return customer.select("customer_key", derived.alias("derived_email"),
                           (F.col("email") == derived).alias("matches"))


def orphan_sales(spark: SparkSession, fact: DataFrame, product: DataFrame, customer: DataFrame,
                 region: DataFrame, channel: DataFrame, calendar: Calendar) -> DataFrame:
    """Sale rows with at least one non-null reference that has no parent row.

    ``missing`` lists the failing columns in the order date_key, product_key,
    customer_key, region_key, channel_key. Only the distinct missing keys are
    joined back to the fact (see :mod:`tallystar.operators.references`).
    """
    from tallystar.operators.references import flag_missing_many
    cal = calendar.frame(spark).select("date_key")
    lines = fact.select("fact_sales_key", "loaded_at", "date_key", "product_key", "customer_key",
                        "region_key", "channel_key")
    parents = {"date_key": cal, "product_key": product, "customer_key": customer,
               "region_key": region, "channel_key": channel}
    flagged = flag_missing_many(lines, [(c, p, c, f"_no_{c}") for c, p in parents.items()])
    names = ["date_key", "product_key", "customer_key", "region_key", "channel_key"]
    missing = F.filter(F.array(*[F.when(F.col(f"_no_{c}"), F.lit(c)) for c in names]),
                       lambda x: x.isNotNull())
    return (flagged.select("fact_sales_key", "loaded_at", missing.alias("missing"))
            .where(F.size("missing") > 0))


# -- reference SQL (DuckDB) ---------------------------------------------------------------------
# The checks restated in SQL over tables registered as views under their
# names, for tests; the calendar is that of the sample load.

_CAL_KEYS_SQL = ("SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key "
                 "FROM range(DATE '2023-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)")

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols)


def _nk_sql(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_name, "
     f"CAST({cols[0]} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences "
     f"FROM {t} WHERE {cols[0]} IS NOT NULL GROUP BY 3 HAVING count(*) > 1"
     for t, cols in PRIMARY_KEYS.items()]
    + [f"SELECT '{t}', '{','.join(cols)}', {' || '.join(_nk_sql(c) if i == 0 else chr(39) + ' | ' + chr(39) + ' || ' + _nk_sql(c) for i, c in enumerate(cols))}, "
       f"CAST(count(*) AS BIGINT) FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)} "
       f"GROUP BY 3 HAVING count(*) > 1"
       for t, cols in NATURAL_KEYS.items()])

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS violations "
    f"FROM {child} x WHERE x.{col} IS NOT NULL AND x.{col} NOT IN "
    f"(SELECT {pcol} FROM {'(' + _CAL_KEYS_SQL + ')' if parent == 'dim_date' else parent} "
    f"WHERE {pcol} IS NOT NULL)"
    for child, col, parent, pcol in FOREIGN_KEYS)

CHECK_RULES_SQL = """
SELECT 'quantity_positive' AS rule_name, CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS violations FROM fact_sales
UNION ALL SELECT 'price_not_negative', count(*) FILTER (WHERE unit_price < 0) FROM fact_sales
UNION ALL SELECT 'discount_range', count(*) FILTER (WHERE discount < 0 OR discount > 0.80) FROM fact_sales
"""

CHECK_TYPES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
     f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM {t}"
     for t, lengths in MAX_LENGTHS.items() for c, n in lengths.items()]
    + [f"SELECT '{t}', '{c}', count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) FROM {t}"
       for t, ranges in INTEGER_RANGES.items() for c, (lo, hi) in ranges.items()])

CHECK_MIN_ROWS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, count(*) < 600 AS warning FROM fact_sales
"""

FACT_DUPLICATES_SQL = """
SELECT fact_sales_key, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (fact_sales_key, date_key, product_key, customer_key, region_key,
                            channel_key, quantity, unit_price, discount)) AS BIGINT) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fact_sales GROUP BY fact_sales_key HAVING count(*) >= 2
"""

ORPHAN_SALES_SQL = f"""
SELECT fact_sales_key, loaded_at, missing FROM (
  SELECT f.fact_sales_key, f.loaded_at, list_filter([
    CASE WHEN f.date_key IS NOT NULL AND f.date_key NOT IN ({_CAL_KEYS_SQL}) THEN 'date_key' END,
    CASE WHEN f.product_key IS NOT NULL AND f.product_key NOT IN (SELECT product_key FROM dim_product) THEN 'product_key' END,
    CASE WHEN f.customer_key IS NOT NULL AND f.customer_key NOT IN (SELECT customer_key FROM dim_customer) THEN 'customer_key' END,
    CASE WHEN f.region_key IS NOT NULL AND f.region_key NOT IN (SELECT region_key FROM dim_region) THEN 'region_key' END,
    CASE WHEN f.channel_key IS NOT NULL AND f.channel_key NOT IN (SELECT channel_key FROM dim_channel) THEN 'channel_key' END
  ], lambda x: x IS NOT NULL) AS missing
  FROM fact_sales f)
WHERE len(missing) > 0
"""

SHARED_EMAILS_SQL = r"""
SELECT email, CAST(count(*) AS BIGINT) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, customer_id FROM dim_customer)
GROUP BY email HAVING count(*) >= 2
"""

CUSTOMER_EMAILS_SQL = """
SELECT customer_key, lower(replace(first_name || '.' || last_name || '@example.com', ' ', '')) AS derived_email,
       email = lower(replace(first_name || '.' || last_name || '@example.com', ' ', '')) AS matches
FROM dim_customer
"""

VALIDATE_WAREHOUSE_SQL = f"""
SELECT 'not_null' AS check_name, table_name, column_name AS subject, null_count AS violations,
       true AS blocking FROM ({CHECK_NOT_NULL_SQL}) WHERE null_count > 0
UNION ALL SELECT 'references', table_name, column_name, violations, true
  FROM ({CHECK_REFERENCES_SQL}) WHERE violations > 0
UNION ALL SELECT 'rules', 'fact_sales', rule_name, violations, true
  FROM ({CHECK_RULES_SQL}) WHERE violations > 0
UNION ALL SELECT 'types', table_name, column_name, violations, true
  FROM ({CHECK_TYPES_SQL}) WHERE violations > 0
UNION ALL SELECT 'unique', table_name, key_name || ' = ' || key_value, occurrences, true
  FROM ({CHECK_UNIQUE_SQL})
UNION ALL SELECT 'min_rows', 'fact_sales', 'row_count', row_count, false
  FROM ({CHECK_MIN_ROWS_SQL}) WHERE warning
"""
