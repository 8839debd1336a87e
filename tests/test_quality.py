import os
from functools import partial

import pytest

from tallystar import jobs
from tallystar.operators import quality
from tallystar.plans import publish, warehouse
from tallystar.session import new_run_dir
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    ("check_not_null", jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    ("check_unique", jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    ("check_references", jobs.check_references, quality.CHECK_REFERENCES_SQL),
    ("check_rules", jobs.check_rules, quality.CHECK_RULES_SQL),
    ("check_types", jobs.check_types, quality.CHECK_TYPES_SQL),
    ("check_min_rows", jobs.check_min_rows, quality.CHECK_MIN_ROWS_SQL),
    ("fact_duplicates", jobs.fact_duplicates, quality.FACT_DUPLICATES_SQL),
    ("orphan_sales", jobs.orphan_sales, quality.ORPHAN_SALES_SQL),
    ("shared_emails", jobs.shared_emails, quality.SHARED_EMAILS_SQL),
    ("customer_emails", jobs.customer_emails, quality.CUSTOMER_EMAILS_SQL),
    ("load_channels", jobs.load_channels, warehouse.LOAD_CHANNELS_SQL),
    ("load_regions", jobs.load_regions, warehouse.LOAD_REGIONS_SQL),
    ("upsert_customers", jobs.upsert_customers, warehouse.UPSERT_CUSTOMERS_SQL),
    ("insert_new_customers", jobs.insert_new_customers, warehouse.INSERT_NEW_CUSTOMERS_SQL),
    ("assign_customer_keys", jobs.assign_customer_keys, warehouse.ASSIGN_CUSTOMER_KEYS_SQL),
    ("publish_fact_sales", jobs.publish_fact_sales, publish.PUBLISH_FACT_SALES_SQL),
    ("quarantine_fact_sales", jobs.quarantine_fact_sales, publish.QUARANTINE_FACT_SALES_SQL),
    ("quarantine_summary", jobs.quarantine_summary, publish.QUARANTINE_SUMMARY_SQL),
]

# Loads build on what is published, so each gets a warehouse of its own here.
LOADS = {"load_channels", "load_regions", "upsert_customers", "insert_new_customers", "assign_customer_keys"}

# Loads that must refuse a source holding one natural key twice (the odd copy has such rows).
REFUSES_DUPLICATE_SOURCE_KEYS = {"load_regions", "upsert_customers", "insert_new_customers"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    root = os.path.join(data_dir, scale)
    if name in LOADS:
        job = partial(job, into=new_run_dir(spark, "test-loads"))
    if scale == "odd" and name in REFUSES_DUPLICATE_SOURCE_KEYS:
        with pytest.raises(Exception, match="more than once"):
            job(spark, root).collect()
        return
    actual = rows_of_spark(job(spark, root))
    expected = rows_of_duck(duck(root), sql)
    assert_same(actual, expected)
