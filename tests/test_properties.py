"""Property tests against small pure-Python models."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallystar.functions.money import sales_amount
from tallystar.operators import loading
from tallystar.schema import DIM_REGION, REGION_UPDATES

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up city spellings: case and trailing-space variants of a few names.
CITY = st.sampled_from(["Ash", "ash", "Ash ", "Birch", "BIRCH  ", "Cedar", " Cedar", "Dun\t"])
GROUP = st.one_of(st.none(), st.sampled_from(["North", "South", "East"]))


def model_upsert(target, source):
    """Type 1 merge on the normalised city; new keys after the largest, in spelling order."""
    def norm(city):
        return city.rstrip(" ").lower()

    by_key = {norm(c): g for c, g in source}
    out = [(k, c, by_key[norm(c)] if norm(c) in by_key else g) for k, c, g in target]
    known = {norm(c) for _, c, _ in target}
    fresh = sorted((c, g) for c, g in source if norm(c) not in known)
    top = max((k for k, _, _ in target), default=0)
    out += [(top + i + 1, c, g) for i, (c, g) in enumerate(fresh)]
    return sorted(out)


@SETTINGS
@given(target=st.lists(st.tuples(CITY, GROUP), max_size=5, unique_by=lambda t: t[0].rstrip(" ").lower()),
       source=st.lists(st.tuples(CITY, GROUP), max_size=5, unique_by=lambda t: t[0].rstrip(" ").lower()))
def test_upsert_matches_model_and_is_idempotent(spark, target, source):
    tgt_rows = [(i + 1, c, g) for i, (c, g) in enumerate(target)]
    tgt = spark.createDataFrame([(k, "L", "S", c, g) for k, c, g in tgt_rows], DIM_REGION)
    src = spark.createDataFrame([("L", "S", c, g) for c, g in source], REGION_UPDATES)
    keys = ["country", "state_province", "city"]
    once = loading.upsert(tgt, src, keys, ["region_group"], "region_key")
    got = sorted((r["region_key"], r["city"], r["region_group"]) for r in once.collect())
    assert got == model_upsert(tgt_rows, source)
    twice = loading.upsert(spark.createDataFrame(once.collect(), DIM_REGION), src, keys,
                           ["region_group"], "region_key")
    assert sorted((r["region_key"], r["city"], r["region_group"]) for r in twice.collect()) == got


@settings(max_examples=5, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-5, 40000),
                          st.decimals(Decimal("-0.01"), Decimal("1249.99"), places=2),
                          st.sampled_from([Decimal(x) / 100 for x in range(0, 81, 5)])),
                min_size=1, max_size=200))
def test_amount_matches_decimal_model(spark, rows):
    df = spark.createDataFrame(rows, "q int, p decimal(10,2), d decimal(5,2)")
    got = [r[0] for r in df.select(sales_amount("q", "p", "d")).collect()]
    cents = Decimal("0.01")
    want = [(Decimal(q) * p * (1 - d)).quantize(cents, rounding=ROUND_HALF_UP) for q, p, d in rows]
    assert got == want
