"""Check that approximate aggregations stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from casetide.plans.estimates import (
    ADDRESS_SKETCHES,
    estimate_addresses_per_period,
    approx_distinct_addresses,
    approx_frequent_field_values,
    approx_load_lag_quantiles,
)
from casetide.plans.shared_sql import ADDRESS_KEYS_CTE
from casetide.sources.versions import StoredTable
from tests.support import (
    NOON,
    case,
    field,
    info,
    query,
    collect_row_counts,
    write_source,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Build a source whose cardinality is too high for any sketch to represent exactly."""
    rng, ids = random.Random(4), range(60_000)
    load_times = [NOON + timedelta(days=200 * (i % 3)) for i in ids]
    lags = [timedelta(seconds=rng.expovariate(1e-5) - 9_000) for _ in ids]
    values = rng.choices(["common", "", "rare", None], [333, 21, 9, 637], k=len(ids))
    return write_source(
        tmp_path_factory.mktemp("crowded"),
        cases=[
            case(str(i), load_times[i] - lags[i], loaded_at=load_times[i]) for i in ids
        ],
        case_info=[
            info("a", f"Vej {rng.randrange(40_000)}", loaded_at=ts) for ts in load_times
        ],
        case_fields=[
            field("a", str(i) if values[i] is None else values[i]) for i in ids
        ],
    )


@pytest.fixture(params=["sample", "awkward", "crowded", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_distinct_address_estimates_are_within_three_percent(spark, source, output):
    exact_sql = f"""
        WITH {ADDRESS_KEYS_CTE}
        SELECT period, count(*), count(DISTINCT address_key) FROM address_keys,
            unnest([strftime(loaded_at, '%Y-%m'), strftime(loaded_at, '%Y'), 'all']) p(period)
        GROUP BY period ORDER BY period"""
    estimates = approx_distinct_addresses(spark, source, output)
    for row, (*expected, n) in zip(
        sorted(estimates.collect()), query(source, exact_sql), strict=True
    ):
        assert [row.period, row.n_rows] == expected
        assert abs(row.n_addresses - n) <= max(2, 0.03 * n)
    sketches = StoredTable(spark, output, ADDRESS_SKETCHES).read()
    assert collect_row_counts(
        estimate_addresses_per_period(sketches)
    ) == collect_row_counts(estimates)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    exact_sql = """
        SELECT period, list_sort(list(floor((epoch_us(loaded_at) - epoch_us(case_ts)) / 1e6)))
        FROM (SELECT DISTINCT * FROM cases WHERE case_ts IS NOT NULL),
            unnest([strftime(loaded_at, '%Y-%m'), 'all']) p(period)
        GROUP BY period ORDER BY period"""
    estimates = sorted(approx_load_lag_quantiles(spark, source).collect())
    for row, (period, lags) in zip(estimates, query(source, exact_sql), strict=True):
        assert (row.period, row.n_cases) == (period, len(lags))
        tolerance = 0.002 * len(lags) + 1
        for quantile, lag in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, source
):
    exact_sql = """
        SELECT field_name, field_value, count(*) FROM case_fields
        WHERE field_name IS NOT NULL AND field_value IS NOT NULL GROUP BY ALL"""
    counts, totals = {}, Counter()
    for name, value, n in query(source, exact_sql):
        counts[name, value] = n
        totals[name] += n
    estimates = approx_frequent_field_values(spark, source).collect()
    for name, value, n_rows, estimate in estimates:
        assert n_rows == totals[name] and counts[name, value] >= 0.01 * n_rows
        assert abs(estimate - counts[name, value]) <= 0.005 * n_rows
    heavy_hitters = {key for key, n in counts.items() if n >= 0.02 * totals[key[0]]}
    assert heavy_hitters <= {row[:2] for row in estimates}
