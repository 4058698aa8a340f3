"""Tests for case grouping by site and address canonicalization. All misspellings are synthetic."""

import random
from collections import Counter

import pytest

from casetide.plans.addresses import address_canonical_forms
from casetide.plans.shared_sql import ADDRESS_KEYS_CTE
from casetide.plans.sites import related_case_groups
from tests.support import find_connected_components, info, query, collect_row_counts

CASE_LINKS_SQL = f"""
WITH {ADDRESS_KEYS_CTE}
SELECT * FROM (
    SELECT case_id, 'own ' || case_id FROM cases
    UNION SELECT case_id, 'address ' || address_key FROM address_keys
    UNION SELECT case_id, 'parcel ' || trim(field_value, ' ') FROM case_fields
    WHERE field_name = 'Matrikel' AND trim(field_value, ' ') != '')
SEMI JOIN cases USING (case_id)"""


def collect_canonical_forms(spark, make_source, addresses):
    source = make_source(case_info=[info("a", address) for address in addresses])
    return {row[0]: row[1] for row in address_canonical_forms(spark, source).collect()}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_related_groups_match_reference_connected_components(spark, request, tables):
    source = request.getfixturevalue(tables)
    groups = find_connected_components(query(source, CASE_LINKS_SQL))
    expected = Counter(
        (node, min(group), len(group)) for group in groups for node in group
    )
    assert collect_row_counts(related_case_groups(spark, source)) == expected


def test_canonicalizes_address_variants_without_false_matches(spark, make_source):
    site = "Tåge Allé 12B, 8000 Store By"
    expected = dict.fromkeys(
        [
            site,
            "  TÅGE   ALLÉ 12B 8000 STORE BY ",
            "Ta\u030age Alle\u0301\u00a012b, 2. th, 8000 Store By",
            "Taage Allé 12B, 8000 Stor By (nabo i nr. 14, 9000 Anden By)",
            "Tåge Alllé 12B, 8000 Store By",
            "Tåge Allé (før nr. 3 (bag)) 12B, 8000 Store By",
            "Tåge Allé 12B (nabo i 9000 Anden By",
            "Tåge Allé 12B",
        ],
        site,
    )
    expected["Tåge Allé 99"] = "Tåge Allé 99, 8000 Store By"
    neighbours = [f"Råge Allé {number}, 8000 Store By" for number in (1, 2, 3)]
    unchanged = [
        *neighbours,
        "Tåg Allé 5, 9000 Anden By",
        "Torvet 1, 8000 Store By",
        "Torvet 1",
    ]
    expected |= {
        address: address for address in [*unchanged, "Torvet 1, 9000 Anden By"]
    }
    expected |= dict.fromkeys(["", "Ukendt adresse", "12"])
    assert (
        collect_canonical_forms(spark, make_source, [*expected, *[site] * 5, None])
        == expected
    )


def test_resolves_address_with_typo_and_missing_town(spark, make_source):
    sites = ["Pibledalvej 51, 5664 By", "Rugvej 1, 5664 By", "Rågvej 1, 8000 Anden By"]
    expected = {site: site for site in sites} | {"Piblledalvej 51": sites[0]}
    expected |= {
        unresolved: unresolved for unresolved in ("Ragvej 1", "Pibledalsvej 7")
    }
    assert collect_canonical_forms(spark, make_source, expected) == expected


def test_corrects_recurring_typo_in_frequent_street_name(spark, make_source):
    sites = [f"Hovedgaden {number}, 8000 By" for number in range(1, 401)]
    typos = {site.replace("ga", "gga"): site for site in sites[:4]}
    assert (
        typos.items()
        <= collect_canonical_forms(spark, make_source, [*sites, *typos]).items()
    )


def test_resolves_randomly_corrupted_addresses(spark, make_source):
    rng = random.Random(3)
    expected = {}
    addresses = []
    for _ in range(120):
        street = "".join(rng.choices("abdefgiklmnoprstu", k=7)).title() + "vej"
        town = rng.choice(["8000 Nord", "8200 Syd", "8300 Vest"])
        for number in rng.sample(range(1, 60), 6):
            addresses.append(site := f"{street} {number}, {town}")
            pos = rng.randrange(1, 7)
            typo = (
                street[:pos]
                + rng.choice(["", "x", "x" + street[pos]])
                + street[pos + 1 :]
            )
            expected[rng.choice([f"{typo} {number}, {town}", f"{street} {number}"])] = (
                site
            )
    actual = collect_canonical_forms(spark, make_source, [*addresses, *expected])
    assert all(actual[site] == site for site in addresses)
    assert sum(
        actual[variant] == site for variant, site in expected.items()
    ) >= 0.98 * len(expected)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_returns_one_row_per_distinct_address_with_hot_keys(
    spark, request, as_if_large, tables
):
    source = request.getfixturevalue(tables)
    counts_sql = "SELECT address, count(*) FROM case_info WHERE address IS NOT NULL GROUP BY address"
    actual_df = address_canonical_forms(spark, source).select("address", "n_rows")
    assert collect_row_counts(actual_df) == Counter(query(source, counts_sql))
