"""Tests for code families, payer name matching and equivalent services."""

from collections import Counter
from itertools import combinations

import pytest

from chargelens.operators import crosswalks
from chargelens.operators.equivalence import equivalent_services
from chargelens.operators.models import Models
from chargelens.queries import matching
from tests.support import plain
from tests.support.build import charge
from tests.support.compare import assert_same_rows, read_table_rows


def test_code_families(spark, data_dir):
    keys_per_row = [
        [
            f"{row[f'code_{slot}']}-{row[f'code_{slot}_type']}"
            for slot in (1, 2)
            if row[f"code_{slot}"] is not None
            and row[f"code_{slot}_type"] in crosswalks.NATIONAL_TYPES
        ]
        for row in read_table_rows(data_dir, "standard_charges")
    ]
    families = plain.find_connected_components(
        (key for keys in keys_per_row for key in keys),
        (keys for keys in keys_per_row if len(keys) == 2),
    )
    expected = [
        {"code_key": key, "family_key": min(family), "family_size": len(family)}
        for family in families
        for key in family
    ]
    assert_same_rows(matching.code_families(spark, data_dir), expected)


def expected_payer_groups(charges):
    counts = Counter(
        row["payer_name"] for row in charges if row["payer_name"] is not None
    )
    normalized_names = {
        name: "".join(
            char for char in name.lower() if char.isalpha() or char.isdecimal()
        ).removesuffix("inc")
        for name in counts
    }

    def is_fuzzy_match(left, right):
        shorter, longer = sorted(
            (normalized_names[left], normalized_names[right]), key=len
        )
        if shorter == longer or len(shorter) < 8:
            return shorter == longer != ""
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    return [
        {
            "payer_name": name,
            "n_rows": counts[name],
            "canonical_name": min(group, key=lambda member: (-counts[member], member)),
            "n_spellings": len(group),
        }
        for group in plain.find_connected_components(
            counts, (pair for pair in combinations(counts, 2) if is_fuzzy_match(*pair))
        )
        for name in group
    ]


def test_payer_name_groups(spark, data_dir):
    expected = expected_payer_groups(read_table_rows(data_dir, "standard_charges"))
    assert_same_rows(matching.payer_name_groups(spark, data_dir), expected)


def test_payer_name_groups_edge_cases(table):
    names = [
        "abcdefgh",
        "abcdefg",
        "abcdefgX",
        "Xabcdefgh",
        "abcdefhg",
        "bacdefgh",
        "zinc",
        "Z",
        "INC",
        "inc",
        "",
        "²",
    ]
    charges = [
        charge("h", payer_name=name)
        for name in [*names, "𝒜bcdefgh", "Zinc Inc", "abcdefgX"]
    ]
    assert_same_rows(
        crosswalks.payer_name_groups(table("standard_charges", charges)),
        expected_payer_groups(charges),
    )


def build_hospital_charges(
    hospital_ids, code, description, cash=100.0, code_type="CPT"
):
    return [
        charge(hospital_id, code, cash, description=description, code_1_type=code_type)
        for hospital_id in hospital_ids
    ]


def test_equivalent_services_match_on_description_or_base_code(table):
    drugs = [f"Drug{letter} 5 mg tablet" for letter in "uvwxyz"]
    charges = [
        *build_hospital_charges("abcd", "700", "MRI of left knee"),
        *build_hospital_charges(
            "e", "C70", "KNEE, LEFT - MRI of ref 123", 300.0, "HCPCS"
        ),
        *build_hospital_charges("f", "700.01", "MRI of left knee, each", 200.0),
        *build_hospital_charges("abc", "701", "MRI of right knee"),
        *build_hospital_charges("a", "700.02", "Parking fee"),
        *build_hospital_charges(
            "ab", "11-1", "Stay for hip injury, mild", code_type="APR-DRG"
        ),
        *build_hospital_charges(
            "ab", "11-2", "Stay for hip injury, severe", code_type="APR-DRG"
        ),
        *[
            row
            for drug in drugs
            for row in build_hospital_charges("abc", "J9999", drug)
        ],
        *[
            row
            for index, drug in enumerate(drugs)
            for row in build_hospital_charges("d", f"J{index}", drug)
        ],
    ]
    rows = {
        row.service_key: row
        for row in equivalent_services(
            Models(table("standard_charges", charges))
        ).collect()
    }
    assert {key: row.evidence for key, row in rows.items()} == {
        "700-CPT": None,
        "C70-HCPCS": "same_wording",
        "700.01-CPT": "code_variant",
    }
    assert {
        (row.equivalent_key, row.n_services, row.group_n_priced)
        for row in rows.values()
    } == {("700-CPT", 3, 6)}
    assert rows["C70-HCPCS"].price_ratio == pytest.approx(3.0)
