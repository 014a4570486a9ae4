"""Tests for fuzzy matching, address standardization and entity resolution. All test data is synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import functions as F
from careatlas.operators.typos import find_similar_names
from careatlas.plans.identity import provider_entity_resolution
from careatlas.plans.quality import repeated_key_self_join
from careatlas.plans.sites import street_address_standardization
from tests.support import make_df, make_provider, sorted_rows, write_folder


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def check_against_all_pairs(spark, max_edits: int) -> None:
    rng = random.Random(max_edits)

    def random_word(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("ABÉ𝒜", k=rng.randint(min_length, max_length)))

    names = {random_word(1, 6) for _ in range(60)}
    names |= {f"{random_word(4, 6)} FAMILY CARE" for _ in range(60)}
    names |= {
        f"𝒜É {random_word(2, 3)} MEDICAL {random_word(2, 3)} LLC" for _ in range(60)
    }
    rows = [
        (group, name, len(name))
        for group, members in ((1, names), (2, sorted(names)[::4]))
        for name in members
    ]
    expected = [
        (group_a, a, b, size_a, size_b, distance)
        for (group_a, a, size_a), (group_b, b, size_b) in itertools.combinations(
            sorted(rows), 2
        )
        if group_a == group_b and (distance := edit_distance(a, b)) <= max_edits
    ]
    assert (
        sorted_rows(
            find_similar_names(
                make_df(spark, "group name size", rows), ["group"], max_edits, "size"
            )
        )
        == expected
    )


# Maps each standardized address to its raw (line_1, line_2) variants.
ADDRESS_VARIANTS = {
    "12 MAIN ST": [
        ("12 Main Street", None),
        (" 12  MAIN ST.\t", " "),
        ("12 MAIN\u00a0ST", "REAR DOOR"),
    ],
    "12 MAIN ST STE 200": [
        ("12 Main St, Suite 200", None),
        ("12 MAIN ST", "STE #200"),
        ("12 MAIN ST", "Ste. 200\nX"),
    ],
    "12 MAIN ST FL 2": [("12 MAIN ST 2nd Floor", None), ("12 MAIN ST", "FLOOR 2")],
    "12 MAIN ST BLDG B RM 7": [
        ("12 MAIN ST BUILDING B", "Room 7"),
        ("12 MAIN ST", "BLDG B, RM 7"),
    ],
    "12 MAIN ST # 4-A": [("12 MAIN ST#4-A", None)],
    "5 N CANON AVE SW": [
        ("5 North Cañon Avenue Southwest", None),
        ("5 N. CANON AV S.W.", None),
    ],
    "7 NORTH ST": [("7 North Street", None)],
    "9 ST JAMES PL": [("9 St. James Place", None)],
    "100B OFFICE PARK DR": [("100b Office Park Drive", None)],
    "PO BOX 33": [("P.O. Box 33", None), ("Post Office Box 33", None)],
    "1 BROADWAY": [("1 Broadway", None)],
}


def test_address_variants_standardize_to_same_address(spark, tmp_path):
    cases = [
        (standard, *lines)
        for standard, variants in ADDRESS_VARIANTS.items()
        for lines in variants
    ]
    cases += [(None, None, "STE 1"), (None, " . ", None)]
    providers = [
        make_provider(str(case), line_1=case[1], line_2=case[2], postal="4711-0001")
        for case in cases
    ]
    parsed = street_address_standardization(
        spark, write_folder(tmp_path, providers=providers)
    ).collect()
    assert {row.npi: row.standard_address for row in parsed} == {
        str(case): case[0] and f"{case[0]}, 04711" for case in cases
    }
    by_street = {row.street_line: row for row in parsed}
    assert by_street["5 N CANON AVE SW"][1:6] == ("5", "N", "CANON", "AVE", "SW")
    statuses = [
        by_street[street].status
        for street in ("7 NORTH ST", "PO BOX 33", "1 BROADWAY", None)
    ]
    assert statuses == ["parsed", "po_box", "partial", "missing"]
    assert {row.remark for row in parsed} == {None, "REAR DOOR", "X"}


def test_entity_resolution_links_across_name_address_and_npi_changes(spark, tmp_path):
    def make_person(
        npi: str, last: str, first: str = "MARIA", code: str = "T1", **fields: object
    ) -> dict:
        fields = {
            "line_1": "1 MAIN ST",
            "postal": "01001",
            "updated": "01/01/2020",
            **fields,
        }
        return make_provider(
            npi, [("Y", code)], kind="1", first=first, last=last, **fields
        )

    providers = [
        make_person("11 original", "MUÑOZ", phone="000-555-0100"),
        make_person("12 respelt", " munoz", line_1="1 Main Street", postal="10010001"),
        make_person("13 typo", "MUNOS"),
        make_person("14 moved", "MUNOZ", line_1="9 ELM ST", phone="0005550100"),
        make_person(
            "15 renumbered", "MUNOZ", line_1="3 OLD RD", replaced_by="14 moved"
        ),
        make_person("16 married", "LINDQVIST", line_1="7 OAK ST"),
        make_person("21 namesake", "MUNOZ", line_1="500 FAR RD"),
        make_person("22 colleague", "MUNOZ", first="PETER"),
        make_person("23 other specialty", "MUNOZ", first="MARIO", code="T2"),
        make_person("24 predecessor", "OLDFIELD", replaced_by="11 original"),
        make_provider("25 nameless predecessor", replaced_by="11 original"),
        make_person("41 short", "NG", first="ANN", phone="000-555-0141"),
        make_person("42 short typo", "NG", first="ANNE", phone="000-555-0141"),
        make_person("43 short neighbour", "NG", first="ANA", phone="000-555-0143"),
        make_provider(
            "31 clinic",
            kind="2",
            org="Birch & Fern Clinic, P.C.",
            line_1="1 MAIN ST",
            postal="01001",
        ),
        make_provider(
            "32 clinic again",
            kind="2",
            org="BIRCH AND FERN CLINIC LLC",
            line_1="1 MAIN ST",
            postal="01001",
        ),
    ]
    name_change = make_person(
        "14 moved",
        "LINDQVIST",
        line_1="7 OAK ST",
        file_date=date(2025, 5, 4),
        update_id=1,
    )
    data_dir = write_folder(
        tmp_path, providers=providers, provider_updates=[name_change]
    )
    resolved = {
        row.npi[:2]: row
        for row in provider_entity_resolution(spark, data_dir).collect()
    }

    expected_links = {
        **dict.fromkeys(["12", "13", "14", "15", "16"], "11"),
        "32": "31",
        "42": "41",
    }
    assert {
        npi: row.entity_id[:2]
        for npi, row in resolved.items()
        if row.entity_id != row.npi
    } == expected_links
    entity = resolved["15"]
    assert (entity.linked_npis, entity.best_npi, entity.entity_name) == (
        6,
        "14 moved",
        "MARIA LINDQVIST",
    )
    assert (entity.practice_address, entity.phone) == ("7 OAK ST, 01001", "0005550100")


def test_entity_resolution_precision_and_recall_on_injected_duplicates(spark, tmp_path):
    rng = random.Random(0)

    def random_name() -> str:
        return "".join(
            rng.choice("BDFGKLMNPRSTV") + rng.choice("AEIOU")
            for _ in range(rng.randint(1, 4))
        )

    def make_site(site_id: int) -> dict[str, str]:
        return {
            "line_1": f"{site_id} MAIN ST",
            "postal": "01001",
            "phone": f"000555{site_id:04d}",
        }

    def with_typo(person: dict) -> dict:
        pos = rng.randrange(len(last := person["last"]))
        return {
            **person,
            "last": last[:pos] + rng.choice(["", "X", last[pos] * 2]) + last[pos + 1 :],
        }

    perturbations = [
        lambda person: {
            **person,
            "first": person["first"].lower(),
            "line_1": person["line_1"] + "REET",
        },
        lambda person: {**person, "line_1": f"{rng.randint(1, 9999)} NEW RD"},
        lambda person: {**person, "phone": None},
        with_typo,
        lambda person: {**with_typo(person), "phone": None},
    ]
    first_names = [random_name() for _ in range(60)]
    last_names = [random_name() for _ in range(400)]
    people = [
        {
            "first": rng.choice(first_names),
            "last": rng.choice(last_names),
            **make_site(1 + i % 300),
        }
        for i in range(3000)
    ]
    people += [
        {**person, **make_site(5000 + i)} for i, person in enumerate(people[:500])
    ]
    records = [
        *enumerate(people),
        *((i, perturbations[i % 5](people[i])) for i in range(1000)),
    ]
    providers = [
        make_provider(
            f"{person_id} {record_id}", [("Y", f"T{person_id % 7}")], kind="1", **person
        )
        for record_id, (person_id, person) in enumerate(records)
    ]
    resolved = provider_entity_resolution(
        spark, write_folder(tmp_path, providers=providers)
    ).collect()

    def count_pairs(keys) -> int:
        return sum(math.comb(size, 2) for size in Counter(keys).values())

    true_positives = count_pairs(
        (row.entity_id, row.npi.split()[0]) for row in resolved
    )
    precision = true_positives / count_pairs(row.entity_id for row in resolved)
    recall = true_positives / 1000
    assert precision >= 0.99 and recall >= 0.96, (precision, recall)


def test_self_join_spreads_hot_npi_across_partitions(spark, tmp_path):
    updates = [
        make_provider("1", [("Y", f"T{i % 100}")], last=f"N{i}", postal=f"{i:05d}")
        for i in range(300)
    ]
    joined_df = repeated_key_self_join(
        spark, write_folder(tmp_path, provider_updates=updates)
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 9_000_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_self_join_counts_duplicates_without_materializing_them(spark, tmp_path):
    updates = [make_provider("large")] * 1_000 + [
        make_provider("beyond a bigint")
    ] * 56_000
    joined_df = repeated_key_self_join(
        spark, write_folder(tmp_path, provider_updates=updates)
    )
    assert dict(joined_df.select("npi", "copies").collect()) == {
        "large": 1_000**4,
        "beyond a bigint": 56_000**4,
    }
