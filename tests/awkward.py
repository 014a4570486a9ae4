"""Generate ten small tables dominated by edge cases, often skewed so that one key has a third of the rows.

All names, numbers and malformed lines are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from careatlas import columns as C
from tests.support import make_provider

CODES = ["T1", "T2", "T3", "T4", "T5", "T6", "T7", "t1", "Té"]
ZIPS = [
    "01001",
    "02139",
    "30000",
    "44444",
    "55555",
    "66666",
    "77777",
    "1001",
    "0213",
    " 1001",
    "ABCDE",
]
COUNTIES = [
    "01005",
    "01007",
    "01009",
    "02001",
    "02003",
    "25013",
    "25015",
    "25017",
    "25021",
    "1005",
    "250131",
]
DATES = [
    "05/23/2005",
    "02/29/2020",
    "06/01/2025",
    "05/04/2025",
    "12/31/2012",
    "01/01/1999",
    "07/04/2031",
]
BAD_DATES = [
    "02/30/2021",
    "1/2/2020",
    "2020-01-05",
    "00/00/0000",
    "01/01/0000",
    " 05/23/2005",
    "05/23/2005\n",
]
INTEGERS = [
    "9000",
    "9000",
    "1600000",
    "58761",
    "0",
    " 77 ",
    "+5",
    "-666666666",
    "1.0",
    "N/A",
    "\t7",
    "9" * 25,
]
RATIOS = [
    "1",
    "0.5",
    "0.5",
    ".25",
    "0.2499",
    "2.5E-1",
    "0",
    "-1",
    " 0.75 ",
    "#N/A",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
]
VALUE_POOLS = {
    "kind": [
        "1",
        "1",
        "1",
        "2",
        "2",
        "2",
        "2",
        "01",
        " 2 ",
        "+1",
        "3",
        "U",
        "1.0",
        "\t1",
        "١",
    ],
    "org": [
        "ACME CLINIC",
        "acme clinic ",
        "ACME CLINIK",
        "ACM CLINIC",
        "ACMÉ CLINIC",
        "ACME 𝒞LINIC",
        "A",
        "AB",
        "ＡＢ",
    ]
    + [
        'SAY "AH", INC\\',
        "#1 CARE",
        "LONG " * 500 + "A",
        "LONG " * 500 + "B",
        None,
        None,
        None,
    ],
    "other": ["ALIAS", "Ålias"],
    "last": ["LEE", " lee ", "Straße", "STRASSE", "O'NEIL", "LEE\t"],
    "first": ["ANN", "ann", "José"],
    "middle": ["Q", "q "],
    "prefix": ["DR.", " MS."],
    "suffix": ["JR."],
    "credential": ["MD", "M.D.", "RN, BSN"],
    "line_1": [
        "1 MAIN ST",
        " 1 main st ",
        "1 MAIN ST\t",
        "1  MAIN ST",
        "2 ELM\u00a0ST",
        "3 OAK\nST",
        "4 FIR\r\nST",
    ],
    "line_2": ["STE 2", " # 4 ", "FL 1\nREAR DOOR", "A\rB"],
    "city": ["AGAWAM", " Cañon "],
    "state": ["MA", " ma", "AL", "ZZ"],
    "postal": [
        *ZIPS,
        "010019999",
        "01001-1234",
        "02139 0001",
        "10010001",
        "0213900012",
        "\t1001",
        "٠١٠٠١",
        "99999",
    ],
    "phone": [
        None,
        None,
        "0005550100",
        "000-555-0100",
        "(000) 555-0101",
        "0000000000",
        "555",
        "00055501000",
    ],
    "registered": [*DATES, *DATES, *BAD_DATES],
    "updated": [*DATES, *BAD_DATES],
}


class _RandomDataGenerator(random.Random):
    def pick(self, values: list) -> object:
        """Pick a random value, returning the first about a third of the time and occasionally null or blank."""
        return self.choices(
            [values[0], self.choice(values), None, "", " "], weights=[30, 58, 6, 4, 2]
        )[0]

    def record(self, npi: str, npis: list[str]) -> dict[str, object]:
        taxonomy_slots = [
            (self.pick(["Y", "N", "N", "X", "y", "Y "]), self.pick([*CODES, "T9"]))
            for _ in range(self.choice([0, 1, 2, 3, 4, 15]))
        ]
        replacement_npi = self.choice(
            [None, None, "", npi, "gone", npis[0], *self.sample(npis, 6)]
        )
        return make_provider(
            npi,
            taxonomy_slots,
            replaced_by=replacement_npi,
            **{name: self.pick(pool) for name, pool in VALUE_POOLS.items()},
        )

    def moment(self, base_date: date) -> datetime:
        offset_days = self.choice([-1, 0, 3, 7, 8, 30, 37])
        return datetime(base_date.year, base_date.month, base_date.day) + timedelta(
            offset_days, microseconds=self.choice([-1, 0, 0, 1])
        )

    def csv_line(self, fields: list) -> str:
        cells = [(field or "").replace("\r", "").replace("\n", " ") for field in fields]
        return ",".join(
            (
                '"' + cell.replace('"', '""') + '"'
                if set(cell) & set(',"') or self.random() < 0.5
                else cell
            )
            for cell in cells
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict[str, object]]]:
    """Generate the rows of all ten tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    npis = [
        *(str(1234567890 + i) for i in range(300)),
        "77",
        " 1234567893",
        "123456789３",
        "𝟙",
        "￮",
    ]
    file_dates = [
        date(2025, 4, 20) + timedelta(weeks=week) for week in (0, 1, 2, 6, 27, 28)
    ]

    def pick_npi() -> str:
        return rng.choice(
            [
                npis[3],
                rng.choice(npis[:60]),
                rng.choice([*npis[-8:], "new 1", "new 2", "new 3"]),
            ]
        )

    providers = [rng.record(npi, npis) for npi in npis]
    updates = []
    for update_id in rng.sample(range(-20, 400), 110):
        file_date = rng.choice(file_dates)
        record = (
            rng.choice(providers[:60])
            if rng.random() < 0.2
            else rng.record(pick_npi(), npis)
        )
        update = {
            **record,
            "update_id": update_id,
            "file_date": file_date,
            "received_at": rng.moment(file_date),
        }
        updates += [update] * rng.choice([1, 1, 1, 2])
    notices = [
        {
            "npi": pick_npi(),
            "deactivation_date": rng.pick([DATES[3], *DATES, *BAD_DATES]),
            "received_at": rng.moment(rng.choice(file_dates)),
        }
        for _ in range(90)
    ]
    taxonomy = [
        {
            "code": code,
            "grouping": rng.choice(["Hospitals", "Nursing", "Dental", ""]),
            "classification": rng.choice(["General", 'Two\nlines, "quoted"', ""]),
            "specialization": rng.pick(["Cardiology"]),
        }
        for code in [*CODES, "UNUSED"]
    ]
    return {
        "providers": providers,
        "provider_updates": updates,
        "deactivations": notices + notices[:10],
        "extract_lines": _generate_extract_lines(rng, providers, npis),
        "taxonomy_codes": taxonomy,
        "census_responses": _generate_census_responses(rng),
        **_geography(rng),
    }


def _geography(rng: _RandomDataGenerator) -> dict[str, list[dict[str, object]]]:
    def generate_county_rows(count: int, *variables: str) -> list[dict[str, object]]:
        return [
            {
                "state": fips[:2],
                "county": fips[2:],
                **{name: rng.pick(INTEGERS) for name in variables},
            }
            for fips in rng.sample(COUNTIES, count)
        ]

    crosswalk = [
        {
            "zip": zip_code,
            "county": county,
            "usps_zip_pref_state": rng.pick(VALUE_POOLS["state"]),
            **{
                f"{address_type}_ratio": rng.pick(RATIOS)
                for address_type in ("res", "bus", "oth", "tot")
            },
        }
        for zip_code in ZIPS
        for county in rng.sample(
            COUNTIES, 4 if zip_code == ZIPS[0] else rng.choice([1, 1, 2, 3])
        )
    ]
    county_names = [
        {
            "fipscounty": fips,
            "countyname_fips": rng.pick(
                ["HAMPDEN", "hampden", "ÉCU", "ST. MARY, UPPER"]
            ),
        }
        for fips in [*rng.sample(COUNTIES, 9), None] * 2
    ]
    return {
        "zip_county": crosswalk,
        "county_names": county_names,
        "county_census": generate_county_rows(9, "b01001_001e"),
        "county_measures": generate_county_rows(9, "b19013_001e", "b25077_001e"),
    }


def _generate_extract_lines(
    rng: _RandomDataGenerator, providers: list[dict[str, object]], npis: list[str]
) -> list[dict[str, object]]:
    columns_by_file = {
        "full.csv": list(C.REGISTRY_COLUMNS),
        "Shuffled.csv": [
            *rng.sample(C.REGISTRY_COLUMNS[1:], 40),
            "npi",
            'Note (réf., "𝒜")',
            "",
        ],
        "no_id.csv": [C.LAST_NAME, "Two\nLines"],
        "only_id.csv": ["npi"],
        "clash.csv": ["npi", "Desk Note", "Desk-Note"],
        "open_quote.csv": ["npi"],
        "headless.csv": ["npi"],
    }
    lines = [{"file_name": "header_only.csv", "line_no": 1, "line": "NPI"}]
    for file_name, column_names in columns_by_file.items():
        header = ",".join(
            '"' + name.replace("_", " ").title().replace('"', '""') + '"'
            for name in column_names
        )
        file_lines = {1: '"NPI' if file_name == "open_quote.csv" else header}
        for line_no in range(2, 80 if len(column_names) > 3 else 12):
            record = rng.choice(
                [
                    rng.choice(providers),
                    rng.record(rng.pick([*npis[:20], "new 1"]), npis),
                ]
            )
            valid_line = rng.csv_line([record.get(name) for name in column_names])
            malformed_lines = [
                "",
                valid_line[: len(valid_line) // 2],
                valid_line + ",",
                valid_line + '"',
                'x"' + valid_line,
                valid_line + ',"a"b',
                ' "a",' + valid_line,
            ]
            file_lines[line_no] = (
                rng.choice(malformed_lines) if rng.random() < 0.25 else valid_line
            )
        if file_name == "headless.csv":
            del file_lines[1]
        lines += [
            {"file_name": file_name, "line_no": number, "line": text}
            for number, text in file_lines.items()
        ]
    return lines


def _generate_census_responses(rng: _RandomDataGenerator) -> list[dict[str, object]]:
    values_by_column = {
        "NAME": ['A "B", Cañon\\', "𝒜"],
        "B01001_001E": INTEGERS,
        "state": ["01", "25"],
        "county": ["005", "013"],
    }
    payloads = [
        None,
        "",
        "[]",
        "[[]]",
        "error: try again",
        '{"state": "01"}',
        '[["state","county","NAME"]]',
    ]
    payloads += [
        '[["state","county","NAME"],["01","005",7]]',
        '[["state","county","NAME"],null,["01","005","A"]]',
    ]
    payloads += [
        '[["state","county","N","N"],["01","005","A","B"]]',
        '[["state","county",null],["01","005","A"]]',
    ]
    payloads += [
        '[["state","county","B01001_001E","N","n"],["02","001","4","A","B"]]',
        '[["state","N"],["01","A"]]',
    ]
    payloads += ['[["state","county","B01001_001E",null],["03","001","5","A"]]']
    for _ in range(25):
        header = rng.sample(list(values_by_column), 4)
        rows = [
            [rng.pick(values_by_column[name]) for name in header][
                : rng.choice([4, 4, 4, 3, 0])
            ]
            for _ in range(6)
        ]
        json_text = json.dumps(
            [header, *rows],
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )
        payloads.append(
            rng.choice(
                [
                    json_text,
                    json_text,
                    json_text,
                    json_text,
                    f" {json_text}\n",
                    json_text[:-1],
                    f"{json_text} and more",
                ]
            )
        )
    return [
        {
            "response_id": response_id,
            "survey_year": rng.choice([2018, 2019, 2020, 2022]),
            "fetched_at": datetime(2025, 1, rng.choice([1, 2])),
            "payload": payload,
        }
        for response_id, payload in enumerate(payloads)
    ]
