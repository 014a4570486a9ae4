"""Test merges, history and county reports against hand-computed rows, and check their output on reruns.

All providers are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from careatlas import columns as C
from careatlas.functions.provider import FACILITY_LABEL, PERSON_LABEL
from careatlas.operators.schema import InvalidInput
from careatlas.plans import (
    counties,
    directory,
    extracts,
    history,
    sites,
    supply,
    updates,
)
from careatlas.storage.table import Table
from careatlas.streaming import deactivations as notice_streams
from careatlas.streaming import updates as update_streams
from tests.examples import LOOKUPS
from tests.support import make_provider, write_folder, write_table

WEEK_1 = date(2025, 4, 20)
WEEK_2 = date(2025, 4, 27)
WEEK_3 = date(2025, 5, 4)
LANDED = datetime(2025, 5, 5)
FAMILY = [("Y", "T1")]
ELM = {"line_1": "ELM", "postal": "11111"}
OAK = {"line_1": "OAK", "postal": "22222"}
ASH = {"line_1": "ASH", "postal": "33333"}
FILES = {
    "a.csv": ["NPI,Desk Note,Replacement NPI", "1,x,7", "8,y,", ",z,"],
    "b.csv": ["Provider Last Name (Legal Name),NPI", "B,1", ",1"],
}


def update(update_id: int, file_date: date, npi: str, **fields: object) -> dict:
    return make_provider(
        npi,
        FAMILY,
        update_id=update_id,
        file_date=file_date,
        received_at=LANDED,
        **fields,
    )


def records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


TABLES = {
    "providers": [
        make_provider("1", FAMILY, kind="1", last="OLD", **ELM),
        make_provider(
            "2", FAMILY, kind="01", org="", other="TRADE NAME", last="SAME", **OAK
        ),
        make_provider("3", FAMILY, kind="2", org="LEGAL", other="OTHER", **ASH),
        make_provider("4", FAMILY, kind="U", postal="222221234"),
        make_provider("5", FAMILY, kind="1", last="NOWHERE"),
    ],
    "provider_updates": [
        update(90, WEEK_1, "1", last="LANDED LATE", **ELM),
        update(11, WEEK_3, "1", last="OUTRANKED", **ASH),
        *[update(12, WEEK_3, "1", last="NEW", **OAK)] * 2,
        update(13, WEEK_1, "2", kind="01", other="TRADE NAME", last="SAME", **OAK),
        update(14, WEEK_2, "6", last="JOINED", line_1=" fir ", postal="11111"),
    ],
    "deactivations": records(
        "npi deactivation_date received_at",
        *(
            (npi, day, LANDED)
            for npi, day in [
                ("3", "01/02/2025"),
                ("3", "12/31/2024"),
                ("3", "12/31/2024"),
            ]
        ),
        *(
            (npi, day, LANDED)
            for npi, day in [("4", "02/30/2025"), ("99", "01/01/2025")]
        ),
    ),
    "extract_lines": records(
        "file_name line_no line",
        *(
            (name, line_no, line)
            for name, lines in FILES.items()
            for line_no, line in enumerate(lines, 1)
        ),
    ),
    "taxonomy_codes": LOOKUPS["taxonomy_codes"],
    "zip_county": records(
        "zip county tot_ratio",
        ("11111", "01003", "0.9"),
        ("11111", "01001", "0.1"),
        ("22222", "01005", "5e-1"),
        ("22222", "01003", "0.5"),
        ("33333", "01001", "#N/A"),
        ("44444", "01007", "1"),
    ),
    "county_census": records(
        "state county b01001_001e",
        ("01", "001", "500"),
        ("01", "003", "0500"),
        ("01", "005", "N/A"),
    ),
    "county_names": records(
        "fipscounty countyname_fips",
        ("01001", "A"),
        ("01001", "Z"),
        ("01003", "B"),
        ("01005", "C"),
        ("01007", "D"),
    ),
    "county_measures": records(
        "state county b19013_001e b25077_001e", ("01", "001", "40000", "-666666666")
    ),
}

EXPECTED_RESULTS = {
    updates.weekly_update_merge: [
        ("1", WEEK_3, 12, None, None, "NEW", "OAK", "22222", None),
        ("2", WEEK_1, 13, "01", None, "SAME", "OAK", "22222", None),
        ("3", None, None, "2", "LEGAL", None, "ASH", "33333", None),
        ("4", None, None, "U", None, None, None, "222221234", None),
        ("5", None, None, "1", None, "NOWHERE", None, None, None),
        ("6", WEEK_2, 14, None, None, "JOINED", " fir ", "11111", None),
    ],
    updates.latest_two_updates_merge: [
        ("1", "updated", WEEK_3, None, None, "NEW", "OAK", "22222", None),
        ("2", "kept", None, "01", "", "SAME", "OAK", "22222", None),
        ("3", "kept", None, "2", "LEGAL", None, "ASH", "33333", None),
        ("4", "kept", None, "U", None, None, None, "222221234", None),
        ("5", "kept", None, "1", None, "NOWHERE", None, None, None),
        ("6", "inserted", WEEK_2, None, None, "JOINED", " fir ", "11111", None),
    ],
    updates.deactivation_flag_merge: [
        ("1", True, None, "1", None, "OLD"),
        ("2", True, None, "01", "", "SAME"),
        ("3", False, date(2024, 12, 31), "2", "LEGAL", None),
        ("4", False, None, "U", None, None),
        ("5", True, None, "1", None, "NOWHERE"),
    ],
    history.provider_history_versions: [
        ("1", 1, None, WEEK_1, False, None, "OLD", "ELM", "11111", "T1"),
        ("1", 2, WEEK_1, WEEK_3, False, None, "LANDED LATE", "ELM", "11111", "T1"),
        ("1", 3, WEEK_3, None, True, None, "NEW", "OAK", "22222", "T1"),
        ("2", 1, None, None, True, None, "SAME", "OAK", "22222", "T1"),
        ("3", 1, None, None, True, "LEGAL", None, "ASH", "33333", "T1"),
        ("4", 1, None, None, True, None, None, None, "222221234", "T1"),
        ("5", 1, None, None, True, None, "NOWHERE", None, None, "T1"),
        ("6", 1, WEEK_2, None, True, None, "JOINED", " fir ", "11111", "T1"),
    ],
    history.weekly_change_feed: [
        ("1", WEEK_1, C.ENTITY_TYPE_CODE, "update", "1", None),
        ("1", WEEK_1, C.LAST_NAME, "update", "OLD", "LANDED LATE"),
        ("1", WEEK_3, C.POSTAL_CODE, "update", "11111", "22222"),
        ("1", WEEK_3, C.ADDRESS_LINE_1, "update", "ELM", "OAK"),
        ("1", WEEK_3, C.LAST_NAME, "update", "LANDED LATE", "NEW"),
        ("6", WEEK_2, "npi", "insert", None, "6"),
    ],
    history.county_move_flows: [("01001", "01003", 1, 1, WEEK_3, WEEK_3)],
    supply.county_provider_counts: [
        ("01001", "A", FACILITY_LABEL, 1),
        ("01001", "A", PERSON_LABEL, 1),
        ("01003", "B", PERSON_LABEL, 1),
        ("01003", "B", None, 1),
    ],
    supply.county_zip_lists: [
        ("01001", "11111\n33333", 2, 2),
        ("01003", "22222", 1, 2),
    ],
    supply.county_specialty_access: [
        ("01001", "Allopathic", 2, 4, 1000, 400.0),
        ("01001", "Hospitals", 0, 0, 1000, 0.0),
        ("01003", "Allopathic", 2, 4, 1000, 400.0),
        ("01003", "Hospitals", 0, 0, 1000, 0.0),
        ("01005", "Allopathic", 0, 2, 500, 200.0),
        ("01005", "Hospitals", 0, 0, 500, 0.0),
    ],
    counties.provider_census_measures: [
        ("1", "01001", 500, 40000, None),
        ("2", "01003", 500, None, None),
        ("3", "01001", 500, 40000, None),
        ("4", "01003", 500, None, None),
        ("5", None, None, None, None),
    ],
    counties.county_rule_differences: [
        ("11111", "01001", "01003"),
        ("44444", None, "01007"),
    ],
    directory.provider_names_with_alternate: [
        ("1", "OLD", "person"),
        ("2", "TRADE NAME", "other"),
        ("3", "LEGAL", "legal"),
        ("4", None, None),
        ("5", "NOWHERE", "person"),
    ],
    sites.practice_site_turnover: [
        ("ASH", "33333", "closed", 1, 0, 0, 0, 1, None, None),
        ("ELM", "11111", "relocated", 1, 0, 0, 1, 0, "OAK", "22222"),
        ("FIR", "11111", "opened", 0, 1, 0, 0, 0, None, None),
        ("OAK", "22222", "continuing", 1, 2, 1, 0, 0, None, None),
    ],
    extracts.extract_merge_all_columns: [
        ("1", "b.csv", 3, "7", None, None, "11111", 8, "desk_note=x"),
        ("2", None, None, None, None, "SAME", "22222", 8, None),
        ("3", None, None, None, "LEGAL", None, "33333", 8, None),
        ("4", None, None, None, None, None, "222221234", 5, None),
        ("5", None, None, None, None, "NOWHERE", None, 5, None),
        ("8", "a.csv", 3, None, None, None, None, 2, "desk_note=y"),
    ],
}

INCREMENTAL_JOBS = [
    updates.weekly_update_merge,
    directory.current_directory_refresh,
    update_streams.stream_registry_upsert,
    updates.incremental_county_counts,
    update_streams.stream_provider_zip_moves,
    notice_streams.stream_county_deactivations,
]


def test_missing_column_raises_invalid_input_error(spark, tmp_path):
    path = Path(write_folder(tmp_path, **TABLES), "providers.parquet")
    pq.write_table(pq.read_table(path).drop_columns(C.POSTAL_CODE), path)
    with pytest.raises(InvalidInput, match=C.POSTAL_CODE):
        directory.registry_with_county(spark, str(tmp_path))
