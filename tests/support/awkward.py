"""Generate a small edge-case dataset with many ties, nulls, duplicates, key collisions and malformed files.

All data is synthetic, including the deliberately corrupted files.
"""

import datetime
import gzip
import json
import random
from pathlib import Path

from tests.support.build import (
    csv_bytes,
    day,
    download,
    parse_utc_timestamp,
    raw_file_row,
    write_input_tables,
    zip_bytes,
)
from tests.support.file_format import CHARGE_HEADERS, PRICE_COLUMNS, TEXT_COLUMNS

HOSPITAL_IDS = [
    "big",
    "Big",
    "h1",
    "h10",
    "h2",
    "h3",
    "h4",
    "hé",
    "n/a",
    "h 5",
    "h6",
    "stray",
]
DESCRIPTIONS = [
    "MRI of knee, left",
    "mri of LEFT knee",
    "MRI of knee, right",
    'Stent 3" S\\M',
    "Débridement of jaw\nsee notes",
    "Drug 2.5 mg (100%) a_b",
    "Drug 5 mg",
    "Blood count 🩸 panel",
    "Blood count; " + "covers room time; " * 40 + "ends here",
    "***",
]
CODES = [
    ("100", "CPT"),
    ("100", "CPT"),
    ("0100", "CPT"),
    ("j1", "HCPCS"),
    ("J1", "HCPCS"),
    ("123-MS", "DRG"),
]
CODES += [
    ("123", "MS-DRG"),
    ("7-4", "APR-DRG"),
    ("0360", "RC"),
    ("1-2-3", "NDC"),
    (None, "CPT"),
    ("9", None),
]
CODES += [(None, None)] * 3 + [(str(number), "CPT") for number in range(200, 212)]
PAYERS = [
    None,
    "Acme Health",
    "ACME HEALTH",
    "Acme Healthh, Inc.",
    "Acne Healthh",
    "Béta",
    "Beta",
    "Inc.",
    "--",
]
AMOUNTS = [
    None,
    None,
    0.0,
    0.01,
    1.005,
    99.5,
    100.0,
    100.0,
    100.3,
    150.0,
    1234.5,
    9999999999.0,
]
DATES = [
    None,
    "2026-01-05",
    " 2025/1/2 ",
    "2024-11-17T08:30",
    "4/1/2026",
    "2026-04",
    "2025-02-30",
    "2031-01-01 noon",
]
EDGE_CASE_PRICES = [
    "",
    " N/A ",
    "-",
    "$1,204.50",
    "-$12",
    "$-1,210.00",
    "(45.00)",
    "999999999.0",
    "65%",
    "150-275",
]
EDGE_CASE_PRICES += [
    ".75",
    "40.",
    "2e3",
    "1\xa0200",
    "-0",
    "٣",
    "9" * 400,
    "$",
    "call us",
]
EDGE_CASE_TEXTS = [None, "", "\t ", "N/A", " none\n", "NULL", "na", "-", "n.a."]

_BOM = b"\xef\xbb\xbf"
_CSV_HEAD = b"hospital_name,version\nX,1\ndescription,code|1,standard_charge|gross\n"
_JSON_ITEM = b'{"description":"a","code_information":[{"code":7,"type":"cpt"}],"standard_charges":[{"minimum":12e2}]}'
_JSON_ITEMS_PREFIX = b'{"standard_charge_information":['
EDGE_CASE_FILES = [
    b"",
    b"<html>\n<p>moved</p></html>\n",
    b"[" + _JSON_ITEM + b"]",
    b" " * 4096 + b"{}",
    b"\n\ndescription\n\n a \n",
    b'version,hospital_name,VERSION ,hospital_name\r\n1,"A ""b"",\nc",2\r\nDescription,description,,N/A',
    _BOM
    + b'"hospital_name"\nY\ndescription,code|1\n"a"b"c,1\n3" pin,2\n"",""\n"" "",3\n"x\\",4,extra\nlone\rreturn,5',
    _CSV_HEAD
    + b"caf\xe9 \xf0\x9f \xed\xa0\x80,1,5\n,,\n \t,\xc2\xa0\n"
    + b'"never closed,1\nb,2\n',
    b"{}",
    _BOM
    + b"\r\n "
    + _JSON_ITEMS_PREFIX
    + _JSON_ITEM
    + b" ,\n"
    + _JSON_ITEM
    + b'],"version":2,"hospital_name":" \\u00e9 "}\n',
    _JSON_ITEMS_PREFIX + _JSON_ITEM + b"," + _JSON_ITEM + b"]} trailing",
    _JSON_ITEMS_PREFIX + _JSON_ITEM + b"]}{}",
    _JSON_ITEMS_PREFIX + _JSON_ITEM + b"," + _JSON_ITEM[:40],
    _JSON_ITEMS_PREFIX + _JSON_ITEM + b"," + _JSON_ITEM + b",]}",
    _JSON_ITEMS_PREFIX + _JSON_ITEM + b"," + _JSON_ITEM + b",null]}",
    _JSON_ITEMS_PREFIX
    + _JSON_ITEM
    + b","
    + _JSON_ITEM
    + b',{"standard_charges":[{"payers_information":["a"]}]}]}',
    _JSON_ITEMS_PREFIX
    + _JSON_ITEM
    + b","
    + _JSON_ITEM
    + b',{"code_information":{"code":"1"}}]}',
    _JSON_ITEMS_PREFIX + _JSON_ITEM + b',{"description":"\xff"}]}',
    b'{"hospital_name":"' + b"long " * 30 + b'","standard_charge_information":"none"}',
    b'{"hospital_name":"' + b"long " * 30 + b'","standard_charge_information":null}',
    b"{'standard_charge_information':[]}",
    _JSON_ITEMS_PREFIX
    + b'{"standard_charges":[{"gross_charge":NaN,"discounted_cash":1e999,"minimum":true,"maximum":[1]}]}]}',
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    draw = random.Random(seed)
    hospitals = _hospitals(draw)
    return write_input_tables(
        data_dir,
        hospitals=hospitals,
        short_names=[
            {"hospital_name": "Name big", "short_name": "Big"},
            {"hospital_name": "Name h1", "short_name": ""},
        ],
        pointer_responses=_make_pointer_responses(draw),
        downloads=_make_downloads(draw, hospitals),
        raw_files=_make_raw_files(draw),
        standard_charges=_make_charges(draw),
        charge_lines=_make_lines(draw),
        search_requests=_make_search_requests(),
        shoppable_services=[
            {"billing_code": code, "billing_code_type": code_type}
            for code, code_type in [*CODES[1:8], ("404", "CPT")]
        ],
    )


def _hospitals(draw: random.Random) -> list[dict]:
    return [
        {
            "hospital_id": hospital_id,
            "hospital_name": draw.choice([None, "General", hospital_id]),
            "health_system": draw.choice([None, "North", "South"]),
            "web_domain": draw.choice(
                [None, "a.example", "b.example", "c.example", "d.example"]
            ),
            "city": draw.choice([None, "Ayr", "Ayr", "Ayr", "ayr"]),
            "state_code": draw.choice([None, "XA", "XA", "XA", "XB"]),
            "mrf_url": draw.choice([None, "", _make_url(draw), _make_url(draw)]),
        }
        for hospital_id in [
            *HOSPITAL_IDS[:-1],
            "silent",
            *[f"odd{index}" for index in range(len(EDGE_CASE_FILES))],
        ]
    ]


def _make_url(draw: random.Random) -> str:
    suffixes = ["p.csv", "p.json.gz?v=1", "p.zip", "p.CSV.GZ", "?id=1", "a?b=/q.csv"]
    return f"https://files.example/{draw.choice(suffixes)}"


def _make_charge(draw: random.Random, hospital_id: str) -> dict:
    (code_1, type_1), (code_2, type_2) = draw.choice(CODES), draw.choice(CODES[5:15])
    return {
        "hospital_id": hospital_id,
        "hospital_name": (
            draw.choice([None, "Renamed"])
            if hospital_id == "h2"
            else f"Name {hospital_id.lower()}"
        ),
        "last_updated_on": draw.choice(DATES[4:7] if hospital_id == "h3" else DATES),
        "mrf_version": None if hospital_id == "h4" else "2.0",
        "description": draw.choice(DESCRIPTIONS),
        "setting": draw.choice([None, "inpatient", "outpatient", "both"]),
        "code_1": code_1,
        "code_1_type": type_1,
        "code_2": code_2,
        "code_2_type": type_2,
        "payer_name": draw.choice(PAYERS),
        "plan_name": draw.choice([None, "HMO"]),
        "negotiated_algorithm": draw.choice(
            [None, "80% of billed charges", "See the agreement."]
        ),
        "methodology": draw.choice([None, "fee schedule"]),
        **{
            name: draw.choice([*AMOUNTS, round(draw.uniform(50, 200), 2)])
            for name in PRICE_COLUMNS
        },
    }


def _make_charges(draw: random.Random) -> list[dict]:
    rows = [
        _make_charge(draw, draw.choice(HOSPITAL_IDS + ["big"] * 5)) for _ in range(700)
    ]
    hot_key_rows = [row for row in rows if row["hospital_id"] == "big"]
    copied_rows = [
        row | {"hospital_id": hospital_id}
        for hospital_id in ("twin1", "twin2")
        for row in hot_key_rows
    ]
    return (
        rows
        + rows[:40]
        + copied_rows
        + [row | {"hospital_id": "cousin"} for row in hot_key_rows[:150]]
    )


def _to_raw_charge(draw: random.Random, charge: dict) -> dict:
    def to_raw_price(value: float | None) -> str | None:
        return (
            draw.choice(EDGE_CASE_PRICES)
            if draw.random() < 0.3
            else None if value is None else f"{value}"
        )

    def to_raw_text(value: str | None) -> str | None:
        if value is None or draw.random() < 0.1:
            return draw.choice(EDGE_CASE_TEXTS)
        return draw.choice([value, value, f"\xa0{value} \r\n", value.swapcase()])

    raw_values = {name: to_raw_price(charge[name]) for name in PRICE_COLUMNS} | {
        name: to_raw_text(charge[name]) for name in TEXT_COLUMNS
    }
    return charge | raw_values


def _make_lines(draw: random.Random) -> list[dict]:
    dates = [
        "2025-01-05",
        "2025-01-31",
        "2025-02-01",
        "2025-03-31",
        "2025-04-01",
        "2025-05-09",
        "2025-11-02",
    ]
    rows = []
    for hospital_id in HOSPITAL_IDS[:7]:
        price_list = [
            _to_raw_charge(draw, _make_charge(draw, hospital_id)) for _ in range(25)
        ]
        for date in sorted(draw.sample(dates, 5)):
            price_list[draw.randrange(25)] = _to_raw_charge(
                draw, _make_charge(draw, hospital_id)
            )
            invalid_fields = {"description": "N/A"} if draw.random() < 0.15 else {}
            for raw_charge in draw.sample(price_list, 21):
                delay = datetime.timedelta(
                    days=draw.choice([1, 7, 200]), seconds=draw.choice([-1, 0])
                )
                metadata = {
                    "line_id": len(rows),
                    "snapshot_date": day(date),
                    "received_at": parse_utc_timestamp(date) + delay,
                }
                rows.append(raw_charge | invalid_fields | metadata)
    return rows + draw.sample(rows, 80)


def _make_price_file(draw: random.Random, hospital_id: str) -> bytes:
    charges = [
        _to_raw_charge(draw, _make_charge(draw, hospital_id))
        for _ in range(draw.randrange(3, 25))
    ]
    charges = [row for row in charges if "123" not in f"{row['code_1']}{row['code_2']}"]
    metadata = {
        "hospital_name": f'St. "{hospital_id}", Clínica',
        "last_updated_on": draw.choice(DATES),
        "version": "2.0",
    }
    return draw.choice([_make_csv_file, _make_json_file])(draw, metadata, charges)


def _make_csv_file(draw: random.Random, about: dict, charges: list[dict]) -> bytes:
    columns = draw.sample(list(CHARGE_HEADERS), 15) + [
        draw.choice(list(CHARGE_HEADERS))
    ]
    headers = [
        draw.choice([name, name.upper().replace("|", " |\t")])
        for name in map(CHARGE_HEADERS.get, columns)
    ]
    records = [
        [row[name] for name in columns][: draw.choice([9, 16, 16, 16])]
        for row in charges
    ]
    return csv_bytes(
        [about, about.values(), headers, *records], draw.choice(["\n", "\r\n"])
    )


def _make_json_file(draw: random.Random, about: dict, charges: list[dict]) -> bytes:
    def make_item(row: dict) -> dict:
        payer = {
            "payer_name": row["payer_name"],
            "plan_name": row["plan_name"],
            "standard_charge_dollar": draw.choice(
                [row["negotiated_dollar"], -1, 999999999, 12345678.5, 1e22, 1e-7]
            ),
            "standard_charge_percentage": row["negotiated_percentage"],
            "standard_charge_algorithm": row["negotiated_algorithm"],
        }
        charge = {
            "setting": row["setting"],
            "gross_charge": row["gross_charge"],
            "discounted_cash": draw.choice(AMOUNTS),
            "payers_information": draw.choice([None, [], [payer], [payer, payer, {}]]),
        }
        codes = [
            {"code": 250, "type": "RC"},
            {"code": row["code_1"], "type": row["code_1_type"]},
            {"type": " drg"},
        ]
        return {
            "description": row["description"],
            "code_information": draw.choice(
                [None, codes[:1], codes[:2], codes, codes[::-1]]
            ),
            "standard_charges": draw.choice(
                [None, [], [charge], [charge], [charge, {}]]
            ),
            "unknown": [{"standard_charges": "]}"}],
        }

    document = {
        "standard_charge_information": [make_item(row) for row in charges],
        **about,
    }
    return json.dumps(
        document, ensure_ascii=draw.random() < 0.5, indent=draw.choice([None, 1])
    ).encode()


def _make_raw_files(draw: random.Random) -> list[dict]:
    files = [
        raw_file_row(hospital_id, date, name, _make_price_file(draw, hospital_id))
        for hospital_id in HOSPITAL_IDS
        for date in draw.sample(
            ["2026-02-01", "2026-03-01", "2026-04-01", "2026-07-01"], 3
        )
        for name in draw.sample(
            ["p.csv", "P 2.CSV", "p.json", "p.csv.txt"], draw.choice([1, 2])
        )
    ]
    for index, content in enumerate(EDGE_CASE_FILES):
        files.append(
            raw_file_row(
                f"odd{index}", "2026-01-01", "older.csv", _CSV_HEAD + b"a,1,5\n"
            )
        )
        files += [
            raw_file_row(f"odd{index}", "2026-02-01", name, content)
            for name in ("a.json", "B.csv")
        ]
    return files + [raw_file_row("notes", "2026-02-01", "notice.txt", b"")]


def _make_pointer_responses(draw: random.Random) -> list[dict]:
    def make_body() -> str | None:
        url = _make_url(draw)
        lines = [f"mrf-url: {url}", f"a\r\nMRF-URL:\r\n\xa0{url}\xa0x\nmrf-url: y"]
        return draw.choice(
            [None, "", "mrf-url: \n", *lines, f" mrf-url: {url}", f"a\rmrf-url: {url}"]
        )

    return [
        {
            "response_id": response_id,
            "web_domain": draw.choice(
                ["a.example", "b.example", "c.example", "D.example"]
            ),
            "host_rank": draw.choice([0, 1]),
            "fetched_at": parse_utc_timestamp(
                draw.choice(["2026-07-01T01:00", "2026-07-01T02:00"])
            ),
            "http_status": draw.choice([200, 200, 200, 404, None]),
            "body": make_body(),
        }
        for response_id in range(60)
    ]


def _make_downloads(draw: random.Random, hospitals: list[dict]) -> list[dict]:
    def make_payload(url: str, content: bytes) -> bytes | None:
        if ".gz" in url:
            payload = gzip.compress(content[:50]) + gzip.compress(content[50:])
        elif ".zip" in url:
            members = {"notes.txt": b"x", "in/side/List.CSV": content, "b.json": b"{}"}
            payload = zip_bytes(draw.choice([members, members, {"notes.txt": b"x"}]))
        else:
            payload = content
        return draw.choice([payload, payload, payload, payload[:-30], b"", None])

    rows = []
    for download_id in range(160):
        hospital = draw.choice(hospitals[:16])
        url = draw.choice([hospital["mrf_url"] or _make_url(draw), _make_url(draw)])
        content = make_payload(url, _make_price_file(draw, hospital["hospital_id"]))
        status = draw.choice([200, 200, 200, 304, 400, 599, None])
        fetch_time = draw.choice(["07:59:59.999", "08:00", "23:30"])
        rows.append(
            download(
                download_id, hospital["hospital_id"], url, content, status, fetch_time
            )
        )
    return rows


def _make_search_requests() -> list[dict]:
    terms = [
        None,
        "",
        " \xa0",
        "MRI",
        " mri\t",
        "m",
        "of",
        "knee, l",
        "knee, le",
        "knee, left",
        "%",
        "_",
        "(1",
        "\\",
    ]
    terms += [
        "J1",
        "j1",
        "010",
        "DÉB",
        "deb",
        "🩸 p",
        "jaw\nsee",
        "room time; ends here",
        "time; " * 9,
        "here!",
        "e",
    ]
    return [
        {
            "request_id": index,
            "searched_at": parse_utc_timestamp("2026-01-01"),
            "term": term,
        }
        for index, term in enumerate(terms)
    ]
