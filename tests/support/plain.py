"""Pure-Python reference implementation of the file and download rules, used to verify the Spark jobs."""

import gzip
import hashlib
import io
import json
import math
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

from tests.support.compare import read_table_rows
from tests.support.file_format import (
    BILLABLE_TYPES,
    CHARGE_HEADERS,
    NULL_PLACEHOLDERS,
    METADATA_LABELS,
    PRICE_COLUMNS,
    STAGED_COLUMNS,
    WHITESPACE,
)


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row.get(column) for column in columns}


def group_by(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def parse_cell(column: str, cell: object) -> str | float | None:
    if cell is None:
        return None
    if column not in PRICE_COLUMNS:
        text = str(cell).strip(WHITESPACE)
        return None if text.lower() in NULL_PLACEHOLDERS else text
    if type(cell) is str:
        cleaned = "".join(
            character for character in cell if character not in "$," + WHITESPACE
        )
        cell = float(cleaned) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cleaned) else None
    is_price = (
        type(cell) in (int, float) and 0 <= cell < math.inf and cell != 999_999_999
    )
    return float(cell) if is_price else None


def parse_csv_records(content: bytes) -> list[list[str]]:
    records, cells, state = [], [""], "record start"
    for character in content.decode("utf-8-sig", "replace"):
        if state == "quoted":
            if character == '"':
                state = "quote seen"
            else:
                cells[-1] += character
        elif character == '"' and state != "plain":
            cells[-1] += '"' * (state == "quote seen")
            state = "quoted"
        elif character == ",":
            cells.append("")
            state = "cell start"
        elif character == "\n":
            records.append(cells)
            cells, state = [""], "record start"
        else:
            cells[-1] += character
            state = "plain"
    return records if state == "record start" else [*records, cells]


@dataclass
class Reading:
    """The result of parsing one price file."""

    file_format: str
    readable: bool = False
    stated: dict = field(default_factory=dict)
    headers: list[str] = field(default_factory=list)
    items: list[dict] = field(default_factory=list)
    cells: list[dict] = field(default_factory=list)

    @property
    def metadata(self) -> dict:
        return {
            name: parse_cell(name, self.stated.get(label))
            for name, label in METADATA_LABELS.items()
        }

    @property
    def records(self) -> list[dict]:
        charges = [
            {name: parse_cell(name, row.get(name)) for name in CHARGE_HEADERS}
            for row in self.cells
        ]
        return [self.metadata | charge for charge in charges]


def read(content: bytes) -> Reading:
    if content[:4096].removeprefix(b"\xef\xbb\xbf").lstrip()[:1] != b"{":
        return _read_csv(content)
    try:
        return _read_json(json.loads(content.decode("utf-8-sig")))
    except ValueError:
        return Reading("json")


def parse_wide_records(content: bytes) -> list[dict]:
    rate_columns = [
        "negotiated_dollar",
        "negotiated_percentage",
        "negotiated_algorithm",
    ]
    parsed = read(content)
    positions_by_plan = defaultdict(dict)
    for position, header in enumerate(parsed.headers):
        match header.split("|"):
            case ["standard_charge", payer, plan, column] if column in [
                *rate_columns,
                "methodology",
            ]:
                positions_by_plan[payer, plan][column] = position
    if not positions_by_plan:
        return []

    _, _, raw_headers, *body = parse_csv_records(content)
    rows = []
    for record, cells in zip(
        parsed.records,
        [dict(enumerate(cells)) for cells in body if "".join(cells).strip()],
    ):
        plan_rates = []
        for positions in positions_by_plan.values():
            raw_values = dict(
                zip(
                    ["payer_name", "plan_name"],
                    raw_headers[max(positions.values())].split("|")[1:],
                )
            )
            raw_values |= {
                column: cells.get(position) for column, position in positions.items()
            }
            plan_rates.append(
                {name: parse_cell(name, cell) for name, cell in raw_values.items()}
            )
        rows += [
            record | rate
            for rate in plan_rates
            if any(rate.get(name) is not None for name in rate_columns)
        ] or [record]
    return rows


def _read_csv(content: bytes) -> Reading:
    match parse_csv_records(content):
        case [labels, values, header_cells, *body]:
            headers = [
                re.sub(r"\s*\|\s*", "|", cell).strip().lower() for cell in header_cells
            ]
            padded = [
                record + [None] * len(headers)
                for record in body
                if "".join(record).strip()
            ]
            by_header = [dict(zip(headers, record)) for record in padded]
            cells = [
                {name: row.get(header) for name, header in CHARGE_HEADERS.items()}
                for row in by_header
            ]
            raw_metadata = dict(
                zip([label.strip().lower() for label in labels], values)
            )
            return Reading("csv", True, raw_metadata, headers, cells=cells)
    return Reading("csv")


def _read_json(document: dict) -> Reading:
    def get_objects(parent: dict, key: str) -> list[dict]:
        value = [] if parent.get(key) is None else parent[key]
        if type(value) is not list or any(type(entry) is not dict for entry in value):
            raise ValueError(key)
        return value

    parsed = Reading("json", True, document)
    for item in get_objects(document, "standard_charge_information"):
        codes = get_objects(item, "code_information")
        code_types = [(entry.get("type") or "").strip().upper() for entry in codes]
        ranked = [
            entry
            for billable in BILLABLE_TYPES
            for entry, code_type in zip(codes, code_types)
            if code_type == billable
        ]
        ranked += [
            entry
            for entry, code_type in zip(codes, code_types)
            if code_type not in BILLABLE_TYPES
        ] + [{}, {}]
        code_fields = {
            f"code_{slot}{suffix}": parse_cell(key, ranked[slot - 1].get(key))
            for slot in (1, 2)
            for suffix, key in (("", "code"), ("_type", "type"))
        }
        parsed.items.append({"n_codes": len(codes), **code_fields})
        for charge in get_objects(item, "standard_charges"):
            bounds = {
                "min_charge": charge.get("minimum"),
                "max_charge": charge.get("maximum"),
            }
            for payer in get_objects(charge, "payers_information") or [{}]:
                payer_fields = {
                    key.replace("standard_charge_", "negotiated_"): value
                    for key, value in payer.items()
                }
                parsed.cells.append(
                    select_columns(item, "description")
                    | code_fields
                    | charge
                    | bounds
                    | payer_fields
                )
    return parsed


def filter_price_files(files: Iterable[dict]) -> list[dict]:
    return [
        file for file in files if file["file_name"].lower().endswith((".csv", ".json"))
    ]


def select_preferred_files(files: Iterable[dict], *keys: str) -> list[dict]:
    def sort_key(file: dict) -> tuple:
        return (
            -file["snapshot_date"].toordinal(),
            -file["size_bytes"],
            file["file_path"],
        )

    return [
        min(group, key=sort_key)
        for group in group_by(filter_price_files(files), *keys).values()
    ]


def select_current_files(
    hospitals: Iterable[dict], files: Iterable[dict]
) -> list[dict]:
    registered_ids = {hospital["hospital_id"] for hospital in hospitals}
    return [
        file
        for file in select_preferred_files(files, "hospital_id")
        if file["hospital_id"] in registered_ids
    ]


def read_current_files(data_dir: str) -> list[dict]:
    return select_current_files(
        read_table_rows(data_dir, "hospitals"), read_table_rows(data_dir, "raw_files")
    )


def compute_cash_totals(charges: Iterable[dict]) -> dict:
    prices = [
        row["discounted_cash"] for row in charges if row["discounted_cash"] is not None
    ]
    return {
        "cash_rows": len(prices),
        "cash_total": math.fsum(prices) if prices else None,
    }


def staged(files: Iterable[dict]) -> list[dict]:
    case_normalizers = {
        "setting": str.lower,
        "code_1_type": str.upper,
        "code_2_type": str.upper,
    }
    records = (
        record | select_columns(file, "hospital_id")
        for file in files
        for record in read(file["content"]).records
    )
    return [
        select_columns(record, *STAGED_COLUMNS)
        | {
            name: normalize(record[name])
            for name, normalize in case_normalizers.items()
            if record[name]
        }
        for record in records
        if record["description"] and (record["code_1"] or record["code_2"])
    ]


def resolve_urls(hospitals: Iterable[dict], responses: Iterable[dict]) -> list[dict]:
    url_by_domain = {}
    for response in sorted(
        responses,
        key=lambda row: (-row["host_rank"], row["fetched_at"], row["response_id"]),
    ):
        body = "\n" + (response["body"] or "")
        offset = body.lower().find("\nmrf-url:")
        if (
            response["http_status"] == 200
            and offset >= 0
            and (tokens := body[offset + len("\nmrf-url:") :].split())
        ):
            url_by_domain[response["web_domain"]] = tokens[0]

    def resolve(hospital: dict) -> dict:
        candidates = [
            (hospital["mrf_url"], "registry"),
            (url_by_domain.get(hospital["web_domain"]), "pointer"),
        ]
        url, source = next(
            (candidate for candidate in candidates if candidate[0]), (None, "none")
        )
        return {
            "hospital_id": hospital["hospital_id"],
            "mrf_url": url,
            "url_source": source,
        }

    return [resolve(hospital) for hospital in hospitals]


def unpacked(download: dict) -> dict:
    """Unpack a download and return it with its outcome, plus its raw store file fields if it landed."""
    status = download["http_status"]
    content = download["content"]
    if content is None or status is None or 400 <= status <= 599:
        return download | {"outcome": "http_error"}
    name = (
        download["url"].rpartition("/")[2].partition("?")[0]
        or download["hospital_id"] + "_standardcharges"
    )
    try:
        match name.rpartition("."):
            case stem, ".", "gz":
                name, content = stem, gzip.decompress(content)
            case _, ".", "zip":
                archive = zipfile.ZipFile(io.BytesIO(content))
                member = filter_price_files(
                    {"file_name": member} for member in archive.namelist()
                )[0]["file_name"]
                name, content = member.rpartition("/")[2], archive.read(member)
    except (EOFError, IndexError, OSError, zipfile.BadZipFile, zlib.error):
        return download | {"outcome": "unpack_error"}
    return download | {
        "outcome": "landed",
        "file_path": f"raw/{download['hospital_id']}/{download['snapshot_date']}/{name}",
        "file_name": name,
        "size_bytes": len(content),
        "sha256": hashlib.sha256(content).hexdigest(),
        "content": content,
    }


def select_best_downloads(
    hospitals: Iterable[dict], responses: Iterable[dict], downloads: Iterable[dict]
) -> list[dict]:
    attempts = group_by(map(unpacked, downloads), "hospital_id", "url")
    return [
        resolved
        | max(
            attempts[resolved["hospital_id"], resolved["mrf_url"]],
            key=lambda attempt: (
                attempt["outcome"] == "landed",
                attempt["fetched_at"],
                attempt["download_id"],
            ),
            default={"outcome": "not_fetched" if resolved["mrf_url"] else "no_url"},
        )
        for resolved in resolve_urls(hospitals, responses)
    ]


def find_connected_components(
    nodes: Iterable[str], edges: Iterable[tuple[str, str]]
) -> list[set[str]]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
