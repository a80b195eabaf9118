"""Edge-case variants of the sample tables with nulls, exact duplicates, ties, malformed strings and skewed keys.

All edge-case values and files here are synthetic and deliberately corrupted for testing.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakewright.plans.listings.layouts import APAC, USA
from tests.support.files import RawCell, workbook

# Non-nullable columns for each table.
NON_NULL_COLUMNS = {
    "shipment_logs": "extract_date last_modified_date status origin_port",
    "carrier_responses": "response_id carrier_name fetched_at",
    "landing_files": "file_path arrived_at file_bytes",
    "patients": "",
    "claims": "",
    "appointments": "",
    "ledger_entries": "entry_id booked_at recorded_at",
    "accounts": "account_id holder_name jurisdiction currency opening_balance",
    "fx_responses": "response_id fetched_at",
    "market_ticks": "tick_id traded_at received_at",
    "meter_readings": "meter_id read_at received_at meter_class rated_kw",
    "tracker_messages": "tracker_id match_id sent_at message_kind firmware",
    "events": "event_id",
    "lineitem": "l_orderkey",
    "orders": "o_orderkey",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
    "part": "p_partkey",
    "nation": "n_nationkey n_name n_regionkey",
    "region": "r_regionkey r_name",
    "product_categories": "category_id",
    "order_currencies": "order_id",
    "stock_counts": "count_id stock_date recorded_at",
    "match_results": "result_id tournament_id round_no match_no stage reported_at",
}
UNIQUE_KEY_TABLES = """
carrier_responses landing_files accounts fx_responses orders customer supplier part nation region product_categories
order_currencies
""".split()

# Columns skewed by assigning a single value to a third of the rows.
SKEWED_KEY_COLUMNS = {
    "shipment_logs": "shipment_id",
    "claims": "patient_id facility_id",
    "appointments": "facility_id",
    "ledger_entries": "account_id",
    "accounts": "parent_account_id",
    "market_ticks": "symbol",
    "events": "user_id",
    "lineitem": "l_orderkey",
}

# Columns copied between sampled rows to create ties between otherwise different records.
TIE_COLUMNS = {
    "shipment_logs": "shipment_id last_modified_date",
    "patients": "patient_id last_modified_date",
    "claims": "claim_id last_modified_date",
    "appointments": "appointment_id last_modified_date",
    "meter_readings": "meter_id read_at received_at",
    "tracker_messages": "tracker_id sent_at",
    "events": "event_id user_id ts",
    "stock_counts": "part_id supplier_id stock_date recorded_at",
    "match_results": "tournament_id round_no match_no stage reported_at",
}

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "N/A",
        "null",
        'a,"b" \\',
        "line\nbreak\r",
        " mIxed  éCase ",
        "名前",
        "😀",
        "￮",
        "#",
        "a@b.cd x@y",
    ],
    *[
        "12.",
        ".5",
        "1e3",
        "+7",
        " 007 ",
        "45.0",
        "-0.004",
        "12.345",
        "12\n",
        "2147483648",
        "9" * 17,
        "NaN",
        "y",
        " Y",
    ],
    *[
        "2024-02-30",
        "2024-2-3",
        "2024-03-10",
        " 2024-03-10",
        "2024-03-10 02:30:00",
        "2024-03-10T02:30:00.123456Z\r",
    ],
    *[
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:00.1234567",
        "2024-03-10 02:30:00+01",
        "1900-01-01 00:00:00",
    ],
    *[
        "NO SHOW",
        " denied",
        "000-12-3456",
        "1000-12-3456",
        "(555) 010-0199",
        "555.010.01990",
    ],
]

_SHIPMENT_JSON_TEMPLATE = (
    '{"shipment":{"id":"%s","updated_at":"2025-03-09T02:30:00Z",%s}}'
)
_RATES_JSON_TEMPLATE = '{"base":"%s","as_of":"2025-03-09T02:30:00Z","rates":%s}'
EDGE_CASE_DOCUMENTS = {
    "tracker_messages": [
        *[
            "{}",
            "[1]",
            "3",
            "null",
            '{"x":1} and more',
            '{"x":1}{"x":2}',
            ' {"x":105,"y":68,"spd":2e0} ',
        ],
        *[
            '{"x":"3","y":true,"speed":null,"spd":4}',
            '{"X":1,"match_id":2,"a.b`":3,"hr":1e2,"accel":[1]}',
        ],
    ],
    "carrier_responses": [
        *[
            "[]",
            '{"shipment":null}',
            _SHIPMENT_JSON_TEMPLATE % ("", '"legs":[]'),
            _SHIPMENT_JSON_TEMPLATE % ("trailing", '"legs":[]') + "x",
        ],
        _SHIPMENT_JSON_TEMPLATE
        % (
            "odd",
            '"status":"","legs":[null,{"to":"","planned_arrival":"soon","events":[null,{"at":""}]}]',
        ),
        _SHIPMENT_JSON_TEMPLATE % ("flat", '"legs":"none"'),
    ],
    "fx_responses": [
        _RATES_JSON_TEMPLATE
        % (
            "USD",
            '{"QCM":2.5e1,"QZG":"1.5","QDM":"1e3","QMY":4e-7,"QPD":5e-7,"QFS":-1,"qcm":true,"USD":2}',
        ),
        *[
            _RATES_JSON_TEMPLATE % ("EUR", '{"QKD":1}'),
            _RATES_JSON_TEMPLATE % ("USD", "null"),
            _RATES_JSON_TEMPLATE % ("USD", '{"QKD":9}') + "}",
        ],
    ],
}

_USA_HEADER = ",".join(USA.fields)
EDGE_CASE_FILES = {
    "listings/odd.csv": f"""{_USA_HEADER}\r
#1, Ann ,flat," a  ""b"", c",NY,x,+2, 1 ,50,1.005,02/29/2024,Sold,\\,"",,surplus\r
\r
2,,Multi-family ,Town,,,1.0,1e1,49.9,$5,2/3/2024,sold
3""".encode(),
    "listings/quoted.csv": b'"ListingID",,"Odd, ""name""",ListingID\nq1,,,Town,,,,,,5,01/01/2025',
    "listings/latin.csv": f"{_USA_HEADER}\ncaf\xe9".encode("latin-1"),
    "listings/odd.JSON": b"""[{"listing_id":7,"city":" x ","country_code":"gb","num_bedrooms":2.0,"num_bathrooms":"2.0",
        "area_sqm":12.5,"asking_price":1.2e7,"listed_on":"29-02-2024","status":" SOLD ","City":null},
        {"listing_id":"","num_bedrooms":3e0,"num_bathrooms":true,"area_sqm":" 5 ","asking_price":"1e3"}, {}]""",
    "listings/object.json": b'{"listing_id":"1"}',
    "listings/mixed.json": b'[{"listing_id":"1"},null]',
    "listings/trailing.json": b'[{"listing_id":"1"}] []',
    "listings/empty.json": b"",
    "listings/escaping.json": b'[{"listing_id":"1"}]}]garbage',
    "listings/lenient.json": b"[{'listing_id':'1'}]",
    "listings/quoted.json": b'["{}"]',
    "listings/repeated.json": b'[{"listing_id":"1","listing_id":"2","more":{"a":1,"a":2},"asking_price":1e0}]',
    "listings/sub/dot.": b"?",
    "listings/odd.xlsx": workbook(
        [
            [*APAC.fields, None, "Extra"],
            [
                12,
                "",
                "Studio",
                " x ",
                None,
                RawCell("><v>2.0</v>"),
                1.5,
                RawCell("><f>A1</f><v>1.2E+3</v>"),
                "5",
                0.125,
            ],
            [],
            [None] * 17 + ["only extra"],
            [
                "w",
                RawCell('t="str"><f>B1</f><v>Ann</v>'),
                "studio ",
                "X",
                "",
                " 1 ",
                "1e1",
                50,
                9,
                None,
                "2024/02/29",
            ],
        ],
        shared_strings=True,
    ),
    "listings/bare.xlsx": workbook([]),
    "calls/sw01_odd.csv": b"""seconds|call_id|caller|callee|started|a,b\r
 5 |odd1|(0)55-5000001|+0555000001|2025-03-09 02:30:00\r
+5|odd2|055 5000001|00998555000001|2025-03-09T02:30:00-03:30|x|surplus\r
\r
-1|odd3|999555000001|999555000002|1741487400
0|odd2|999555000001|999555000002|20250309060000
0|odd4|999555000001|999555000002|30/02/2025 02:30:00
0|odd5|999555000001|999555000002|2025-03-09T02:30:00
0|odd6""",
    "calls/empty": b"",
    "calls/sw02_latin.csv": b"call_id,caller\n\xe9",
    "elsewhere/file.csv": b"a\n1",
}


def write_edge_case_tables(source: Path, target: Path) -> str:
    for name in NON_NULL_COLUMNS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = _inject_edge_cases(
            name, table.to_pylist(), table.schema, random.Random(name)
        )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_tables(source: Path, target: Path) -> str:
    for name in NON_NULL_COLUMNS:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return str(target)


def _inject_edge_cases(
    table_name: str, rows: list[dict], schema: pa.Schema, rng: random.Random
) -> list[dict]:
    # Redelivered rows must remain exact duplicates, so deduplicate before mutating and add duplicates at the end.
    rows = list({repr(row): row for row in rows}.values())
    for column in SKEWED_KEY_COLUMNS.get(table_name, "").split():
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = rows[7][column]
    for row in rng.sample(rows, len(rows) // 20):
        source_row = rng.choice(rows)
        row.update(
            {
                column: source_row[column]
                for column in TIE_COLUMNS.get(table_name, "").split()
            }
        )
    for field in schema:
        if field.name not in NON_NULL_COLUMNS[table_name].split():
            for row in rng.sample(rows, len(rows) // 40):
                row[field.name] = rng.choice(
                    [None, rng.choice(_get_edge_case_values(table_name, field.type))]
                )
    if table_name == "landing_files":
        arrived_at = max(row["arrived_at"] for row in rows) - timedelta(days=40)
        rows += [
            {"file_path": path, "arrived_at": arrived_at, "file_bytes": data}
            for path, data in EDGE_CASE_FILES.items()
        ]
    for row, document in zip(
        rng.sample(rows, len(rows)), EDGE_CASE_DOCUMENTS.get(table_name, [])
    ):
        row[schema.names[-1]] = document
    if table_name not in UNIQUE_KEY_TABLES:
        rows += rng.sample(rows, len(rows) // 20) + [rows[3]] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _get_edge_case_values(table_name: str, data_type: pa.DataType) -> list:
    if pa.types.is_string(data_type):
        return EDGE_CASE_DOCUMENTS.get(table_name, EDGE_CASE_STRINGS)
    if pa.types.is_floating(data_type):
        return [float("nan"), float("inf"), float("-inf"), 0.125, -3.0]
    return [None]
