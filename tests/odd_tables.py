"""Small edge-case test tables. All customers, locations and CSV lines are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.plans import inputs
from holdfast.schema import EXTRACT_COLUMNS, SEGMENT_COLUMNS

# "～" sorts before "📶" by code point, but after it in UTF-16.
CITIES = ["Hub"] * 3 + [
    "hub",
    "Hub ",
    "Caf\u00e9",
    "Cafe\u0301",
    "O'Dell, Upper",
    "～",
    "📶",
    " ",
]
CHARGE_TEXTS = [
    *(
        "",
        " ",
        "  ",
        "n/a",
        "$80.10",
        "80,10",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "\t5",
        "5\n",
        "٣",
    ),
    *(
        "1_0",
        ".",
        "1e",
        " 12.5 ",
        "+7",
        "-0.5",
        "2.5",
        ".5",
        "5.",
        "1e3",
        "-1E-2",
        "250000",
        None,
    ),
]
CATEGORY_VALUES = ["No"] * 40 + ["Yes"] * 25 + ["no", "Yes ", " ", "", "it's \\ odd"]


def customer(seed: int, **overrides) -> dict:
    """Build a complete extract row deterministically from ``seed``, then apply ``overrides``."""
    rng = random.Random(seed)
    churned = rng.random() < 0.3
    latitude = 30 + rng.randrange(5) / 4
    longitude = -140 - rng.randrange(3) / 2
    row = {name: rng.choice(CATEGORY_VALUES) for name in SEGMENT_COLUMNS} | {
        "customer_id": f"C{seed:04}",
        "customer_count": 1,
        "country": "Nowhere",
        "state_name": None,
        "city": rng.choice(CITIES) if seed % 3 else f"Village {seed}",
        "zip_code": 20000 + rng.randrange(6),
        "lat_long": f"{latitude}, {longitude}",
        "latitude": latitude,
        "longitude": longitude,
        "phone_service": "Yes",
        "tenure_months": rng.randrange(72),
        "monthly_charges": rng.randrange(400, 2400) / 20,
        "total_charges": str(rng.randrange(10000) / 2),
        "churn_label": "Yes" if churned else "No",
        "churn_value": int(churned),
        "churn_score": rng.randrange(60) + 40 * churned,
        "cltv": rng.choice([2000, 2000, 2000, 2000, 2000, 2500, 2501, 7000]),
        "churn_reason": 'Said "too dear", twice' if churned else None,
    }
    return {name: (row | overrides)[name] for name in EXTRACT_COLUMNS}


def extract_rows() -> list[dict]:
    cases = [{"total_charges": text} for text in CHARGE_TEXTS]
    cases += [{name: None} for name in list(EXTRACT_COLUMNS)[1:]]
    cases += [
        {"monthly_charges": value} for value in (math.nan, math.inf, -900.0, 1e6, 0.0)
    ]
    cases += [{"churn_value": value} for value in (2, -1)]
    cases += [{"churn_score": value} for value in (-1, 0, 10, 11, 50, 51, 100, 101)]
    cases += [
        {"latitude": math.nan},
        {"latitude": math.nan, "longitude": None, "gender": None},
    ]
    cases += [{"churn_label": text} for text in ("yes", " ", "Yes ")]
    cases += [
        {"latitude": 1.0, "longitude": 2.0, "lat_long": text}
        for text in (
            "1,2",
            " 1.0000004 , 2 ",
            "1.000001, 2",
            "2, 1",
            "1, 2, 3",
            "1 2",
            "1,",
            "",
        )
    ]
    cases += [{"city": "Unlabelled", "churn_value": None}]
    rows = [customer(i) for i in range(240)]
    rows += [customer(1000 + i, **overrides) for i, overrides in enumerate(cases)]
    for i in range(36):
        # Near-duplicates in both churn classes, with identical or slightly different features.
        differences = {"married": ["No", "Yes"][i % 2], "churn_score": i % 5 * 20}
        unique_fields = {"customer_id": f"L{i}", "tenure_months": i}
        rows.append(
            customer(800, **unique_fields, **differences, churn_value=int(i % 7 < 2))
        )

    duplicates = [
        row | {"customer_id": f"T{row['customer_id']}"} for row in rows[230:290]
    ]
    duplicates += [
        customer(1, customer_id="A first"),
        customer(2, customer_id="📶", churn_reason="x"),
    ]
    duplicates += [customer(900, customer_id=name) for name in ("📶 twin", "～ twin")]
    duplicates += [
        customer(901, total_charges="0"),
        customer(901, customer_id="Z", total_charges="-0 "),
    ]
    return rows + duplicates + rows[::7] + [rows[5]] * 150


def csv_line(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row.values())
    return buffer.getvalue()


def csv_rows() -> list[dict]:
    header = ",".join(
        ["CustomerID", *(name.title() for name in list(EXTRACT_COLUMNS)[1:])]
    )
    lines = [csv_line(row) for row in extract_rows() if row["total_charges"] != "5\n"]
    tenures = [
        "12 mo",
        " 12",
        "12.0",
        "+12",
        "007",
        "2147483647",
        "2147483648",
        "1e2",
        " ",
    ]
    lines += [
        csv_line(customer(2000 + n, tenure_months=text))
        for n, text in enumerate(tenures)
    ]
    lines += [
        csv_line(customer(2100, zip_code=2**40)),
        csv_line(customer(2101, cltv=2**64)),
    ]
    lines += [
        csv_line(customer(2102, longitude="1e999")),
        csv_line(customer(2103, latitude="-.5")),
    ]
    lines += [csv_line(customer(2104, customer_id=None, city="Nameless", latitude=9.0))]
    lines += [
        csv_line(customer(n, customer_id="Shared", churn_value=1)) for n in (2105, 2106)
    ]
    lines += [csv_line(customer(2107, churn_reason='long, "quoted" ' * 3000))]
    prefix = csv_line(customer(2108, churn_reason=None))
    suffixes = [
        '"open, to the end',
        '""',
        '"',
        '""""',
        'in"side',
        '"a"b',
        ' "a"',
        "\\",
        "a,b",
        ",",
    ]
    lines += [prefix + suffix for suffix in (*suffixes, "stray\rreturn")]
    lines += [
        "",
        " ",
        "," * 32,
        prefix[:40],
        '"' + prefix,
        "#" + prefix,
        "CustomerID,short",
    ]
    files = {
        "a.csv": [header, *lines[:100]],
        "b c=1%.csv": [
            header.replace("City", "Area"),
            *lines[100:],
            f'"CustomerID"{header[10:]}',
        ],
        "007": [""],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]


def request_rows() -> list[dict]:
    cases = [
        {"contract": "Three Year"},
        {"contract": "Three Year", "cltv": None},
        {"cltv": -5},
    ]
    cases += [{"city": "Elsewhere"}, {"phone_service": " "}, {"zip_code": 10**12}]
    customers = extract_rows()[200:340] + [
        customer(3, **overrides) for overrides in cases
    ]
    midnight = datetime(2026, 1, 2)
    rows = [
        row
        | {
            "request_id": n,
            "requested_at": midnight + timedelta(n % 3, microseconds=n % 2 - 1),
        }
        for n, row in enumerate(customers)
    ]
    return rows + rows[::9]


def section_rows(schema: pa.Schema, seed: int) -> list[dict]:
    """Generate rows with missing keys, duplicates, nulls and, if quarterly, out-of-order updates."""
    rng = random.Random(seed)
    by_name = {
        "age": [-1, 30, 64, 65, 80],
        "city": CITIES[:5],
        "zip_code": [1, 1, 1, 2, 3, 4, 5],
        "customer_status": ["Joined", "Stayed", "Churned", "churned", " "],
        "churn_label": ["No", "No", "No", "Yes", "Yes", "yes", "No "],
        "churn_score": [-1, 0, 10, 11, 50, 51, 51, 75, 100, 100, 101],
        "cltv": [1999, 2000, 2500, 2501, 7000, 7000, 7001],
        "churn_category": ["Price", "price", "Other"],
        "churn_reason": ["Moved", "x" * 5000, "x" * 5000 + "y"],
        "offer": ["None", "Offer A", "Offer F"],
        "contract": ["Month-to-Month", "One Year"],
    }
    by_type = {
        "string": ["Yes", "No", " "],
        "double": [19.95, 80.5, -3.0, math.nan, math.inf],
    }
    choices = {
        f.name: by_name.get(f.name) or by_type.get(str(f.type), [0, 1, 6])
        for f in schema
    }

    def make_row(**key) -> dict:
        return {name: rng.choice([*choices[name] * 2, None]) for name in choices} | key

    rows = []
    for customer_id in [f"C{i}" for i in range(90) if rng.random() < 0.9] + [
        f"only {seed}"
    ]:
        if "loaded_at" not in schema.names:
            rows.append(make_row(customer_id=customer_id))
            continue
        for quarter in rng.sample(["2025-Q1", "2025-Q2", "2025-Q3"], rng.randint(1, 3)):
            for offset_us in rng.sample([0, 1, 10**12, 10**13], rng.randint(1, 3)):
                loaded_at = datetime(2025, 10, 1) + timedelta(microseconds=offset_us)
                rows.append(
                    make_row(
                        customer_id=customer_id,
                        fiscal_quarter=quarter,
                        loaded_at=loaded_at,
                    )
                )
    return rows + rows[::5]


def population_rows() -> list[dict]:
    estimates = [(1, 50), (1, 40), (2, 9), (2, None), (3, 0), (None, 7), (4, -2)]
    return [
        {"population_id": i, "zip_code": zip_code, "population": population}
        for i, (zip_code, population) in enumerate(estimates)
    ]


def embedding_rows() -> list[dict]:
    rng = random.Random(0)
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(40)]
    basis = [[float(axis == i) for axis in range(64)] for i in range(7)]
    labelled = [(vector, i % 2) for i, vector in enumerate(vectors)]
    labelled += [(vectors[0], 0)] * 30 + [(vectors[0], 1)] + [(vectors[1], 4)] * 12
    labelled += [
        (vector, 2) for vector in (*basis, basis[0], basis[3], [0.0] * 64, [-0.0] * 64)
    ]
    labelled += [
        ([invalid, *vectors[2][1:]], 3) for invalid in (None, math.nan, math.inf)
    ]
    labelled += [(None, 0), ([], 0), (vectors[3][1:], 0), (vectors[3], None)]
    rng.shuffle(labelled)
    return [
        {"vec_id": i, "embedding": vector, "label": label}
        for i, (vector, label) in enumerate(labelled)
    ]


def write_edge_case_tables(reference_dir: str, output_dir: Path) -> str:
    """Write the edge-case tables to ``output_dir`` using the schemas from ``reference_dir``."""
    schemas = _read_schemas(reference_dir)
    rows_by_table = {
        inputs.EXTRACT: extract_rows(),
        inputs.CSV_LINES: csv_rows(),
        inputs.REQUESTS: request_rows(),
        inputs.POPULATION: population_rows(),
        inputs.EMBEDDINGS: embedding_rows(),
    }
    for seed, (name, schema) in enumerate(schemas.items()):
        rows = rows_by_table.get(name) or section_rows(schema, seed)
        random.Random(seed).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(reference_dir: str, output_dir: Path) -> str:
    """Write empty tables to ``output_dir`` using the schemas from ``reference_dir``."""
    for name, schema in _read_schemas(reference_dir).items():
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def _read_schemas(reference_dir: str) -> dict[str, pa.Schema]:
    names = [
        inputs.EXTRACT,
        inputs.CSV_LINES,
        inputs.REQUESTS,
        inputs.EMBEDDINGS,
        inputs.STATUS,
    ]
    names += [inputs.DEMOGRAPHICS, inputs.LOCATIONS, inputs.POPULATION, inputs.SERVICES]
    return {name: pq.read_schema(f"{reference_dir}/{name}.parquet") for name in names}
