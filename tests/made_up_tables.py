"""Small versions of the nine input tables. All values are synthetic test data."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
FIRST_ID = 5_000_000_000
HEADER = "bedrooms,bathrooms,area,tax_value,year_built,taxamount,fips"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " padded ",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_TEXTS += [
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f355",
    "\uff21",
    "#hash",
    "long " * 900,
]

LAND_USES = {
    1: "Single Family Residential",
    2: "Inferred Single Family Residential",
    3: "single family residential",
    4: "Single Family Residential ",
    5: None,
    6: "Never Used",
}

# Raw CSV lines; most are intentionally malformed.
CACHE_LINES = [
    HEADER,
    "3,2.0,1500,250000,1960,3100.5,91013",
    "3,2.0,1500,250000,1960,3100.5,91013",
    ' 3 ,"2.5", "1e3" ,-4.5E+2,NA,NaN,NULL',
    ",,,,,,",
    '"","NA",1e-999,0,-0,007,1',
    "",
    " ",
    HEADER,
    HEADER + " ",
    "1,2,3,4,5,6",
    "1,2,3,4,5,6,7,",
    "1,2,3,4,5,6,7\n",
    '1,2,"3,000",4,5,6',
    *[
        f"1,2,3,4,5,6,{field}"
        for field in ("1e999", "-1e999", "9" * 400, "Infinity", "nan", "+1")
    ],
    *[
        f"{field},2,3,4,5,6,7"
        for field in ("1.", ".5", "5d", "0x10", "\u0663", "\t1", "1 2")
    ],
    *[
        f"1,2,3,{field},5,6,7"
        for field in ('" 4"', '""4""', '"', '"4', "4 sq ft", "N A")
    ],
    (" " * 300 + ",") * 6 + " " * 300 + "x",
]


def awkward() -> dict[str, pa.Table]:
    """Generate edge-case tables with enough rows to fit models.

    Covers nulls, NaN, infinities, negative zero, ties, hot keys and unusual strings.
    """
    rng = np.random.default_rng(7)

    def pick(options, n, dtype=None, weights=None) -> pa.Array:
        probs = None if weights is None else np.array(weights) / sum(weights)
        return pa.array(
            [options[i] for i in rng.choice(len(options), n, p=probs)], dtype
        )

    def inject_edge_cases(
        values,
        rate=0.06,
        edge_cases=(None, NAN, INF, -INF, -0.0, 0.0),
        dtype=pa.float64(),
    ):
        clean = np.asarray(values).tolist()
        corrupted = [
            edge_cases[rng.integers(len(edge_cases))] if rng.random() < rate else v
            for v in clean
        ]
        return pa.array(corrupted, dtype)

    def nullable_ints(values, null_rate=0.04, dtype=pa.int32()) -> pa.Array:
        return inject_edge_cases(
            np.asarray(values).astype(int), null_rate, (None,), dtype
        )

    def generate_ids(n, step=1) -> pa.Array:
        return pa.array(FIRST_ID + step * rng.permutation(n))

    def generate_timestamps(n, days=181, null_rate=0.0) -> pa.Array:
        offsets = zip(
            rng.integers(days, size=n).tolist(), rng.choice([0, 999_999], n).tolist()
        )
        timestamps = [
            datetime(2018, 1, 1) + timedelta(d, microseconds=us) for d, us in offsets
        ]
        return inject_edge_cases(timestamps, null_rate, (None,), pa.timestamp("us"))

    def generate_parcel_columns(n) -> dict:
        area = np.round(rng.lognormal(7.3, 0.4, n))
        tax_value = np.round(area * rng.lognormal(5.2, 0.5, n))
        return {
            "propertylandusetypeid": pick(
                [1, 2, 3, 4, 5, 99, None], n, weights=[20, 4] + [1] * 5
            ),
            "bedroomcnt": inject_edge_cases(rng.integers(1, 6, n)),
            "bathroomcnt": inject_edge_cases(rng.integers(2, 12, n) / 2),
            "calculatedfinishedsquarefeet": inject_edge_cases(area),
            "taxvaluedollarcnt": inject_edge_cases(tax_value),
            "yearbuilt": inject_edge_cases(rng.integers(1990, 2018, n)),
            "taxamount": inject_edge_cases(np.round(tax_value * 0.012, 2)),
            "fips": inject_edge_cases(rng.choice([91013, 91035, 91139], n)),
        }

    def inject_duplicates(table: pa.Table) -> pa.Table:
        row_indices = [
            *range(len(table)),
            *range(0, len(table), 7),
            *[3] * (len(table) // 2),
        ]
        return table.take(rng.permutation(row_indices))

    properties = {
        "parcelid": generate_ids(300),
        **generate_parcel_columns(300),
        "lotsizesquarefeet": inject_edge_cases(
            np.round(rng.lognormal(8.7, 1.2, 300), -2)
        ),
        "garagecarcnt": inject_edge_cases(rng.integers(0, 4, 300), rate=0.5),
        "poolcnt": pick([1.0, None, NAN], 300),
        "regionidzip": pick([7, None, *range(10, 50)], 300, weights=[24, 6] + [1] * 40),
        "assessmentyear": nullable_ints(rng.integers(2014, 2018, 300)),
        "propertyzoningdesc": pick(EDGE_CASE_TEXTS, 300),
    }
    revisions = {
        "revision_id": generate_ids(120),
        "parcelid": pa.array(
            FIRST_ID + np.where(rng.random(120) < 0.3, 5, rng.integers(270, 315, 120))
        ),
        "revised_at": generate_timestamps(120, days=3),
        "received_at": generate_timestamps(120),
        "is_deleted": pick([True, False], 120, weights=[1, 4]),
        **generate_parcel_columns(120),
    }
    tax_values = np.round(rng.lognormal(12.5, 0.5, 400))
    parcel_ids = [FIRST_ID, None, *range(FIRST_ID + 280, FIRST_ID + 310)]
    model_names = ["big", "Big", "big ", "", None, "rare"]
    valuations = {
        "valuation_id": generate_ids(400),
        "parcelid": pick(parcel_ids, 400, weights=[16, 2] + [1] * 30),
        "model_name": pick(model_names, 400, weights=[90, 9, 9, 9, 9, 1]),
        "scored_at": generate_timestamps(400, days=6, null_rate=0.05),
        "received_at": generate_timestamps(400),
        "area": inject_edge_cases(tax_values / 200),
        "tax_value": inject_edge_cases(tax_values),
        "estimate": inject_edge_cases(tax_values + 10_000 * rng.integers(-9, 12, 400)),
        "baseline_estimate": inject_edge_cases(np.full(400, 330_000)),
    }
    features = rng.normal(size=(200, 40))
    features[:, 7] = features[:, 0] + 0.01 * features[:, 7]
    appraised_values = (
        4e5 + features[:, :12] @ rng.normal(0, 2e4, 12) + rng.normal(0, 1e4, 200)
    )
    features = features * 10.0 ** (np.arange(40) % 7 - 3) + np.where(
        np.arange(40) % 7 == 4, 1e6, 0
    )
    features[:, 39] = 0.1
    appraisals = {
        "parcelid": generate_ids(200, step=2),
        "appraised_value": inject_edge_cases(appraised_values, 0.03),
        **{
            f"m{i + 1:02d}": inject_edge_cases(features[:, i], 0.004, (None, NAN, INF))
            for i in range(40)
        },
    }
    total_bill = np.round(rng.lognormal(3, 0.5, 250), 2)
    tips = {
        "bill_id": generate_ids(250),
        "total_bill": inject_edge_cases(total_bill),
        "tip": inject_edge_cases(np.round(total_bill * rng.normal(0.15, 0.07, 250), 2)),
        "sex": pick(["F", "M", "", None], 250),
        "smoker": pick(
            ["Yes", "No", "yes", "Yes ", None], 250, weights=[4, 4, 1, 1, 1]
        ),
        "day_name": pick(["Mon", "Sun", None], 250),
        "meal": pick(["Dinner", "Lunch", " Dinner", None], 250, weights=[4, 4, 1, 1]),
        "guests": nullable_ints(rng.integers(0, 7, 250)),
        "restaurant_id": pick(
            [1, None, *range(10, 60)], 250, weights=[30, 6] + [1] * 50
        ),
        "paid_at": generate_timestamps(250, null_rate=0.04),
        "remark": pick(EDGE_CASE_TEXTS, 250),
    }
    education = rng.integers(1, 50, 150)
    agriculture = np.round(rng.uniform(1, 99, 150), 1)
    districts = {
        "district_id": generate_ids(150),
        "fertility": inject_edge_cases(
            (80 - education * 0.7 + agriculture * 0.1 + rng.normal(0, 4, 150)).round(1)
        ),
        "agriculture": inject_edge_cases(agriculture),
        "examination": nullable_ints(education + rng.integers(0, 6, 150)),
        "education": nullable_ints(education),
        "catholic": inject_edge_cases(rng.choice([5.0, 95.0], 150)),
        "infant_mortality": inject_edge_cases(np.round(rng.normal(19, 3, 150), 1)),
    }
    cylinders = rng.choice([3, 4, 5, 6, 8, 12], 200, p=[0.1, 0.4, 0.09, 0.2, 0.2, 0.01])
    displacement = np.round(cylinders * rng.normal(0.55, 0.07, 200), 1)
    highway_mpg = 12 + 38 / displacement + rng.normal(0, 2, 200)
    vehicles = {
        "vehicle_id": generate_ids(200),
        "manufacturer": pick(EDGE_CASE_TEXTS, 200),
        "displ": inject_edge_cases(displacement),
        "model_year": nullable_ints(rng.integers(2009, 2018, 200)),
        "cyl": nullable_ints(cylinders),
        "cty": nullable_ints(highway_mpg * 0.7),
        "hwy": nullable_ints(highway_mpg),
    }
    files = {
        "all.csv": CACHE_LINES,
        "ok.csv": CACHE_LINES[:7],
        "OK.csv": CACHE_LINES[1::-1],
    }
    rows = [
        (name, i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, start=1)
    ]
    file_names, line_numbers, line_texts = zip(*rows)
    cache_lines = {
        "line_id": generate_ids(len(rows)),
        "file_name": file_names,
        "line_no": pa.array(line_numbers, pa.int32()),
        "line_text": line_texts,
    }
    land_uses = {
        "propertylandusetypeid": list(LAND_USES),
        "propertylandusedesc": list(LAND_USES.values()),
    }
    return {
        "properties_2017": pa.table(properties),
        "propertylandusetype": pa.table(land_uses),
        "property_revisions": inject_duplicates(pa.table(revisions)),
        "cache_lines": pa.table(cache_lines),
        "valuations": inject_duplicates(pa.table(valuations)),
        "appraisals": pa.table(appraisals),
        "tips": pa.table(tips),
        "districts": pa.table(districts),
        "vehicles": pa.table(vehicles),
    }


def constant() -> dict[str, pa.Table]:
    """Generate zero-variance tables of six rows that differ only in their first column."""
    fill_values = {
        pa.string(): "same",
        pa.bool_(): False,
        pa.timestamp("us"): datetime(2018, 2, 2),
    }

    def fill_with_constants(table: pa.Table) -> pa.Table:
        columns = [table.column(0).unique()[:6]]
        for field in list(table.schema)[1:]:
            columns.append(pa.array([fill_values.get(field.type, 2)] * 6, field.type))
        return pa.table(columns, table.schema.names)

    tables = awkward()
    return {name: fill_with_constants(table) for name, table in tables.items()} | {
        "propertylandusetype": tables["propertylandusetype"]
    }


def empty() -> dict[str, pa.Table]:
    """Return empty tables with the input schemas."""
    return {name: table.slice(0, 0) for name, table in awkward().items()}


DATASETS = {"awkward": awkward, "constant": constant, "empty": empty}


def write_part(table: pa.Table, base_dir: Path, name: str, part: int) -> None:
    """Write one Parquet part file for the table `name` under `base_dir`."""
    (base_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, base_dir / f"{name}.parquet" / f"part-{part}.parquet")


def write_all(tables: dict[str, pa.Table], base_dir: Path, parts: int = 3) -> None:
    """Write each table as multiple part files so that Spark has to merge partial results."""
    for name, table in tables.items():
        for part in range(parts):
            write_part(
                table.take(np.arange(part, len(table), parts)), base_dir, name, part
            )
