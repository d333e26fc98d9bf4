"""Small test tables of edge-case rows. Names, counts and malformed files are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casetide.sources.tables import SCHEMAS

ARROW_TYPES = {
    "date": pa.date32(),
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
REPORT_TYPE_LABELS = ["Totaal", "Ziekenhuisopname", "Overleden"]
LONG_NAME = "Lang" + "ewijk aan de Vaart " * 20
MUNICIPALITY_NAMES = [
    "Amsterdam",
    "Rotterdam",
    "Utrecht",
    " utrecht ",
    "Amsterdan",
    None,
    "",
    " ",
    'x "y", z',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "#null",
    "S\N{LATIN SMALL LETTER U WITH ACUTE}dwest",
    "Su\N{COMBINING ACUTE ACCENT}dwest",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{TULIP}",
    LONG_NAME,
]
PROVINCES = ["Noord", "Zuid, West", " Oost", "", None]
HEADER = "Datum,Gemeentenaam,Provincienaam,Type,Aantal,AantalCumulatief"
VALID_LINES = [
    "2020-07-01,Aa,Noord,Totaal,1,1",
    '"2020-07-02","x ""y"", z","","Overleden","+7",""',
    "2020-07-02, Aa ,,Ziekenhuisopname,-2147483648,000000000002147483647",
    '2020-02-29,back\\,"a,\\",Totaal,,',
    '2020-07-09,"""",Noord,Totaal,-0,3',
]
INVALID_LINES = [
    "2020-07-01,Aa,Noord,Totaal,1",
    "2020-07-01,Aa,Noord,Totaal,1,1,",
    " ",
    HEADER,
    *[
        f"{day},Aa,Noord,Totaal,1,1"
        for day in ("2021-02-29", "2020-7-1", "", "2020-07-01 ", "2020")
    ],
    *[f"2020-07-01,Aa,Noord,{label},1,1" for label in ("totaal", "", " Totaal")],
    *[
        f"2020-07-01,Aa,Noord,Totaal,{counts}"
        for invalid in (
            "1.5",
            "NA",
            "2147483648",
            " 1",
            "+",
            "1e3",
            "\N{ARABIC-INDIC DIGIT ONE}",
        )
        for counts in (f"{invalid},1", f"1,{invalid}")
    ],
]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named table."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet, empty if no rows are given, and return the directory."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    reports = _make_reports(rng)
    return {
        "case_reports": reports,
        "feed_files": _make_deliveries(),
        "stats_exports": _make_exports(rng),
        "report_corrections": _make_corrections(rng, reports),
        "municipalities": _make_register(rng),
        "municipality_borders": [
            (rng.randrange(26), rng.randrange(26)) for _ in range(36)
        ]
        + [(1, 1), (1, 2), (1, 2), (2, 1)],
    }


def _make_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for code, name in enumerate(MUNICIPALITY_NAMES):
        day = date(2020, 3, 1) + timedelta(rng.randrange(150))
        report_prob = rng.choice([1, 0.5])
        end_date = rng.choice([date(2020, 9, 25), date(2020, 11, 3), date(2021, 1, 5)])
        while day <= end_date:
            for _ in range(rng.randint(1, 3) if rng.random() < report_prob else 0):
                count = rng.choices(
                    [rng.randrange(30), 0, None, -rng.randrange(60)], [20, 3, 2, 1]
                )[0]
                if code in (1, 2) and rng.random() < 0.03:
                    count = rng.choice([2**31 - 1, -(2**31), 2**20])
                delay_days = rng.choices([0, 1, -2, 5, 9, 40], [20, 10, 1, 3, 2, 2])[0]
                row = (
                    day,
                    name,
                    rng.choices([code, None, 99], [30, 1, 1])[0],
                    rng.choices([PROVINCES[code % 3], rng.choice(PROVINCES)], [9, 1])[
                        0
                    ],
                    rng.choices(REPORT_TYPE_LABELS, [3, 1, 1])[0],
                    count,
                    rng.choice([None, 5, rng.randrange(-5, 500), 2**31 - 1]),
                    datetime.combine(day, time())
                    + timedelta(delay_days + rng.random()),
                )
                rows.append(row)
                if rng.random() < 0.05:
                    rows.append(
                        (*row[:-1], row[-1] + timedelta(rng.choice([0, 1, 100])))
                    )
            day += timedelta(rng.choices([1, 6, 7, 8, 20], [80, 1, 1, 1, 1])[0])
    # This arrival timestamp falls in the DST gap of the test session's time zone.
    dst_gap_time = datetime(2020, 3, 8, 2, 30)
    rows.append((date(2020, 3, 8), "Once", 20, "Eiland", "Totaal", 1, 1, dst_gap_time))
    rng.shuffle(rows)
    return rows


def _make_deliveries() -> list[tuple]:
    valid_csv = "\n".join([HEADER, *VALID_LINES, VALID_LINES[0]])
    contents = [
        valid_csv,
        "\N{ZERO WIDTH NO-BREAK SPACE}" + valid_csv.replace("\n", "\r\n\r\n") + "\r\n",
        "\n".join([HEADER, "", *INVALID_LINES, *VALID_LINES]),
        '\N{ZERO WIDTH NO-BREAK SPACE}"Aantal","Noot, vrij",Type,AantalCumulatief,Provincienaam,'
        f'Gemeentenaam,Datum\n5,"{'a,""b ' * 5_000}",Totaal,,Noord,Aa,2020-07-03\n',
        HEADER,
        HEADER + "\r\n",
        None,
        "",
        "\n" + valid_csv,
        valid_csv.lower(),
        valid_csv.replace(",", ";"),
        valid_csv.replace(",AantalCumulatief", ""),
    ]
    sent_at = datetime(2020, 7, 10)
    deliveries = [
        (i, f"{i}.csv", sent_at + timedelta(20 * i), content)
        for i, content in enumerate(contents)
    ]
    redeliveries = [
        (50, "0.csv", sent_at, contents[3]),
        (51, "1.csv", sent_at, None),
        (-1, "9.csv", sent_at, valid_csv),
    ]
    return (
        deliveries
        + redeliveries
        + [(52, "x.csv", sent_at, valid_csv), (53, "x.csv", sent_at, None)]
    )


def _make_exports(rng: random.Random) -> list[tuple]:
    rows = [
        (
            f"{date(2020, 6, 25) + timedelta(rng.choice([*range(12), 189, 190]))}T22:00:00.000Z",
            rng.choice(MUNICIPALITY_NAMES + MUNICIPALITY_NAMES[:3] * 4),
            rng.choice(PROVINCES),
            *[rng.choice([0, -3, 1, 9, 10, 2**31 - 1]) for _ in range(9)],
        )
        for _ in range(300)
    ]
    return rows + rows[:50] * 2


def _make_corrections(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    keys = [
        (row[0] + timedelta(rng.choice([0, 0, 0, 3])), row[1]) for row in reports[:120]
    ]
    keys += [(date(2020, 1, 1), "Never reported"), (date(2020, 1, 1), "Amsterdam")]
    rows = [
        (
            correction_id,
            datetime(2020, 11, rng.randint(1, 3)),
            *rng.choice(keys),
            rng.choice(REPORT_TYPE_LABELS),
            rng.choice([None, 0, -4, 12, 2**31 - 1]),
            rng.random() < 0.5,
        )
        for correction_id in range(700)
    ]
    withdrawal = (
        700,
        datetime(2020, 11, 1),
        date(2020, 3, 8),
        "Once",
        "Totaal",
        None,
        True,
    )
    return [*rows, *rows[:30], withdrawal]


def _make_register(rng: random.Random) -> list[tuple]:
    # Covers a chain, a path leading into a cycle, a self-loop and a dangling successor reference.
    successors = {
        1: 2,
        2: 3,
        3: 4,
        4: 5,
        5: 6,
        7: 8,
        8: 9,
        9: 7,
        10: 7,
        11: 11,
        12: 777,
        13: 12,
    }
    names = [
        "Amsterdam",
        "Rotterdam",
        "Utrecht",
        "UTRECHT",
        MUNICIPALITY_NAMES[14],
        "xy",
        "x" + LONG_NAME[:-3],
    ]
    populations = {3: None, 4: 0, 5: -1, 6: 2**31 - 1}
    return [
        (
            code,
            names[code % len(names)] + "hoven" * (code // 10),
            PROVINCES[code % 7 == 0],
            populations.get(code, rng.choice([400, 20_000, 30_001])),
            successors.get(code),
        )
        for code in range(23)
    ]
