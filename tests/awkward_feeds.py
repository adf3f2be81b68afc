"""Small synthetic test feeds with deliberately malformed text, duplicates, ties and skewed keys."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quotewatch.sources.feeds import (
    DETECTOR_REQUESTS,
    DOWNLOADS,
    GAS,
    GOLD,
    INCIDENT_REPORTS,
    LISTINGS,
    MARKET_FEEDS,
    VOLATILITY,
    Feed,
)

EDGE_CASE_DATES = [
    *[
        None,
        "",
        " \t",
        "n/a",
        "03/14/2021",
        "2021-02-30",
        "2021-13",
        "20210314",
        "0000-01-01",
        "+2021-03-14",
    ],
    *[
        "2021-03-14x",
        "2021-03 10:00",
        "2021-003-14",
        "٢٠٢١",
        "\x012021-03-14",
        "\xa02021-03-14",
    ],
    *["2021", "2021-3", "2021-3-15", "\t2023-09-14\r\n", "2023-09-15T23:59:59Z"],
    *["2024-12-30 any\nthing", "1582-10-10"],
]
EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        "  ",
        "-",
        ".",
        "n/a",
        "$3.21",
        "3,21",
        "3.21*",
        "1.5d",
        "2f",
        "0x1p3",
        "1e",
        "1_0",
        "-NaN",
        "3 4",
    ],
    *[
        "NaN",
        "nan",
        "Inf",
        "-INFINITY",
        "+inf",
        "4.",
        ".5",
        "+3.5",
        "-0.0",
        "0",
        "3.2E+0",
        "\x0b3.25\n",
    ],
    *["-2e-3", "650"],
]
EDGE_CASE_YEARS = [
    None,
    "",
    "TBD",
    "'19",
    "2e3",
    "99999999999",
    "2019.9",
    " 2021 ",
    "+2026",
    "2027",
    "2020",
    "-5",
]
EDGE_CASE_MARKET_CAPS = [
    "10000000000",
    "9999999999.99",
    "2e9",
    "1999999999.99",
    "-1e9",
    *EDGE_CASE_NUMBERS,
]
SYMBOLS = [None, "", "  ", "hot", " HOT ", "\tHOT", "straße", "STRASSE", "éa", "ÉA"]

EDGE_CASE_BODIES = [
    *[
        None,
        "",
        "\ufeff",
        "\ufeff \r\n\t",
        "<html>\n<b>503</b>",
        "Date,Price",
        "Date,Price\r\n\r\n",
    ],
    "\nDate,Price\n2021,1",
    'Date,"Price\n2021-01-04,1',
    'Date,Price\n"2021-01-04,1\n2021-01-05',
    '\ufeff"Date"," PRICE ",Symbol,VIX  Close\r\n"2021-01-04","3.5","A ""B"", C",7\r\n\r\n2021-01-05,"","",\r\n,,,\r\n',
    "Price,date,price,symbol,vix close\n1,2021-01-04,2,x,3\n3000000000,2021,99999999999999999999,,NaN\n \n1,2,3,4,5,\n",
    'Date,Price,Symbol,VIX Close\n2021-01-04,1"5,a,1\n2021-01-04,"1" ,a,1\n2021-01-04,"""",a,1\n2021-01-05,2,b,2\r',
    "Date,Price,,Symbol,VIX Close\n2021-01-04,+7,,é,-2147483648\n2021-01-04,-7, ,\\,2147483648",
]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_feeds(folder: Path, n_rows: int = 900) -> Path:
    """Write all feeds, with about ``n_rows`` rows in each market feed."""
    gen = _FeedRowGenerator(n_rows)
    feeds = {
        GAS: gen.delivered(gen.quote) + gen.faulty_quotes(),
        GOLD: gen.delivered(lambda: [gen.series(), gen.month(), gen.number(30)]),
        VOLATILITY: gen.delivered(lambda: [gen.series(), gen.day(), *gen.bar()]),
        LISTINGS: gen.delivered(gen.listing),
        DOWNLOADS: [gen.download(file_id) for file_id in range(n_rows // 5)],
        DETECTOR_REQUESTS: [
            [1, "ETL.vix_monthly_agg", "LOF"],
            [2, "etl.vix_monthly_agg", "lof"],
            [3, "etl.vix_monthly_agg", " lof"],
            [4, "etl.vix_monthly_agg ", "lof"],
            [5, None, None],
            [6, "etl.nasdaq_listings_enriched", "Ocsvm"],
            [7, "etl.nasdaq_listings_enriched", "isolation_forest"],
            [8, "etl.gold_prices_monthly_agg", None],
            [9, "etl.natural_gas_prices_raw", "lof"],
            [10, "x'; --", "lof"],
        ],
    }
    findings = ["fault", "shock", "Fault", "dismissed", None]
    feeds[INCIDENT_REPORTS] = [
        [
            n,
            *(gen.sometimes([None], gen.pick(feeds[feed])[0]) for feed in MARKET_FEEDS),
            gen.pick(findings),
        ]
        for n in range(n_rows // 2)
    ]
    for feed, rows in feeds.items():
        write_feed(folder, feed, rows)
    _write_other_tables(folder, n_rows)
    return folder


def write_minimal_feeds(folder: Path, n_copies: int) -> Path:
    """Write feeds containing up to ``n_copies`` copies of one valid record, too little data to fit any model."""
    landed_at = datetime(2025, 12, 24)
    records = {
        GAS: [1, 1, 1, "2025-03-14", "3.5", None, landed_at],
        GOLD: [1, 1, "1899-03", "20.67", landed_at],
        VOLATILITY: [1, 1, "2025-03-14", "17", "19", "16", "18", landed_at],
        LISTINGS: [1, "A", "A Inc.", None, "3e9", "2024", None, landed_at],
    }
    for feed, record in records.items():
        write_feed(folder, feed, [record] * n_copies)
    write_feed(
        folder,
        DOWNLOADS,
        [[1, "gas", 1, landed_at, 200, "Date,Price\n2025-03-14,3.5"]][:n_copies],
    )
    write_feed(
        folder, DETECTOR_REQUESTS, [[1, "etl.vix_monthly_agg", "lof"]][:n_copies]
    )
    write_feed(folder, INCIDENT_REPORTS, [[1, 1, 1, 1, 1, "fault"]][:n_copies])
    _write_other_tables(folder, min(n_copies, 1))
    return folder


def _write_other_tables(folder: Path, n_rows: int) -> None:
    """Write a lineitem table with no primary key and an embeddings table, both with duplicate and invalid rows."""
    gen = _FeedRowGenerator(n_rows)
    invalid_values = [None, math.nan, math.inf]
    line_items = {
        "l_orderkey": pa.array(
            [gen.random.randrange(9) for _ in range(n_rows)], pa.int64()
        ),
        "l_quantity": pa.array(
            [gen.sometimes(invalid_values, gen.series()) for _ in range(n_rows)],
            pa.float64(),
        ),
        "l_returnflag": pa.array(["N"] * n_rows, pa.string()),
    }
    pq.write_table(pa.table(line_items), folder / "lineitem.parquet")
    edge_cases = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *[[1.0] * 63 + [x] for x in invalid_values],
        *[[0.5] * 64] * 7,
    ]
    vectors = [
        gen.sometimes(edge_cases, [gen.random.random() for _ in range(64)])
        for _ in range(n_rows)
    ]
    embeddings = {
        "vec_id": pa.array(range(n_rows), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(embeddings), folder / "embeddings.parquet")


def write_feed(folder: Path, feed: Feed, rows: list[list]) -> None:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, feed.schema.split(","))
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{feed.dataset}.parquet")


class _FeedRowGenerator:
    def __init__(self, n_rows: int):
        self.n_rows = n_rows
        self.random = random.Random(7)
        self.pick = self.random.choice

    def sometimes(
        self, edge_cases: list, default: object, probability: float = 0.08
    ) -> object:
        return self.pick(edge_cases) if self.random.random() < probability else default

    def series(self) -> int:
        return self.sometimes(list(range(100, 130)), self.pick([-7, 1, 2]), 0.04)

    def day(self) -> str:
        return self.sometimes(
            EDGE_CASE_DATES,
            str(date(2021, 1, 1) + timedelta(self.random.randrange(1800))),
        )

    def month(self) -> str:
        return self.sometimes(
            EDGE_CASE_DATES,
            f"{self.random.randrange(1890, 1905)}-{self.random.randrange(1, 13):02d}",
        )

    def number(self, mean: float) -> str:
        sample = f"{self.random.gauss(mean, mean / 4):.2f}"
        return self.sometimes(
            EDGE_CASE_NUMBERS, self.sometimes([str(mean)], sample, 0.35)
        )

    def quote(self) -> list:
        return [
            self.series(),
            self.pick([None, 1, 2]),
            self.day(),
            self.number(4),
            self.text(),
        ]

    def faulty_quotes(self) -> list[list]:
        prices = [
            "3.9",
            *["4.10"] * 3,
            "n/a",
            *["4.1"] * 3,
            "41.5",
            "0.039",
            *["4.2"] * 4,
        ]
        return [
            [
                10 * self.n_rows + day,
                99,
                None,
                f"2022-05-{day}",
                price,
                None,
                self.arrival(),
            ]
            for day, price in enumerate(prices, start=1)
        ]

    def bar(self) -> list[str]:
        return self.sometimes(
            [["17.00"] * 4], [self.number(20) for _ in range(4)], 0.33
        )

    def text(self) -> str | None:
        return self.sometimes(["", 'a "b",\\ c\r\nd é\U0001f600'], None, 0.2)

    def listing(self) -> list:
        symbol = self.sometimes(
            SYMBOLS, self.sometimes(["HOT"], f"S{self.random.randrange(200)}", 0.33)
        )
        cap = self.sometimes(
            EDGE_CASE_MARKET_CAPS,
            self.sometimes(["0"], f"{self.random.lognormvariate(21, 2):.2f}", 0.2),
            0.15,
        )
        year = self.sometimes(
            EDGE_CASE_YEARS, str(self.pick([1999, 2010, 2021, 2024])), 0.15
        )
        return [
            symbol,
            self.text(),
            self.pick([None, "n/a", "Energy"]),
            cap,
            year,
            self.text(),
        ]

    def arrival(self) -> datetime:
        boundaries = [
            datetime(2025, 1, 1),
            datetime(2025, 7, 1),
            datetime(2025, 12, 1),
            datetime(2024, 12, 31, 23, 59),
        ]
        return self.sometimes(
            boundaries,
            datetime(2020, 6, 1) + timedelta(hours=99 * self.random.randrange(500)),
        )

    def delivered(self, generate_fields) -> list[list]:
        record_ids = self.random.sample(
            range(-self.n_rows, 9 * self.n_rows), self.n_rows
        )
        rows = [
            [record_id, *generate_fields(), self.arrival()] for record_id in record_ids
        ]
        rows += rows[: self.n_rows // 20] + rows[:1] * (self.n_rows // 30)
        return self.random.sample(rows, len(rows))

    def download(self, file_id: int) -> list:
        optional_columns = self.sometimes(
            [["IPO Year"], []], ["Market Capitalization"], 0.3
        )
        columns = ["Date", "Price", "VIX Close", "Symbol", *optional_columns]
        self.random.shuffle(columns)
        lines = [",".join(columns)]
        for _ in range(self.random.randrange(8)):
            day = self.sometimes(
                EDGE_CASE_DATES, f"2021-01-{self.random.randrange(1, 6)}"
            )
            lines.append(
                ",".join(
                    (day if name == "Date" else self.number(4)) or ""
                    for name in columns
                )
            )
        return [
            file_id,
            self.sometimes(
                ["GAS", "retail"], self.pick(["gas", "gold", "volatility", "listings"])
            ),
            self.pick([1, 1, 2, 3, 4]),
            datetime(2025, 10, self.random.randrange(1, 8)),
            self.sometimes([None, 399, 400, 503], 200, 0.12),
            self.sometimes(
                EDGE_CASE_BODIES, self.pick(["\n", "\r\n"]).join(lines), 0.4
            ),
        ]
