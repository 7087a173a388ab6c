"""Synthetic edge-case dataset with ties, boundary values, nulls, malformed text and hot keys.

Values are drawn from small pools, so that tied timestamps, tied rates and duplicate keys are common.
"""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from feedmart.functions.parsing import ColumnKind
from feedmart.sources.tables import (
    COMMENT_SOURCES,
    INSIGHTS,
    MEDIA,
    POSTS,
    SOURCES,
    Source,
)
from tests.builders import (
    make_exports_table,
    make_valid_delivery,
    utc,
    write_raw_folder,
)

BLANKS = [None, "", "  "]
ACCOUNTS = [
    "ana",
    "Ana",
    " ana ",
    "ana\t",
    "ação",
    "ac\u0327a\u0303o",
    "\uff5e",
    "\U0001f600",
    "null",
    "x" * 40_000,
]
LABELS = [
    "positivo",
    "neutro",
    "negativo",
    "negativo",
    " NEGATIVO ",
    "IRÔNICO",
    "neutro\t",
]
BAD_VALUES = {
    ColumnKind.COUNT: [
        "12.0",
        "3,5k",
        "N/A",
        "1" * 16,
        "5\t",
        "5\n",
        "٥",
        "+7",
        " 8 ",
        "-3",
        "007",
        "5000000000",
    ],
    ColumnKind.NUMBER: [
        "0,87",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        ".5",
        "15.",
        "9.1e-01",
        "-0.2",
        "+1.5",
    ],
    ColumnKind.FLAG: ["yes", "1", " TRUE ", "t"],
    ColumnKind.TIME: [
        "31/05/2025 10:00",
        "2025-13-45 00:00:00",
        "2025-02-30",
        "2025-06-01 24:00:00",
        "2025-06-01 10:00",
        "2025-06-01 10:00:00+18:01",
        "2025-06-01 10:00:00.1234567",
        "1899-12-31 23:59:59",
        "1900-01-01 00:00:00+18",
        "1969-12-31 23:59:59.5",
        "2999-12-31 23:59:59-18:00",
        "2025-06-01 ",
        "2025",
    ],
    ColumnKind.EPOCH: [
        "1748779200000",
        "-5",
        "1.7e9",
        "1748779200.",
        "1748779200.1234567",
        "9" * 25,
        "0",
        "1748779200\n",
    ],
    ColumnKind.TEXT: [],
}
GOOD_VALUES = {
    ColumnKind.COUNT: ["0", "1", "2", "3", "8", "23", "46", "160", "320"],
    ColumnKind.NUMBER: [
        "0",
        "0.2",
        "0.5",
        "0.6",
        "0.7",
        "0.8",
        "0.9",
        "1",
        "15",
        "30",
        "180",
    ],
    ColumnKind.FLAG: ["true", "False"],
}
CATEGORIES = {
    "content_source": ["media", "STORY"],
    "media_type": ["IMAGE", "vídeo", "VIDEO"],
    "media_product_type": ["FEED", "REELS", " reels ", "STORY", "AD"],
    "social_media": ["instagram", "tiktok"],
    "predicted_sentiment": LABELS,
}
# Boundaries of the analysis period, the incremental cutoff and a daylight saving transition.
ANCHORS = [
    utc(day)
    for day in (
        "2025-03-01",
        "2025-04-05 15:00",
        "2025-12-01",
        "2026-01-01",
        "2026-04-01",
    )
]
TICK = timedelta(microseconds=1)


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.published = {
            f"p{n}": self._near(self.random.choice(ANCHORS)) for n in range(220)
        }
        owners = ["ana"] * 8 + ACCOUNTS + [f"small{n}" for n in range(8)]
        self.owner = {key: self.random.choice(owners) for key in self.published}

    def table(self, source: Source, num_rows: int) -> list[dict]:
        rows = []
        for index in range(num_rows):
            row = (
                self._comment(source, index)
                if source in COMMENT_SOURCES
                else self._content(source)
            )
            if rows and self.random.random() < 0.25:
                existing_row = self.random.choice(rows)
                updated_columns = self.random.sample(
                    list(row), self.random.choice([0, 1, 1, 3])
                )
                row = existing_row | {column: row[column] for column in updated_columns}
            rows.append(row)
        row_ids = self.random.sample(range(-num_rows, num_rows), num_rows)
        return [{"row_id": row_id, **row} for row_id, row in zip(row_ids, rows)]

    def _content(self, source: Source) -> dict:
        key = self._content_id()
        overrides = {
            source.key: self._spoil(key, [f" {key} ", f"{key}\t", key.upper()])
        }
        if source.account_column:
            overrides[source.account_column] = self._spoil(self.owner[key], ACCOUNTS)
        return self._row(source, self.published[key], overrides)

    def _comment(self, source: Source, index: int) -> dict:
        post_id = self._content_id()
        delay = timedelta(
            minutes=self.random.choice(
                [-30, 0, 30, 30, 60, 60, 90, 360, 1440, 2880, 10080]
            )
        )
        key = (
            f"c{index}" if self.random.random() < 0.05 else f"{source.platform}{index}"
        )
        overrides = {
            "post_id": self._spoil(post_id, [f" {post_id}", "orphan"]),
            "comment_id": self._spoil(key, [f"{key} ", "hot"]),
        }
        return self._row(
            source,
            self.published[post_id]
            + delay
            + self.random.choice([0, 0, 0, 1, -1]) * TICK,
            overrides,
        )

    def _row(self, source: Source, event_time: datetime, overrides: dict) -> dict:
        lag = self.random.choice(
            [timedelta(hours=hours) for hours in (0, 3, 3, 3, 24, 72, 72, 960)]
        )
        row = {"loaded_at": event_time.replace(microsecond=0) + lag}
        for column, kind in source.columns.items():
            if column == source.time_column:
                row[column] = self._spoil(
                    self._time_text(kind, event_time), BAD_VALUES[kind]
                )
            elif column not in overrides:
                base_value = self.random.choice(
                    CATEGORIES.get(column) or GOOD_VALUES[kind]
                )
                row[column] = self._spoil(base_value, BAD_VALUES[kind])
        return row | overrides

    def _content_id(self) -> str:
        return (
            "p0"
            if self.random.random() < 1 / 3
            else self.random.choice(list(self.published))
        )

    def _near(self, anchor: datetime) -> datetime:
        hours = self.random.choice([-3, -1, 0, 0, 1, 2, 3]) + 24 * self.random.choice(
            [-9, -2, -1, 0, 0, 1, 2, 4]
        )
        return (
            anchor
            + timedelta(hours=hours)
            + self.random.choice([0, 0, 0, 1, -1]) * TICK
        )

    def _time_text(self, kind: ColumnKind, event_time: datetime) -> str:
        if kind is ColumnKind.EPOCH:
            return f"{int(event_time.replace(microsecond=0).timestamp())}.{event_time.microsecond:06d}"
        formats = [(0, " ", " UTC")] * 2 + [
            (0, "T", "Z"),
            (0, " ", ""),
            (-3, " ", "-03"),
            (5.5, "T", "+05:30"),
        ]
        offset_hours, separator, zone = self.random.choice(formats)
        return (event_time + timedelta(hours=offset_hours)).replace(
            tzinfo=None
        ).isoformat(separator) + zone

    def _spoil(self, value: str, bad_values: list[str]) -> str | None:
        return (
            self.random.choice(BLANKS + bad_values)
            if self.random.random() < 0.08
            else value
        )


def raw_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all five raw tables."""
    generator = _RowGenerator(seed)
    return {
        source.name: generator.table(source, 1500 if source in COMMENT_SOURCES else 500)
        for source in SOURCES
    }


def deliveries(seed: int = 1) -> dict[int, dict[str, str]]:
    """Generate valid deliveries in various CSV dialects, plus one invalid delivery per failure mode."""
    rng = Random(seed)
    header = "id,username,timestamp"
    invalid_media = [
        "",
        "\ufeff",
        "\r\n\n",
        f"{header}\n",
        f"{header.upper()}\n1,a,b\n",
        "id;username;timestamp\n1;a;b\n",
        "id, username,timestamp\n1,a,b\n",
        f'{header}\n1,"cut off\n2,a,b\n',
        f'{header}\n1,"a"b,c\n',
        f'{header}\n1,"a" ,c\n',
        f"{header}\n1,a,b,\n",
        'id,"user"name\n',
    ]
    files = {
        100 + n: make_valid_delivery(f"b{n}", instagram_media=body)
        for n, body in enumerate(invalid_media)
    }
    files[200] = {"notes.txt": 'a stray "file'}
    files[201] = {
        name: body
        for name, body in make_valid_delivery("m").items()
        if POSTS.name not in name
    }
    captions = [
        "plain",
        'a "b", c',
        "two\nlines",
        "\r\n\r\n",
        "back\\",
        '"',
        "\n",
        ',"",',
        " \U0001f600 ",
    ]
    for delivery_id in range(1, 9):
        rows = [
            ["caption", "timestamp", "username", "id", "media_product_type", "username"]
        ]
        for key in ("ia", " ia", "ia", f"i{delivery_id}"):
            account = rng.choice(["NA", "null", "a,b", 'q"q', "\U0001f600"])
            rows.append(
                [
                    rng.choice(captions),
                    "2025-06-01 12:00:00 UTC",
                    account,
                    key,
                    "feed",
                    "second name",
                ]
            )
        rows[-1].pop()
        metrics = f'id,views,reach,total_interactions\n\nia,1,7,1\r\nia,2"x,160,{delivery_id}\ni{delivery_id},a\rb,9,1'
        files[delivery_id] = make_valid_delivery(
            **{MEDIA.name: _serialize_csv(rows, rng), INSIGHTS.name: metrics}
        )
    files[3]["notes.txt"] = "a stray file"
    return files


def write_folder(folder: Path, seed: int = 1) -> str:
    """Write a data folder with the raw tables and an exports table that includes duplicate files."""
    write_raw_folder(folder, **raw_rows(seed))
    files = [
        (delivery_id, *file)
        for delivery_id, bodies in deliveries(seed).items()
        for file in bodies.items()
    ]
    pq.write_table(
        make_exports_table(files + files[::7]), folder / "csv_exports.parquet"
    )
    return str(folder)


def _serialize_csv(rows: list[list[str]], rng: Random) -> str:
    buffer = io.StringIO(newline="")
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    line_ending = rng.choice(["\n", "\r\n", "\r\n\r\n"])
    csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(rows)
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )
