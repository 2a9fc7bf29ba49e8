"""Random input tables generated from edge-case values, using small value pools to force all kinds of key collisions.

All data is synthetic, and the malformed files are intentional.
"""

import itertools
import random
from datetime import datetime, timedelta

from tests.builders import BASE_URL, STATION_HEADER, parse_utc, make_envelope, page

WSIS = [
    "0-1-A",
    "0-1-a",
    "0-1-B",
    "0-1-B ",
    "0-1-É",
    "0-1-E",
    "0-1-C",
    "0-1-D",
    "N-202412",
    "0-1-N",
    "0-1-Z",
]
FIELDS = ["GA", "ga", "G A,=", "GŽ", "GZ", "", *(f"G{number}" for number in range(40))]
ELEMENTS = ["T", "T", "R10", "SRA", "H", "TS 0,1", 'a"b\\', " T", "t"]
VALUES = [
    1.5,
    2.0,
    2.5,
    0.1,
    -0.5,
    0.0,
    1e-7,
    8e21,
    -999.0,
    3,
    10**20,
    "4.5",
    None,
    True,
    [1.5],
    {"v": 1.5},
]
QUALITIES = [0.0, 0.0, 0.0, 0, -0.0, False, 5.0, 1, True, None, "0", [0]]
BAD_TIMES = [
    "2024-02-30T00:00:00Z",
    "2024-12-01T24:00:00Z",
    "2024-12-01T10:00:00Z\n",
    "2024-12-1T1:00:00Z",
]
BAD_TIMES += ["", 7, None]
BAD_ROWS = [
    None,
    5,
    "",
    "text",
    {"a": [1]},
    [],
    ["s", "T"],
    '["s","T","2024-12-01T00:00:00Z",1.5,null,0.0]',
]
BAD_BODIES = [None, "", " \n", "<html>", "[]", "null", '{"data":5}']
BAD_BODIES += [make_envelope("rows"), make_envelope([]) + " x", make_envelope([])[:-1]]
DESCRIPTORS = [
    ("T", "Temp", "°C"),
    ("t ", "TEMP", "°c"),
    ("Ť", "Témp ", "K"),
    ("T05", "Temp 5cm", "°C"),
    ("H", 'Humidity "rel" \\', "%"),
    ("SRA", "Rain", "mm"),
    ("DLY", "Delay", "s"),
    ("", "", ""),
]
HEADERS = [
    STATION_HEADER,
    STATION_HEADER,
    "WSI,FULL_NAME,GH_ID,GEOGR2,GEOGR1,ELEVATION,BASIN",
    "WSI,GH_ID,FULL_NAME,GEOGR1,GEOGR2",
    "WSI,GH_ID,GH_ID,GEOGR1,GEOGR2,ELEVATION,GEOGR1",
    "FULL_NAME,GH_ID, FULL_NAME,GEOGR1,GEOGR2,ELEVATION",
    7,
]
SITES = [(14.5, 50.0), (14.5, 50.0), (179.95, -10.0), (-179.95, -10.0), (-0.02, 0.0)]
RUNS = [
    f"2025-01-{time}"
    for time in (
        "14 23:30",
        "15 00:30",
        "15 02:00",
        "15 02:47:20.5",
        "15 05:30",
        "17 00:00",
    )
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.file_ids = iter(self.random.sample(range(-50, 2**40), 1000))

    def rows(self) -> dict[str, list[tuple]]:
        archive = self._archive()
        feed = self._feed()
        stations = self._stations()
        measurements = [
            (resolution, index * 2, *self.pick(DESCRIPTORS[:6]))
            for resolution in ("10M", "DLY")
            for index in range(1, 6)
        ]
        resolutions = ["10M", "10M", "1H", "DLY"]
        links = {
            (
                self.pick(stations)[0] + self._rarely(0.1),
                self.pick(resolutions),
                self.pick(range(1, 11)),
            )
            for _ in range(400)
        }
        return {
            "archive_files": archive,
            "feed_files": feed + feed[::7],
            "metadata_files": self._metadata(),
            "folder_listings": self._listings(archive, feed),
            "stored_points": self._points(),
            "weather_stations": stations,
            "measurements": measurements,
            "station_measurements": sorted(links),
        }

    def _rarely(self, probability: float) -> bool:
        return self.random.random() < probability

    def _row(self, base_time: datetime):
        if self._rarely(0.03):
            return self.pick(BAD_ROWS)
        ts = base_time + timedelta(
            minutes=10 * self.random.randint(-9, 4),
            seconds=self.pick([0, 0, 0, 0, 1, 300]),
        )
        return [
            "ignored",
            self.pick([5, "", None]) if self._rarely(0.03) else self.pick(ELEMENTS),
            *([["extra", "]"]] if self._rarely(0.1) else []),
            self.pick(BAD_TIMES) if self._rarely(0.05) else f"{ts:%Y-%m-%dT%H:%M:%SZ}",
            self.pick(VALUES if self._rarely(0.4) else VALUES[:4]),
            self.pick([None, "est", 'a,"[b']),
            self.pick(QUALITIES),
        ]

    def _download(self, fetched_at: datetime, name: str, body: str) -> tuple:
        if self._rarely(0.05):
            name = self.pick(
                [
                    f"{name}.tmp",
                    f"{name}\n",
                    name.upper(),
                    "10m--202412.json",
                    name.replace(".j", "0.j"),
                ]
            )
        return (
            next(self.file_ids),
            fetched_at,
            name,
            self.pick(BAD_BODIES) if self._rarely(0.12) else body,
        )

    def _data_file(
        self, fetched_at: datetime, name: str, base_times: list[datetime]
    ) -> tuple:
        rows = [
            self._row(self.pick(base_times)) for _ in range(self.pick([0, 5, 40, 80]))
        ]
        json_options = self.pick(
            [{}, {"indent": 1, "ensure_ascii": False}, {"separators": (",", ":")}]
        )
        return self._download(fetched_at, name, make_envelope(rows, **json_options))

    def _archive(self) -> list[tuple]:
        base_times = [
            parse_utc("2024-12-01"),
            parse_utc("2024-12-01"),
            parse_utc("2024-12-31"),
            parse_utc("2025-01-01"),
            parse_utc("1970-01-01"),
        ]
        name_parts = itertools.product(
            ["10m", "10m", "dly", "1h"], WSIS, ["202411", "202412"]
        )
        return [
            self._data_file(
                parse_utc("2025-01-15 08:00"), "-".join(parts) + ".json", base_times
            )
            for parts in name_parts
        ]

    def _feed(self) -> list[tuple]:
        files = []
        for fetched_at, wsi in itertools.product(map(parse_utc, RUNS), WSIS):
            file_ts = fetched_at - timedelta(hours=self.pick([1, 1, 1, 1, 0, 24]))
            name = f"{self.pick(['10m'] * 9 + ['1h'])}-{wsi}-{file_ts:%Y%m%d}.json"
            hour = fetched_at.replace(minute=0, second=0, microsecond=0)
            files.append(
                self._data_file(fetched_at, name, [hour, hour - timedelta(hours=2)])
            )
        return files

    def _station_row(self) -> list:
        wsi = self.pick([*WSIS, " 0-1- A", *(f"S{number}" for number in range(12))])
        gh_id = self.pick(FIELDS) if self._rarely(0.2) else f"G{wsi}"
        row = [wsi, gh_id, f"Říčka {wsi}", 14.5, 50, self.pick([3.0, 3, 4.5])]
        if self._rarely(0.2):
            row[self.random.randrange(6)] = self.pick([None, "7", 7, ["x", "y"]])
        return (
            row[: self.pick([0, 1, 3])]
            if self._rarely(0.1)
            else row + self.pick([[], [1.25], [None, None]])
        )

    def _capability_row(self) -> list:
        wsi = (
            self.pick(["0-1- A", "0-1-B ", "nowhere"])
            if self._rarely(0.04)
            else self.pick(WSIS).strip()
        )
        tag = self.pick(["10M", "10M", "10M", "1H", "DLY", "10m", 1, 1.0, None])
        row = [tag, wsi, *self.pick(DESCRIPTORS), self.pick([2, 2.0, 10.0, None])]
        row.append(self.pick(["x", "x", "1H", 1, 1.0, "1"]))
        malformed_rows = [
            row[:6],
            [*row, 1],
            [*row[:5], "2", "x"],
            [*row[:3], None, *row[4:]],
            None,
        ]
        return self.pick(malformed_rows) if self._rarely(0.1) else row

    def _metadata(self) -> list[tuple]:
        files = []
        fetched_at = parse_utc("2025-01-15 02:30")
        for period, _ in itertools.product(
            ["202407", "202408", "202409", "202411", "202412", "202501"], range(3)
        ):
            stations = make_envelope(
                [self._station_row() for _ in range(25)], self.pick(HEADERS)
            )
            capabilities = make_envelope([self._capability_row() for _ in range(30)])
            files.append(self._download(fetched_at, f"meta1-{period}.json", stations))
            if period not in ("202409", "202501"):
                files.append(
                    self._download(fetched_at, f"meta2-{period}.json", capabilities)
                )
        return files

    def _listings(self, archive: list[tuple], feed: list[tuple]) -> list[tuple]:
        downloaded_names = [
            name
            for _, _, name, body in archive
            if body is not None and name.endswith("-202412.json")
        ]
        pages = [
            page(
                "now/", run, *(name for _, _, name, _ in feed if not self._rarely(0.2))
            )
            for run in RUNS
        ]
        return pages + [
            page(
                "data/10min/12/",
                "2025-01-02 08:00",
                "10m-0-1-A-202312.json",
                "10m-0-1-A-202412.json",
            ),
            page(
                "data/10min/12/",
                "2025-01-15 08:00",
                *downloaded_names,
                "dly-0-1-A-202312.json",
                "10m-A-202312.json.sum",
            ),
            page(
                "data/10min/12/",
                "2025-01-15 08:00",
                "10m-0-1-A-202312.json",
                status=404,
            ),
            page(
                "data/daily/12/",
                "2025-01-31 23:59:59",
                *(f"sub/{name}" for name in downloaded_names),
                *downloaded_names[:3],
            ),
            page("data/1hour/12/", "2025-01-01 00:00", "1h-never-202412.json"),
            page("data/1hour/12/", "2025-01-03 00:00", status=None),
            page(
                "metadata/12/",
                "2025-01-15 02:30",
                "meta1-202412.json",
                "meta2-202412.json",
                "meta2-202412.json",
            ),
            (f"{BASE_URL}metadata/11/", parse_utc("2024-12-15"), 200, None),
        ]

    def _stations(self) -> list[tuple]:
        stations = []
        for index, station_id in enumerate(self.random.sample(range(1, 2**33, 2), 70)):
            x, y = self.pick(SITES)
            jitter = self.pick([0, 0.00001, 0.05, 0.3, 0.3])
            x = x + self.random.uniform(-jitter, jitter)
            y = y + self.random.uniform(-jitter, jitter)
            if self._rarely(0.1):
                x = self.random.uniform(-180, 180)
                y = self.pick([90.0, 89.9, 89.75, -60.0])
            wsi = self.pick(WSIS[:5] + WSIS[6:8]) if index < 10 else f"W{index}"
            gh_id = self.pick(FIELDS[:5] if index < 10 else FIELDS)
            stations.append(
                (
                    station_id,
                    wsi,
                    gh_id,
                    f'Říčka "{wsi}"\t\\ ☂]',
                    x,
                    y,
                    self.pick([3.0, 53.0, 900.5]),
                )
            )
        return stations

    def _points(self) -> list[tuple]:
        points = {}
        for measurement, field in itertools.product(
            ["T", "P", "R10", "TS 0,1"], FIELDS[:6]
        ):
            ts, value = (
                parse_utc(
                    self.pick(
                        ["2024-11-30 20:00", "2024-12-30 22:00", "1969-12-31 20:00"]
                    )
                ),
                1.0,
            )
            for _ in range(250):
                points[measurement, field, ts] = value
                irregular_interval = self.pick(
                    [0.25, 100, 1800, 1801, 3599, 3600, 3601, 10800]
                )
                ts += timedelta(
                    seconds=(
                        irregular_interval
                        if self._rarely(0.15)
                        else 600 - ts.timestamp() % 600
                    )
                )
                value = (
                    self.pick([0.0, 0.1, 0.2, 1.0, 6.0, 6.1, -999.0])
                    if self._rarely(0.15)
                    else value
                )
        for field, step in itertools.product(FIELDS, range(12)):
            hour = parse_utc("2024-12-31 18:00") + timedelta(hours=step)
            points["T", field, hour] = self.pick([1.0, 1.5, 2.0, 6.5, 9.0, -4.0])
            day = parse_utc("2024-11-26") + timedelta(
                days=step - self._rarely(0.1), hours=self.pick([0, 0, 0, 7])
            )
            points["SRA", field, day] = self.pick(
                [0.0, 0.0, 0.9, 1.0, 10.0, 12.5, 12.5, -999.0]
            )
        for field, step in itertools.product(FIELDS[:25], range(40)):
            day = parse_utc("2024-06-10") + timedelta(days=2 * step)
            points["SRA", field, day] = (
                0.1 if field == "G3" else self.pick([0.0, 0.0, 0.3, 2.5, 7.0, -999.0])
            )
            points["F", field, day] = self.pick([0.0, 0.49, 0.5, 7.5, -999.0])
            points["D", field, day + timedelta(seconds=self._rarely(0.1))] = self.pick(
                [0, 11.25, 348.7, 348.75, 360, 361]
            )
        return [(*key, value) for key, value in points.items()]
