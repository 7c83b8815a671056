"""Build small data directories of edge-case rows. All values are synthetic test data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from kentro.arrow import arrow_schema
from kentro.sources.tables import SCHEMAS

LOWEST, HIGHEST = -(2**31), 2**31 - 1
MONDAY = datetime(2025, 3, 3)

ALL_SCHEMAS = SCHEMAS | {
    "orders": "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "lineitem": "l_quantity double, l_extendedprice double, l_discount double, l_tax double",
    "embeddings": "vec_id bigint, embedding array<float>",
}
MODEL_TABLES = ("start_centroids", "centroid_lines", "vector_centroid_lines")

# Deliberately unusual or malformed lines.
POINT_LINES = (
    "+1,-2",
    "007,3",
    "1,2,z",
    "1,2,",
    "1,2\r",
    '1,2,a\tb "c" é\u2028\r\r',
    "-0,+0",
    "3,4,a\rb",
    "0" * 30 + "5,1",
    "",
    "\r",
    "x,y",
    "1, 2",
    "1,",
    "1,,",
    "1,,3",
    ",5",
    "1.5,2",
    "1;2",
    "1,2\r\r",
    "\ufeff1,2",
    "2147483648,0",
    "0,-2147483649",
    "9" * 30 + ",x",
    "١,٢",
    "+,-",
    "1,2 ",
    "1e3,2",
)
VALID_CLUSTER_LINES = ("nopipe", "", "h|", "h|1,2,,|+3,04||\r", "a,b|5,5|5,5", "|7,7")
INVALID_CLUSTER_LINES = (
    "h||1,2",
    "h|1",
    "h|1,2,3",
    "h|1.5,2",
    "h|,",
    "h|,2",
    "h|1,,2",
    "h|2147483648,0|x,1",
    "h|1,2| ",
    "h|1,99999999999",
    "h|x,1|3",
)
INVALID_CENTRE_LINES = ("1,NaN", "1,1e999", "1,", "1", "1, 2", "1,2d", "1.0,2", "")


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    schema = arrow_schema(ALL_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write one Parquet file per table. Tables missing from ``tables`` are written empty."""
    for table_name in ALL_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate shuffled rows for every table, with ties, duplicates, ID gaps, nulls and int32 extremes."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        table_name: list(getattr(generator, table_name)()) for table_name in ALL_SCHEMAS
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _EdgeCaseGenerator(Random):
    def location(self, outlier_rate: float = 0.01) -> tuple[int, int]:
        if self.random() < outlier_rate:
            extremes = (LOWEST, LOWEST + 1, HIGHEST - 1, HIGHEST)
            return self.choice(extremes), self.choice(extremes)
        return (
            (0, 0)
            if self.random() < 0.2
            else (self.randint(-12, 12), self.randint(-12, 12))
        )

    def maybe(self, value, null_rate: float = 0.05):
        return None if self.random() < null_rate else value

    def nullable_location(self, outlier_rate: float = 0.01) -> tuple:
        return tuple(map(self.maybe, self.location(outlier_rate)))

    def moment(self) -> datetime:
        return MONDAY + timedelta(
            hours=self.randrange(72), minutes=self.choice((0, 59))
        )

    def numbers_with_gaps(self, count: int) -> list[int]:
        return sorted(self.sample(range(2 * count), count))

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 4) + rows[:1] * 20

    def vector(self, dim: int) -> list | None:
        values = [self.random() for _ in range(dim)]
        invalid_vectors = [
            [invalid, *values[1:]] for invalid in (None, math.nan, math.inf, -math.inf)
        ]
        edge_cases = [
            None,
            [],
            values[1:],
            [*values, 0.5],
            *invalid_vectors,
            *[[0.25] * dim] * 6,
        ]
        return self.choice(edge_cases) if self.random() < 0.25 else values

    def point_lines(self):
        for file_id in (-4, 2, 3, 10):
            lines = [
                "{},{}".format(*self.location()) for _ in range(self.randint(1, 120))
            ]
            lines += POINT_LINES if file_id == 3 else POINT_LINES[:9]
            line_numbers = self.numbers_with_gaps(len(lines))
            yield from (
                (file_id, line_number, line, MONDAY)
                for line_number, line in zip(line_numbers, lines)
            )

    def centroid_lines(self):
        for name, k, extra_line in (
            ("k5.csv", 5, "x,y"),
            ("k10.csv", 10, ""),
            ("a b.csv", 4, "1,2,z"),
        ):
            lines = [
                *("{},{}\r".format(*self.location(0)) for _ in range(k)),
                extra_line,
            ]
            self.shuffle(lines)
            yield from (
                (name, *line) for line in zip(self.numbers_with_gaps(len(lines)), lines)
            )

    def cluster_lines(self):
        def make_cluster_line() -> str:
            members = (
                "|{},{}".format(*self.location()) for _ in range(self.randint(1, 9))
            )
            return "head" + "".join(members)

        for file_id, invalid_lines in enumerate(
            (*[()] * 6, *zip(INVALID_CLUSTER_LINES))
        ):
            clusters = [make_cluster_line() for _ in range(self.randint(1, 4))]
            lines = [
                *clusters,
                *clusters[: file_id % 2],
                *VALID_CLUSTER_LINES[: file_id + 1],
                *invalid_lines,
            ]
            yield from (
                (file_id, *line)
                for line in zip(self.numbers_with_gaps(len(lines)), lines)
            )

    def vector_centroid_lines(self):
        def make_line(centroid_id: object, dim: int = 14) -> str:
            return ",".join(
                map(str, [centroid_id, *(self.random() for _ in range(dim))])
            )

        files = {
            "v5.csv": [
                "id,f1",
                *map(make_line, (7, -2, 7, "+3", 2**31)),
                make_line(0) + "\r",
                make_line(1, 13),
            ],
            "forms.csv": ["1,1e-3,+2.5E+2", "1,-0,7\r"],
            "widths.csv": [make_line(0, 2), make_line(1, 3)],
        }
        for index, invalid_line in enumerate(INVALID_CENTRE_LINES):
            files[f"bad{index}.csv"] = ["0,1", invalid_line]
        for name, lines in files.items():
            yield from ((name, *line) for line in enumerate(lines))

    def points(self):
        for point_id in self.numbers_with_gaps(400):
            dataset_id = self.choice((1, 1, 2, 3, point_id))
            extra = self.choice((None, "", " a,b\t", "line\nbreak"))
            yield point_id - 50, dataset_id, *self.nullable_location(), self.maybe(
                self.moment()
            ), extra

    def start_centroids(self):
        sizes = {
            "k5": 5,
            "k10": 10,
            "k256": 40,
            "k4096": 150,
            "rough": 12,
            "007": 2,
            "a/b=c %": 2,
        }
        for name, k in (
            sizes | dict.fromkeys(("try1", "try2", "try3", "try4"), 4)
        ).items():
            outlier_rate = 0.15 if name in ("rough", "k4096", "try1") else 0
            yield from (
                (name, position, *self.location(outlier_rate))
                for position in self.numbers_with_gaps(k)
            )

    def point_feed(self):
        def make_event(event_id: int) -> tuple:
            event_time = self.moment()
            delay = timedelta(
                hours=self.choice((0, 1, 24)), microseconds=self.choice((0, 1))
            )
            x, y = self.nullable_location()
            return (
                event_id,
                event_id % 3,
                x,
                y,
                self.maybe(event_time),
                event_time + delay,
            )

        return self.with_copies([make_event(event_id) for event_id in range(200)])

    def point_fixes(self):
        def make_fix(fix_id: int) -> tuple:
            point_id = self.choice((self.randrange(-50, 900), self.randrange(5)))
            timestamp = MONDAY + timedelta(hours=self.randrange(3))
            return (
                fix_id,
                point_id,
                self.random() < 0.3,
                *self.nullable_location(),
                timestamp,
            )

        return self.with_copies([make_fix(fix_id) for fix_id in range(200)])

    def centroid_history(self):
        for run_id in range(12):
            models = [
                [self.location() for _ in range(self.randint(1, 12))] for _ in range(2)
            ]
            models += [
                models[0][::-1],
                [(x // 2 + 3, y // 2 + 4) for x, y in models[0]],
            ]
            for iteration in self.sample(range(1, 9), self.randint(1, 7)):
                centroids = self.choice(models)
                for position, centroid in zip(
                    self.numbers_with_gaps(len(centroids)), centroids
                ):
                    yield run_id, iteration, position, *centroid

    def shard_sums(self):
        def make_report(report_id: int) -> tuple:
            n = self.choice((-1, 0, 1, 3, 2**33))
            sums = (
                self.maybe(self.choice((self.randint(-99, 99), n * 2**29)))
                for _ in "xy"
            )
            centroid = self.choice((-5, 3, 10)), self.randrange(2)
            return report_id, report_id % 3, *centroid, *sums, self.maybe(n)

        return self.with_copies([make_report(report_id) for report_id in range(300)])

    def labelled_points(self):
        collinear_clusterings = {
            -1: [[0, 4], [2], [10]],
            -2: [[0, 2]],
            -3: [[5], [5]],
            -4: [[HIGHEST - 3, HIGHEST], [HIGHEST - 1]],
        }
        rows = [
            (clustering_id, cluster_id, x, 0)
            for clustering_id, clusters in collinear_clusterings.items()
            for cluster_id, members in enumerate(clusters)
            for x in members
        ]
        for clustering_id, size, outlier_rate in (
            (1, 90, 0),
            (2, 25, 0.2),
            (3, 8, 0),
            (4, 1, 0),
        ):
            labels = (self.maybe(self.choice((-7, 0, 3, 2**40))) for _ in range(size))
            rows += [
                (clustering_id, label, *self.nullable_location(outlier_rate))
                for label in labels
            ]
        return [
            (member_id, *row)
            for member_id, row in zip(self.sample(range(999), len(rows)), rows)
        ]

    def feature_rows(self):
        names = (None, None, "a", "A", "a ", "é", "")
        for row_id in range(160):
            yield row_id, row_id % 7 // 3, self.vector(14), self.choice(names)

    def orders(self):
        invalid_prices = (None, math.nan, math.inf, 2e11, 1e300)
        start_date = datetime(1994, 12, 30, 23)
        for order_key in range(80):
            price = self.choice((*[self.uniform(-900, 900)] * 9, *invalid_prices))
            yield order_key, price, self.maybe(
                start_date + timedelta(self.randrange(6))
            )

    def lineitem(self):
        def sample_value(scale: float) -> float | None:
            return self.choice(
                (*[self.random() * scale] * 30, None, math.nan, -math.inf)
            )

        return self.with_copies(
            [
                (sample_value(50), sample_value(1e5), sample_value(-0.1), 0.08)
                for _ in range(120)
            ]
        )

    def embeddings(self):
        return [(vec_id, self.vector(6)) for vec_id in self.numbers_with_gaps(90)]
