"""Small test tables with the study's schemas, populated with edge-case values. All data is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from labelgrove.jobs.catalog import NUMERIC_COLUMNS, CATEGORICAL_COLUMNS

# Covers case, padding, quotes, delimiters, SQL syntax, NFC/NFD accents, and two characters UTF-16 sorts out of code point order.
EDGE_CASE_TEXTS = [
    None,
    "",
    "?",
    "faltante",
    "A",
    "a ",
    "a,b",
    "it's",
    'q"',
    "\\",
    "${x}",
    "á",
    "á",
    "ｈ",
    "\U0001f7e4",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 60.0]

_TIMESTAMP_TYPE = pa.timestamp("us")
_TRAIT_TYPES = dict.fromkeys(CATEGORICAL_COLUMNS, "string")
SCHEMAS = {
    "specimens": {
        "specimen_id": "int64",
        "site_id": "int64",
        **_TRAIT_TYPES,
        "poisonous": "string",
    },
    "measurements": {
        "specimen_id": "int64",
        **dict.fromkeys(NUMERIC_COLUMNS, "float64"),
        "gill_count": "int32",
    },
    "sightings": {
        "sighting_id": "int64",
        "site_id": "int64",
        "observed_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    }
    | _TRAIT_TYPES,
    "lab_results": {
        "result_id": "int64",
        "sighting_id": "int64",
        "tested_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    }
    | {"poisonous": "string"},
    "specimen_lines": {
        "file_name": "string",
        "line_no": "int64",
        "line_text": "string",
    },
    "embeddings": {"embedding": pa.list_(pa.float32()), "label": "int32"},
    "sites": {"site_id": "int64", "region_name": "string"},
    "code_book": {"feature": "string", "category": "string"},
    "saved_trees": {
        "model_id": "int64",
        "node_id": "string",
        "feature": "string",
        "category": "string",
    }
    | {"class_if_true": "int32", "class_if_false": "int32"},
    "saved_weights": {
        "model_id": "int64",
        "feature": "string",
        "category": "string",
        "weight": "float64",
    },
}
INCREMENTAL_TABLES = (
    "specimens",
    "measurements",
    "sightings",
    "lab_results",
    "specimen_lines",
    "embeddings",
)


def make_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    start_time = datetime(2025, 1, 1)

    def make_traits() -> list:
        return [
            rng.choice(
                [*EDGE_CASE_TEXTS, "long " * 700] if rng.random() < 0.04 else "aaabm"
            )
            for _ in CATEGORICAL_COLUMNS
        ]

    def make_site_id() -> int | None:
        return rng.choice([1, 1, 1, 2, 3, 4, 99, None])

    def make_label(traits: list) -> str | None:
        if rng.random() < 0.1:
            return rng.choice([None, None, "P", "p ", "u", "", "p"])
        return "p" if (traits[4] == "a") != (traits[10] == "m") else "e"

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        """Repeat the first row until it is about a third of the table, duplicate five random rows, and shuffle."""
        rows = rows + [rows[0]] * (len(rows) // 2) + rng.sample(rows, 5)
        return rng.sample(rows, len(rows))

    common_traits = make_traits()
    trait_rows = [common_traits if i % 3 == 0 else make_traits() for i in range(150)]
    specimens = [
        ((i - 5) * 2**31, make_site_id(), *traits, make_label(traits))
        for i, traits in enumerate(trait_rows)
    ]
    specimens.append((1, 5, *common_traits, "p"))

    def make_number() -> float | None:
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.15
            else float(rng.randrange(50, 70))
        )

    measured_ids = [row[0] for row in specimens[:120]] + [77]
    gill_counts = [None, 0, 3, 4, 5, 6]
    measurements = [
        (
            specimen_id,
            make_number(),
            make_number(),
            make_number(),
            make_number(),
            rng.choice(gill_counts),
        )
        for specimen_id in measured_ids
    ]

    def make_sighting(sighting_id: int) -> tuple:
        observed_at = start_time + timedelta(hours=12 * rng.randrange(150))
        day = timedelta(days=1)
        delay = rng.choice(
            [timedelta(hours=-1), day, day + timedelta(microseconds=1), 40 * day]
        )
        return (
            sighting_id,
            make_site_id(),
            None if sighting_id % 9 == 4 else observed_at,
            observed_at + delay,
            *make_traits(),
        )

    def make_lab_result(result_id: int) -> tuple:
        tested_at = rng.choice(
            [
                None,
                start_time,
                start_time,
                start_time + timedelta(days=rng.randrange(9)),
            ]
        )
        sighting_id = rng.choice([None, 500, 7, 7, *rng.sample(range(60), 4)])
        received_at = start_time + timedelta(days=rng.randrange(90))
        return (
            result_id,
            sighting_id,
            tested_at,
            received_at,
            rng.choice(["p", "p", "e", "P", None]),
        )

    def make_csv_line() -> str | None:
        fields = ",".join(value or "" for value in make_traits())
        full_lines = [
            f"{fields},{ending}"
            for ending in ("p", "e", "p\r", "p\r\r", "P", "?", "", "\r", "poisonous\r")
        ]
        return rng.choice(
            full_lines
            + [
                None,
                "",
                "\r",
                " ",
                fields,
                "﻿" + full_lines[0],
                full_lines[0].replace(",", ";"),
            ]
        )

    chain_nodes = [
        (
            9,
            "r" + "1" * depth,
            CATEGORICAL_COLUMNS[depth % 22],
            EDGE_CASE_TEXTS[1 + depth % 14],
            1,
            0,
        )
        for depth in range(70)
    ]
    subtree_ids = ("r0", "r00", "r01", "r010")
    subtree_nodes = [
        (
            9,
            node_id,
            CATEGORICAL_COLUMNS[len(node_id)],
            "a",
            rng.randrange(2),
            rng.randrange(2),
        )
        for node_id in subtree_ids
    ]
    # Tree 2 splits on a non-feature column and has nodes that are unreachable from its root.
    edge_case_nodes = [
        (2, "r", "odor", "a", 1, 0),
        (2, "r1", "poisonous", "p", 0, 1),
        (2, "r000", "odor", "b", 0, 0),
    ]
    edge_case_nodes += [
        (2, node_id, "odor", "a", 0, 1) for node_id in ("r00", "r01", "x", "r2")
    ] + [(3, "r", "stalk_root", "m", 0, 1)]

    weights = [
        (model_id, "intercept", "", weight)
        for model_id, weight in ((2, 0.0), (9, -0.5), (11, 0.25))
    ]
    weights += [
        (2, "odor", "a", 1000.0),
        (2, "odor", "b", -1000.0),
        (2, "colour", "a", 5.0),
        (11, "colour", "a", 5.0),
    ]
    weights += [
        (model_id, feature, category, rng.randrange(-3, 4) / 4)
        for model_id in (9, 11)
        for feature in CATEGORICAL_COLUMNS[::2]
        for category in ["a", "m", *rng.sample(EDGE_CASE_TEXTS[1:], 6)]
    ]
    vectors = [
        ([rng.random() for _ in range(64)], rng.choice([9, 10, 2, None]))
        for _ in range(40)
    ]
    return {
        "specimens": specimens,
        "measurements": add_duplicates(measurements),
        "sightings": add_duplicates(
            [make_sighting(sighting_id) for sighting_id in range(60)]
        ),
        "lab_results": add_duplicates(
            [make_lab_result(result_id) for result_id in range(120)]
        ),
        "specimen_lines": add_duplicates(
            [
                (file_name, line_no, make_csv_line())
                for file_name in "abcd"
                for line_no in range(1, 25)
            ]
        ),
        "embeddings": vectors
        + vectors[:3]
        + [(None, 99), ([1.0], 99), ([math.nan] * 64, 99), ([None] * 64, 99)],
        "sites": [(1, "Nord"), (2, "nord"), (3, None), (5, "Skög"), (6, "Unvisited")],
        "code_book": [
            (feature, category) for feature in CATEGORICAL_COLUMNS for category in "abm"
        ]
        + [("odor", "?"), ("colour", "A")],
        "saved_trees": chain_nodes + subtree_nodes + edge_case_nodes,
        "saved_weights": weights,
    }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table_name, rows in tables.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)
