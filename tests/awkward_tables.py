"""Small edge-case tables. Every row, including the corrupted text, is synthetic test data."""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa

from tests.support import load_table, write_table

MODEL_TABLES = ("svm_pairs", "kernel_pairs", "net_layers", "deployments")
INDICATOR_HEADER = ",".join(f"i{number}" for number in range(1, 12))
HEADER = f"{INDICATOR_HEADER},Peer-Work,Reflection,Additional-Resources,Reminders"
TEN_INDICATOR_VALUES = "0.5,-1,0.2,1.5,0.6,0.5,0.4,3,2,1"
INDICATOR_ROW = f"-1.25,{TEN_INDICATOR_VALUES}"
BOM = "\N{BYTE ORDER MARK}"
EDGE_CASE_CELLS = [
    *(
        "+3",
        ".5",
        "5.",
        "1.2e-01",
        "1E3",
        " 7 ",
        '"8"',
        '" 9 "',
        "-0",
        "007",
        "9223372036854775808",
        "1e-999",
    ),
    *("", " ", "NA", "N/A", "NaN", "nan", "null", "NULL", '"NA"', " NA ", '""'),
    *(
        "2d",
        "0x1F",
        "1e999",
        "inf",
        "Infinity",
        "Null",
        "1_0",
        "\t4",
        "4\t",
        "٣",
        ".",
        "e5",
        "1e",
        "--1",
        "4\r",
        "4 ",
    ),
    *('"1,5"', '"a""b"', '4"', ' "4"', '"4" ', '"4', '"4"x', '"""'),
]


def make_timestamp(days: int, hours: int = 0) -> datetime:
    return datetime(2025, 1, 6) + timedelta(days=days, hours=hours)


def make_export_texts() -> dict[str, str]:
    quoted_header = ",".join(f'"{name}"' for name in HEADER.split(","))
    long_note = 'x, ""y"" ' * 20_000
    return {
        "plain.csv": f"{HEADER}\n{INDICATOR_ROW},1,0,1,0\n{INDICATOR_ROW},1,0,1,0\n\n{INDICATOR_ROW},0,0,0,1",
        "a/cells.CSV": "\n".join(
            [
                HEADER,
                *(f"{cell},{TEN_INDICATOR_VALUES},0,1,1,0" for cell in EDGE_CASE_CELLS),
            ]
        ),
        "a/labels.Csv": "\n".join(
            [
                HEADER,
                *(
                    f"{INDICATOR_ROW},{cell},1,0,0"
                    for cell in ["1.0", "2", "yes", " 1", '"1"', "", "01"]
                ),
            ]
        ),
        "a/b/_draft.csv": f"{BOM}\r\n{quoted_header}\r\n{INDICATOR_ROW},1,1,1,1\r\n\r\n{INDICATOR_ROW},1,1\r\n{INDICATOR_ROW},1,1,1,1,\r\n \r\n",
        "a/b/.hidden.csv": f"Reminders,Reflection,Peer-Work,Additional-Resources,{INDICATOR_HEADER}\n1,0,0,0,{INDICATOR_ROW}\n",
        "a/old.csv/notes.txt": f"{HEADER}\n{INDICATOR_ROW},0,1,0,1\n",
        "a/old.csv/kept.csv.bak": "some words\n",
        "é t é/twice 100%.csv": f"{HEADER},i1,peer-work,Reflection ,\n{INDICATOR_ROW},0,0,1,1,word,1,1,1\n",
        "long/note.csv": f'{HEADER},note\n{INDICATOR_ROW},0,0,0,0,"{long_note}"\n',
        "wide/42.csv": f"{INDICATOR_HEADER}{',y' * 31}\n{INDICATOR_ROW}{',1' * 31}\n",
        "wide/43.csv": f"{INDICATOR_HEADER}{',y' * 32}\n{INDICATOR_ROW}{',1' * 32}\n",
        "narrow/5.csv": "x,a,b,c,d\n2,1,0,0,1\n",
        "narrow/4.csv": "a,b,c,d\n1,0,0,1\n",
        "narrow/types.csv": "fits,over,signed,gap\n9223372036854775807,9223372036854775808,+1,1\n-1,1,-007\n",
        "bare/empty.csv": "",
        "bare/blank.csv": f"{BOM}\n\r\n",
        "bare/header.csv": f"{HEADER}\n",
        "bare/broken.csv": f'"{HEADER}\n{INDICATOR_ROW},1,0,1,0\n',
        "markers/upload.done": "",
    }


def export_files() -> list[tuple]:
    return [
        (path, make_timestamp(i), text)
        for i, (path, text) in enumerate(make_export_texts().items())
    ]


def indicator_rows() -> list[tuple]:
    rng = random.Random(1)
    valid_rows = [
        [round(rng.gauss(0.5, 1), 3) for _ in range(11)]
        + rng.choices([0, 1], [3, 1], k=4)
        for _ in range(60)
    ]
    feature_edge_cases = [
        [value, *valid_rows[0][1:]]
        for value in (None, nan, inf, -inf, -0.0, 5e-324, 0.1 + 0.2)
    ]
    label_edge_cases = [
        [*valid_rows[1][:11], *labels]
        for labels in (
            [None] * 4,
            [None, 2, 0, 0],
            [0, 9, 0, 0],
            [-1, 1, 1, 1],
            [1] * 4,
        )
    ]
    rows = [*valid_rows, *valid_rows[:3], *feature_edge_cases, *label_edge_cases]
    ids = rng.sample(range(-(2**62), 2**62 - 1), len(rows))
    return [
        (
            row_id,
            rng.choice([1, 1, 2, None]),
            rng.choice(
                [make_timestamp(0), make_timestamp(0, 23), make_timestamp(9), None]
            ),
            *row,
        )
        for row_id, row in zip(ids, rows)
    ]


def score_requests() -> list[tuple]:
    valid_body = f"{INDICATOR_HEADER}\n{INDICATOR_ROW}\n2.5,{TEN_INDICATOR_VALUES}\n{INDICATOR_ROW}\n"
    quoted_header = ",".join(f'"{name}"' for name in INDICATOR_HEADER.split(","))
    bodies = [
        *(
            valid_body,
            None,
            "",
            INDICATOR_HEADER,
            INDICATOR_ROW,
            f"{BOM}\r\n{quoted_header}\r\n\r\n{INDICATOR_ROW}\r\n",
            f"{valid_body}{TEN_INDICATOR_VALUES}",
            f"{valid_body}{INDICATOR_ROW},1",
            f"{valid_body}{INDICATOR_ROW},",
        ),
        *(
            f"{INDICATOR_HEADER},i12\n{INDICATOR_ROW},1",
            f"i2,i1{INDICATOR_HEADER[5:]}\n{INDICATOR_ROW}",
            f" {valid_body}",
            f'"{valid_body}',
            f"{BOM}{BOM}{valid_body}",
            f"{valid_body} ",
        ),
        *(
            f"{INDICATOR_HEADER}\n{cell},{TEN_INDICATOR_VALUES}"
            for cell in EDGE_CASE_CELLS
        ),
    ]
    requests = [
        (make_timestamp(115, i), "advice-web", "text/csv", body)
        for i, body in enumerate(bodies)
    ]
    requests += [
        (make_timestamp(115), "advice-web", content_type, valid_body)
        for content_type in (None, "TEXT/CSV", "text/csv; charset=utf-8", "text/csv ")
    ]
    timestamps = (
        make_timestamp(0),
        make_timestamp(2, 8),
        make_timestamp(18, 15),
        make_timestamp(18, 15) - timedelta(microseconds=1),
        make_timestamp(135),
        make_timestamp(175),
    )
    requests += [
        (timestamp, endpoint, "text/csv", valid_body)
        for timestamp in timestamps
        for endpoint in ("advice-web", "advice-canary", "Advice-Web")
    ]
    rows_with_ids = [(2**40 + i, *request) for i, request in enumerate(requests)]
    return rows_with_ids + rows_with_ids[:1] * 30 + rows_with_ids[:5]


def housing_blocks() -> list[tuple]:
    valid_row = [-31.2, -40.27, 13.0, 1426.0, 280.0, 927.0, 281.0, 5.6, 322400.0]
    rows = [
        ("train", *valid_row),
        ("train", *valid_row),
        ("Train", *valid_row),
        ("test", *[0.0] * 9),
        ("test", *valid_row[:3], 1e12, *valid_row[4:]),
    ]
    rows += [
        (channel, value, *valid_row[1:])
        for value in (None, nan, inf)
        for channel in ("train", "unusable")
    ]
    rows += [("test", *valid_row[:-1], value) for value in (None, nan, -inf)]
    return [(i, *row) for i, row in enumerate(rows)]


def sequence_samples() -> list[tuple]:
    rng = random.Random(2)

    def make_steps(count: int) -> list:
        return [[rng.gauss(0, 1) for _ in range(4)] for _ in range(count)]

    invalid_suffixes = (
        [None],
        [[1.0, 2.0, 3.0]],
        [[1.0] * 5],
        [[]],
        [[1.0, None, 1.0, 1.0]],
        [[nan] * 4],
        [[inf] * 4],
    )
    rows = [
        (channel, make_steps(count), count % 4)
        for channel in ("train", "test")
        for count in (1, 2, 3, 12, 12, 40, 1500)
    ]
    rows += [
        ("train", x, 0)
        for x in (None, [], *(make_steps(2) + suffix for suffix in invalid_suffixes))
    ]
    rows += [("test", make_steps(3), y) for y in (None, -1, 4, 2**40)] + [
        ("Train", make_steps(2), 1),
        ("void", None, 1),
    ]
    return [(1000 - i, *row) for i, row in enumerate(rows)]


def activity_steps() -> list[tuple]:
    rng = random.Random(3)
    steps_per_learner = {1: 1, 2: 12, 3: 13, 4: 400}
    rows = [
        (learner_id, make_timestamp(rng.randrange(3)), [rng.random() for _ in range(4)])
        for learner_id, n in steps_per_learner.items()
        for _ in range(n)
    ]
    rows += [(None, make_timestamp(0), [1.0] * 4), (1, None, [1.0] * 4)]
    rows += [
        (learner_id, make_timestamp(5), invalid_step)
        for learner_id in (2, 5)
        for invalid_step in (None, [], [1.0] * 3, [nan] * 4, [1.0, 1.0, 1.0, None])
    ]
    rng.shuffle(rows)
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::7] + rows_with_ids[:1] * 100


def training_runs() -> list[tuple]:
    def make_report(**values: str) -> str:
        metrics = ", ".join(
            f'"{name}": {{"value": {value}, "standard_deviation": "NaN"}}'
            for name, value in values.items()
        )
        return f'{{"regression_metrics": {{{metrics}}}}}'

    def make_files(*entries: tuple | None) -> list:
        return [
            entry and {"file_path": entry[0], "members": entry[1]} for entry in entries
        ]

    valid_report = make_report(accuracy="0.8")
    values = (
        "0.75",
        "0.7499999999999999",
        "1",
        "8e-1",
        '"0.9"',
        "null",
        "true",
        "[0.9]",
        '{"value": 1}',
        "0.80",
    )
    reports = [
        *(make_report(accuracy=value) for value in values),
        *(
            make_report(mse="0.75"),
            make_report(mse="0.76"),
            make_report(accuracy="0.5", mse="0.5"),
            make_report(Accuracy="0.9"),
        ),
        *(
            None,
            "",
            "{}",
            "[]",
            "7",
            f"[{valid_report}]",
            valid_report[:-1],
            f"{valid_report} x",
            f"{valid_report}}}",
            f"{valid_report},{valid_report}",
            f"\n {valid_report}\n",
        ),
        valid_report.replace('"', "'"),
        '{"a.b": {"c.d": {"standard_deviation": 2, "value": -3}, "": {"value": 0}, "e": 5}, '
        '"f": "{}", "g": [1], "h": null}',
        '{"f": "{\\"m\\": {\\"value\\": 1}}", "é": {"ü": {"value": 12345678901234567890, "standard_deviation": "1"}}}',
    ]
    artifacts = [
        None,
        [],
        make_files(
            None,
            (None, ["a.joblib"]),
            ("x/model.tar.gz", None),
            ("x/model.tar.gz", [None, "z.JOBLIB", "é.joblib"]),
        ),
        make_files(("b/model.tar.gz", ["m.joblib"]), ("a/model.tar.gz", ["readme"])),
        make_files(
            ("mymodel.tar.gz", ["m.joblib"]),
            ("A.JOBLIB", None),
            ("0.TAR.GZ", ["n.joblib"]),
        ),
        make_files(
            ("model.tar.gz", ["b.joblib", "B.joblib"]),
            ("z.joblib", None),
            ("Z.joblib", []),
        ),
    ]
    groups = ("interventions", "Interventions", "école 1", "new")
    rows = [
        (
            i,
            groups[i % 4],
            None if i % 11 == 10 else make_timestamp(-i // 8),
            reports[i % len(reports)],
            artifacts[i % 6],
        )
        for i in range(3 * len(reports))
    ]
    return rows + rows[:6]


def registry_log() -> list[tuple]:
    changes = [
        ("interventions", 1, 0, "Approved", make_timestamp(0)),
        ("interventions", 7, 3, "Approved", make_timestamp(3)),
        ("interventions", 7, 3, "Rejected", make_timestamp(2)),
        ("interventions", 9, 2, "Approved", make_timestamp(4)),
        ("interventions", 9, 2, "Rejected", make_timestamp(4)),
        ("interventions", 40, 999, "Approved", make_timestamp(5)),
        ("Interventions", 10, 9, "Approved", make_timestamp(1)),
        ("Interventions", 11, 28, "Approved", make_timestamp(1)),
        ("Interventions", 11, 3, "Approved", make_timestamp(2)),
        ("Interventions", 12, 1, "Approved", make_timestamp(1)),
        ("école 1", 2, 30, "approved", make_timestamp(1)),
        ("unknown", 1, 4, "PendingManualApproval", make_timestamp(1)),
    ]
    return [(i, *change) for i, change in enumerate(changes)]


TABLE_BUILDERS = (
    export_files,
    indicator_rows,
    score_requests,
    housing_blocks,
    sequence_samples,
    activity_steps,
    training_runs,
    registry_log,
)


def make_table_like(source_dir: str, name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the named table in ``source_dir``."""
    schema = load_table(source_dir, name).schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_data_dir(output_dir, source_dir: str, **rows: list[tuple]) -> str:
    """Write a data directory with the model tables from ``source_dir`` and the given rows. Other tables are empty."""
    for name in MODEL_TABLES:
        write_table(load_table(source_dir, name), output_dir / f"{name}.parquet")
    for name in (builder.__name__ for builder in TABLE_BUILDERS):
        write_table(
            make_table_like(source_dir, name, rows.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir, source_dir: str) -> str:
    return write_data_dir(
        output_dir,
        source_dir,
        **{builder.__name__: builder() for builder in TABLE_BUILDERS},
    )
