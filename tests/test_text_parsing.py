"""Fuzz tests comparing CSV and JSON parsing with pure-Python reference implementations."""

import json
import math
import random

from nudgeworks.functions import csv_text
from nudgeworks.operators.reports import flatten_metrics
from nudgeworks.session import create_local_df


def reference_parse_cells(line):
    """Parse a CSV line into cells character by character. Return None if the quoting is malformed."""
    cells, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            cells, state = [*cells, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            cells[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else cells


def reference_parse_number(cell):
    try:
        return float(cell) if set(cell.strip(" ")) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def reference_infer_type(cell):
    number = reference_parse_number(cell)
    if cell.strip(" ") in csv_text.MISSING_CELLS:
        return "m"
    if number is None or math.isinf(number):
        return "t"
    return (
        "i" if cell.strip(" +-").isdecimal() and -(2**63) <= int(cell) < 2**63 else "n"
    )


def reference_parse_metrics(text):
    def get_items(value):
        return value.items() if isinstance(value, dict) else ()

    try:
        report = json.loads(text, parse_constant=int)
    except ValueError:
        return {}
    entries = (
        (family, *entry)
        for family, metrics in get_items(report)
        for entry in get_items(metrics)
    )
    values = {
        (family, metric): dict(get_items(entry)).get("value")
        for family, metric, entry in entries
    }
    return {
        key: float(value)
        for key, value in values.items()
        if type(value) in (int, float)
    }


def generate_random_texts(tokens, max_tokens, count=20_000):
    rng = random.Random(0)
    return sorted(
        {
            "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
            for _ in range(count)
        }
    )


def evaluate_expression(spark, texts, expression):
    df = create_local_df(spark, "text string", [(text,) for text in texts]).repartition(
        4
    )
    return dict(df.selectExpr("text", expression).collect())


def test_cell_parsing_matches_reference(spark):
    lines = generate_random_texts(
        ['"', '"', ",", ",", "a", " ", "\r", "\\", "é", "\N{GRINNING FACE}"], 9
    )
    assert evaluate_expression(spark, lines, csv_text.cells("text")) == {
        line: reference_parse_cells(line) for line in lines
    }


def test_number_parsing_and_type_inference_match_reference(spark):
    cells = generate_random_texts(
        [*"0119+-..eE  dfx_\t", "999", "922337203685477580", "7", "NA", "inf", "nan"], 5
    )
    actual = evaluate_expression(
        spark,
        cells,
        f"struct({csv_text.parse_doubles('array(text)')}[0], {csv_text.kind('text')})",
    )
    assert actual == {
        cell: (reference_parse_number(cell), reference_infer_type(cell))
        for cell in cells
    }


def test_flatten_metrics_matches_reference_on_corrupted_reports(spark):
    valid_json = '{"f": {"m": {"value": 0.25}, "n": {"value": -12e1, "x": [1, null]}}, "g": {"m": {"value": 30}}}'
    rng, texts = random.Random(0), []
    for _ in range(5000):
        position = rng.randrange(len(valid_json) + 1)
        token = rng.choice(
            [
                "",
                *"{}[]\",:0.-+e fm\\\n\t'/",
                "NaN",
                "true",
                "1234567890123456789012345678901234567",
            ]
        )
        texts.append(
            valid_json[:position] + token + valid_json[position + rng.randrange(3) :]
        )
    runs_df = create_local_df(
        spark, "run_id bigint, report_json string", enumerate(texts)
    )
    actual = {
        (texts[row.run_id], row.family, row.metric): row.metric_value
        for row in flatten_metrics(runs_df).collect()
    }
    assert actual == {
        (text, *key): value
        for text in texts
        for key, value in reference_parse_metrics(text).items()
    }
