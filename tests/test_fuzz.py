"""Fuzz the text parsers against pure-Python reference parsers. All input is synthetic."""

import json
import random
import re
from datetime import datetime

from skyledger.schemas import OBSERVATION_KEY, SYMBOL_COLUMN, VALUE_COLUMNS
from skyledger.sources import landed_csv, landed_json, seeds
from tests.support import collect_as_set, create_input_df, hour, to_naive_datetime

LANDED_AT = to_naive_datetime(hour(6))
ISO_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}(:[0-9]{2}){2}(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9])"


def generate_mutations(text, tokens, count=4000):
    """Yield copies of `text`, each with up to two random insertions, deletions or replacements."""
    rng = random.Random(1)
    for _ in range(count):
        mutated = text
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(mutated) + 1)
            delete_count = rng.choice([0, 1, 1, 4])
            mutated = (
                mutated[:offset]
                + rng.choice(["", *tokens])
                + mutated[offset + delete_count :]
            )
        yield mutated


def parse_expected_observation(fields, parse_number):
    """Parse (header, value) pairs into a staging row. Raise `AssertionError` on invalid input."""
    row = {}
    for header, value in fields:
        name, *unit = header.split(":")
        assert name not in row and name in {0: OBSERVATION_KEY, 1: VALUE_COLUMNS}.get(
            len(unit), ()
        )
        if name == "validdate":
            assert isinstance(value, str) and re.fullmatch(ISO_TIMESTAMP_PATTERN, value)
            row[name] = datetime.fromisoformat(value)
        else:
            row[name] = None if value is None else parse_number(value)
        if unit and name != SYMBOL_COLUMN:
            row[f"{name}_unit"] = unit[0]
    assert (
        None not in map(row.get, OBSERVATION_KEY)
        and (row.get(SYMBOL_COLUMN) or 0) % 1 == 0
    )
    return drop_null_fields(row)


def drop_null_fields(row):
    return {name: value for name, value in row.items() if value is not None}


def parse_valid_texts(parse, texts):
    accepted = {}
    for index, text in enumerate(texts):
        try:
            accepted[index] = parse(text)
        except (AssertionError, ValueError):
            continue
    return accepted


def collect_accepted_rows(parsed_df, id_column):
    rows = (
        parsed_df.where("reason is null")
        .drop("load_timestamp", "line_no")
        .toArrow()
        .to_pylist()
    )
    return {row.pop(id_column): drop_null_fields(row) for row in rows}


def test_json_parser_matches_reference_on_mutated_records(spark):
    def parse_number(value):
        assert type(value) in (int, float)
        return float(value)

    def parse_json(text):
        members = json.loads(text, object_pairs_hook=tuple, parse_constant=str)
        assert isinstance(members, tuple)
        return parse_expected_observation(members, parse_number)

    valid_record = {
        "lat": -1.5,
        "lon": 20,
        "validdate": "2025-02-03T10:30:00+05:30",
        "t_2m:C": 10.25,
    }
    valid_record |= {"precip_1h:mm": None, f"{SYMBOL_COLUMN}:idx": 23.0}
    tokens = [*"\"',:{}[]-+.0e \n\t\\/Zé", "null", "NaN", "true", '"lat": 1,', "//"]
    texts = list(generate_mutations(json.dumps(valid_record), tokens))
    records_df = create_input_df(
        spark, "landed_records", [(n, LANDED_AT, text) for n, text in enumerate(texts)]
    )
    expected = parse_valid_texts(parse_json, texts)
    assert len(expected) > 100
    assert (
        collect_accepted_rows(landed_json.parse_records(records_df), "record_id")
        == expected
    )


def test_csv_parser_matches_reference_on_mutated_files(spark):
    def parse_number(cell):
        assert re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell)
        return float(cell)

    def parse_csv(text):
        header, line = (line.split(",") for line in re.split(r"\r?\n", text))
        columns = [
            re.sub("^[^:]*", lambda match: match[0].lower(), cell) for cell in header
        ]
        return parse_expected_observation(
            zip(columns, [cell or None for cell in line], strict=True), parse_number
        )

    valid_csv = f"LAT,lon,t_2m:C,validdate,{SYMBOL_COLUMN}:idx\r\n"
    valid_csv += "-1.50,20,10.25,2025-02-03T10:30:00-05:30,23.0"
    texts = list(generate_mutations(valid_csv, [*'",:-+.03e \t\rZd٣', "NaN", "lon,"]))
    files_df = create_input_df(
        spark,
        "landed_files",
        [(n, "", LANDED_AT, text) for n, text in enumerate(texts)],
    )
    expected = parse_valid_texts(parse_csv, texts)
    assert len(expected) > 100
    assert (
        collect_accepted_rows(landed_csv.parse_files(files_df), "file_id") == expected
    )


def test_arbitrary_text_round_trips_through_seed_file(spark, tmp_path):
    rng = random.Random(1)
    tokens = [*'""",,\\ \t\r\n#;a雨🌧\x00\x1a\x85\u2028\ufeff', "\r\n", "null", "\\N"]

    def generate_random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    seed_rows = [
        (row_id, generate_random_text(), generate_random_text())
        for row_id in range(3000)
    ]
    table_name = "weather_conditions"
    seeds.export_seeds(
        spark,
        {table_name: create_input_df(spark, table_name, seed_rows)},
        str(tmp_path),
    )
    actual = collect_as_set(seeds.read_seed(spark, str(tmp_path), table_name))
    assert actual == {
        (row_id, first or None, second or None) for row_id, first, second in seed_rows
    }
