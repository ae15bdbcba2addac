"""Fuzz regex-based CSV validation and parsing against a character-by-character reference parser.

The records are synthetic and randomly corrupted.
"""

import random
from decimal import ROUND_HALF_UP, Decimal

from snapmart.plans import ingest
from snapmart.schemas import INT, LANDING, TEXT
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_csv_record, export_records, frame

VALID_RECORDS = (
    make_csv_record(),
    make_csv_record(
        full_name='"Verrin, ""Ansa"""', city='"two\nlines"', age='" 40"', status='""'
    ),
    make_csv_record(
        salary="99999999.99", year="214748364", experience_years="-214748364", age=""
    ),
)
CORRUPTION_TOKENS = (*'",\n\r\t +-.0589e\\\x00é', '""', '","', "")


class BadRecordError(Exception):
    """Raised for a malformed record, with the rejection reason and column name as args."""


def corrupt_record(record, rng):
    for _ in range(rng.randint(1, 3)):
        pos = rng.randrange(len(record) + 1)
        record = (
            record[:pos]
            + rng.choice(CORRUPTION_TOKENS)
            + record[pos + rng.randrange(2) :]
        )
    return record


def split_fields(record):
    """Split a CSV record into field strings, using None for unquoted empty fields."""
    fields, text, state = [], None, "start"
    for character in record + ",":
        if state == "quoted":
            state, text = (
                ("closed", text) if character == '"' else (state, text + character)
            )
        elif character == ",":
            fields.append(text)
            state, text = "start", None
        elif character == '"' and state != "bare":
            state, text = "quoted", "" if state == "start" else text + character
        elif character in '"\r\n' or state == "closed":
            raise BadRecordError("quoting", None)
        else:
            state, text = "bare", (text or "") + character
    if state == "quoted":
        raise BadRecordError("quoting", None)
    if len(fields) != len(LANDING):
        raise BadRecordError("field_count", None)
    return fields


def typed(text, column):
    if text is None or column.dataType == TEXT:
        return text
    trimmed = text.strip(" ")
    parts = (trimmed[1:] if trimmed.startswith(("+", "-")) else trimmed).split(".")
    if all(part.isascii() and part.isdigit() for part in parts):
        if column.dataType == INT:
            if len(parts) == 1 and -(2**31) <= int(trimmed) < 2**31:
                return int(trimmed)
        elif len(parts) <= 2:
            rounded = Decimal(trimmed).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(rounded) < 100_000_000:
                return rounded
    raise BadRecordError("number", column.name)


def test_ingest_matches_reference_parser_on_corrupted_records(spark):
    rng = random.Random(11)
    files = {
        str(i): [corrupt_record(rng.choice(VALID_RECORDS), rng)] for i in range(20_000)
    }
    expected_loaded, expected_rejected = [], []
    for file_name, (record,) in files.items():
        try:
            expected_loaded.append(
                (file_name, *map(typed, split_fields(record), LANDING))
            )
        except BadRecordError as error:
            expected_rejected.append((file_name, 1, *error.args, record))
    assert min(len(expected_loaded), len(expected_rejected)) > 5_000

    records_df = frame(spark, "export_records", export_records(files))
    bad_records_df = ingest.bad_records(records_df)
    assert_same_rows(collect_rows(bad_records_df), expected_rejected)
    assert_same_rows(
        collect_rows(ingest.landing_rows(records_df, bad_records_df)), expected_loaded
    )
