from decimal import Decimal
from functools import partial

import pytest

from playtrail.functions.cells import parse_cell
from tests.support import evaluate

# The invalid inputs below are synthetic.
PARSE_CASES = {
    "int": {
        "007": 7,
        "+5": 5,
        " -12 ": -12,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(
            ["2147483648", "3.0", "3D", "1e3", "1_000", "\t1", "1\n", "٣", " ", None]
        ),
    },
    "decimal(4,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "99.994": Decimal("99.99"),
        " .5 ": Decimal("0.5"),
        "5.": Decimal(5),
        "125E-3": Decimal("0.13"),
        "0e999999999": Decimal(0),
        "1e-999999999": Decimal(0),
        "0." + "0" * 60 + "1": Decimal(0),
        **dict.fromkeys(
            ["99.995", "1e999999999", "1,5", "nan", "inf", "1.5f", ".", "e1"]
        ),
    },
    "boolean": {
        " TRUE ": True,
        "t": True,
        "1": True,
        "False": False,
        "0": False,
        "yes": None,
    },
    "timestamp": {
        "1708725600.268555": 1708725600.268555,
        "0.0000015": 0.000002,
        "-1.5": -1.5,
        "1e9": 10**9,
        "20240301": 20240301,
        "1970-01-02": 86400,
        " 1970-01-01 00:01:00 ": 60,
        "1970-01-01T09:00:00.5+09:00": 0.5,
        "1970-01-01T00:00:00-0130": 5400,
        "1970-01-01T00:00:00.0000015Z": 0.000002,
        "0001-01-01T00:00:00Z": -62135596800,
        "253402300799": 253402300799,
        **dict.fromkeys(
            ["253402300800", "1708725600000", "0001-01-01T00:00:00+01:00", "nan"]
        ),
        **dict.fromkeys(
            ["2023-02-29", "2024-01-01T24:00:00", "2024-1-1", "2024-01", "now", ""]
        ),
    },
}


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_cell_enforces_strict_formats(spark, data_type):
    cases = PARSE_CASES[data_type]
    parsed = evaluate(spark, partial(parse_cell, data_type=data_type), list(cases))
    assert dict(zip(cases, parsed)) == cases


def test_parse_cell_rejects_unsupported_type():
    with pytest.raises(ValueError, match="array"):
        parse_cell(None, "array<int>")
