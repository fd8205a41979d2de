"""Test loading the customer CSV file. All names are fictional."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from feedmill.customers.tables import (
    CUSTOMER_SUMMARY,
    RAW_CUSTOMERS,
    REJECTED_CUSTOMERS,
)
from feedmill.plans import build, customers
from feedmill.scratch import Scratch
from feedmill.sources.csv_files import read_csv, write_csv
from tests.support import make_df, sort_rows, rows

HEADER = "customer_id,first_name,last_name,is_active"
SPECIAL_CHAR_TEXT = st.text(
    st.sampled_from(',"\\\n\r\t #\0\ufeffaÉ🙂'), min_size=1, max_size=6
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(SPECIAL_CHAR_TEXT, min_size=40, max_size=80))
@example(
    [
        '"',
        '""',
        '"""',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        " a ",
        "null",
        '"\0',
        "x" * 100_000,
    ]
)
def test_csv_round_trip_preserves_text(spark, names):
    records = [(None, name, name[::-1], name) for name in names] + [
        (None, None, None, None),
        (2**40, "a", None, "t"),
    ]
    with Scratch(spark) as scratch:
        path = scratch.new_path()
        write_csv(make_df(spark, RAW_CUSTOMERS.schema, records), path)
        assert rows(read_csv(spark, path, RAW_CUSTOMERS)) == sort_rows(records)


def test_manually_edited_csv_is_cast_and_validated_with_rejects_reported(
    warehouse, tmp_path
):
    lines = [HEADER, '1,"Ada, Jr.",, YES ', '1,"",Byte,', ",Cy,Dot,off", "3,E,F,maybe"]
    (tmp_path / "customers.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    for _ in range(2):
        customers.load(warehouse, str(tmp_path / "customers.csv"))
    report = build.publish_and_check(warehouse, build.CUSTOMERS)

    assert rows(warehouse.read(CUSTOMER_SUMMARY)) == [
        (None, "Cy", "Dot", False),
        (1, None, "Byte", None),
        (1, "Ada, Jr.", None, True),
    ]
    assert rows(warehouse.read(REJECTED_CUSTOMERS)) == [(3, "E", "F", "maybe")]
    assert rows(report) == [("customer_summary", "customer_id", "not_null", 1, False)]


@pytest.mark.parametrize(
    "text",
    ["customer_id,last_name,first_name,is_active\n2,A,B,t", f"{HEADER}\ntwo,A,B,t"],
    ids=["swapped columns", "text for an id"],
)
def test_malformed_csv_leaves_existing_table_unchanged(
    spark, warehouse, tmp_path, text
):
    warehouse.publish(
        RAW_CUSTOMERS, make_df(spark, RAW_CUSTOMERS.schema, [(1, "A", "B", "t")])
    )
    (tmp_path / "customers.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        customers.load(warehouse, str(tmp_path / "customers.csv"))
    assert rows(warehouse.read(RAW_CUSTOMERS)) == [(1, "A", "B", "t")]
