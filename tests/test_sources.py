"""Source readers on small inputs built here."""

from __future__ import annotations

import datetime as dt

from fieldledger.sources.logger_csv import record_temperatures, record_type_gaps
from fieldledger.sources.sheets import flatten_sheet_payloads, unreadable_payloads


def test_temperature_records_by_header_and_offset(spark):
    # made-up receiver log lines for the test
    lines = spark.createDataFrame([
        (1, 5, "VR2AR_77_2021.csv", "x,TEMP_STATS,2021-01-01 01:00:00,,,,,,,,7.5"),
        (1, 1, "VR2AR_77_2021.csv", "a remark"), (1, 2, "VR2AR_77_2021.csv", "MODEL,RECORD TYPE,TIME,A,B,C,D,E,F,G,H"),
        (1, 3, "VR2AR_77_2021.csv", "x,TEMP,2021-01-01 00:00:00,,,,,,12.5"),
        (1, 4, "VR2AR_77_2021.csv", "x,BATTERY,2021-01-01 00:00:00,,,,,,3.6"),
        (1, 6, "VR2AR_77_2021.csv", "x,TEMP,yesterday,,,,,,NA"), (1, 7, "VR2AR_77_2021.csv", None),
        (2, 2, "other.csv", "MODEL,KIND,TIME"), (2, 3, "other.csv", "x,TEMP,2021-01-01 00:00:00,,,,,,1"),
        (3, 2, "VR2AR 78 2021.csv", "RECORD TYPE,TIME"), (3, 3, "VR2AR 78 2021.csv", "TILT,2021-01-01 00:00:00"),
    ], "log_id long, line_no long, file_name string, line_text string")
    records = record_temperatures(lines)
    assert sorted(map(tuple, records.collect()), key=lambda r: r[1]) == [
        (1, 3, "77", "TEMP", dt.datetime(2021, 1, 1, 0), 12.5),
        (1, 5, "77", "TEMP_STATS", dt.datetime(2021, 1, 1, 1), 7.5), (1, 6, "77", "TEMP", None, None)]
    assert dict(map(tuple, record_type_gaps(lines, records).collect())) == {
        2: "No Record Type Field", 3: "No Temperature Records"}


def test_sheet_payloads_flatten_by_position(spark):
    pages = [(1, '{"columns":[{"title":"a"},{"title":"b"}],'
                 '"rows":[{"cells":[{"value":"1"},{"value":"x"}]},{"cells":[{"value":2},{}]}]}'),
             (2, '{"columns":[{"title":"b"}],"rows":[{"id":1,"cells":[{"value":"y"}]}]}'),
             (3, '{"columns":[{"title":"a"}],"rows":[{"cells"'), (4, "[1]"), (5, None)]
    df = spark.createDataFrame(pages, "page long, payload string")
    got = sorted(map(tuple, flatten_sheet_payloads(df, ["a", "b"], keys=["page"]).collect()))
    assert got == [(1, 0, "1", "x"), (1, 1, "2", None), (2, 0, None, "y")]
    assert sorted(r.page for r in unreadable_payloads(df).collect()) == [3, 4, 5]
