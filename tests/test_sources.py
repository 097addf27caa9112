"""The CSV reader keeps quoted text, digit codes and missing tokens as the cleaning rules expect."""

from __future__ import annotations

from carelake.sources.raw import read_raw_table


def test_csv_export_reads_by_header(spark, tmp_path):
    # Made-up payer rows with a quoted comma, a doubled quote, a leading-zero code and missing tokens.
    text = ('Id,NAME,OWNERSHIP,AMOUNT_COVERED,AMOUNT_UNCOVERED,STATE_HEADQUARTERED\n'
            'a,"Blue, Inc",PRIVATE,10.00,1.00,02134\n'
            'b,"The ""Best"" Plan",NA,n/a,,MA\n')
    (tmp_path / "payers.csv").write_text(text)
    rows = read_raw_table(spark, str(tmp_path), "payers").orderBy("Id").collect()
    assert rows[0].NAME == "Blue, Inc" and rows[0].STATE_HEADQUARTERED == "02134"
    assert rows[1].NAME == 'The "Best" Plan'
    assert rows[1].OWNERSHIP is None and rows[1].AMOUNT_COVERED is None and rows[1].AMOUNT_UNCOVERED is None


def test_csv_fields_keep_their_line_breaks(spark, tmp_path):
    # A made-up payer whose name holds a line feed and a carriage return.
    (tmp_path / "payers.csv").write_bytes(b'Id,NAME\na,"Blue\nCross\r\nPlan"\nb,Green\n')
    rows = read_raw_table(spark, str(tmp_path), "payers").orderBy("Id").collect()
    assert [r.NAME for r in rows] == ["Blue\nCross\r\nPlan", "Green"]
