"""Tests for detecting cross-sheet duplicates without shuffling unrelated lines, using synthetic sales."""

import re
from datetime import datetime

from tests.awkward_tables import DAY, make_invoice_line, write_tables
from tideloom.plans import retail

START_TIME = datetime(2010, 3, 1, 9)


def test_overlap_report_filters_to_multi_sheet_days_and_shuffles_lines_once(
    spark, tmp_path, capsys
):
    sheets_by_day = [["A", "A"], ["A", "A", "B"], ["A", None], ["A", "B", "C"]]
    lines = [
        make_invoice_line(None, START_TIME + n * DAY, 3, sheet=sheet)
        for n, sheets in enumerate(sheets_by_day)
        for sheet in sheets
    ]
    lines += [
        make_invoice_line("other", START_TIME + DAY, 5),
        make_invoice_line("x", START_TIME - DAY, 1),
        make_invoice_line("y", START_TIME - DAY, 1, sheet="B"),
    ]
    report_df = retail.sheet_overlap_report(
        spark, write_tables(tmp_path, invoice_lines=lines)
    )
    report_df.explain()
    _, *shuffle_subplans = re.split(
        r"Exchange hashpartitioning\(invoice#", capsys.readouterr().out
    )
    assert len(shuffle_subplans) == 1 and "LeftSemi" in shuffle_subplans[0]
    stats_by_day = {
        (day - START_TIME.date()).days: stats for day, *stats in report_df.collect()
    }
    assert stats_by_day == {1: [4, 14, 1, 3], 2: [2, 6, 1, 3], 3: [3, 9, 2, 6]}
