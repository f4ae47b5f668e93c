"""Jobs over tables kept by day open only the days they need."""

from __future__ import annotations

import glob
from datetime import date
from coverwise.plans.reconciliation import recon_report
from coverwise.sources.store import TableStore
from coverwise.tables import read_table, tables_by_day
from tests.conftest import data_dir


def spoil(folder: str, before: date) -> int:
    """Make the files of all days before ``before`` unreadable, on purpose; returns how many."""
    old = [f for f in glob.glob(f"{folder}/*_day=*/*.parquet") if f.split("_day=")[1][:10] < before.isoformat()]
    for path in old:
        with open(path, "wb") as file:
            file.write(b"unreadable")
    return len(old)


def test_report_opens_only_its_window(spark, tmp_path):
    base, dated = data_dir("sf0.001"), str(tmp_path / "dated")
    tables_by_day(spark, base, dated)
    assert spoil(f"{dated}/sales_ledger.parquet", date(2025, 11, 26)) > 100
    assert read_table(spark, dated, "sales_ledger").columns[-1] == "entry_at_day"
    want, got = recon_report(spark, base), recon_report(spark, dated)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
