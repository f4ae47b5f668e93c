"""Compare a Spark result with a DuckDB statement as multisets of rows.

The Spark result is written to Parquet and both sides are diffed inside
DuckDB with ``EXCEPT ALL`` in each direction, so large results are compared
without pulling them into Python.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame

from coverwise.plans.sql import statement
from tests.conftest import duck


def assert_matches_sql(df: DataFrame, base: str, name: str, columns: list[str] | None = None) -> None:
    """Rows of ``df`` equal the rows of statement ``name`` over ``base`` (duplicates counted)."""
    cols = columns or df.columns
    folder = tempfile.mkdtemp(prefix="coverwise-compare-")
    df.select(*cols).write.parquet(f"{folder}/got")
    con = duck(base)
    select = ", ".join(f'"{c}"' for c in cols)
    con.execute(f"CREATE TABLE want AS SELECT {select} FROM ({statement(name)})")
    con.execute(f"CREATE TABLE got AS SELECT {select} FROM read_parquet('{folder}/got/*.parquet')")
    missing = con.sql("SELECT * FROM want EXCEPT ALL SELECT * FROM got")
    extra = con.sql("SELECT * FROM got EXCEPT ALL SELECT * FROM want")
    n_missing = con.sql("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    n_extra = con.sql("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    assert n_missing == 0 and n_extra == 0, (
        f"{name}: {n_missing} rows missing, {n_extra} unexpected; "
        f"e.g. missing {missing.limit(2).fetchall()} unexpected {extra.limit(2).fetchall()}"
    )
