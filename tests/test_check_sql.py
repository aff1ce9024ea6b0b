"""Each query against its check SQL, on the sf0.01 tables and on the odd tables."""

import pytest

from keymend.plans import reports
from keymend.plans.sql import check_sql

from helpers import duck_rows, rows_of

CASES = sorted(check_sql().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_check_sql(spark, data_root, folder, name, sql):
    tables_dir = f"{data_root}/{folder}"
    df = getattr(reports, name)(spark, tables_dir)
    cols, expected = duck_rows(sql, tables_dir)
    assert df.columns == cols
    assert rows_of(df) == expected
