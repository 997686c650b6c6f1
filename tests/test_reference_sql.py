"""Every job with reference SQL returns exactly the rows its SQL states."""

from __future__ import annotations

import pytest

from playstar import jobs, reference_sql
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
def test_job_matches_reference_sql(spark, sf01, name):
    result = getattr(jobs, name)(spark, sf01)
    con = duck(sf01)
    expected = con.execute(reference_sql.ORACLES[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert result.columns == cols
    assert_same_rows(result.collect(), expected)
