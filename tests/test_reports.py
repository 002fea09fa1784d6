"""Reports against their reference SQL."""

from __future__ import annotations

import pytest

from candlekeep.plans import streams
from tests.frames import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    
    
    (streams.candle_history, streams.CANDLE_HISTORY_SQL),
])
def test_matches_reference_sql(spark, tables, folder, job, sql):
    root = f"{tables}/{folder}"
    got = job(spark, root)
    expected = duck(root).sql(sql)
    if "day" in got.columns:  # dates as text, since pandas turns them into times
        got = got.withColumn("day", got["day"].cast("string"))
        expected = expected.query("report", "SELECT * REPLACE (CAST(day AS VARCHAR) AS day) FROM report")
    assert_same_rows(got, expected.df())
