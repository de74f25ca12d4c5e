"""The command-line entry point runs a job end to end on a CSV folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from barsight.__main__ import main


def test_refresh_from_csv(spark):
    # Made-up bars for the test.
    folder = tempfile.mkdtemp(prefix="cli-")
    with open(os.path.join(folder, "bars.csv"), "w") as f:
        f.write("Date,ticker,close,volume\n2024-01-02,AAA,100.0,1000\n2024-01-03,AAA,110.0,1500\n"
                "2024-01-04,AAA,99.0,2000\n2024-01-02,BBB,50.0,4000\n2024-01-03,BBB,51.0,3000\n")
    database = f"cli_{uuid.uuid4().hex[:8]}"
    root = os.path.join(folder, "published")
    assert main(["refresh", "--bars", folder, "--database", database, "--root", root]) == 0
    returns = {str(r.date): r.average_return for r in spark.table(f"{database}.average_daily_return").collect()}
    assert returns == {"2024-01-03": 6.0, "2024-01-04": -10.0}
    assert spark.table(f"{database}.highest_average_traded_value").count() == 1
    assert spark.table(f"{database}.most_volatile_stock").count() == 2
