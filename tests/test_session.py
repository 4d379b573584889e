import glob
import time

from larder.session import saved


def test_saved_tables_leave_no_shuffle_files(spark):
    kept = lambda: set(glob.glob("/tmp/blockmgr-*/*/shuffle_*.data"))
    before, setting = kept(), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    rows = saved(spark.range(1000).repartition(3, "id"))
    until = time.monotonic() + 20
    while kept() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not kept() - before
    assert rows.count() == 1000
    assert spark.conf.get(setting) == "false"
