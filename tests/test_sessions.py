"""Sessions of a busy account that fills several partitions, against a plain count."""

import datetime as dt

import pytest

from churnlens.operators import sessions
from churnlens.operators.sessions import usage_sessions
from churnlens.schemas import USAGE

START = dt.datetime(2025, 3, 1)
NAMES = ["Crop", None, "Blur"]


def _rows(spark, uses):
    return spark.createDataFrame([(i, NAMES[k % 3], 1.0, START + dt.timedelta(minutes=m), k % 2, START + dt.timedelta(seconds=k))
                                  for k, (i, m) in enumerate(uses)], USAGE)


@pytest.mark.parametrize("pause", [1, 40])
def test_busy_account(spark, pause):
    """With short pauses one session spans all partitions; with long ones, numbers go on across them."""
    minutes = [m * pause + (35 if m >= 2500 else 0) for m in range(5000)]
    uses = [(7, m) for m in minutes] + [(i, 0) for i in range(-40, 40) if i != 7]
    got = usage_sessions(_rows(spark, uses).repartition(6)).where("id = 7").orderBy("session_no").collect()
    want = []
    for last, m in zip([None, *minutes], minutes):
        if last is None or m - last > 30:
            want.append(0)
        want[-1] += 1
    assert [r.n_uses for r in got] == want and [r.session_no for r in got] == list(range(1, len(want) + 1))


def test_pause_of_exactly_the_gap_goes_on(spark):
    rows = usage_sessions(_rows(spark, [(1, 0), (1, 30), (1, 30), (1, 61)])).orderBy("session_no").collect()
    assert [(r.n_uses, r.n_features) for r in rows] == [(3, 2), (1, 1)]
    assert usage_sessions(_rows(spark, []).where("id > 0")).count() == 0


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    """A task sorts a bounded number of rows, and a session that goes on past midnight stays one."""
    monkeypatch.setattr(sessions, "TASK_ROWS", 100)
    rows, dealt = _rows(spark, [(i % 40, 20 * (i // 40)) for i in range(4000)]), []
    repartition = type(rows).repartition

    def counted(df, tasks, *by):
        dealt.append(tasks)
        return repartition(df, tasks, *by)

    monkeypatch.setattr(type(rows), "repartition", counted)
    got = usage_sessions(rows).collect()
    assert dealt == [41]
    assert sorted((r.id, r.session_no, r.n_uses, r.n_features) for r in got) == [(i, 1, 100, 2) for i in range(40)]


def test_the_log_is_shuffled_once_and_its_sessions_once(spark):
    """Repeats are removed on the way, also of rows without a name or a duration, and around midnight."""
    night = dt.datetime(2025, 3, 1, 23, 50)
    rows = [(1, name, None, night + dt.timedelta(minutes=m), None, START) for m in (0, 15, 60) for name in ("Crop", None)]
    sessions = usage_sessions(spark.createDataFrame(rows * 3, USAGE))
    assert sessions._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    got = sessions.orderBy("session_no").collect()
    assert [(r.session_no, r.n_uses, r.n_features, r.n_accepted, r.total_duration) for r in got] == [(1, 4, 1, 0, 0.0), (2, 2, 1, 0, 0.0)]
