"""Log intake, the payments lake, the travel star and song companions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators.companions import songs_played_together
from starmart.operators.loaders import Warehouse
from starmart.operators.quality import EmptyTable
from starmart.plans import arrivals_star, exploration_expected_sql, listening_expected_sql, listening_reports
from starmart.plans.log_intake import DAMAGED_LINES, stage_log_lines
from starmart.plans.payment_lake import PAYMENTS, RAW_COLUMNS, UNREADABLE_PAYMENTS, deliver_payments
from starmart.specs import STAGING_EVENTS
from tests.oracle import assert_matches_sql

RAW = ["log_events", "immigration", "label_files", "city_demographics"]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (listening_reports.songs_played_together_job, listening_expected_sql.SONGS_PLAYED_TOGETHER_SQL),
    (arrivals_star.build_arrivals_star_job, exploration_expected_sql.BUILD_ARRIVALS_STAR_SQL)])
def test_job_matches_expected_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root, RAW)


def test_large_sessions_are_split_without_changing_counts(spark):
    draw = random.Random(4)
    heard = {session: {draw.randrange(30) for _ in range(draw.choice([1, 3, 25]))} for session in range(40)}
    log = spark.createDataFrame([("NextSong", s, f"song {song:02}", "artist") for s, songs in heard.items()
                                 for song in songs for _ in range(2)], "page string, sessionid int, song string, artist string")
    counts = Counter(pair for songs in heard.values() for pair in itertools.permutations(sorted(songs), 2))
    want = set()
    for a in range(30):
        best = sorted((-n, other) for (one, other), n in counts.items() if one == a)[:3]
        want |= {(f"song {a:02}", rank, f"song {other:02}", -n) for rank, (n, other) in enumerate(best, 1)}
    got = songs_played_together(log, companions=3, session_part=4).select("song", "rank", "other_song", "sessions")
    assert {tuple(r) for r in got.collect()} == want
    assert re.search(r"a#\d+L < b#\d+L", got._jdf.queryExecution().optimizedPlan().toString())  # each pair counts once


def write_lines(spark, folder: str, day: str, lines: list[str]) -> None:
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{folder}/log_data/{day}")


def test_damaged_lines_and_unknown_keys(spark, tmp_out):
    sound = '{"Page":"NextSong","userid":"7","sessionid":1,"ts":5,"mood":"good"}'
    write_lines(spark, tmp_out, "2026/01/02", [sound, sound[:-1], sound, "  ", "[1]", '{"ts":null,"Mood":1,"mood":2}'])
    write_lines(spark, tmp_out, "2026/01/03", ['{"page":"Home","userid":""}'])
    wh = Warehouse(spark)
    found = stage_log_lines(wh, tmp_out)
    first, second = dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    assert {tuple(r) for r in found.days.collect()} == {(first, 5, 3, 2), (second, 1, 1, 0)}
    assert {tuple(r) for r in found.unknown_keys.collect()} == {(first, "mood", 3), (first, "Mood", 1)}
    staged = wh.table(STAGING_EVENTS).select("page", "userid", "ts")
    assert Counter(map(tuple, staged.collect())) == Counter(
        {("NextSong", 7, 5): 2, (None, None, None): 1, ("Home", None, None): 1})
    assert {tuple(r) for r in wh.table(DAMAGED_LINES).collect()} == {(first, sound[:-1]), (first, "[1]")}


def test_all_lines_sound_leaves_no_damaged_ones(spark, tmp_out):
    write_lines(spark, tmp_out, "2026/01/02", ['{"page":"Home"}'])
    wh = Warehouse(spark)
    stage_log_lines(wh, tmp_out)
    assert (wh.count(STAGING_EVENTS), wh.count(DAMAGED_LINES)) == (1, 0)


def test_payment_deliveries_merge(spark):
    def export(*rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))

    def state():
        return ({(r.payment_id, str(r.amount), r.payment_month) for r in wh.table(PAYMENTS).collect()},
                {(r.payment_id, r.amount) for r in wh.table(UNREADABLE_PAYMENTS).collect()},
                wh.count(PAYMENTS) + wh.count(UNREADABLE_PAYMENTS), wh.slices(PAYMENTS))

    wh = Warehouse(spark)
    january = ("1", "5", "1", None, " 4.99", "2026-01-31 23:30:00+00")
    abroad = ("2", "5", "1", "9", "-1.00", "2026-01-31 23:30:00.5-05")
    broken, nameless = ("3", "5", "1", None, "", "2026-01-02 10:00:00+00"), (None, "6", "1", None, "2.00", "N/A")
    first = export(january, january, abroad, broken, nameless)
    deliver_payments(wh, first)
    want = ({(1, "4.99", "2026-01"), (2, "-1.00", "2026-02")}, {("3", ""), (None, "2.00")}, 4, {"2026-01", "2026-02"})
    assert state() == want
    versions = wh._number
    deliver_payments(wh, first)
    assert state() == want and wh._number == versions

    february = [v["path"] for v in wh._versions(PAYMENTS) if v["slice"] == "2026-02"]
    deliver_payments(wh, export(january, (*broken[:4], "3.50", broken[5])))
    assert state() == (want[0] | {(3, "3.50", "2026-01")}, {(None, "2.00")}, 4, want[3])
    assert [v["path"] for v in wh._versions(PAYMENTS) if v["slice"] == "2026-02"] == february


def test_empty_table_fails_the_travel_star_and_changes_nothing(spark, sf_small):
    raw = [spark.read.parquet(f"{sf_small}/{name}.parquet") for name in RAW[1:]]
    wh = Warehouse(spark)
    counts = {tuple(r) for r in arrivals_star.build_arrivals_star(wh, *raw).collect()}
    with pytest.raises(EmptyTable, match="cities"):
        arrivals_star.build_arrivals_star(wh, raw[0].limit(1), raw[1], raw[2].where(F.lit(False)))
    assert {tuple(r) for r in arrivals_star.build_arrivals_star(wh, *raw).collect()} == counts
