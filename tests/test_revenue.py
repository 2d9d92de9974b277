"""Payment jobs against expected-result SQL, including the CSV export round trips."""

from __future__ import annotations

import os

import pytest

from starmart.plans import revenue as jobs
from starmart.plans import revenue_expected_sql as ref
from starmart.sources.tables import read_table
from tests.oracle import assert_matches_sql, duckdb_rows

INPUTS = ["payment"]

CASES = [
    (jobs.repair_payment_types_job, ref.REPAIR_PAYMENT_TYPES_SQL),
    (jobs.payment_month_job, ref.PAYMENT_MONTH_SQL),
    (jobs.sql_over_view_job, ref.SQL_OVER_VIEW_SQL),
    (jobs.revenue_running_by_day_job, ref.REVENUE_RUNNING_BY_DAY_SQL),
    (jobs.top_customers_by_month_job, ref.TOP_CUSTOMERS_BY_MONTH_SQL),
    (jobs.drop_duplicates_job, ref.DROP_DUPLICATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_payment_job_matches_expected_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root, INPUTS)


def _export(spark, root, out):
    path = os.path.join(out, "payments_csv")
    read_table(spark, root, "payment").write.csv(path, sep=";", header=True)
    return path


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_monthly_revenue_from_export(spark, request, which, tmp_out):
    root = request.getfixturevalue(which)
    path = _export(spark, root, tmp_out)
    assert_matches_sql(jobs.monthly_revenue(spark, path), ref.MONTHLY_REVENUE_SQL, root, INPUTS)
    assert_matches_sql(jobs.monthly_revenue_typed(spark, path), ref.MONTHLY_REVENUE_TYPED_SQL,
                       root, INPUTS)


def test_offsets_move_payment_to_utc(spark):
    from starmart.operators.payments import repair_payment_types

    rows = [(1, 7, 1, None, " 4.99 ", "2026-01-31 23:30:00-05"),
            (2, 7, 1, 5, "-1.00", "2026-02-30 10:00:00+00"),
            (3, 7, 1, 5, "N/A", "2026-03-01"),
            (4, 7, 1, 5, "", "2026-03-01 10:00:00.5+02")]
    df = spark.createDataFrame(rows, "payment_id bigint, customer_id bigint, staff_id int, "
                                     "rental_id bigint, amount string, payment_date string")
    out = {r.payment_id: r for r in repair_payment_types(df).collect()}
    assert str(out[1].amount) == "4.99" and out[1].paid_at.isoformat() == "2026-02-01T04:30:00"
    assert str(out[2].amount) == "-1.00" and out[2].paid_at is None
    assert out[3].amount is None and out[3].paid_at is None
    assert out[4].amount is None and out[4].paid_at.isoformat() == "2026-03-01T08:00:00.500000"


def test_approx_monthly_customers_within_five_percent(spark, sf_mid):
    exact = {r[0]: r[1] for r in duckdb_rows(
        f"WITH x AS ({ref.PAYMENT_MONTH_SQL}) SELECT x.month, count(DISTINCT p.customer_id) "
        "FROM x JOIN (SELECT DISTINCT payment_id, customer_id FROM payment) p USING (payment_id) "
        "GROUP BY x.month", sf_mid, INPUTS)}
    got = {r.month: r.customers for r in jobs.approx_monthly_customers_job(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n
