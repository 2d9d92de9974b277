"""Exploration jobs against expected-result SQL, and the profiling edge cases."""

from __future__ import annotations

import os

import pytest

from starmart.operators import profiling
from starmart.plans import exploration as jobs
from starmart.plans import exploration_expected_sql as ref
from starmart.sources.tables import RAW_TABLES, read_table
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (jobs.duplicate_check_job, ref.DUPLICATE_CHECK_SQL),
    (jobs.completeness_check_job, ref.COMPLETENESS_CHECK_SQL),
    (jobs.schema_report_job, ref.SCHEMA_REPORT_SQL),
    (jobs.column_cardinality_job, ref.COLUMN_CARDINALITY_SQL),
    (jobs.table_cardinality_job, ref.TABLE_CARDINALITY_SQL),
    (jobs.null_profile_job, ref.NULL_PROFILE_SQL),
    (jobs.drop_nulls_job, ref.DROP_NULLS_SQL),
    (jobs.preview_job, ref.PREVIEW_SQL),
    (jobs.code_tables_job, ref.CODE_TABLES_SQL),
    (jobs.decode_immigration_job, ref.DECODE_IMMIGRATION_SQL),
    (jobs.immigration_fact_job, ref.IMMIGRATION_FACT_SQL),
    (jobs.immigration_arrivals_by_port_month_job, ref.IMMIGRATION_ARRIVALS_BY_PORT_MONTH_SQL),
    (jobs.immigration_stay_length_job, ref.IMMIGRATION_STAY_LENGTH_SQL),
    (jobs.city_demographics_wide_job, ref.CITY_DEMOGRAPHICS_WIDE_SQL),
    (jobs.arrivals_vs_demographics_job, ref.ARRIVALS_VS_DEMOGRAPHICS_SQL),
    (jobs.temperature_by_country_year_job, ref.TEMPERATURE_BY_COUNTRY_YEAR_SQL),
    (jobs.overstays_by_country_job, ref.OVERSTAYS_BY_COUNTRY_SQL),
    (jobs.state_travel_profile_job, ref.STATE_TRAVEL_PROFILE_SQL),
    (jobs.city_warming_trend_job, ref.CITY_WARMING_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_exploration_job_matches_expected_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root, list(RAW_TABLES))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_explore_airports_from_csv(spark, request, which, tmp_out):
    root = request.getfixturevalue(which)
    path = os.path.join(tmp_out, "airports")
    read_table(spark, root, "airport_codes").write.csv(path, header=True)
    assert_matches_sql(jobs.explore_csv(spark, path), ref.EXPLORE_AIRPORTS_SQL, root,
                       ["airport_codes"])


def test_profile_edge_rows(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, None), (1, None), (2, 1.0)], "a int, b double")
    prof = {r.column_name: r for r in profiling.profile_table(df).collect()}
    assert prof["a"].rows == 4 and prof["a"].distinct_rows == 3 and prof["a"].complete_rows == 1
    assert (prof["a"].missing, prof["b"].missing) == (0, 3)
    assert (prof["a"].cardinality, prof["b"].cardinality) == (2, 1)


def test_approx_cardinality_within_five_percent(spark, sf_mid):
    exact = dict(duckdb_rows(ref.TABLE_CARDINALITY_SQL, sf_mid, ["immigration"]))
    got = {r.column_name: r.cardinality for r in jobs.approx_table_cardinality_job(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_code_table_rules(spark):
    # Made-up label text exercising the extraction rules.
    text = ("value modes\n  1 = 'Air'\n  2 = 'Sea'\n  2 = 'Ship '\n  3 = 'a=b'\n"
            "  no separator here\n  9 = 'Traveller's choice' ;\n"
            "value $ports 'ZZZ' = 'on the name line'\n  'ALC' = 'ALCAN, AK   '\n"
            "  'ANC' = 'cut; here'\n;\n")
    from starmart.operators.codes import code_tables

    df = spark.createDataFrame([("f.sas", text)], "file_name string, content string")
    got = {(r.domain, r.code): r.label for r in code_tables(df, ("modes", "ports")).collect()}
    assert got == {("modes", "1"): "Air", ("modes", "2"): "Ship", ("modes", "9"): "Travellers choice",
                   ("ports", "ALC"): "ALCAN, AK", ("ports", "ANC"): "cut"}
    with pytest.raises(Exception):
        code_tables(df, ("absent",)).collect()
