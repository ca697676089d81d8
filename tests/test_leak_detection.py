import math

from tests.support import (
    assert_same_rows,
    date_string,
    make_flight,
    with_row_ids,
    recorded_actions,
    run_sql,
    write_tables,
)
from tripwise.plans import featurization


def test_scaling_leak_check_aggregates_by_value_not_by_combination(spark, tmp_path):
    records = [
        make_flight(
            fl_date=date_string(day_offset),
            distance=float(miles),
            crs_elapsed_time=float(minutes),
        )
        for day_offset in range(2)
        for miles in range(30)
        for minutes in range(30)
    ]
    with recorded_actions(spark) as actions:
        featurization.scaling_leak_detection(
            spark, write_tables(tmp_path, flights=with_row_ids(records))
        )
    # The train and test splits each have 900 combinations of only 64 feature values.
    assert (
        max(
            spark.read.parquet(action["path"]).count()
            for action in actions
            if action["path"]
        )
        < 200
    )


def test_leak_reports_impute_only_missing_values_and_ignore_duplicates(spark, tmp_path):
    records = [
        make_flight(fl_date=date_string(n % 5), distance=10.0**n, crs_elapsed_time=None)
        for n in range(6)
    ]
    missing_values = {
        "distance": math.nan,
        "crs_dep_time": None,
        "crs_arr_time": None,
        "origin": None,
        "dest": "",
    }
    records += [
        *(record | missing_values for record in records),
        make_flight(fl_date=date_string(4), distance=-0.0),
        {},
    ]
    data_dir = write_tables(tmp_path, flights=with_row_ids(records * 2) * 2)
    for job in (
        featurization.scaling_leak_detection,
        featurization.vocabulary_leak_detection,
    ):
        assert_same_rows(
            job(spark, data_dir).toArrow(), run_sql(data_dir, job.__name__)
        )
