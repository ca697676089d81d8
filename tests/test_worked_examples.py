"""Test reports on small synthetic tables against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from tests.support import (
    collect_by_key,
    date_string,
    make_export_lines,
    make_flight,
    with_row_ids,
    write_tables,
)
from tripwise.config import Config
from tripwise.exceptions import InputError
from tripwise.plans import assessment, featurization, ingest

ON_TIME, MINOR, MAJOR = 0.0, 30.0, 90.0
TEST_DAY = date_string(1)


def distinct(records):
    """Assign row IDs and unique flight numbers so that deduplication drops no records."""
    return [
        record | {"op_carrier_fl_num": record["row_id"]}
        for record in with_row_ids(records)
    ]


def make_flights_by_class(n_on_time, n_minor=0, n_major=0, **columns):
    return [
        make_flight(arr_delay=x, **columns)
        for x in [ON_TIME] * n_on_time + [MINOR] * n_minor + [MAJOR] * n_major
    ]


def call(row_id, predicted_class, model="m", hour=0):
    scored_at = datetime(2019, 1, 1, hour)
    return {
        "row_id": row_id,
        "model": model,
        "predicted_class": predicted_class,
        "scored_at": scored_at,
    }


def rows(df, condition="true"):
    return sorted(
        map(tuple, df.filter(condition).collect()),
        key=lambda row: [(x is None, x) for x in row],
    )


def test_export_header_check(spark, tmp_path):
    schedule_header = "CRS_ARR_TIME,CRS_DEP_TIME,CRS_ELAPSED_TIME,DEST,DISTANCE,FL_DATE,OP_CARRIER,ORIGIN"
    lines = [
        *make_export_lines(1, f'"ARR_DELAY",{schedule_header},DEP_DELAY,TAXI_IN,'),
        *make_export_lines(
            2,
            "ARR_DELAY,"
            + schedule_header.replace("DEST", "dest").replace("FL_DATE", " FL_DATE"),
        ),
        *make_export_lines(3, '"FL_DATE'),
        *make_export_lines(4, "", "FL_DATE")[1:],
    ]
    assert rows(
        ingest.export_header_check(spark, write_tables(tmp_path, export_lines=lines))
    ) == [
        (1, 12, True, True, "", 2, True),
        (2, 9, False, True, "DEST,FL_DATE", 0, False),
        (3, 0, False, False, schedule_header, 0, False),
        (4, 0, False, False, schedule_header, 0, False),
    ]


class TestShiftedTestSide:
    config = Config(top_origins=2)

    @pytest.fixture
    def data_dir(self, tmp_path):
        train = [
            make_flight(origin=code, distance=miles)
            for code, miles in [("A", 100.0), ("B", None), ("C", 300.0)]
        ]
        test_values = [("B", 200.0), ("C", 300.0), (None, 400.0), ("D", 500.0)]
        test = [
            make_flight(
                origin=code,
                distance=miles,
                fl_date=date_string(7),
                arr_delay=miles / 20,
            )
            for code, miles in test_values
        ]
        return write_tables(
            tmp_path,
            flights=distinct(train + test),
            predictions=map(call, range(4, 8), [0, 0, 1, 2]),
        )

    def test_feature_profile(self, spark, data_dir):
        result_df = featurization.feature_profile(spark, data_dir, self.config)
        assert rows(result_df, "feature_no = 1 OR feature_name LIKE 'origin%'") == [
            (1, "distance", 0, 1.5, 0),
            (9, "origin_A", 0.333333, 0, 0),
            (10, "origin_B", 0.333333, 0.25, 0),
            (11, "origin_OTHER", 0.333333, 0.75, 0),
        ]

    def test_feature_shift(self, spark, data_dir):
        result_df = featurization.feature_shift(spark, data_dir, self.config)
        assert rows(result_df, "shift_rank < 4") == [
            ("arr_hour", 0, 0, 3),
            ("distance", 50, 50, 1),
            ("origin", 41.67, 0, 2),
        ]

    def test_detects_scaling_leakage(self, spark, data_dir):
        assert rows(
            featurization.scaling_leak_detection(spark, data_dir), "NOT is_match"
        ) == [
            ("distance", "mean", 300, 200, False),
            ("distance", "median", 300, 200, False),
            ("distance", "std", pytest.approx(math.sqrt(100_000 / 6)), 100, False),
        ]

    def test_detects_vocabulary_leakage(self, spark, data_dir):
        assert rows(
            featurization.vocabulary_leak_detection(spark, data_dir, self.config)
        ) == [
            ("dest", "QBB", 1, 1, True),
            ("op_carrier", "Q1", 1, 1, True),
            ("origin", "A", None, 1, False),
            ("origin", "B", 1, 2, False),
            ("origin", "C", 2, None, False),
        ]

    def test_errors_by_vector_novelty(self, spark, data_dir):
        assert rows(
            assessment.errors_by_vector_novelty(spark, data_dir, self.config)
        ) == [
            ("m", "new_code", 1, 0, 100, 100),
            ("m", "new_vector", 1, 1, 0, 100),
            ("m", "seen_vector", 2, 1, 50, 50),
        ]


def test_correlations_use_finite_pairs_from_all_rows(spark, tmp_path):
    values = [
        (1.0, 10.0, 3.0),
        (2.0, 30.0, 2.0),
        (3.0, 20.0, 1.0),
        (4.0, math.inf, math.nan),
        (None, 5.0, 5.0),
    ]
    records = [
        make_flight(fl_date="never", arr_delay=arr, dep_delay=dep, distance=miles)
        for arr, dep, miles in values
    ]
    result_df = featurization.forbidden_column_correlation(
        spark, write_tables(tmp_path, flights=with_row_ids(records))
    )
    assert rows(
        result_df, "column_name IN ('dep_delay', 'distance', 'crs_dep_time', 'taxi_in')"
    ) == [
        ("crs_dep_time", False, 4, None),
        ("dep_delay", True, 3, pytest.approx(0.5)),
        ("distance", False, 3, pytest.approx(-1)),
        ("taxi_in", True, 0, None),
    ]


class TestUntidyLog:
    config = Config(test_share=0.6)

    @pytest.fixture
    def data_dir(self, tmp_path):
        records = [
            make_flight(),
            *make_flights_by_class(1, 1, fl_date=date_string(6)),
            *make_flights_by_class(0, 0, 1, fl_date=date_string(7)),
        ]
        clean = [call(2, 0, "full"), call(3, 1, "full"), call(4, 0, "full")]
        dirty = [
            call(1, 0),
            call(99, 0),
            call(2, 0),
            call(2, 2, hour=1),
            call(2, 1, hour=1),
            call(2, None, hour=2),
        ]
        return write_tables(
            tmp_path,
            flights=distinct(records),
            predictions=[*clean, *dirty, call(3, -1), call(4, 1)],
        )

    def test_prediction_coverage(self, spark, data_dir):
        result_df = assessment.prediction_coverage(spark, data_dir, self.config)
        assert rows(result_df) == [
            ("full", 3, 0, 0, 0, 3, 0, True),
            ("m", 8, 2, 2, 2, 2, 1, False),
        ]

    def test_weekly_scores_start_on_monday_and_break_ties_by_model_name(
        self, spark, data_dir
    ):
        assert rows(assessment.weekly_model_scores(spark, data_dir, self.config)) == [
            ("full", date(2018, 1, 1), 2, 1, 1, 0.5, 1),
            ("full", date(2018, 1, 8), 1, 0, 0, 1, 1),
            ("m", date(2018, 1, 1), 1, 0, 0, 0, 2),
            ("m", date(2018, 1, 8), 1, 0, 0, 1, 2),
        ]

    def test_confusion_pairs_break_ties_by_class_name(self, spark, data_dir):
        assert rows(assessment.confusion_pairs(spark, data_dir, self.config)) == [
            ("full", "major", "on_time", 1, 100, 1),
            ("m", "major", "minor", 1, 50, 1),
            ("m", "on_time", "minor", 1, 50, 2),
        ]


class TestManyOrigins:
    @pytest.fixture
    def data_dir(self, tmp_path):
        class_counts = {
            code: (25 - n, n)
            for code, n in zip("ABCDEFGHIJK", [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9])
        }
        class_counts |= {"small": (0, 24), None: (0, 25)}
        test = [
            record
            for code, counts in class_counts.items()
            for record in make_flights_by_class(*counts, origin=code, fl_date=TEST_DAY)
        ]
        records = distinct(
            test
            + make_flights_by_class(27, 2, 1, origin="J")
            + make_flights_by_class(29, origin="K")
        )
        return write_tables(
            tmp_path,
            flights=records,
            predictions=[call(record["row_id"], 0) for record in records],
        )

    def test_returns_ten_worst_origins_meeting_min_group_size(self, spark, data_dir):
        actual = sorted(
            assessment.worst_origins(spark, data_dir).collect(),
            key=lambda row: row.error_rank,
        )
        assert "".join(row.origin for row in actual) == "JKIHGFEDCA"
        assert (actual[0], actual[-1]) == (
            ("m", "J", 1, 25, 16, 36, 36),
            ("m", "A", 10, 25, 24, 4, 4),
        )

    def test_min_group_size_is_configurable(self, spark, data_dir):
        result_df = assessment.worst_origins(
            spark, data_dir, Config(error_rate_minimums={"origin": 24})
        )
        assert rows(result_df, "error_rank = 1") == [("m", "small", 1, 24, 0, 100, 100)]
        with pytest.raises(InputError, match="orign"):
            assessment.worst_origins(
                spark, data_dir, Config(error_rate_minimums={"orign": 24})
            )

    def test_rates_by_chosen_columns(self, spark, data_dir):
        assert rows(
            assessment.rates_by_chosen_columns(spark, data_dir, columns=["origin"]),
            "error_rank < 4",
        ) == [
            ("m", "origin", "I", 0, None, None, 25, 17, 32, 32, 3),
            ("m", "origin", "J", 30, 10, 3.33, 25, 16, 36, 36, 1),
            ("m", "origin", "K", 29, None, None, 25, 16, 36, 36, 2),
        ]
        with pytest.raises(InputError, match="dep_delay"):
            assessment.rates_by_chosen_columns(spark, data_dir, columns=["dep_delay"])
