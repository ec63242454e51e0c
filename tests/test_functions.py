"""Tests for column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from reelmine.functions import dates, text, vectors
from reelmine.operators.preferences import with_line_means
from tests.helpers import rows

NEW_YEAR_2000 = 946_684_800


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("seconds", "zone", "year", "period"),
    [
        (NEW_YEAR_2000 - 1, "UTC", 1999, 1995),
        (NEW_YEAR_2000, "UTC", 2000, 2000),
        (NEW_YEAR_2000, "America/New_York", 1999, 1995),
        (NEW_YEAR_2000 - 1, "Asia/Tokyo", 2000, 2000),
        (dates.MAX_EPOCH_SECONDS, "UTC", 9999, 9995),
        (dates.MAX_EPOCH_SECONDS, "America/New_York", 9999, 9995),
    ],
)
def test_year_and_period_ignore_session_time_zone(
    value, setting, seconds, zone, year, period
):
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    assert value(dates.epoch_year(F.lit(seconds), zone)) == year
    assert value(dates.period_start(F.lit(seconds), zone)) == period


def test_text_helpers(value):
    assert value(text.fields(F.lit('a,,"b,c",,'))) == ["a", "", '"b', 'c"']
    assert value(text.trim_label(F.lit("\x00\t A b \r\n"))) == "A b "
    assert (
        value(text.delimited_line(F.lit("a,b"), F.lit(None), F.lit(0.5)))
        == "a,b,null,0.5"
    )
    assert value(text.rule_label(F.lit(1), F.lit(-2))) == "1->-2"


def test_vector_arithmetic(value):
    left = F.lit([1.0, 2.0])
    right = F.lit([4.0, -2.0])
    assert value(vectors.squared_l2_distance(left, right)) == 25
    assert value(vectors.l1_distance(left, right)) == 7
    assert value(vectors.squared_norm(right)) == 20
    assert value(vectors.divide_vector(right, F.lit(2))) == [2, -1]
    assert value(vectors.squared_l2_distance(left, F.lit([1.0]))) is None


def test_is_finite_vector_rejects_incomplete_or_non_finite_vectors(frame):
    candidates = [
        [1.0, 2.0],
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    points_df = frame(zip(candidates), "features array<double>")
    assert rows(points_df.filter(vectors.is_finite_vector(F.col("features"), 2))) == [
        ([1.0, 2.0],)
    ]


def test_line_means_skip_unrated_scores_and_preserve_float_rounding(frame):
    scores = [
        [5.0, 3.0, 0.0, 1.0],
        [],
        [0.0, -1.0],
        [math.nan, 1.0, 3.0],
        [0.7, 0.7, 0.7],
    ]
    means_df = with_line_means(
        frame(enumerate(scores), "line_no int, scores array<double>")
    ).drop("scores")
    assert rows(means_df) == [
        (0, 4, 3, 3.0, 1),
        (1, 0, 0, None, 0),
        (2, 2, 0, None, 0),
        (3, 3, 2, 2.0, 1),
        (4, 3, 3, (0.7 + 0.7 + 0.7) / 3, 3),
    ]
