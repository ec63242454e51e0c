"""Tests for the line format parsers. All input lines are synthetic, and many are deliberately malformed."""

import gzip

import pytest
from pyspark.sql import functions as F

from reelmine.sources import formats
from reelmine.sources.lines import read_lines
from tests.helpers import write_text_file


def collect_parse_results(parsed_df, *columns):
    """Return each line's rejection reason, or its typed fields if the line is valid."""
    return [
        row.reason or tuple(row[name] for name in columns)
        for row in sorted(parsed_df.collect())
    ]


def test_parses_rating_lines(lines):
    cases = {
        "u,+07,4.,0": ("u", 7, 4.0, 0),
        " U ,-1,\t35e-1 ,253402300799,more,fields": (" U ", -1, 3.5, 253402300799),
        "u,7,.5,9,,,": ("u", 7, 0.5, 9),
        "": "empty",
        ",,,": "empty",
        "u,7,4,": "field_count",
        "u;7;4;9": "field_count",
        ",7,4,9": "bad_value",
        "user,movie,rating,seconds": "bad_value",
        "u, 7,4,9": "bad_value",
        "u,1234567890123456789,4,9": "bad_value",
        "u,7,NaN,9": "bad_value",
        "u,7,1e999,9": "bad_value",
        "u,7,4f,9": "bad_value",
        "u,7,4,-1": "bad_value",
        "u,7,4,1700000000000": "bad_value",
        "u,7,4,9\n": "bad_value",
    }
    parsed_df = formats.parse_ratings(lines(*cases))
    assert collect_parse_results(
        parsed_df, "user_id", "movie_id", "rating", "ts"
    ) == list(cases.values())


def test_unchecked_rating_fields_may_be_malformed(lines):
    parsed_df = formats.parse_ratings(
        lines(",7", "u,8,x,y", "u,x,4,9", "u"), checked=["movie_id"]
    )
    assert collect_parse_results(parsed_df, "user_id", "movie_id") == [
        ("", 7),
        ("u", 8),
        "bad_value",
        "field_count",
    ]


def test_parses_catalog_lines(lines):
    lines_df = lines('07, "A, B" ,,', "7,,\tA ", "7,", "x,A")
    titles_df = formats.parse_catalog(lines_df.withColumn("kind", F.lit("titles")))
    genres_df = formats.parse_catalog(lines_df.withColumn("kind", F.lit("genres")))
    unknown_kind_df = formats.parse_catalog(
        lines_df.withColumn("kind", F.lit("posters"))
    )
    errors = ["field_count", "bad_value"]
    assert collect_parse_results(titles_df, "movie_id", "title") == [
        (7, ' "A, B" '),
        (7, ",\tA "),
        *errors,
    ]
    assert collect_parse_results(genres_df, "genres", "title") == [
        (['"A', 'B"'], None),
        (["", "A "], None),
        *errors,
    ]
    assert collect_parse_results(unknown_kind_df) == ["bad_value", "bad_value", *errors]


def test_basket_and_score_lines_allow_any_field_count(lines):
    many_fields = ",".join(map(str, range(100_000)))
    lines_df = lines("a", ",1,", f"w,{many_fields}", "a,1,,2", ",")
    expected = [("a", []), ("", [1]), ("w", list(range(100_000))), "bad_value", "empty"]
    assert (
        collect_parse_results(formats.parse_baskets(lines_df), "basket_id", "movie_ids")
        == expected
    )
    assert (
        collect_parse_results(formats.parse_scores(lines_df), "user_id", "scores")
        == expected
    )


def test_parses_edge_lines(lines):
    cases = {
        "1 2": (1, 2),
        "\t+01 \t -2  comment": (1, -2),
        " \t": "empty",
        "1,2": "field_count",
        "# 1 2": "bad_value",
        "1 2.0": "bad_value",
    }
    assert collect_parse_results(
        formats.parse_edges(lines(*cases)), "src", "dst"
    ) == list(cases.values())


def test_parses_point_lines(lines):
    cases = {
        " 1,2E0,": ([1.0, 2.0],),
        "1": "field_count",
        "1,2,3": "field_count",
        ",2": "bad_value",
        "1,Infinity": "bad_value",
        "1,-1e999": "bad_value",
    }
    assert collect_parse_results(
        formats.parse_points(lines(*cases), 2), "features"
    ) == list(cases.values())
    assert formats.infer_field_count(lines(*cases)) == 2
    with pytest.raises(ValueError, match="without lines"):
        formats.infer_field_count(lines(","))


def test_single_file_has_sequential_line_numbers(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\r\nthree")
    numbered_lines = (
        read_lines(spark, tmp_path / "a.txt").select("line_no", "line").collect()
    )
    assert numbered_lines == [(1, "one"), (2, ""), (3, "three")]


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "700")
    setting("spark.sql.files.openCostInBytes", "1")
    input_lines = [f"line {i}" for i in range(1_000)]
    write_text_file(tmp_path / "1 small.txt", *input_lines[:3])
    write_text_file(tmp_path / "2 large 100%.txt", *input_lines[3:900])
    (tmp_path / "3.txt.gz").write_bytes(
        gzip.compress("\n".join(input_lines[900:990]).encode())
    )
    write_text_file(tmp_path / "4.txt", *input_lines[990:])
    numbered_lines = sorted(read_lines(spark, tmp_path).collect())
    assert [row.line for row in numbered_lines] == input_lines
    assert len({row.line_no for row in numbered_lines}) == len(input_lines)
