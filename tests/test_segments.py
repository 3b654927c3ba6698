"""Tests for segment eligibility, using hand-computed expected values."""

from pyspark.sql import functions as F

from kinlist import ServingRules
from kinlist.operators import segments
from kinlist.plans.serving import Serving
from tests.comparing import collect_sorted_rows
from tests.made_up import make_inputs


def segment_map(sizes: dict[str | None, int]) -> list[tuple]:
    segment_ids = [
        segment_id for segment_id, size in sizes.items() for _ in range(size)
    ]
    return [
        (str(user_id), segment_id) for user_id, segment_id in enumerate(segment_ids, 1)
    ]


def get_eligible_segment_ids(spark, sizes: dict[str | None, int], **rules) -> set[str]:
    memberships_df = make_inputs(spark, segment_map=segment_map(sizes)).memberships
    eligible_df = segments.eligible_members(memberships_df, ServingRules(**rules))
    return {row.segment_id for row in eligible_df.collect()}


def test_all_segments_tied_for_largest_are_excluded(spark):
    assert get_eligible_segment_ids(spark, {"10": 3, "11": 3, "12": 2}) == {"12"}


def test_null_segment_is_excluded_but_can_rank_as_largest(spark):
    assert get_eligible_segment_ids(spark, {None: 2, "": 2, "10": 3, "11": 1}) == {
        "10",
        "11",
    }


def test_segment_bound_is_lexicographic_unless_numeric_bound_is_set(spark):
    sizes = {
        "BIG": 2,
        **dict.fromkeys(["007", "7", "21", "199", "10450", "2000", "NEW"], 1),
    }
    assert get_eligible_segment_ids(spark, sizes) == {"007", "199", "10450"}
    assert get_eligible_segment_ids(spark, sizes, numeric_bound=True) == {
        "007",
        "7",
        "21",
        "199",
    }


def test_work_items_include_only_grades_present_in_segment(spark):
    inputs = make_inputs(
        spark,
        segment_map=segment_map({"10": 3, "11": 1, "12": 4}) * 2,
        user_profile=[("1", "1"), ("1", "K"), ("2", "1"), ("2", "1"), ("5", "2")],
    )
    assert collect_sorted_rows(Serving(inputs).work_items) == [
        ("10", 1, 2),
        ("10", 3, 1),
    ]
    assert collect_sorted_rows(
        Serving(inputs, chosen=F.col("is_largest")).work_items
    ) == [("12", 2, 1)]
