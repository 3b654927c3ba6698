"""Test recommendation list contents on a catalog small enough to verify by hand."""

import pytest

from kinlist import ServingRules
from kinlist.operators.lists import explode_lists
from kinlist.plans.serving import Serving
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.made_up import make_inputs


@pytest.fixture
def inputs(spark):
    """Build inputs in which item 1 is the seed item for every list.

    Items 2 to 5 have decreasing similarity to it. Items 6 and 7 have zero or negative similarity.
    """
    vectors = {
        1: (1, 0),
        2: (4, 1),
        3: (2, 1),
        4: (1, 1),
        5: (1, 3),
        6: (0, 1),
        7: (-1, 0),
    }
    topics = {1: "A", 2: "AB", 3: "CC", 4: "Z", 5: "D", 6: "D", 7: "D"}
    return make_inputs(
        spark,
        usage_log=[(user, "1") for user in "123"],
        taken_log=[
            ("2", "A"),
            ("2", "C"),
            ("2", "C"),
            ("2", None),
            *(("3", t) for t in "ABCDZ"),
        ],
        segment_map=[
            *((user, "10") for user in "1234"),
            *((user, "big") for user in "56789"),
        ],
        user_profile=[("1", "1"), ("2", "2"), ("3", "1")],
        topic_catalog=[
            *((topic, "g", None, "0002") for topic in "ABCD"),
            ("Z", "g", None, "0003"),
        ],
        item_topic=[
            (str(item), topic) for item, names in topics.items() for topic in names
        ],
        item_vectors=[
            ("10", str(item), list(vector)) for item, vector in vectors.items()
        ],
    )


def listed(inputs, **rules) -> dict[tuple[int, int], list[int]]:
    lists = Serving(inputs, ServingRules(vector_width=2, **rules)).lists()
    return {
        (row.grade, row.user_id): row.reco_items
        for row in lists.collect()
        if row.reco_items
    }


def test_lists_have_one_entry_per_untaken_offer_for_each_segment_grade(inputs):
    assert listed(inputs) == {
        (1, 1): [2, 2, 3, 3, 5],
        (1, 2): [2, 5],
        (2, 1): [4],
        (2, 2): [4],
    }


def test_taken_topics_are_filtered_before_truncation(inputs):
    lists = listed(inputs, list_length=2)
    assert lists == {(1, 1): [2, 2], (1, 2): [2, 5], (2, 1): [4], (2, 2): [4]}


def test_own_grade_and_distinct_items(inputs):
    lists = listed(inputs, own_grade_only=True, distinct_items=True)
    assert lists == {(1, 1): [2, 3, 5], (2, 2): [4]}


def test_distinct_item_is_kept_if_any_topic_is_untaken(inputs):
    assert listed(inputs, distinct_items=True, list_length=2)[1, 2] == [2, 5]


def test_grade_codes_are_configurable(inputs):
    assert listed(inputs, grade_codes={1: ("0003",)}) == {(1, 1): [4], (1, 2): [4]}


def test_lists_are_exploded_after_last_shuffle(inputs):
    exploded_df = explode_lists(Serving(inputs, ServingRules(vector_width=2)).lists())
    plan = get_physical_plan(exploded_df)
    assert plan.index("Generate posexplode") < plan.index("Exchange")
    assert plan.count("array_contains(closed_gates") == 1
    second_user_df = exploded_df.filter("user_id = 2 AND grade = 1")
    assert collect_sorted_rows(
        second_user_df, "reco_rank", "reco_item", "reco_value"
    ) == [
        (1, 2, pytest.approx(4 / 17**0.5)),
        (2, 5, pytest.approx(1 / 10**0.5)),
    ]


@pytest.mark.parametrize("rules", [{"list_length": 0}, {"grade_codes": {4: ("0001",)}}])
def test_rejects_invalid_rules(rules):
    with pytest.raises(ValueError):
        ServingRules(**rules)
