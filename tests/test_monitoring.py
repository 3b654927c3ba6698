"""Tests for recommendation list audits and model monitoring, using hand-computed cases and SQL."""

import numpy as np
import pytest

from kinlist.operators import monitoring
from kinlist.operators.lists import PACKED_SCHEMA
from kinlist.plans.reports import audit_lists
from kinlist.plans.serving import Serving
from kinlist.queries.monitoring import model_drift
from kinlist.queries.segments import SEGMENT_GRADE_WORKLIST_SQL
from kinlist.runtime import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.made_up import make_inputs


def test_audit_counts_each_violation_type(spark):
    inputs = make_inputs(
        spark,
        usage_log=[("1", "1"), ("2", "9")],
        taken_log=[("1", "A"), ("2", "A"), ("2", "B")],
        segment_map=[
            *((user, "10") for user in "12"),
            *((user, "big") for user in "345"),
        ],
        user_profile=[("1", "1")],
        topic_catalog=[
            *((topic, "g", None, "0002") for topic in "AB"),
            ("Z", "g", None, "0003"),
        ],
        item_topic=[("2", "A"), ("2", "B"), ("3", "A"), ("4", "Z")],
    )
    items_by_user = {1: [2, 3, 4], 2: [2, 2], 3: [2], 4: []}
    rows = [
        ("10", 1, user, 1, items, [1.0] * len(items))
        for user, items in items_by_user.items()
    ]
    [report] = audit_lists(
        create_literal_df(spark, rows, PACKED_SCHEMA), Serving(inputs)
    ).collect()
    assert (report.n_lists, report.n_outdated) == (3, 2)
    assert (report.n_rows, report.n_taken, report.n_not_allowed) == (6, 3, 1)


def test_neighbour_overlap_ignores_rotation_and_detects_permutation(spark):
    rng = np.random.default_rng(3)
    item_factors = rng.normal(size=(200, 10))
    rotation, _ = np.linalg.qr(rng.normal(size=(10, 10)))

    def vectors(**models: np.ndarray):
        rows = [
            (segment_id, *row)
            for segment_id, model in models.items()
            for row in enumerate(model.tolist())
        ]
        return create_literal_df(
            spark, rows, "segment_id string, item_id long, features array<double>"
        )

    stored_df = vectors(
        rotated=item_factors, shuffled=item_factors, gone=item_factors[:2]
    )
    retrained_df = vectors(
        rotated=item_factors[:150] @ rotation, shuffled=rng.permutation(item_factors)
    )
    assert collect_sorted_rows(
        monitoring.compute_neighbour_overlap(stored_df, retrained_df)
    ) == [
        ("gone", 2, 0, 0, None),
        ("rotated", 200, 150, 150, 1.0),
        ("shuffled", 200, 200, 200, pytest.approx(20 / 199, abs=0.03)),
    ]


def test_turnover_distinguishes_moved_users_from_new_users(spark):
    previous_members_df, current_members_df = (
        create_literal_df(spark, rows, "segment_id string, user_id bigint")
        for rows in (
            [("a", 1), ("a", 2), ("b", 2), ("b", 3)],
            [("a", 1), ("c", 1), ("c", 2), ("c", 4)],
        )
    )
    assert collect_sorted_rows(
        monitoring.compute_membership_turnover(previous_members_df, current_members_df)
    ) == [
        ("a", 1, 1, 0, 0),
        ("b", 0, 2, 0, 0),
        ("c", 0, 0, 2, 1),
    ]
