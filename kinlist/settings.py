"""Business rules and model settings. Defaults are the values used by the nightly job."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Catalog codes of the eligible topics for each grade label.
GRADE_CODES = {
    1: ("0002", "0006", "0010", "0014"),
    2: ("0003", "0007", "0011", "0015"),
    3: ("0000", "0004", "0008", "0012"),
}
GRADES = tuple(GRADE_CODES)

# Minimum number of topics a user must have worked on in a group for each rating above 1.
MIN_TOPICS_BY_RATING = {2: 2, 3: 3, 4: 5, 5: 7}
RATINGS = (1, *MIN_TOPICS_BY_RATING)

PASS_MARK = 70.0
SEGMENT_BOUND = 2000
LIST_LENGTH = 150
# Number of recommendations a user sees without scrolling.
FIRST_PAGE_SIZE = 10
ITEM_NEIGHBOURS = 20
VECTOR_WIDTH = 10


@dataclass(frozen=True)
class ServingRules:
    """Rules for user eligibility and recommendation list contents.

    Attributes:
        list_length: Maximum number of recommendations per list.
        segment_bound: Exclusive upper bound on the ids of served segments.
        numeric_bound: Compare segment ids with the bound numerically instead of as strings.
        passed_first: Seed recommendations from the latest passed item instead of the latest item.
        own_grade_only: Serve users in their own grades, not in every grade of their segment.
        distinct_items: Deduplicate items that are offered through multiple topics.
        approximate: Use an approximate search index. Grade and exclusion rules stay exact.
        vector_width: Expected vector dimension. Stored vectors of other dimensions are ignored.
        grade_codes: Allowed catalog codes for each grade label.
    """

    list_length: int = LIST_LENGTH
    segment_bound: int = SEGMENT_BOUND
    numeric_bound: bool = False
    passed_first: bool = False
    own_grade_only: bool = False
    distinct_items: bool = False
    approximate: bool = False
    vector_width: int = VECTOR_WIDTH
    grade_codes: Mapping[int, tuple[str, ...]] = field(default_factory=GRADE_CODES.copy)

    def __post_init__(self) -> None:
        if self.list_length < 1:
            raise ValueError(f"list_length must be at least 1, got {self.list_length}")
        if not self.grade_codes or not set(self.grade_codes) <= set(GRADES):
            raise ValueError(
                f"grade_codes must be keyed by some of the grade labels {GRADES}"
            )


@dataclass(frozen=True)
class AlsParams:
    """Hyperparameters for alternating least squares (ALS).

    Attributes:
        width: Number of latent factors (rank).
        iterations: Number of passes, each solving all user factors and then all item factors.
        penalty: L2 regularization weight, scaled by each vector's number of ratings.
        seed: Random seed for factor initialization.
    """

    width: int = VECTOR_WIDTH
    iterations: int = 5
    penalty: float = 0.01
    seed: int = 17

    def __post_init__(self) -> None:
        if self.width < 1 or self.iterations < 1 or not self.penalty > 0:
            raise ValueError(
                f"width, iterations and penalty must be positive, got {self}"
            )
