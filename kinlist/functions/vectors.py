"""Expressions over vector columns. All arithmetic is in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Check that no element is null, NaN or infinite."""
    return F.expr(
        f"forall({col_name}, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )


def is_nonzero(col_name: str) -> Column:
    """Check whether any element is nonzero. Cosine similarity is undefined for a zero vector."""
    return F.expr(f"exists({col_name}, x -> x != 0)")


def norm(col_name: str) -> Column:
    """Return the Euclidean norm, or null if the vector is not finite."""
    sum_of_squares = F.expr(
        f"aggregate({col_name}, 0D, (total, x) -> total + double(x) * double(x))"
    )
    return F.when(is_finite(col_name), F.sqrt(sum_of_squares))


def dot(left: str, right: str, max_width: int) -> Column:
    """Return the dot product of vectors of up to ``max_width`` elements, or null if either is null.

    The sum is unrolled because Spark's higher-order functions do not support code generation.
    """
    products = (
        f"coalesce(double(get({left}, {index})) * double(get({right}, {index})), 0D)"
        for index in range(max_width)
    )
    return F.when(
        F.col(left).isNotNull() & F.col(right).isNotNull(), F.expr(" + ".join(products))
    )
