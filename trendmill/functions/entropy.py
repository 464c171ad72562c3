"""Base-2 entropy and information gain, computed from class counts."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log2, try_divide, when


def entropy(*class_counts: Column) -> Column:
    """Return the Shannon entropy of the counts: 0 if pure or empty, 1 for two balanced classes."""
    total = reduce(operator.add, class_counts)
    terms = [
        when(n > 0, n / total * log2(total / n)).otherwise(0.0) for n in class_counts
    ]
    return reduce(operator.add, terms)


def split_entropy(
    n_pos: Column, n_neg: Column, n_left_pos: Column, n_left_neg: Column
) -> Column:
    """Return the size-weighted mean entropy of a binary split's left and right children."""
    child_counts = [(n_left_pos, n_left_neg), (n_pos - n_left_pos, n_neg - n_left_neg)]
    left, right = [(pos + neg) * entropy(pos, neg) for pos, neg in child_counts]
    return try_divide(left + right, n_pos + n_neg)


def information_gain(
    n_pos: Column, n_neg: Column, n_left_pos: Column, n_left_neg: Column
) -> Column:
    """Return the entropy reduction from a split, clamped at 0 to guard against rounding error."""
    gain = entropy(n_pos, n_neg) - split_entropy(n_pos, n_neg, n_left_pos, n_left_neg)
    return greatest(gain, lit(0.0))
