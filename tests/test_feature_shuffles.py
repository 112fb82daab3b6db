"""Tests for the shuffle behaviour of the feature store joins."""

import re

from tests.builders import get_physical_plan


def test_clickstream_means_are_joined_last_to_avoid_extra_shuffles(book):
    join_types = re.findall(
        r"SortMergeJoin .*, (Inner|LeftOuter)", get_physical_plan(book.features())
    )
    assert join_types == ["LeftOuter", "Inner", "Inner"]
