"""Joins with a side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlake.session import stored


def join_stored(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to a derived side that is usually much smaller.

    The small side is stored first, so Spark knows its true size and chooses the join itself: it sends
    a side under its broadcast limit to every task, and ``big`` is not shuffled; it shuffles both
    otherwise.
    """
    return big.join(stored(small, "join-side"), on, how)


def join_polls(polls: DataFrame, facts: DataFrame, on) -> DataFrame:
    """Join landed ``polls`` to ``facts``, which has one small row per poll or landing instant.

    A poll holds thousands of entities, a fact some ten bytes, so the facts go to every task: a join that
    shuffles and sorts whole polls needs many times the space of the landed files.
    """
    return polls.join(F.broadcast(facts), on)
