"""Resolve readers from grants (``user_email``, ``grant_kind``, ``grant_value``). All string comparisons are exact."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.governance.policies import Policy

GROUP = "group"


@dataclass(frozen=True)
class Reader:
    """A user of governed tables and their policy-relevant group memberships."""

    email: str
    groups: frozenset[str] = frozenset()

    def is_exempt(self, policy: Policy) -> bool:
        return not self.groups.isdisjoint(policy.exempt_groups)


def is_grant(kind: str, *values: str) -> Column:
    """Return a predicate matching grants of the given kind with any of the given values."""
    return (F.col("grant_kind") == kind) & F.col("grant_value").isin(list(values))


def is_exempt_from(policy: Policy) -> Column:
    """Return an aggregate over a reader's grants that is true if they are exempt from the policy."""
    return F.bool_or(is_grant(GROUP, *policy.exempt_groups))


def identify(
    grants_df: DataFrame, emails: Sequence[str], policies: Iterable[Policy]
) -> list[Reader]:
    """Look up each reader's memberships in the policies' exempt groups. Unknown readers have no groups."""
    exempt_groups = {group for policy in policies for group in policy.exempt_groups}
    group_grants_df = grants_df.filter(
        is_grant(GROUP, *exempt_groups) & F.col("user_email").isin(*emails)
    )
    memberships = (
        group_grants_df.select("user_email", "grant_value").distinct().collect()
    )
    return [
        Reader(
            email, frozenset(group for member, group in memberships if member == email)
        )
        for email in emails
    ]


def get_granted_values(grants_df: DataFrame, reader: Reader, kind: str) -> DataFrame:
    """Return the distinct countries or regions granted to a reader, depending on ``kind``."""
    reader_grants_df = grants_df.filter(
        (F.col("user_email") == reader.email) & (F.col("grant_kind") == kind)
    )
    return reader_grants_df.select("grant_value").distinct()
