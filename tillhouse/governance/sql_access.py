"""Expose policies as SQL functions and governed views for SQL readers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillhouse.functions.columns import quoted, sql_text
from tillhouse.governance.policies import Binding, Mask, Policy
from tillhouse.governance.readers import GROUP


@contextmanager
def acting_as(spark: SparkSession, email: str) -> Iterator[None]:
    """Impersonate a reader by setting ``current_user()`` for this thread's queries, as a SQL gateway does."""
    user_context = (
        spark._jvm.org.apache.spark.sql.catalyst.CurrentUserContext.CURRENT_USER()
    )
    previous_user = user_context.get()
    user_context.set(email)
    try:
        yield
    finally:
        user_context.set(previous_user)


class SqlPolicies:
    """Creates SQL functions and views that look up the session user in ``grants_table`` on every query.

    They are created in ``database``, or as temporary objects if no database is given.
    """

    def __init__(
        self, spark: SparkSession, grants_table: str, database: str | None = None
    ):
        self._spark = spark
        self._grants = grants_table
        self._prefix = f"{database}." if database else ""
        self._create = (
            "CREATE OR REPLACE" if database else "CREATE OR REPLACE TEMPORARY"
        )

    @classmethod
    def for_session(cls, grants_df: DataFrame) -> SqlPolicies:
        """Create a session-scoped instance backed by a temporary view, so the grants need not be stored."""
        view_name = f"grants_{uuid.uuid4().hex}"
        grants_df.createTempView(view_name)
        return cls(grants_df.sparkSession, view_name)

    def create_function(self, policy: Policy) -> None:
        """Create the policy's SQL function. For tag-based policies, the calling view handles exemptions."""
        is_exempt = "false" if policy.tag_name else self._is_exempt(policy)
        if isinstance(policy, Mask):
            return_type = "STRING"
            body = f"if({is_exempt}, cell, {sql_text(policy.text)})"
        else:
            return_type = "BOOLEAN"
            body = f"{is_exempt} OR {self._has_grant(policy.grant_kind, 'cell')}"
        name = self._prefix + policy.function
        self._spark.sql(
            f"{self._create} FUNCTION {name}(cell STRING) RETURNS {return_type} RETURN {body}"
        )

    def create_view(self, name: str, source: str, bindings: Sequence[Binding]) -> None:
        """Create a view that applies ``bindings`` to ``source``. The policy functions must already exist."""
        schema = self._spark.table(source).schema
        select_exprs = {column: quoted(column) for column in schema.names}
        conditions = ["true"]
        for column, policy in bindings:
            function_call = (
                f"{self._prefix}{policy.function}(CAST({quoted(column)} AS STRING))"
            )
            if isinstance(policy, Mask):
                masked_expr = (
                    function_call
                    if isinstance(schema[column].dataType, StringType)
                    else "NULL"
                )
                select_exprs[column] = (
                    f"if({self._is_exempt(policy)}, {select_exprs[column]}, {masked_expr})"
                )
            else:
                conditions.append(f"({self._is_exempt(policy)} OR {function_call})")
        columns = ", ".join(
            f"{expr} AS {quoted(column)}" for column, expr in select_exprs.items()
        )
        query = f"SELECT {columns} FROM {source} WHERE {' AND '.join(conditions)}"
        self._spark.sql(f"{self._create} VIEW {name} AS {query}")

    def _is_exempt(self, policy: Policy) -> str:
        return self._has_grant(GROUP, *map(sql_text, policy.exempt_groups))

    def _has_grant(self, kind: str, *values: str) -> str:
        """Build a SQL predicate that checks whether the current user is granted any of the values.

        All these subqueries aggregate the same rows, so Spark merges them and runs one per query, with no join.
        """
        granted_values = (
            f"collect_set(if(grant_kind = {sql_text(kind)}, grant_value, NULL))"
        )
        grants_subquery = f"(SELECT {granted_values} FROM {self._grants} WHERE user_email = current_user())"
        if len(values) == 1:
            return f"(array_contains({grants_subquery}, {values[0]}) IS TRUE)"
        return (
            f"(arrays_overlap({grants_subquery}, array({', '.join(values)})) IS TRUE)"
        )
