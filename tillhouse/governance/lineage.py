"""Follow table lineage to where personal data can end up. Tags and masks do not travel with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.audit.events import FLOW_DEFINITION
from tillhouse.governance.policies import PII_MASK
from tillhouse.governance.tags import TABLE_KEY, has_tag
from tillhouse.operators.graph import find_nearest_sources
from tillhouse.operators.payloads import with_json

_FLOW_DEFINITION_SCHEMA = "struct<flow_definition: struct<output_dataset: variant, input_datasets: array<variant>>>"


def extract_lineage_edges(events_df: DataFrame) -> DataFrame:
    """Extract input-to-output edges from all logged flow definitions, ignoring non-string dataset names."""
    definitions_df = (
        events_df.filter(F.col("event_type") == FLOW_DEFINITION)
        .select("details")
        .distinct()
    )
    return (
        with_json(definitions_df, "parsed", F.col("details"), _FLOW_DEFINITION_SCHEMA)
        .select("parsed.flow_definition.*")
        .selectExpr("explode(input_datasets) AS input_dataset", "output_dataset")
        .filter(
            "schema_of_variant(input_dataset) = 'STRING' AND schema_of_variant(output_dataset) = 'STRING'"
        )
        .selectExpr("string(input_dataset)", "string(output_dataset)")
    )


def trace_pii_lineage(events_df: DataFrame, tags_df: DataFrame) -> DataFrame:
    """Return datasets with a PII column and all their downstream datasets, each with its nearest PII source."""
    pii_columns_df = tags_df.filter(
        has_tag(PII_MASK.tag_name, PII_MASK.tag_value) & F.isnotnull("column_name")
    )
    reachable_df = find_nearest_sources(
        extract_lineage_edges(events_df),
        pii_columns_df.select(F.concat_ws(".", *TABLE_KEY)),
    )
    return reachable_df.toDF("dataset", "hops", "nearest_source")
