"""Run reports on a deployment's stored tables, and publish each result as its own table."""

from __future__ import annotations

import inspect
from collections.abc import Iterable
from functools import partial

from tillhouse.audit import queries as audit
from tillhouse.audit.log import AuditLog
from tillhouse.governance import queries as governance
from tillhouse.models import queries as models
from tillhouse.plans.tables import audit_table, gold_table
from tillhouse.reports import queries as business
from tillhouse.session import run_in_parallel
from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import ROW_COUNT_KEY, Warehouse

JOB_NAME = "reports"

_GOLD_REPORTS = (
    business.approx_distinct_customers,
    business.basket_product_pairs,
    business.daily_sales_calendar,
    business.linked_customer_accounts,
    business.product_return_rates,
    business.reorder_alerts,
    business.revenue_by_country_region,
    business.revenue_by_member_card,
    business.sales_at_historical_price,
    business.stock_reconciliation,
    business.stockout_episodes,
    business.store_monthly_scorecard,
    business.top_products_by_region,
    models.customer_segments,
    models.stockout_risk_model,
    models.store_demand_forecast,
)
_AUDIT_REPORTS = (
    audit.approx_delivery_lag,
    audit.approx_hot_keys,
    audit.bronze_row_counts,
    audit.cross_feed_duplicates,
    audit.history_change_causes,
    audit.orphan_dimension_keys,
    audit.parse_business_dates,
    audit.payload_field_drift,
    audit.quality_rule_metrics,
    audit.quarantine_all_feeds,
    audit.run_history,
    audit.sales_row_reconciliation,
    audit.snapshot_conflicts,
    audit.snapshot_vanished_keys,
    audit.topic_offset_gaps,
    audit.transaction_id_collisions,
    governance.access_matrix,
    governance.governed_sales_by_reader,
    governance.grant_coverage,
    governance.mask_leak_check,
    governance.pii_lineage_reach,
    governance.required_tags_audit,
    governance.tag_inventory,
    governance.tag_validation,
    governance.untagged_pii_columns,
    governance.visible_rows_by_country,
)
REPORTS = {report.__name__: report for report in (*_GOLD_REPORTS, *_AUDIT_REPORTS)}


def report_table(name: str) -> Table:
    """Return a report's target table: a gold table for business reports, an audit table for diagnostics."""
    comment = inspect.getdoc(REPORTS[name]).partition("\n")[0].removesuffix(".")
    if REPORTS[name] in _GOLD_REPORTS:
        return gold_table(f"report_{name}", comment, "medium")
    return audit_table(f"report_{name}", comment)


def publish_reports(
    warehouse: Warehouse, config_file: str, names: Iterable[str]
) -> list[Table]:
    """Overwrite the named ``REPORTS`` tables in parallel, each as an audited task. A failure does not stop the rest."""

    def publish(name: str) -> Table:
        table = report_table(name)
        with AuditLog(warehouse).task(JOB_NAME, name) as metrics:
            metrics.processed = warehouse.publish(
                table, REPORTS[name](warehouse.spark, config_file)
            ).notes[ROW_COUNT_KEY]
        return table

    return run_in_parallel(
        warehouse.spark, [partial(publish, name) for name in dict.fromkeys(names)]
    )
