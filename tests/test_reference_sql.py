"""Every job that has reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest scale, the next one, and the small tables full of NULLs,
repeats and odd keys.
"""

from __future__ import annotations

import pytest

from opsdeck.operators import categories as cat_ops
from opsdeck.operators import changes as change_ops
from opsdeck.operators import commands as cmd_ops
from opsdeck.operators import quality as quality_ops
from opsdeck.operators import reads as read_ops
from opsdeck.operators import records as record_ops
from opsdeck.operators import replication as replication_ops
from opsdeck.operators import run_stats as run_ops
from opsdeck.operators import writes as write_ops
from opsdeck.plans import changes, commands, quality, records, runs, shop, standins, writes

from .duck import compare

PAIRS = {
    "replication_lag": (changes.replication_lag, replication_ops.REPLICATION_LAG_SQL),
    "replica_catch_up": (changes.replica_catch_up, replication_ops.CATCH_UP_SQL),
    "failover_data_loss": (changes.failover_data_loss, replication_ops.FAILOVER_LOSS_SQL),
    "hotel_occupancy": (records.hotel_occupancy, record_ops.HOTEL_OCCUPANCY_SQL),
    "node_failover_report": (records.node_failover_report, record_ops.FAILOVER_SQL),
    "op_stats": (runs.op_stats, run_ops.OP_STATS_SQL),
    "run_summary": (runs.run_summary, run_ops.RUN_SUMMARY_SQL),
    "classify_errors": (runs.classify_errors, run_ops.ERROR_CLASS_SQL),
    "failures_by_db": (runs.failures_by_db, run_ops.FAILURES_BY_DB_SQL),
    "failures_by_op": (runs.failures_by_op, run_ops.FAILURES_BY_OP_SQL),
    "top_errors": (runs.top_errors, run_ops.TOP_ERRORS_SQL),
    "recent_failures": (runs.recent_failures, run_ops.RECENT_FAILURES_SQL),
    "first_failures": (runs.first_failures, run_ops.FIRST_FAILURES_SQL),
    "log_tail": (runs.log_tail, run_ops.LOG_TAIL_SQL),
    "user_stats": (runs.user_stats, run_ops.USER_STATS_SQL),
    "worker_stats": (runs.worker_stats, run_ops.WORKER_STATS_SQL),
    "table_row_counts": (quality.table_row_counts, quality.ROW_COUNTS_SQL),
    "data_quality_audit": (quality.data_quality_audit, quality_ops.AUDIT_COUNTS_SQL),
    "node_availability": (runs.node_availability, run_ops.NODE_AVAILABILITY_SQL),
    "activity_by_app": (runs.activity_by_app, run_ops.ACTIVITY_BY_APP_SQL),
    "op_rate_timeline": (runs.op_rate_timeline, run_ops.OP_RATE_TIMELINE_SQL),
    "ecom_read_product_price": (shop.ecom_read_product_price, read_ops.PRODUCT_PRICE_SQL),
    "customer_order_lines": (shop.customer_order_lines, read_ops.ORDER_LINE_WIDE_SQL),
    "hotel_read_guest": (standins.hotel_read_guest, standins.HOTEL_GUEST_SQL),
    "hotel_read_invoice": (standins.hotel_read_invoice, standins.HOTEL_INVOICE_SQL),
    "hotel_read_room": (standins.hotel_read_room, standins.HOTEL_ROOM_SQL),
    "erp_read_employee": (standins.erp_read_employee, standins.ERP_EMPLOYEE_SQL),
    "erp_read_employee_detail": (standins.erp_read_employee_detail, standins.ERP_EMPLOYEE_DETAIL_SQL),
    "erp_read_project": (standins.erp_read_project, standins.ERP_PROJECT_SQL),
    "hrm_read_employee": (standins.hrm_read_employee, standins.HRM_EMPLOYEE_SQL),
    "hrm_read_enrollment": (standins.hrm_read_enrollment, standins.HRM_ENROLLMENT_SQL),
    "hrm_read_organization": (standins.hrm_read_organization, standins.HRM_ORGANIZATION_SQL),
    "dept_read_product": (standins.dept_read_product, standins.DEPT_PRODUCT_SQL),
    "dept_read_inventory": (standins.dept_read_inventory, standins.DEPT_INVENTORY_SQL),
    "dept_read_promotion": (standins.dept_read_promotion, standins.DEPT_PROMOTION_SQL),
    "command_status": (commands.command_status, cmd_ops.COMMAND_STATUS_SQL),
    "recent_commands": (commands.recent_commands, cmd_ops.RECENT_COMMANDS_SQL),
    "ecom_update_order": (writes.ecom_update_order, write_ops.UPDATE_ORDER_SQL),
    "ecom_update_review": (writes.ecom_update_review, write_ops.UPDATE_REVIEW_SQL),
    "ecom_delete_review": (writes.ecom_delete_review, write_ops.DELETE_REVIEW_SQL),
    "resolve_sku": (writes.resolve_sku, write_ops.RESOLVE_SKU_SQL),
    "insert_missing_products": (writes.insert_missing_products, write_ops.INSERT_MISSING_SQL),
    "recompute_order_totals": (writes.recompute_order_totals, write_ops.RECOMPUTE_TOTALS_SQL),
    "compact_changes": (changes.compact_changes, change_ops.COMPACT_CHANGES_SQL),
    "apply_changes": (changes.apply_changes, change_ops.APPLY_ORDER_CHANGES_SQL),
    "published_changes": (changes.published_changes, change_ops.PUBLISHED_CHANGES_SQL),
    "change_volume": (changes.change_volume, change_ops.CHANGE_VOLUME_SQL),
    "check_row_rules": (quality.check_row_rules, quality_ops.ROW_RULES_SQL),
    "check_delete_restrict": (quality.check_delete_restrict, quality_ops.DELETE_RESTRICT_SQL),
    "email_case_conflicts": (quality.email_case_conflicts, quality_ops.EMAIL_CONFLICTS_SQL),
    "category_paths": (quality.category_paths, cat_ops.CATEGORY_PATHS_SQL),
    "category_tree_rollup": (quality.category_tree_rollup, cat_ops.CATEGORY_ROLLUP_SQL),
    "check_unique": (quality.check_unique, quality_ops.UNIQUE_VALUES_SQL),
    "check_foreign_keys": (quality.check_foreign_keys, quality_ops.ORPHAN_REFERENCES_SQL),
    "check_types": (quality.check_types, quality_ops.OVERLONG_TEXT_SQL),
    "op_stats_rollup": (runs.op_stats_rollup, run_ops.OP_STATS_ROLLUP_SQL),
    "replica_compare": (changes.replica_compare, change_ops.REPLICA_DIFF_SQL),
    "expire_changes": (changes.expire_changes, change_ops.KEPT_CHANGES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_dir, folder, name):
    import os
    root = os.path.join(data_dir, folder)
    job, sql = PAIRS[name]
    ok, msg = compare(job(spark, root), root, sql)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql_larger(spark, sf01, name):
    job, sql = PAIRS[name]
    ok, msg = compare(job(spark, sf01), sf01, sql)
    assert ok, msg


@pytest.mark.parametrize("name", ["node_availability", "classify_errors"])
def test_node_rules_on_node_bearing_calls(spark, data_dir, name):
    """Only the largest scale records server nodes; its error texts include trailing newlines."""
    import os
    root = os.path.join(data_dir, "sf0.1")
    job, sql = PAIRS[name]
    ok, msg = compare(job(spark, root), root, sql)
    assert ok, msg
