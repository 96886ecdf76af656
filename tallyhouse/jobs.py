"""Registry of jobs by name. Each job takes a session and a data directory and returns a DataFrame."""

from tallyhouse.models import advertising, baseline, classification, costs, demand
from tallyhouse.plans import (
    exports,
    loads,
    maintenance,
    master_data,
    profit,
    recovery,
    restatement,
    spend,
    steps,
    validation,
)
from tallyhouse.quality import (
    duplicates,
    keys,
    lateness,
    profiles,
    reconciliation,
    review,
    workbooks,
)
from tallyhouse.reports import (
    brands,
    growth,
    lifecycle,
    rankings,
    rollups,
    statements,
    variances,
)
from tallyhouse.streaming import alerts, brand_totals, history, monitors, refresh, saves

JOBS = {
    job.__name__: job
    for job in (
        loads.build_warehouse,
        loads.load_staging,
        loads.load_ods,
        loads.load_dds,
        loads.publish_data_mart,
        validation.validate_load,
        restatement.merge_late_deliveries,
        recovery.resume_interrupted_build,
        maintenance.compact_staging,
        exports.export_star_to_database,
        exports.publish_mart_in_database,
        exports.export_monthly_report,
        master_data.dim_products,
        master_data.dim_accounts,
        master_data.upsert_products,
        master_data.product_history,
        spend.sales_share,
        spend.allocate_brand_spend,
        spend.unallocated_spend,
        spend.allocate_to_the_cent,
        spend.carry_forward_spend,
        spend.reallocate_after_product_changes,
        profit.extract_ledger,
        profit.line_totals,
        profit.derived_lines,
        workbooks.xlsx_scan,
        workbooks.staging_preview,
        workbooks.staging_rejects,
        workbooks.workbook_inventory,
        workbooks.workbook_footer_check,
        workbooks.workbook_version_diff,
        keys.dimension_key_violations,
        keys.sku_code_crosswalk,
        keys.orphan_keys,
        duplicates.duplicate_postings,
        duplicates.resent_deliveries,
        duplicates.reversal_matching,
        review.posting_outliers,
        review.audit_sample,
        reconciliation.allocation_reconciliation,
        reconciliation.ledger_reconciliation,
        reconciliation.missing_line_gaps,
        lateness.late_posting_triangle,
        lateness.restatement_since_close,
        profiles.feed_profile,
        profiles.approx_amount_quantiles,
        profiles.heavy_hitter_skus,
        statements.nsv_by_brand_quarter,
        statements.brand_pnl_statement,
        statements.year_to_date_and_trailing,
        rollups.account_hierarchy_rollup,
        rollups.portfolio_period_cube,
        rollups.approx_active_skus,
        growth.year_over_year_growth,
        growth.contribution_bridge,
        variances.budget_variance,
        variances.price_volume_mix,
        rankings.top_skus_by_contribution,
        rankings.sku_abc_classes,
        rankings.margin_distribution,
        lifecycle.launch_cohorts,
        lifecycle.sales_gaps,
        lifecycle.loss_making_streaks,
        lifecycle.sales_by_portfolio_as_of,
        brands.brand_seasonality,
        brands.spend_carryover,
        brands.brand_families,
        demand.sales_forecast,
        demand.discontinuation_risk,
        baseline.like_for_like_baseline,
        advertising.spend_response,
        advertising.marketing_mix_attribution,
        costs.sku_cost_segments,
        costs.estimate_missing_costs,
        costs.pnl_anomaly_scores,
        classification.classify_unmapped_postings,
        refresh.incremental_refresh,
        saves.refresh_from_workbooks,
        monitors.stream_arrival_monitor,
        monitors.stream_close_readiness,
        brand_totals.stream_line_totals,
        brand_totals.stream_spend_wait,
        alerts.stream_duplicate_alerts,
        history.stream_product_history,
        steps.xlsx_skip_footer,
        steps.conform_types,
        steps.extract_products,
        steps.extract_pl_structure,
        steps.extract_brand_spend,
        steps.check_not_null,
        steps.check_unique,
        steps.stamp_validity,
        steps.drop_null_accounts,
        steps.lookup_account,
        steps.normalize_sku,
        steps.resolve_sales_account,
        steps.join_sales_products,
        steps.join_brand_spend,
        steps.ods_ledger,
        steps.classify_ledger,
        steps.filter_line,
        steps.align_measures,
        steps.nsv,
        steps.triple_nsv,
        steps.gross_profit,
        steps.st_contribution,
        steps.fact_table,
        steps.join_fact_products,
        steps.join_fact_accounts,
        steps.join_fact_calendar,
        steps.data_mart,
    )
}
