"""Registry of built-in reports. Each takes (spark, data_dir) and reads its source tables from that directory."""

import inspect
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfledger.plans.catalogue import comparables
from shelfledger.plans.intake import completeness, profiles, uploads, validation
from shelfledger.plans.models import (
    curve_clusters,
    demand,
    launches,
    payer_returns,
    recommendations,
)
from shelfledger.plans.offers import coverage, uplift, usage
from shelfledger.plans.payers import head_counts, loyalty, store_switches
from shelfledger.plans.payments import (
    audits,
    orders,
    reconciliation,
    store_delivery,
    takings,
    versions,
)
from shelfledger.plans.sales import categories, life_cycle, life_stages, rankings
from shelfledger.plans.stock import (
    area_summary,
    availability,
    corrections,
    deliveries,
    efficiency,
    enriched_movements,
    ledgers,
    replenishment,
    stores,
    transfers,
    weekly_balance,
)
from shelfledger.plans.students import cohorts, identities
from shelfledger.sources.tables import write_table

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        completeness.late_booking_profile,
        completeness.missing_payment_days,
        profiles.approx_dominant_styles,
        profiles.goods_match_audit,
        profiles.source_column_profile,
        uploads.landing_file_audit,
        uploads.stock_csv_ingest,
        validation.stock_validation_quarantine,
        validation.tender_typed_load,
        curve_clusters.sales_curve_clusters,
        demand.weekly_demand_forecast,
        launches.launch_sales_prediction,
        launches.score_effect_regression,
        payer_returns.payer_return_prediction,
        recommendations.store_style_recommendations,
        coverage.campaign_coverage,
        uplift.campaign_uplift,
        usage.offer_lineage,
        usage.offer_redemptions,
        head_counts.approx_distinct_payers,
        head_counts.payer_groups,
        loyalty.payer_retention,
        loyalty.payer_value_scores,
        store_switches.payer_store_switches,
        audits.duplicate_charges,
        audits.order_audit_sample,
        audits.receipt_number_gaps,
        audits.store_day_outliers,
        orders.order_payment_summary,
        orders.refund_audit,
        reconciliation.business_day_reconciliation,
        reconciliation.stock_tender_reconciliation,
        store_delivery.tender_export_by_store,
        takings.approx_amount_quantiles,
        takings.area_daily_takings,
        takings.same_store_growth,
        takings.tender_mix,
        versions.tender_version_history,
        categories.category_sales_rollup,
        categories.sell_through_by_wave,
        life_cycle.sales_curves_by_age,
        life_stages.product_life_stages,
        comparables.comparable_products,
        rankings.product_abc_classes,
        rankings.top_products_by_area_week,
        area_summary.area_summary_sql,
        availability.stock_ageing,
        availability.stockout_spells,
        availability.weeks_of_cover,
        corrections.weekly_balance_corrections,
        deliveries.sorted_weekly_change_export,
        efficiency.stock_turnover,
        efficiency.store_shrinkage,
        enriched_movements.enriched_movements_table,
        ledgers.floored_stock_balance,
        ledgers.monthly_stock_roll_forward,
        ledgers.store_stock_ledger,
        replenishment.reorder_proposals,
        stores.similar_store_assortments,
        stores.store_history,
        transfers.store_rebalancing_plan,
        transfers.transfer_matching,
        weekly_balance.calendar_week_balance,
        weekly_balance.weekly_stock_balance,
        cohorts.student_cohort_cube,
        identities.student_identity_groups,
    )
}


def requires_report_day(name: str) -> bool:
    """Return whether the report takes a `report_day` parameter."""
    return "report_day" in inspect.signature(REPORTS[name]).parameters


def run_report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    report_day: date | None = None,
) -> DataFrame:
    """Run the named report and return its result.

    If given, `output` must be a new directory. Reports that write their own tables or files write them there; for all
    other reports, the result is saved there.
    """
    report = (
        partial(REPORTS[name], report_day=report_day) if report_day else REPORTS[name]
    )
    if "output" in inspect.signature(report).parameters:
        return report(spark, data_dir, output=output)
    return (
        write_table(report(spark, data_dir), output)
        if output
        else report(spark, data_dir)
    )
