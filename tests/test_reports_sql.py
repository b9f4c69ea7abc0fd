"""Reports compared with DuckDB reference SQL over the sf0.01 tables."""

import pytest

from armada.plans import analytics, audits, cleaning, marts, regions
from tests.compare import assert_same

CASES = [
    (audits.unsold_serviced_vins_job, audits.UNSOLD_SERVICED_VINS_SQL),
    (audits.unknown_customer_services_job, audits.UNKNOWN_CUSTOMER_SERVICES_SQL),
    (audits.duplicate_rows_report_job, audits.DUPLICATE_ROWS_REPORT_SQL),
    (audits.vin_spelling_variants_job, audits.VIN_SPELLING_VARIANTS_SQL),
    (audits.late_rows_report_job, audits.LATE_ROWS_REPORT_SQL),
    (audits.row_counts_job, audits.ROW_COUNTS_SQL),
    (analytics.top_models_by_revenue_per_year_job, analytics.TOP_MODELS_BY_REVENUE_SQL),
    (analytics.monthly_revenue_running_total_job, analytics.MONTHLY_REVENUE_RUNNING_TOTAL_SQL),
    (analytics.service_gap_days_job, analytics.SERVICE_GAP_DAYS_SQL),
    (analytics.first_service_after_sale_job, analytics.FIRST_SERVICE_AFTER_SALE_SQL),
    (analytics.fleet_share_of_services_job, analytics.FLEET_SHARE_OF_SERVICES_SQL),
    (analytics.customer_value_summary_job, analytics.CUSTOMER_VALUE_SUMMARY_SQL),
    (analytics.service_type_mix_job, analytics.SERVICE_TYPE_MIX_SQL),
    (analytics.vehicles_per_customer_job, analytics.VEHICLES_PER_CUSTOMER_SQL),
    (analytics.yoy_sales_growth_per_model_job, analytics.YOY_SALES_GROWTH_SQL),
    (regions.customers_without_address_job, regions.CUSTOMERS_WITHOUT_ADDRESS_SQL),
    (cleaning.parse_prices_job, cleaning.PARSE_PRICES_SQL),
    (marts.mart_reconciliation_job, marts.MART_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)
