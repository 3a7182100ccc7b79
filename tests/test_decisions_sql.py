"""Label, decision-file and comparison jobs agree with independent SQL statements."""

import pytest

from compare import assert_same_rows
from gustline.plans import decisions as DC

CASES = [
    (DC.store_labels, DC.STORE_LABELS_SQL),
    (DC.store_hours, DC.STORE_HOURS_SQL),
    (DC.store_days, DC.STORE_DAYS_SQL),
    (DC.decision_export, DC.DECISION_EXPORT_SQL),
    (DC.smoothed_price, DC.SMOOTHED_PRICE_SQL),
    (DC.daily_decisions, DC.DAILY_DECISIONS_SQL),
    (DC.decision_dispatch_hourly, DC.DECISION_DISPATCH_HOURLY_SQL),
    (DC.cumulative_revenue, DC.CUMULATIVE_REVENUE_SQL),
    (DC.stride_sample, DC.STRIDE_SAMPLE_SQL),
    (DC.strategy_comparison_study, DC.STRATEGY_COMPARISON_STUDY_SQL),
    (DC.order_label_agreement, DC.ORDER_LABEL_AGREEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    n = assert_same_rows(job(spark, sf001), duck001, sql)
    assert n > 0
