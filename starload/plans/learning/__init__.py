"""Models trained on the feeds to impute missing values, forecast, and detect anomalies that the audit rules miss."""

from starload.plans.learning.anomalies import sales_anomaly_scores
from starload.plans.learning.credit_scores import credit_score_imputation
from starload.plans.learning.demand import category_demand_forecast
from starload.plans.learning.lapse import customer_lapse_model
from starload.plans.learning.rule_suggestions import audit_rule_suggestions
from starload.plans.learning.segments import customer_segments

__all__ = [
    "audit_rule_suggestions",
    "category_demand_forecast",
    "credit_score_imputation",
    "customer_lapse_model",
    "customer_segments",
    "sales_anomaly_scores",
]
