"""Models trained on transfers: seasonality, customer clustering, churn, future value, demand and anomaly detection."""
