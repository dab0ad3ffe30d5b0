"""Models trained on historical data: forecasting, clustering, anomaly scoring and regime detection."""
