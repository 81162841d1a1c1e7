"""Models trained on the feeds for forecasting, estimation, similarity and anomaly detection."""
