"""Models for customer segmentation, forecasting, recommendations and anomaly detection."""
