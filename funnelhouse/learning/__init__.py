"""Models trained on event data: classification, forecasting, segmentation and anomaly detection."""
