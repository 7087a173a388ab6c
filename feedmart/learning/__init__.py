"""Models for effect estimation, prediction, forecasting, segmentation and anomaly detection."""
