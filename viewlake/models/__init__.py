"""Machine learning jobs for prediction, segmentation, recommendation and anomaly detection."""
