"""Models trained on warehouse data with Spark: prediction, segmentation, forecasting, anomaly detection and topics."""
