"""Models trained on events and logs: forecasting, churn, segmentation, outlier detection and log template mining."""
