"""Models trained on claims data: classification, forecasting, clustering and network metrics."""
