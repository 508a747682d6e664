"""Models trained on lake data: classification, forecasting, clustering and imputation."""
