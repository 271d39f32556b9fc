"""Models trained on sensor readings: forecasting, fault scoring, clustering and imputation."""
