"""Machine learning models for the fleet: missing-value imputation, segmentation and adoption forecasting."""
