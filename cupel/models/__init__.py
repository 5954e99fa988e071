"""Models trained on the star schema for segmentation, forecasting, scoring and imputation."""
