"""Models trained on panel data: classification, segmentation, recommendation and time series."""
