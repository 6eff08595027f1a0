"""Data quality jobs that find records the reports silently drop, double-count or misattribute."""
