"""Coverage analytics: underserved customers by business, geography and quality threshold."""
