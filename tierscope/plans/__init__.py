"""The coverage pipeline and related jobs: reports, rollups, extracts, deliveries and versions."""
