"""Models for bridging factors, forecasting, deviation clustering and defect classification."""
