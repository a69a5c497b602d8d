"""DataFrame -> DataFrame operators: customers, movements, metrics, brands, receivables, scoring, calibration."""
