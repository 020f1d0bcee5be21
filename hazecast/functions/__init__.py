"""Column expressions for air-quality scales, calibration, timestamps and numeric values."""
