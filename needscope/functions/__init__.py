"""Column expressions for rounding, flag bitmasks, banding, field cleaning and CSV parsing."""
