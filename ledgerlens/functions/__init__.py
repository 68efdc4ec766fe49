"""Column expressions shared by the jobs: code cleansing, bands, keys and text parsing."""
