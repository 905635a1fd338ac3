"""Data quality checks for loss, duplication and distortion in lenient loads, and strict loads with quarantine."""
