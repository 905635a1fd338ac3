"""ML models for segmentation, supply prediction, and imputing missing tags and unparseable prices."""
