"""Models trained on warehouse data. Spark builds features from events; models are fit with MLlib or aggregations."""
