"""Models of spend, clicks and conversions, fitted on the full dataset with Spark aggregations."""
