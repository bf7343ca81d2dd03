"""Reports over the fact table. Each takes a DataFrame of facts, so callers can filter the input first."""
