"""Data quality checks for the feed input and transform output, plus repairs for the processed data."""
