"""Ad-delivery ingestion, cleaning and reporting on Apache Spark."""
