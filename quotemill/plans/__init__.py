"""Daily batch jobs (ingestion, bronze, silver, gold, warehouse, models) and the pipeline that orchestrates them."""
