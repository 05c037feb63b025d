"""Read-only data quality audits that report issues in the daily data and where rows are dropped."""
