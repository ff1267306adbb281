"""Analytics, table maintenance, alerting and enrichment jobs on Apache Spark."""
