"""Statistical models of bounces and cures, fitted on Spark."""
