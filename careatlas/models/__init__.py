"""Statistical models, each fitted and applied with Spark."""
