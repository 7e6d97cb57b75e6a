"""Statistical models for ads, fitted from Spark aggregates."""
