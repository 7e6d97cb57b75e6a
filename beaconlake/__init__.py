"""Ad impression and click analytics on Spark, from beacon ingestion to serving traffic metrics."""
