"""Models trained on warehouse data using Spark ML or plain aggregations."""
