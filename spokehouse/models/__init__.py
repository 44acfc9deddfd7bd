"""Statistical models of ridership, trained with Spark aggregations and MLlib."""
