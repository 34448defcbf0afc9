"""Statistical market models fitted from Spark aggregates."""
