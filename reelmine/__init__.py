"""Ratings analytics, basket mining, link ranking and clustering on Apache Spark."""
