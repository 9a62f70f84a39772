"""End-to-end jobs of ``(spark, data_dir)``: analytics, features, ingest, recommender."""
