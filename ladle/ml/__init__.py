"""Models over the restaurant and order tables, trained and applied with Spark ML."""
