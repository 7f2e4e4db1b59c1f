"""DataFrame -> DataFrame building blocks for cleaning, features, models and reports."""
