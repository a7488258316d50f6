"""Models trained with Spark ML on the Silver and Gold layers."""
