"""Models that explain and predict churn, value and revenue."""
