"""The warehouse model: staging views, star schema, churn labels, features and KPI tables."""
