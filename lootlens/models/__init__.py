"""Training, versioning, scoring and explanation of Spark ML boosted trees for churn and lifetime value (LTV)."""
