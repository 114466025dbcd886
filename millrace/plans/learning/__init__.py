"""Machine learning jobs: price prediction, churn classification and outlier detection."""
