"""The churn model: splitting, standardisation, boosted trees, importances and attributions."""
