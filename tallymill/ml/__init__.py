"""Feature preparation, linear regression and k-means, fitted using Spark aggregations."""
