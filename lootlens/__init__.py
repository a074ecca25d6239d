"""Player, revenue, experiment and churn analytics for free-to-play games, on Apache Spark."""

__version__ = "0.1.0"
