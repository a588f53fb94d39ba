"""epiclime: batch and streaming analytics relating case records to weather, on Spark."""

__version__ = "0.1.0"
