"""Real-time shop analytics on PySpark: active devices, revenue, coupon alerts and sale search."""

__version__ = "0.1.0"
