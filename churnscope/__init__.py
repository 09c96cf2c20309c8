"""churnscope: subscription-business analytics on Spark.

Raw account, subscription, invoice, product-event and support-ticket tables go
in; recurring-revenue movements, account health, point-in-time training sets,
churn scores with explanations, data-quality results, drift statistics and
service-level metrics come out, all as DataFrame, MLlib and Structured
Streaming jobs.
"""

__version__ = "0.1.0"
