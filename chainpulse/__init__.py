"""chainpulse: on-chain activity and market price analytics on Spark.

The package turns Bitcoin transactions, exchange candles and live price ticks
into hourly and daily series, rolling statistics, anomaly flags, forward
volatility labels, MLlib risk models and trailing market summaries.

Layout:

- ``sources``   readers for landed tables, files, archives and JDBC tables
- ``sinks``     stage writers, CSV export, table reloads and the tick store
- ``functions`` column expressions shared by operators
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     complete jobs over a folder of tables
- ``streaming`` Structured Streaming jobs over the tick feeds
"""

__version__ = "0.1.0"
