"""Spark-native analytics for visitor-access logs.

Raw visitor-log lines are cleansed into seven-field visits, profiled, turned
into frequency and calendar reports, and cross-referenced against personal
contact lists. Every step is a function from DataFrame to DataFrame built on
Spark SQL expressions, so it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
