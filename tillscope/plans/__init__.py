"""Reports and jobs that apply the operators to the four source datasets.

``shop``    internet sales with customer, product, geography and date dimensions
``retail``  invoice lines
``menu``    restaurant orders
``churn``   account snapshots prepared for a churn model

Each report or job takes a SparkSession and an input directory. A module's companion NAME_sql.py
provides equivalent DuckDB reference queries where possible, and the tests compare the results.
"""
