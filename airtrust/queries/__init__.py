"""Built-in queries. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

Queries that write data create new scratch zones in the cluster's shared folder, so they never modify
existing data. For persistent zones, use ``airtrust.plans`` and ``airtrust.sources``, or the CLI.
"""
