"""Built-in jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Batch jobs that write data take an optional `output` directory. It defaults to a temporary directory that lasts until
the application ends.
"""
