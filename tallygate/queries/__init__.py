"""Built-in jobs and reports. Each takes a SparkSession and a folder of input tables.

Queries that persist results read them back and return them. They write to a new folder under
`spark.checkpoint.dir`, or to an `output` folder, where a later call overwrites, appends to or
resumes from the output of an earlier one.
"""
