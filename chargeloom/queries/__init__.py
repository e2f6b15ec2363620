"""Built-in queries over a folder of input tables. Each takes ``(spark, data_dir)``.

Queries that write output use a new scratch path in the shared folder. To keep the output, call the
corresponding job in ``chargeloom.plans`` with your own warehouse or folder.
"""
