"""batchlens: batch reporting and table management on Spark DataFrames.

Sub-packages:

* ``functions``  -- column expressions shared by the reports (tokenisers,
  age bands, month extraction, the ``to_upper`` and ``userdate`` functions).
* ``operators``  -- DataFrame-to-DataFrame reports: customers and transactions,
  retail lines, stocks, speeds and staff, text and binary files.
* ``sources``    -- readers and writers: delimited text, Avro, ORC, JSON,
  SequenceFile, binary containers, managed and partitioned tables, JDBC.
* ``streaming``  -- Structured Streaming versions of the running reports.
* ``plans``      -- named jobs that read a folder of Parquet tables, run one
  report and return its result; each takes ``(spark, root)``.
"""

__version__ = "0.1.0"
