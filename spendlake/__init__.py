"""spendlake: customer purchase drops to lifetime AUD spend, on Spark.

Raw CSV drops (or their lines, with object-created notices) are validated and
parsed into silver, rolled up per ingestion day into gold, folded into a
lifetime summary that stays correct under replays and late files, and served
through top-k reports, Spark SQL and JDBC export. Everything is built from
DataFrame and Structured Streaming operations.
"""

__version__ = "0.1.0"
