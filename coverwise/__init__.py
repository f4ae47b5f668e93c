"""coverwise: Spark jobs for insurance payment, policy, quote and email reporting.

Each pipeline is a function from DataFrames to a DataFrame, so pipelines compose
into one lazy plan and Catalyst sees the whole job.  Reading and writing stay
at the edges (``coverwise.sources``); ``coverwise.plans`` holds the business
pipelines, ``coverwise.operators`` the reusable relational building blocks,
``coverwise.functions`` column expressions and ``coverwise.streaming`` the
incremental (Structured Streaming) forms.
"""

__version__ = "0.1.0"
