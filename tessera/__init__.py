"""tessera: composable Spark DataFrame jobs for table cleaning, corpus statistics,
ranked retrieval, graphs, log and post streams, detection pipelines and model training.

Every public operator takes and returns DataFrames (or small, model-sized results) and
leaves the physical plan to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
