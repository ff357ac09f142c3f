"""fieldledger: Spark jobs that turn field-monitoring records into checked submission tables.

Subpackages: ``functions`` (Column expressions), ``operators`` (DataFrame transforms),
``sources`` (readers and writers), ``plans`` (end-to-end jobs over a folder of landed tables)
and ``streaming`` (incremental jobs over arriving logger readings).
"""

__version__ = "0.1.0"
