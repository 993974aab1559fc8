"""pacsloom: curation of medical imaging (DICOM) metadata as Spark jobs.

Sub-packages:

* ``sources``   reading tables, shards, listings and logs; writing outputs
* ``functions`` column expressions (text cleaning, dates, checksums)
* ``operators`` DataFrame-in, DataFrame-out building blocks
* ``plans``     named jobs that read a folder of tables and compose operators
* ``streaming`` incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
