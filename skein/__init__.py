"""skein: batch and streaming text-and-log analytics on Spark DataFrames.

The library turns folders of headerless text files (or tables of raw lines with
``path``, ``offset`` and ``line`` columns) into word counts, inverted indexes,
deduplicated lines, numbered sorts, grade averages and phone traffic reports.

Layout:

* :mod:`skein.functions` - column expressions (tokenizers, strict integer checks,
  field splitting, Unicode folding).
* :mod:`skein.sources` - readers for raw-line tables and folders of text files.
* :mod:`skein.sinks` - sorted tab-separated writers, routed outputs, typed tables.
* :mod:`skein.operators` - ``DataFrame -> DataFrame`` building blocks.
* :mod:`skein.plans` - complete queries over the raw-line tables.
* :mod:`skein.streaming` - incremental jobs over folders that keep receiving files.
* :mod:`skein.jobs` - the file-to-file batch jobs, also reachable from ``python -m skein``.
"""

__version__ = "0.1.0"
