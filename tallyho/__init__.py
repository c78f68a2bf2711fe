"""tallyho: Spark DataFrame jobs for text-corpus counts and two-election ballot analysis.

The package is a set of lazy ``DataFrame -> DataFrame`` operators built only from
built-in Spark expressions, plus whole jobs that read raw files and write
``key<TAB>value`` result files, and Structured Streaming versions of the live tallies.

Layout:

* ``tallyho.functions``  column expressions: tokens, palindromes, digit-field checks, keys
* ``tallyho.sources``    readers and writers: text lines, ballot TSV, key/value result files
* ``tallyho.operators``  corpus counts, ballot tallies, cross-election pairing, leaders
* ``tallyho.plans``      table-level queries ``f(spark, data_dir)`` and whole file jobs
* ``tallyho.streaming``  incremental versions of the tallies over arriving data
* ``tallyho.cli``        command-line launcher (``python -m tallyho``) for the file
  jobs, the ballot loader and the live tallies
"""

__version__ = "0.1.0"
