"""Structured Streaming jobs and restartable incremental jobs.

* ``delivered`` -- running reports over delivered files landing in a folder;
* ``feed``      -- de-duplication and daily counts over the columnar feed as a
  stream, with late rows set aside;
* ``merge``     -- upsert of the feed into a current table.

Every job keeps its progress in a checkpoint or ledger folder and can be
stopped and started again without losing or repeating input.
"""
