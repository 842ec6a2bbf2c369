"""Structured Streaming jobs: the daily load and the reports kept current as records land.

Shared pattern
--------------
* Sources are file streams over a table folder, delivered in file-arrival
  order; a restart on the same checkpoint rereads no file already processed.
* The current version of every deck lives in Spark's state store, kept by a
  streaming ``max_by`` aggregation on the deck id (update output mode).
* Each micro-batch writes what it produced into a partition named after its
  batch id, replacing that partition only; a replayed micro-batch therefore
  rewrites the same rows and changes nothing.
"""
