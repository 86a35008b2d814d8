"""relata: normalize a wide, denormalized extract into keyed, validated tables on Spark.

Layers:

* ``relata.functions`` - native column expressions (folding, usernames, digests).
* ``relata.operators`` - generic DataFrame operators (deduplication, dense keys,
  guarded lookups, per-key mode, integrity checks, connected components).
* ``relata.sources`` - readers of the input tables and writers of the output.
* ``relata.plans`` - the marketplace migration and the jobs around it.
* ``relata.streaming`` - the same rules applied to tables read as streams.
"""
