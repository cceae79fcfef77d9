"""starloom: a Spark-native load of a denormalised sales extract into a star.

Modules:

* ``starloom.schemas``: the raw extract and star table schemas.
* ``starloom.functions``: column functions (calendar parts, landed fields).
* ``starloom.operators``: latest row per key, dense keys, key lookups, gates.
* ``starloom.sources``: extract readers, landing text, ORC warehouse tables.
* ``starloom.plans``: the star builders, refreshes, reports and analyses.
* ``starloom.streaming``: incremental forms of the loads.
* ``starloom.jobs``: runnable jobs of (session, source folder).
"""

__version__ = "0.1.0"
