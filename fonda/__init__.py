"""fonda: a Spark-native lake for restaurant listings and user activity.

Listings from two providers and a city open-data register are normalised,
merged into a deduplicated silver table and summarised into golden KPIs;
registration and search events are decoded from a message bus, landed as
append-only logs and resolved last-arrival-wins into silver tables.

Every operator is a ``DataFrame -> DataFrame`` function built from native
Spark expressions, so Catalyst plans it and Tungsten runs it; I/O stays at
the edges (``fonda.sources``, ``fonda.sinks``) and whole jobs live in
``fonda.plans``.
"""

__version__ = "0.1.0"
